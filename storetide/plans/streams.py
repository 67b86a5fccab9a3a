"""Streaming jobs run by replaying stored input.

Input is replayed in order of receipt, in ``batches`` micro-batches (more for large inputs), with a
restart from the checkpoint after each. Each query returns its job's final persisted output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from storetide.plans.inputs import listed_stores
from storetide.sinks.warehouse import Warehouse
from storetide.sources.feed import build_receipt_slices, replay
from storetide.sources.tables import read_table
from storetide.sources.uploads import land_uploads, stream_upload_lines
from storetide.streaming import (
    arrivals,
    campaigns,
    crossover,
    dedup,
    live_devices,
    sessions,
    silence,
    uploads,
)

DEFAULT_BATCHES = 2


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    batches: int,
    warehouse: Warehouse | None,
    start: Callable[..., StreamingQuery],
    *tables: DataFrame,
) -> Warehouse:
    warehouse = warehouse or Warehouse.fresh(spark)
    scans = read_table(spark, data_dir, "scans")
    feed_path = warehouse.path(f"feeds/{start.__name__}")
    replay(scans, feed_path, lambda stream: start(warehouse, stream, *tables), batches)
    return warehouse


def stream_file_to_visits(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Incrementally update the visit table as uploads arrive."""
    warehouse = warehouse or Warehouse.fresh(spark)
    files = read_table(spark, data_dir, "scan_files")
    for batch_filter in build_receipt_slices(files, batches):
        land_uploads(files.filter(batch_filter), warehouse.inbox)
        lines = stream_upload_lines(spark, warehouse.inbox)
        uploads.start_visit_updater(warehouse, lines).awaitTermination()
    return warehouse.visits.read()


def stream_scan_dedup(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Deduplicate scans, regardless of how often or how late a sensor sends them."""
    warehouse = _run_replay(spark, data_dir, batches, warehouse, dedup.start_dedup)
    return dedup.read_distinct_scans(warehouse)


def stream_hourly_arrivals(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Count arrivals per store and hour, correcting the counts as late scans arrive."""
    warehouse = _run_replay(
        spark, data_dir, batches, warehouse, arrivals.start_hourly_arrivals
    )
    return arrivals.read_hourly_counts(warehouse)


def stream_live_devices(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Count devices detected per store in 15-minute windows that slide every 5 minutes."""
    warehouse = _run_replay(
        spark, data_dir, batches, warehouse, live_devices.start_live_devices
    )
    return live_devices.read_window_counts(warehouse)


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Sessionize scans that arrive up to three hours late."""
    warehouse = _run_replay(
        spark, data_dir, batches, warehouse, sessions.start_sessions
    )
    return sessions.read_current_sessions(warehouse)


def stream_crossover(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Record when crossover was first detected for each listed store and MAC address."""
    stores = listed_stores(spark, data_dir)
    warehouse = _run_replay(
        spark, data_dir, batches, warehouse, crossover.start_crossover, stores
    )
    return crossover.get_shared_address_log(warehouse).read()


def stream_campaign_monitor(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Track daily and cumulative visits for each campaign while it is active."""
    requests = read_table(spark, data_dir, "campaigns")
    start = campaigns.start_campaign_monitor
    warehouse = _run_replay(spark, data_dir, batches, warehouse, start, requests)
    return campaigns.read_campaign_progress(warehouse)


def stream_sensor_silence(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return open and closed alerts for sensors that were inactive for more than a day."""
    warehouse = _run_replay(
        spark, data_dir, batches, warehouse, silence.start_silence_watch
    )
    return silence.read_alerts(warehouse)
