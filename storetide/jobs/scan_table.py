"""Load and retention jobs for the scan table, which is partitioned by scan date."""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetide.functions.times import date_of, seconds_between
from storetide.jobs.visit_table import merge_visits
from storetide.operators.metrics import fill_missing
from storetide.operators.visits import (
    compact,
    filter_same_day_scans,
    compute_visit_changes,
    parse_timestamps,
)
from storetide.session import materialize, scratch_scope
from storetide.sinks.logs import BatchLog
from storetide.sinks.tables import collect_partition_values
from storetide.sinks.warehouse import Warehouse

# Batch ID for scans that predate the first upload.
INITIAL_LOAD_BATCH_ID = -1
MERGED_SCANS_MARKER = "scans_in_visits"


class VisitsNotStoredError(RuntimeError):
    """Raised when the visit table is missing visits whose scans are about to be deleted."""


def _with_partition_date(scans: DataFrame) -> DataFrame:
    """Add the ``dt`` partition column from ``first_seen``, falling back to ``received_at``."""
    return scans.withColumn("dt", date_of(F.coalesce("first_seen", "received_at")))


def _get_loaded_days_log(warehouse: Warehouse) -> BatchLog:
    return warehouse.batch_log("scan_days", "dt date")


def load_initial_scans(warehouse: Warehouse, raw_scans: DataFrame) -> None:
    """Load an unpartitioned table of raw scans into the scan table, unless already loaded."""
    table = warehouse.scans.table
    batch_col = F.lit(INITIAL_LOAD_BATCH_ID).cast("long").alias("batch")
    null_file_path = F.lit(None).cast("string").alias("file_path")
    scans = _with_partition_date(parse_timestamps(raw_scans)).select(
        "*", null_file_path, batch_col
    )
    batch_key_df = warehouse.spark.range(1).select(batch_col)
    warehouse.once(
        "earlier_scans",
        lambda: table.replace(warehouse.scans.days(), batch_key_df, scans),
    )


def append_scan_batch(warehouse: Warehouse, scans: DataFrame, batch_id: int) -> None:
    """Write a batch of uploaded scans and log its partition dates for :func:`merge_pending_scans`."""
    days = F.lit(warehouse.scans.write(_with_partition_date(scans), batch_id)).cast(
        "array<date>"
    )
    single_row_df = warehouse.spark.range(1, numPartitions=1)
    _get_loaded_days_log(warehouse).write(
        single_row_df.select(F.explode(days).alias("dt")), batch_id
    )


def merge_pending_scans(
    warehouse: Warehouse, merge_fn: Callable[[Warehouse, DataFrame], object]
) -> None:
    """Merge scans uploaded since the last checkpoint into the visit table using ``merge_fn``."""
    last_merged_batch = int(
        warehouse.progress(MERGED_SCANS_MARKER) or INITIAL_LOAD_BATCH_ID
    )
    pending_batches = _get_loaded_days_log(warehouse).since(last_merged_batch + 1)
    days, latest_batch = pending_batches.agg(
        F.collect_set(F.col("dt").cast("string")), F.max("batch")
    ).first()
    if days:
        pending_scans = warehouse.scans.of_days(days).filter(
            F.col("batch") > last_merged_batch
        )
        with scratch_scope(warehouse.spark):
            merge_fn(warehouse, filter_same_day_scans(pending_scans))
        warehouse.note_progress(MERGED_SCANS_MARKER, str(latest_batch))


def _retention_counts(daily_counts: DataFrame, saved_visits: DataFrame) -> DataFrame:
    scan_counts = daily_counts.groupBy("store").agg(
        F.sum("expired_scans").alias("expired_scans"),
        F.sum("kept_scans").alias("kept_scans"),
        F.min("oldest_kept").alias("oldest_kept"),
    )
    visit_counts = saved_visits.groupBy("store").agg(
        F.count("*").alias("saved_visits"),
        F.sum(seconds_between("first_seen", "last_seen")).alias("saved_seconds"),
    )
    return fill_missing(scan_counts, visit_counts, ["store"])


def expire_scans(
    warehouse: Warehouse, run_day: datetime.date, keep_days: int
) -> DataFrame:
    """Delete scans received more than ``keep_days`` before the run day and return counts per store.

    Their visits are merged into the visit table and verified before any scan is deleted.
    Only partitions that contain expired scans are rewritten.
    """
    table = warehouse.scans.table
    cutoff = str(run_day - datetime.timedelta(keep_days))
    is_expired = F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
    table.recover()
    daily_counts = (
        table.read()
        .groupBy("store", "dt")
        .agg(
            F.count_if(is_expired).alias("expired_scans"),
            F.count_if(~is_expired).alias("kept_scans"),
            F.min(F.when(~is_expired, F.col("received_at"))).alias("oldest_kept"),
        )
    )
    with scratch_scope(warehouse.spark):
        daily_counts = materialize(daily_counts)
        days = collect_partition_values(daily_counts.filter(F.col("expired_scans") > 0))
        visits = compact(
            filter_same_day_scans(table.read(days)),
            F.bool_or(is_expired).alias("expiring"),
        )
        visits_to_save = materialize(visits.filter("expiring").drop("expiring"))
        with warehouse.counted_before(
            "expiry", cutoff, _retention_counts(daily_counts, visits_to_save)
        ) as counts:
            merge_visits(warehouse, visits_to_save)
            if not compute_visit_changes(
                warehouse.visits.read(days), visits_to_save
            ).isEmpty():
                raise VisitsNotStoredError(warehouse.visits.path)
            warehouse.expired_days.record(visits_to_save)
            table.rewrite(days, lambda scans: scans.filter(~is_expired))
    return counts
