"""Streaming ingestion of sensor uploads. Both jobs consume the output of ``stream_upload_lines``.

Both append to the scan table and share a checkpoint, so a file is loaded once whichever job runs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storetide.jobs.scan_table import append_scan_batch, merge_pending_scans
from storetide.jobs.visit_table import upsert_visits
from storetide.session import cached, run_in_parallel
from storetide.sinks.logs import BatchLog
from storetide.sinks.warehouse import Warehouse
from storetide.sources.uploads import parse_lines
from storetide.streaming.runner import start_stream


def get_bad_line_log(warehouse: Warehouse) -> BatchLog:
    """Return the quarantine log of malformed lines, with their file and reason (``status``)."""
    schema = "file_path string, store string, status string, line string"
    return warehouse.batch_log("quarantine/upload_lines", schema)


def _start_upload_stream(
    warehouse: Warehouse,
    parsed_df: DataFrame,
    on_batch_loaded: Callable[[], None],
    interval: str | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("status") == "ok"
        with cached(
            batch_df.withColumn("line", F.when(~is_valid, F.col("line")))
        ) as lines:
            # Rebalance so that thousands of small uploads don't produce as many Parquet files.
            invalid_df = lines.filter(~is_valid).hint("rebalance")
            run_in_parallel(
                warehouse.spark,
                lambda: append_scan_batch(warehouse, lines.filter(is_valid), batch_id),
                lambda: get_bad_line_log(warehouse).write(invalid_df, batch_id),
            )
        on_batch_loaded()

    return start_stream(warehouse, "uploads", parsed_df, process_batch, interval)


def start_scan_loader(
    warehouse: Warehouse,
    lines: DataFrame,
    interval: str | None = None,
    header_by_name: bool = False,
) -> StreamingQuery:
    """Append valid lines to the scan table and quarantine malformed ones."""
    return _start_upload_stream(
        warehouse, parse_lines(lines, header_by_name), lambda: None, interval
    )


def start_visit_updater(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Load scans like :func:`start_scan_loader`, then upsert each batch into the visit table."""

    def upsert() -> None:
        merge_pending_scans(warehouse, upsert_visits)

    return _start_upload_stream(warehouse, parse_lines(lines), upsert, interval)
