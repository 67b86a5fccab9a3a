"""Streaming deduplication of scans. Sensors resend rows, sometimes days later."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storetide.functions.times import date_of
from storetide.operators.visits import (
    TIME_COLUMNS,
    has_unreadable_time,
    parse_timestamps,
)
from storetide.session import run_in_parallel
from storetide.sinks.logs import BatchLog, DayLog
from storetide.sinks.warehouse import VISIT_SCHEMA, Warehouse
from storetide.sources.tables import SCHEMAS
from storetide.streaming.runner import start_stream

SCAN_KEY = ["store", "mac", *TIME_COLUMNS, "power"]


def _get_scan_log(warehouse: Warehouse) -> DayLog:
    return warehouse.day_log(
        "distinct_scans", f"{VISIT_SCHEMA}, received_at timestamp_ntz"
    )


def read_distinct_scans(warehouse: Warehouse) -> DataFrame:
    """Return the deduplicated scans, each with the ``received_at`` of its first occurrence."""
    return _get_scan_log(warehouse).read().drop("dt")


def get_unreadable_scan_log(warehouse: Warehouse) -> BatchLog:
    """Return the quarantine log for scans with an unparseable timestamp."""
    return warehouse.batch_log("quarantine/unreadable_feed_scans", SCHEMAS["scans"])


def start_dedup(
    warehouse: Warehouse, scans: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append new scans, deduplicating each batch against only the date partitions it touches."""

    def append_new_scans(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = (
            parse_timestamps(batch_df)
            .dropna(subset=TIME_COLUMNS)
            .groupBy(SCAN_KEY)
            .agg(F.min("received_at").alias("received_at"))
            .withColumn("dt", date_of("first_seen"))
        )
        _get_scan_log(warehouse).write_unseen(deduped_df, SCAN_KEY, batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_in_parallel(
            warehouse.spark,
            lambda: append_new_scans(batch_df, batch_id),
            lambda: get_unreadable_scan_log(warehouse).write(
                batch_df.filter(has_unreadable_time()), batch_id
            ),
        )

    return start_stream(warehouse, "dedup", scans, process_batch, interval)
