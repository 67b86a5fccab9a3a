"""Sessionization of the scan stream.

Some sensors repeat a stay's start time in every scan, so an on-time scan can span any number of
hours and merge with sessions that ended long ago. Spark's session windows cannot reopen a session
once the watermark has passed it. Instead, sessions are partitioned by end date, and a session that
changes is retracted by a log entry with its scan count negated.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storetide.functions.times import date_of
from storetide.operators.stays import SESSION_GAP, merge_spans, sessionize
from storetide.operators.visits import (
    filter_valid_device_spans,
    received_within,
    parse_timestamps,
)
from storetide.session import cached, run_in_parallel
from storetide.sinks.logs import BatchLog, DayLog, make_sum_reducer
from storetide.sinks.tables import filter_to_matching_stores
from storetide.sinks.warehouse import Warehouse
from storetide.streaming.runner import start_stream

MAX_DELAY = datetime.timedelta(hours=3)
DEVICE_KEY = ["store", "mac"]
SESSION_KEY = [*DEVICE_KEY, "session_start", "session_end"]


def _get_session_log(warehouse: Warehouse) -> DayLog:
    return warehouse.day_log(
        "sessions",
        "store string, mac string, session_start timestamp_ntz, session_end timestamp_ntz, "
        "scans bigint, dt date",
        make_sum_reducer("scans"),
    )


def _sum_session_deltas(deltas_df: DataFrame) -> DataFrame:
    totals_df = deltas_df.groupBy(SESSION_KEY).agg(F.sum("scans").alias("scans"))
    return totals_df.filter(F.col("scans") != 0)


def read_current_sessions(warehouse: Warehouse) -> DataFrame:
    """Return the current state of all sessions, including open ones."""
    return _get_session_log(warehouse).read().drop("dt")


def get_untimely_scan_log(warehouse: Warehouse) -> BatchLog:
    """Return the quarantine log for scans received too late or before their event time."""
    return warehouse.batch_log(
        "quarantine/untimely_scans",
        "store string, mac string, first_seen timestamp_ntz, last_seen timestamp_ntz, power int, "
        "received_at timestamp_ntz",
    )


def _read_mergeable_sessions(
    log: DayLog, new_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the stored sessions that end late enough to merge with a new session.

    Most need at most one day of lookback. Older partitions are read only for stores that need more.
    """
    lookback_start = F.min("session_start") - F.lit(SESSION_GAP)
    bounds = new_df.agg(
        date_of(lookback_start), date_of(F.min("session_end")) - 1
    ).first()
    first_day, recent_cutoff = map(str, bounds)
    days = [day for day in log.days() if bounds[0] and day >= first_day]
    devices_df = new_df.groupBy(DEVICE_KEY).agg(lookback_start.alias("reach"))
    deltas_df = log.before(batch_id, [day for day in days if day >= recent_cutoff])
    if old_days := [day for day in days if day < recent_cutoff]:
        long_lookback_df = devices_df.filter(date_of("reach") < recent_cutoff)
        deltas_df = deltas_df.union(
            filter_to_matching_stores(log.before(batch_id, old_days), long_lookback_df)
        )
    is_within_lookback = F.col("session_end") >= F.col("reach")
    return _sum_session_deltas(
        deltas_df.join(devices_df, DEVICE_KEY).filter(is_within_lookback)
    )


def _upsert_sessions(log: DayLog, scans: DataFrame, batch_id: int) -> None:
    with cached(sessionize(scans).select(*SESSION_KEY, "scans")) as new_df:
        existing_df = _read_mergeable_sessions(log, new_df, batch_id)
        spans_df = new_df.unionByName(existing_df).toDF(
            *DEVICE_KEY, "first_seen", "last_seen", "scans"
        )
        merged_df = merge_spans(spans_df, SESSION_GAP, F.sum("scans").alias("scans"))
        deltas_df = _sum_session_deltas(
            merged_df.unionByName(existing_df.withColumn("scans", -F.col("scans")))
        )
        log.write(deltas_df.withColumn("dt", date_of("session_end")), batch_id)


def start_sessions(
    warehouse: Warehouse, scans: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Write the sessions that each micro-batch creates, extends or merges."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_on_time = received_within(MAX_DELAY)
        run_in_parallel(
            warehouse.spark,
            lambda: _upsert_sessions(
                _get_session_log(warehouse), batch_df.filter(is_on_time), batch_id
            ),
            lambda: get_untimely_scan_log(warehouse).write(
                batch_df.filter(~is_on_time), batch_id
            ),
        )

    spans_df = filter_valid_device_spans(parse_timestamps(scans))
    return start_stream(warehouse, "sessions", spans_df, process_batch, interval)
