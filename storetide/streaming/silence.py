"""Alerts for sensors that have sent nothing for more than a day.

Time advances with the scans' ``received_at``, not with the wall clock, so a replay raises the same
alerts as the live stream did.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storetide.functions.times import date_of
from storetide.session import cached
from storetide.sinks.logs import BatchLog, make_latest_reducer
from storetide.sinks.warehouse import Warehouse
from storetide.streaming.runner import start_stream

MAX_SILENCE = datetime.timedelta(hours=24)


def _get_alert_log(warehouse: Warehouse) -> BatchLog:
    schema = "store string, silent_since timestamp_ntz, resumed_at timestamp_ntz"
    return warehouse.batch_log(
        "silence_alerts", schema, make_latest_reducer("store", "silent_since")
    )


def read_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the current state of all alerts. ``resumed_at`` is null while an alert is open."""
    return _get_alert_log(warehouse).read()


def _exceeds_max_silence(timestamp: Column) -> Column:
    return F.coalesce(timestamp > F.col("last") + F.lit(MAX_SILENCE), F.lit(False))


def _compute_alert_changes(
    spans_df: DataFrame, previous_state_df: DataFrame
) -> DataFrame:
    """Return the alerts that open or close in this batch."""
    current_time, previous_time = (
        df.agg(F.max("last")).scalar() for df in (spans_df, previous_state_df)
    )
    resumed_at = F.col("resumed_at")
    is_newly_silent = (
        resumed_at.isNull()
        & _exceeds_max_silence(current_time)
        & ~_exceeds_max_silence(previous_time)
    )
    store_window = Window.partitionBy("store").orderBy("first", "last")
    return (
        spans_df.withColumn("resumed_at", F.lead("first").over(store_window))
        .filter(_exceeds_max_silence(resumed_at) | is_newly_silent)
        .withColumnRenamed("last", "silent_since")
    )


def start_silence_watch(
    warehouse: Warehouse, scans: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Open and close alerts after each micro-batch, keeping one timestamp per store as state."""
    state_log = warehouse.batch_log("last_heard", "store string, last timestamp_ntz")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A gap within one day cannot exceed MAX_SILENCE, so each day's first and last scan suffice.
        daily_spans_df = batch_df.groupBy(
            "store", date_of("received_at").alias("day")
        ).agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
        previous_state_df = state_log.of_batch(batch_id - 1)
        previous_spans_df = previous_state_df.withColumn("first", F.col("last"))
        with cached(
            daily_spans_df.drop("day").unionByName(previous_spans_df)
        ) as spans_df:
            _get_alert_log(warehouse).write(
                _compute_alert_changes(spans_df, previous_state_df), batch_id
            )
            state_log.write(
                spans_df.groupBy("store").agg(F.max("last").alias("last")), batch_id
            )

    arrivals_df = scans.select("store", "received_at")
    return start_stream(
        warehouse, "silence_watch", arrivals_df, process_batch, interval
    )
