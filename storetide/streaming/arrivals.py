"""Hourly arrival counts, corrected whenever a late scan moves a visit to an earlier hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storetide.functions.columns import null_safe_join_condition
from storetide.functions.times import at_hour
from storetide.operators.visits import (
    VISIT_KEY,
    filter_same_day_scans,
    parse_timestamps,
)
from storetide.session import cached
from storetide.sinks.logs import DayLog, make_sum_reducer
from storetide.sinks.tables import collect_partition_values, semi_join
from storetide.sinks.warehouse import Warehouse
from storetide.streaming.runner import start_stream

# A change of +1 adds a visit to an hour, and -1 retracts it.
ARRIVAL_DELTA_SCHEMA = "store string, mac string, dt date, hour int, change int"


def _get_counts_log(warehouse: Warehouse) -> DayLog:
    schema = "store string, dt date, hour int, visits bigint"
    return warehouse.day_log("hourly_arrivals", schema, make_sum_reducer("visits"))


def read_hourly_counts(warehouse: Warehouse) -> DataFrame:
    """Read the current arrival counts per store and hour."""
    time_col = at_hour("dt", F.col("hour")).alias("time")
    return _get_counts_log(warehouse).read().select("store", time_col, "visits")


def _compute_arrival_deltas(
    arrivals_df: DataFrame, prior_deltas_df: DataFrame
) -> DataFrame:
    """Emit +1 for each visit that is new or moved to an earlier hour, and -1 for its old hour."""
    prior_hours_df = prior_deltas_df.groupBy(VISIT_KEY).agg(
        F.min("hour").alias("booked")
    )
    changed_df = (
        arrivals_df.alias("new")
        .join(
            prior_hours_df.alias("old"),
            null_safe_join_condition("new", "old", VISIT_KEY),
            "left",
        )
        .filter(F.col("booked").isNull() | (F.col("hour") < F.col("booked")))
    )
    deltas = F.stack(F.lit(2), "hour", F.lit(1), "booked", F.lit(-1)).alias(
        "hour", "change"
    )
    return changed_df.select(*(f"new.{key}" for key in VISIT_KEY), deltas).dropna(
        subset="hour"
    )


def start_hourly_arrivals(
    warehouse: Warehouse, scans: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that applies each micro-batch's deltas to the stored hourly counts."""
    deltas_log = warehouse.day_log("arrival_bookings", ARRIVAL_DELTA_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals_df = batch_df.groupBy(VISIT_KEY).agg(
            F.hour(F.min("first_seen")).alias("hour")
        )
        with cached(arrivals_df):
            history_df = deltas_log.before(
                batch_id, collect_partition_values(arrivals_df)
            )
            prior_deltas_df = semi_join(history_df, arrivals_df, VISIT_KEY)
            days = deltas_log.write(
                _compute_arrival_deltas(arrivals_df, prior_deltas_df), batch_id
            )
        deltas_by_hour = deltas_log.of_batch(batch_id, days).groupBy(
            "store", "dt", "hour"
        )
        _get_counts_log(warehouse).write(
            deltas_by_hour.agg(F.sum("change").alias("visits")), batch_id
        )

    same_day_df = filter_same_day_scans(parse_timestamps(scans)).select(
        *VISIT_KEY, "first_seen"
    )
    return start_stream(
        warehouse, "hourly_arrivals", same_day_df, process_batch, interval
    )
