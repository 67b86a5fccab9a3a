"""Streaming metrics for active campaigns: daily visit counts and running totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storetide.operators.campaigns import (
    get_campaign_periods,
    is_during_campaign,
    compute_running_totals,
)
from storetide.operators.metrics import count_arrivals
from storetide.operators.skew import join_aggregate
from storetide.operators.visits import (
    VISIT_KEY,
    filter_same_day_scans,
    parse_timestamps,
)
from storetide.session import cached, materialize, scratch_scope
from storetide.sinks.logs import DayLog, make_latest_reducer, make_sum_reducer
from storetide.sinks.tables import semi_join
from storetide.sinks.warehouse import Warehouse
from storetide.streaming.runner import start_stream


def _get_progress_log(warehouse: Warehouse) -> DayLog:
    schema = "campaign_id bigint, dt date, visits bigint, visits_so_far bigint"
    return warehouse.day_log(
        "campaign_progress", schema, make_latest_reducer("campaign_id", "dt")
    )


def read_campaign_progress(warehouse: Warehouse) -> DataFrame:
    """Read the latest metrics for each campaign and day."""
    return _get_progress_log(warehouse).read()


def _filter_to_campaign_range(visits: DataFrame, periods_df: DataFrame) -> DataFrame:
    """Keep visits that fall between their store's first and last campaign day."""
    periods_by_store = semi_join(
        periods_df, visits.select("store").distinct(), ["store"]
    ).groupBy("store")
    ranges_df = periods_by_store.agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return (
        join_aggregate(visits, ranges_df, ["store"])
        .filter(is_during_campaign())
        .select(VISIT_KEY)
    )


def _find_affected_campaigns(periods_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Find campaigns that overlap the date range of their store's new visits.

    Adds ``first_gain``, the store's earliest date with new visits.
    """
    ranges_df = deltas_df.groupBy("store").agg(
        F.min("dt").alias("first_gain"), F.max("dt").alias("last")
    )
    overlaps = (F.col("end") >= F.col("first_gain")) & (F.col("start") <= F.col("last"))
    return (
        join_aggregate(periods_df, ranges_df, ["store"]).filter(overlaps).drop("last")
    )


def _recompute_metrics(affected_df: DataFrame, deltas_log: DayLog) -> DataFrame:
    """Recompute metrics from ``first_gain`` onward, reading only the campaigns' stores and days."""
    start_day, end_day = map(str, affected_df.agg(F.min("start"), F.max("end")).first())
    deltas_df = deltas_log.of_days(
        day for day in deltas_log.days() if start_day <= day <= end_day
    )
    deltas_by_day = semi_join(deltas_df, affected_df, ["store"]).groupBy("store", "dt")
    totals_df = compute_running_totals(
        affected_df, deltas_by_day.agg(F.sum("visits").alias("visits"))
    )
    return totals_df.filter(F.col("dt") >= F.col("first_gain"))


def start_campaign_monitor(
    warehouse: Warehouse,
    scans: DataFrame,
    campaigns: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the campaign metrics affected by each micro-batch's new visits.

    Scans are counted however late they arrive, so visits are stored by day for deduplication. Only
    visits between a store's first and last campaign day are stored.
    """
    periods_df = get_campaign_periods(campaigns)
    visits = warehouse.day_log("campaign_visits", "store string, mac string, dt date")
    delta_schema = "store string, dt date, visits bigint"
    deltas_log = warehouse.day_log(
        "campaign_gains", delta_schema, make_sum_reducer("visits")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            distinct_df = materialize(batch_df.distinct())
            days = visits.write_unseen(
                _filter_to_campaign_range(distinct_df, periods_df), VISIT_KEY, batch_id
            )
        if not days:
            return
        deltas_log.write(
            count_arrivals(visits.of_batch(batch_id, days), "dt"), batch_id
        )
        with cached(
            _find_affected_campaigns(periods_df, deltas_log.of_batch(batch_id, days))
        ) as affected_df:
            _get_progress_log(warehouse).write(
                _recompute_metrics(affected_df, deltas_log), batch_id
            )

    same_day_df = filter_same_day_scans(parse_timestamps(scans)).select(VISIT_KEY)
    return start_stream(
        warehouse, "campaign_monitor", same_day_df, process_batch, interval
    )
