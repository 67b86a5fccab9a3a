"""Daily, weekly (Sunday) and monthly (first of the month) report jobs, plus restatements.

Each job returns the values it published. Jobs are idempotent: a rerun overwrites the output for
the same stores and day without affecting other stores.
"""

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetide.functions.times import date_of
from storetide.jobs.visit_table import merge_visits, read_stored_scans
from storetide.operators import metrics, quality
from storetide.operators.crossover import filter_listed_stores
from storetide.operators.visits import (
    compact,
    has_unreadable_time,
    filter_same_day_scans,
    parse_timestamps,
)
from storetide.session import run_in_parallel, materialize
from storetide.sinks.reports import DAILY, MONTHLY, WEEKLY, Report, publish_metrics
from storetide.sinks.tables import collect_partition_values
from storetide.sinks.warehouse import Warehouse
from storetide.sources.tables import to_store_df

Stores = DataFrame | Iterable[str]


def _publish(
    warehouse: Warehouse,
    report: Report,
    metrics_df: DataFrame,
    stores_df: DataFrame,
    day: datetime.date,
) -> DataFrame:
    published_df = publish_metrics(
        warehouse,
        report,
        metrics_df,
        metrics.build_store_days(stores_df, day),
        [str(day)],
    )
    return published_df.drop("dt")


def run_daily(
    warehouse: Warehouse,
    raw_scans: DataFrame | None,
    stores: Stores,
    run_day: datetime.date,
) -> DataFrame:
    """Write the visits for the day before ``run_day``, then publish the daily report from them.

    Visits are built from that day's partition of the scan table, plus ``raw_scans`` if given. Raw
    scans with unparseable timestamps cannot be assigned to a day. They are written to
    ``quarantine/unreadable_scans`` by the run that covers the day they were received.
    """
    spark = warehouse.spark
    day = run_day - datetime.timedelta(1)
    stores_df = to_store_df(spark, stores)
    days = [str(day)]
    scans = read_stored_scans(warehouse, days)
    quarantine_tasks = []
    if raw_scans is not None:
        # Filter on the raw date string first to avoid parsing timestamps for other days.
        parsed_scans = parse_timestamps(
            raw_scans.filter(F.col("first_seen").contains(str(day)))
        )
        scans = scans.union(
            filter_same_day_scans(parsed_scans)
            .filter(F.col("dt") == day)
            .select(scans.columns)
        )
        received_scans = raw_scans.withColumn("dt", date_of("received_at")).filter(
            F.col("dt") == day
        )
        unreadable_scans = filter_listed_stores(
            received_scans.filter(has_unreadable_time()), stores_df
        )
        quarantine = warehouse.partitioned(
            "quarantine/unreadable_scans", unreadable_scans.schema
        )
        quarantine_tasks.append(
            lambda: quarantine.replace(days, stores_df, unreadable_scans)
        )
    visits = filter_listed_stores(compact(scans), stores_df)
    run_in_parallel(
        spark,
        lambda: warehouse.visits.replace(days, stores_df, visits),
        *quarantine_tasks
    )

    stored_visits = warehouse.visits.read(days)
    metrics_df = metrics.compute_daily_metrics(
        stored_visits, metrics.build_store_days(stores_df, day)
    )
    published_df, _ = run_in_parallel(
        spark,
        lambda: _publish(warehouse, DAILY, metrics_df, stores_df, day),
        lambda: warehouse.register(stored_visits, days),
    )
    return published_df


def run_nights(
    warehouse: Warehouse,
    stores: Stores,
    run_days: Iterable[datetime.date] | None = None,
) -> DataFrame:
    """Publish the daily report from the scan table, for today or several run days in one pass.

    Each run day uses only the scans received before its cutoff, so backfilling missed runs gives
    the same results as running on schedule. Existing visits are extended but never deleted.
    """
    stores_df = to_store_df(warehouse.spark, stores)
    run_days = [datetime.date.today()] if run_days is None else run_days
    days = sorted({str(run_day - datetime.timedelta(1)) for run_day in run_days})
    scans = filter_same_day_scans(warehouse.scans.of_days(days))
    merge_visits(
        warehouse,
        filter_listed_stores(scans.filter(~quality.misses_daily_run("dt")), stores_df),
    )
    store_days = stores_df.select(
        "store", F.explode(F.lit(days).cast("array<date>")).alias("dt")
    )
    metrics_df = metrics.compute_daily_metrics(warehouse.visits.read(days), store_days)
    return publish_metrics(warehouse, DAILY, metrics_df, store_days, days)


def run_weekly(
    warehouse: Warehouse,
    visits: DataFrame,
    stores: Stores,
    run_day: datetime.date,
    ever_seen: DataFrame | None = None,
) -> DataFrame:
    """Publish the weekly report for the seven days before ``run_day``, keyed by the run day.

    All-time crossover needs only stores and addresses. If these are passed as ``ever_seen``, for
    example from the device ledger, only the report week is read from ``visits``.
    """
    stores_df = to_store_df(warehouse.spark, stores)
    ever_seen = visits if ever_seen is None else ever_seen
    metrics_df = metrics.compute_weekly_metrics(visits, ever_seen, stores_df, run_day)
    return _publish(warehouse, WEEKLY, metrics_df, stores_df, run_day)


def run_monthly(
    warehouse: Warehouse,
    visits: DataFrame,
    stores: Stores,
    run_day: datetime.date,
    same_year: bool = False,
) -> DataFrame:
    """Publish the monthly report for the month of ``run_day``, keyed by the run day."""
    stores_df = to_store_df(warehouse.spark, stores)
    metrics_df = metrics.compute_monthly_metrics(visits, stores_df, run_day, same_year)
    return _publish(warehouse, MONTHLY, metrics_df, stores_df, run_day)


def restate_late_days(warehouse: Warehouse, raw_scans: DataFrame) -> DataFrame:
    """Republish the daily report only for store days with late-arriving scans.

    Returns those store days with their originally reported and restated metrics.
    """
    visits = materialize(
        quality.build_visits_with_lateness(parse_timestamps(raw_scans))
    )
    restated_df = warehouse.save("restated_days", quality.compute_restated_days(visits))
    store_days = restated_df.select("store", "dt")
    metrics_df = metrics.compute_daily_metrics(visits, store_days)
    publish_metrics(
        warehouse, DAILY, metrics_df, store_days, collect_partition_values(store_days)
    )
    return restated_df
