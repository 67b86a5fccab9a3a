"""Metrics for the daily, weekly and monthly reports, computed for all stores in one pass.

Reports are in long format: store, ``dt`` (the report date), metric, a time bucket (null for
scalar metrics), and value.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetide.functions.times import date_of, hour_start, week_start_monday
from storetide.operators.crossover import (
    compute_crossover,
    filter_listed_stores,
    mark_crossover,
)
from storetide.operators.visits import visit_minutes

DAYS_PER_WEEK = 7
ADDRESS_SUM_COLUMNS = ("visits", "minutes", "timed")


def get_previous_week_range(
    run_day: datetime.date,
) -> tuple[datetime.date, datetime.date]:
    """Return the inclusive start and end dates of the seven days before ``run_day``."""
    return run_day - datetime.timedelta(DAYS_PER_WEEK), run_day - datetime.timedelta(1)


def build_store_days(listed: DataFrame, day: datetime.date) -> DataFrame:
    """Return each listed store with the given day as ``dt``."""
    return listed.select("store", F.lit(day).alias("dt"))


def count_arrivals(visits: DataFrame, *bucket_cols: Column | str) -> DataFrame:
    """Count ``visits`` per store and time bucket."""
    return visits.groupBy("store", *bucket_cols).agg(F.count("*").alias("visits"))


def count_unique_devices(visits: DataFrame, *period_cols: str) -> DataFrame:
    """Count distinct MAC addresses per store and period. Reports also label this ``visits``."""
    return visits.groupBy("store", *period_cols).agg(
        F.count_distinct("mac").alias("visits")
    )


def repeat_customers(visits: DataFrame, *period_cols: str) -> DataFrame:
    """Count addresses with multiple visits per store and period. Null counts as one address."""
    repeat_count = F.count_if(F.col("visits") > 1).alias("repeat_customers")
    return (
        count_arrivals(visits, *period_cols, "mac")
        .groupBy("store", *period_cols)
        .agg(repeat_count)
    )


def compute_mean_duration(visits: DataFrame, *period_cols: str) -> DataFrame:
    """Compute the mean ``duration`` per store and period, measuring visits in whole minutes."""
    return visits.groupBy("store", *period_cols).agg(
        F.avg(visit_minutes()).alias("duration")
    )


def aggregate_by_address(visits: DataFrame, *period_cols: str) -> DataFrame:
    """Compute ``ADDRESS_SUM_COLUMNS`` (additive across periods) per store, period and address."""
    return visits.groupBy("store", *period_cols, "mac").agg(
        F.count("*").alias("visits"),
        F.sum(visit_minutes()).alias("minutes"),
        F.count(visit_minutes()).alias("timed"),
    )


def compute_period_metrics(
    visits: DataFrame, *period_cols: str, listed: DataFrame | None = None
) -> DataFrame:
    """Compute visits, devices, repeat_customers and duration per store and period in one pass.

    Visits with a null address do not count as a device, but two or more count as one repeat
    customer. If ``listed`` is given, only those stores are kept and ``crossover`` is added.
    """
    return compute_metrics_from_address_sums(
        aggregate_by_address(visits, *period_cols), *period_cols, listed=listed
    )


def compute_metrics_from_address_sums(
    address_sums: DataFrame, *period_cols: str, listed: DataFrame | None = None
) -> DataFrame:
    """Derive the :func:`compute_period_metrics` result from :func:`aggregate_by_address` output."""
    agg_exprs = [
        F.sum("visits").alias("visits"),
        F.count("mac").alias("devices"),
        F.count_if(F.col("visits") > 1).alias("repeat_customers"),
        F.try_divide(F.sum("minutes"), F.sum("timed")).alias("duration"),
    ]
    if listed is not None:
        address_sums = mark_crossover(address_sums, listed, *period_cols)
        agg_exprs.append(F.count_if("crosses").alias("crossover"))
    return address_sums.groupBy("store", *period_cols).agg(*agg_exprs)


def fill_missing(
    expected_rows: DataFrame, metrics: DataFrame, keys: list[str]
) -> DataFrame:
    """Left join metrics onto the expected rows. Missing counts become 0; duration stays null."""
    count_cols = [name for name in metrics.columns if name not in (*keys, "duration")]
    return expected_rows.join(metrics, keys, "left").fillna(0, count_cols)


def _build_report_rows(
    series: DataFrame, series_name: str, metrics: DataFrame, **metric_cols: str
) -> DataFrame:
    value_cols = [
        F.col(column).cast("double").alias(metric)
        for metric, column in metric_cols.items()
    ]
    scalar_rows = metrics.unpivot(["store", "dt"], value_cols, "metric", "value")
    series_rows = series.withColumns(
        {"metric": F.lit(series_name), "value": F.col("visits").cast("double")}
    )
    return series_rows.drop("visits").unionByName(scalar_rows, allowMissingColumns=True)


def compute_daily_metrics(visits: DataFrame, store_days: DataFrame) -> DataFrame:
    """Compute the daily report for each requested (store, dt) from compacted visits."""
    hourly_counts = count_arrivals(visits, "dt", hour_start("first_seen").alias("time"))
    metrics = visits.groupBy("store", "dt").agg(
        F.count("mac").alias("devices"), F.avg(visit_minutes()).alias("duration")
    )
    return _build_report_rows(
        hourly_counts.join(store_days, ["store", "dt"], "left_semi"),
        "unique_per_hour",
        fill_missing(store_days, metrics, ["store", "dt"]),
        daily_total_unique="devices",
        daily_avg_duration="duration",
    )


def compute_weekly_metrics(
    visits: DataFrame,
    all_time_sightings: DataFrame,
    listed: DataFrame,
    run_day: datetime.date,
) -> DataFrame:
    """Compute each listed store's weekly report for the seven days before ``run_day``.

    ``total_crossover`` uses ``all_time_sightings``, the (store, address) rows of the full history.
    """
    week_visits = visits.filter(F.col("dt").between(*get_previous_week_range(run_day)))
    daily_counts = filter_listed_stores(
        count_arrivals(week_visits, date_of("first_seen").alias("day")), listed
    )
    metrics = build_store_days(listed, run_day)
    for partial_metrics in (
        compute_period_metrics(week_visits, listed=listed),
        compute_crossover(all_time_sightings, listed),
    ):
        metrics = fill_missing(metrics, partial_metrics, ["store"])
    return _build_report_rows(
        daily_counts.withColumn("dt", F.lit(run_day)),
        "unique_per_day_by_week",
        metrics,
        weekly_total_unique="devices",
        weekly_total_repeat_customers="repeat_customers",
        weekly_avg_duration="duration",
        weekly_crossover="crossover",
        total_crossover="num_devices",
    )


def compute_monthly_metrics(
    visits: DataFrame,
    listed: DataFrame,
    run_day: datetime.date,
    same_year: bool = False,
) -> DataFrame:
    """Compute each listed store's monthly report for the month of ``run_day``.

    The same calendar month in other years is included unless ``same_year`` is set.
    """
    month_visits = visits.filter(F.month("first_seen") == run_day.month)
    if same_year:
        month_visits = month_visits.filter(F.year("first_seen") == run_day.year)
    weekly_counts = filter_listed_stores(
        count_arrivals(
            month_visits, week_start_monday(date_of("first_seen")).alias("week")
        ),
        listed,
    )
    return _build_report_rows(
        weekly_counts.withColumn("dt", F.lit(run_day)),
        "monthly_unique_per_week",
        fill_missing(
            build_store_days(listed, run_day),
            compute_period_metrics(month_visits),
            ["store"],
        ),
        monthly_total_unique="devices",
        monthly_total_repeat="repeat_customers",
        monthly_avg_duration="duration",
    )
