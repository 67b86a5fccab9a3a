"""Standalone queries for each report metric, across all stores and periods, without publishing.

As in the jobs, daily metrics use the raw scans and the others use the stored visits. Weeks run
Sunday to Saturday. Monthly metrics group by month of year across all years, matching the monthly
report.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetide.functions.times import (
    date_of,
    hour_start,
    week_start_monday,
    week_start_sunday,
)
from storetide.operators import metrics
from storetide.operators.crossover import compute_crossover
from storetide.plans.inputs import (
    listed_stores,
    read_visits_from_scans,
    stored_sightings,
    stored_visits,
)


def _with_week_start(visits: DataFrame) -> DataFrame:
    return visits.withColumn("week_start", week_start_sunday("dt"))


def _with_month(visits: DataFrame) -> DataFrame:
    return visits.withColumn("month", F.month("first_seen")).filter(
        F.col("month").isNotNull()
    )


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the scans into one visit per store, MAC address and day."""
    return read_visits_from_scans(spark, data_dir)


def hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per store and hour of arrival."""
    return metrics.count_arrivals(
        read_visits_from_scans(spark, data_dir), hour_start("first_seen").alias("time")
    )


def daily_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct MAC addresses per store and day."""
    return metrics.count_unique_devices(read_visits_from_scans(spark, data_dir), "dt")


def daily_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean visit duration in minutes per store and day."""
    return metrics.compute_mean_duration(read_visits_from_scans(spark, data_dir), "dt")


def weekly_visits_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per store, week and day of arrival."""
    visits_with_week = _with_week_start(stored_visits(spark, data_dir))
    return metrics.count_arrivals(
        visits_with_week, "week_start", date_of("first_seen").alias("day")
    )


def weekly_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct MAC addresses per store and week."""
    return metrics.count_unique_devices(
        _with_week_start(stored_sightings(spark, data_dir)), "week_start"
    )


def weekly_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count MAC addresses with multiple visits per store and week."""
    return metrics.repeat_customers(
        _with_week_start(stored_sightings(spark, data_dir)), "week_start"
    )


def weekly_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean visit duration in minutes per store and week."""
    return metrics.compute_mean_duration(
        _with_week_start(stored_visits(spark, data_dir)), "week_start"
    )


def weekly_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each listed store's MAC addresses seen at another listed store in the same week."""
    sightings_with_week = _with_week_start(stored_sightings(spark, data_dir))
    return compute_crossover(
        sightings_with_week, listed_stores(spark, data_dir), "week_start"
    )


def total_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each listed store's MAC addresses seen at another listed store at any time."""
    stores = listed_stores(spark, data_dir)
    crossover = compute_crossover(stored_sightings(spark, data_dir), stores)
    return metrics.fill_missing(stores, crossover, ["store"])


def monthly_visits_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per store, month of year and Monday-to-Sunday week of arrival."""
    visits_with_month = _with_month(stored_visits(spark, data_dir))
    return metrics.count_arrivals(
        visits_with_month,
        "month",
        week_start_monday(date_of("first_seen")).alias("week"),
    )


def monthly_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct MAC addresses per store and month of year."""
    return metrics.count_unique_devices(
        _with_month(stored_visits(spark, data_dir)), "month"
    )


def monthly_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count MAC addresses with multiple visits per store and month of year."""
    return metrics.repeat_customers(
        _with_month(stored_visits(spark, data_dir)), "month"
    )


def monthly_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean visit duration in minutes per store and month of year."""
    return metrics.compute_mean_duration(
        _with_month(stored_visits(spark, data_dir)), "month"
    )
