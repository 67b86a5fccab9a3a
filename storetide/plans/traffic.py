"""Foot traffic volume and timing queries over the full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetide.functions.times import week_start_sunday, ten_minute_slot
from storetide.operators import trends
from storetide.operators.metrics import compute_period_metrics
from storetide.plans.inputs import (
    listed_stores,
    read_visits_from_scans,
    stored_sightings,
    stored_visits,
)
from storetide.sinks.tables import cluster_for_write
from storetide.sinks.warehouse import Warehouse
from storetide.sources.tables import read_table


def daily_metrics_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save the metrics and peak hour for every store and day in the scans."""
    warehouse = warehouse or Warehouse.fresh(spark)
    metrics = trends.compute_daily_trends(read_visits_from_scans(spark, data_dir))
    return warehouse.save("daily_history", cluster_for_write(metrics, "dt"), "dt")


def weekly_metrics_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save the metrics for every listed store and Sunday-to-Saturday week in the history."""
    warehouse = warehouse or Warehouse.fresh(spark)
    visits = stored_visits(spark, data_dir).withColumn(
        "week_start", week_start_sunday("dt")
    )
    metrics = compute_period_metrics(
        visits, "week_start", listed=listed_stores(spark, data_dir)
    )
    return warehouse.save(
        "weekly_history", cluster_for_write(metrics, "week_start"), "week_start"
    )


def monthly_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per store and calendar month, including the prior-year device count."""
    return trends.compute_monthly_trends(stored_visits(spark, data_dir))


def ten_minute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per store and ten-minute slot of the day."""
    slot = ten_minute_slot("first_seen").alias("interval")
    return (
        stored_visits(spark, data_dir)
        .groupBy("store", slot)
        .agg(F.count("*").alias("count"))
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each store's typical traffic by day of week and hour, for shift planning."""
    return trends.rank_weekday_hours(stored_visits(spark, data_dir))


def chain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly device-days and distinct devices by store, chain, region and overall."""
    stores = read_table(spark, data_dir, "stores")
    return trends.rollup_by_chain(stored_sightings(spark, data_dir), stores)


def store_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stores in each chain by weekly growth in device count."""
    stores = read_table(spark, data_dir, "stores")
    return trends.compute_weekly_growth(stored_sightings(spark, data_dir), stores)


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with traffic far above or below the store's baseline for that day of week."""
    return trends.detect_anomalous_days(stored_sightings(spark, data_dir))
