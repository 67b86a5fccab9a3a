"""Dwell time and store occupancy queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetide.operators import stays
from storetide.plans.inputs import (
    read_visits_from_scans,
    stored_visits,
    read_parsed_scans,
)
from storetide.session import materialize
from storetide.sinks.warehouse import Warehouse


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize scans per device and store using a 30-minute inactivity gap."""
    return stays.sessionize(read_parsed_scans(spark, data_dir))


def peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak occupancy per store and day."""
    return stays.compute_daily_peak_occupancy(read_visits_from_scans(spark, data_dir))


def capture_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of detected devices that entered each store."""
    return stays.compute_daily_capture_rate(read_parsed_scans(spark, data_dir))


def dwell_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 90th percentile, min and max dwell time per store and month."""
    return stays.compute_monthly_dwell(stored_visits(spark, data_dir))


def resident_devices(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save each month's staff phones and equipment, and return metrics with and without them."""
    warehouse = warehouse or Warehouse.fresh(spark)
    residency_groups = materialize(
        stays.aggregate_by_residency(stored_visits(spark, data_dir))
    )
    residents = residency_groups.select(
        "store", "month", F.col("resident").alias("mac")
    )
    warehouse.save("resident_devices", residents.dropna(subset="mac"))
    return stays.compute_residency_metrics(residency_groups)
