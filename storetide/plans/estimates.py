"""Approximate queries with known error bounds, based on sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from storetide.operators import sketches
from storetide.plans.inputs import stored_sightings, stored_visits
from storetide.sinks.warehouse import Warehouse
from storetide.sources.tables import read_table


def approx_unique_devices(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save a sketch per store and day, then estimate weekly, monthly and all-time device counts."""
    warehouse = warehouse or Warehouse.fresh(spark)
    daily_sketches = sketches.build_daily_sketches(stored_sightings(spark, data_dir))
    return sketches.estimate_devices_by_period(
        warehouse.save("daily_sketches", daily_sketches)
    )


def approx_store_overlap(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save a sample of each store's audience and use the samples to find similar store pairs."""
    warehouse = warehouse or Warehouse.fresh(spark)
    samples = sketches.sample_audiences(stored_sightings(spark, data_dir))
    return sketches.find_similar_audiences(warehouse.save("audience_samples", samples))


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visit duration percentiles over the full history, per store and overall."""
    return sketches.estimate_dwell_percentiles(stored_visits(spark, data_dir))


def approx_noisy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the MAC addresses that account for a large share of a store's raw scans."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "scans"))


def device_panel_sample(
    spark: SparkSession, data_dir: str, weight: int = 10
) -> DataFrame:
    """Return the full history of a deterministic sample of one in ``weight`` devices."""
    return sketches.sample_device_panel(stored_sightings(spark, data_dir), weight)
