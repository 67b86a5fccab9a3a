"""Data quality checks for incoming sensor data and stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storetide.jobs.cleaning import normalize_addresses, validate_scans
from storetide.jobs.visit_table import audit_history
from storetide.operators import sensors
from storetide.operators.quality import find_missing_days
from storetide.operators.sightings import find_concurrent_store_pairs
from storetide.operators.visits import parse_timestamps
from storetide.plans.inputs import listed_stores, stored_sightings, read_parsed_scans
from storetide.sinks.warehouse import Warehouse
from storetide.sources.tables import read_table


def device_sample(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return a few MAC addresses from the raw scans as a quick check that data is arriving."""
    return read_table(spark, data_dir, "scans").select("mac").limit(size)


def scan_validation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split scans into valid and invalid records, and count them per store and reason."""
    warehouse = warehouse or Warehouse.fresh(spark)
    return validate_scans(warehouse, read_table(spark, data_dir, "scans"))


def address_cleanup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Normalize MAC addresses to a canonical format and count the changes per store."""
    warehouse = warehouse or Warehouse.fresh(spark)
    return normalize_addresses(warehouse, read_table(spark, data_dir, "scans"))


def visit_folder_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Register the visit history's daily folders and report which ones need repair."""
    warehouse = warehouse or Warehouse.fresh(spark)
    return audit_history(warehouse, read_table(spark, data_dir, "visit_history"))


def missing_visit_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 11, 1),
    last_day: date = date(2024, 3, 2),
) -> DataFrame:
    """Find the missing date ranges that need a backfill for each listed store."""
    sightings = stored_sightings(spark, data_dir)
    stores = listed_stores(spark, data_dir)
    return find_missing_days(sightings, stores, first_day, last_day)


def simultaneous_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store pairs that detect a device simultaneously, which inflates their crossover."""
    return find_concurrent_store_pairs(read_parsed_scans(spark, data_dir))


def scan_delay_profile(
    spark: SparkSession, data_dir: str, max_age_days: int = sensors.MAX_AGE_DAYS
) -> DataFrame:
    """Profile scan delivery latency per store, to help tune job schedules and allowed lateness."""
    scans = parse_timestamps(read_table(spark, data_dir, "scans"), ["last_seen"])
    return sensors.compute_delivery_delays(scans, max_age_days)


def sensor_clock_faults(
    spark: SparkSession, data_dir: str, max_age_days: int = sensors.MAX_AGE_DAYS
) -> DataFrame:
    """Find the days on which a store's sensor reported scans with implausible dates."""
    scans = parse_timestamps(read_table(spark, data_dir, "scans"), ["last_seen"])
    return sensors.find_clock_faults(scans, max_age_days)


def resent_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that were resent under a new file name, duplicating their scans."""
    return sensors.find_duplicate_uploads(read_table(spark, data_dir, "scan_files"))
