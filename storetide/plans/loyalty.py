"""Visitor loyalty and retention queries."""

from pyspark.sql import DataFrame, SparkSession

from storetide.operators import loyalty
from storetide.plans.inputs import stored_sightings


def rolling_unique_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day distinct device counts per store and day."""
    return loyalty.count_rolling_devices(stored_sightings(spark, data_dir))


def new_and_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning devices per store and day."""
    return loyalty.count_new_and_returning_devices(stored_sightings(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each store's weekly cohort of new devices seen in each later week."""
    return loyalty.compute_weekly_retention(stored_sightings(spark, data_dir))


def visit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices by their number of visit days per month."""
    return loyalty.compute_monthly_frequency(stored_sightings(spark, data_dir))


def return_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days between repeat visits to a store, and the regular visitors that churned."""
    return loyalty.compute_visit_gaps(stored_sightings(spark, data_dir))
