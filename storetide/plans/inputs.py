"""Readers that load and prepare the input tables for queries."""

from pyspark.sql import DataFrame, SparkSession

from storetide.operators.visits import compact, filter_same_day_scans, parse_timestamps
from storetide.sinks.warehouse import Warehouse
from storetide.sources.locations import is_side_file
from storetide.sources.tables import read_table
from storetide.sources.uploads import land_uploads


def read_parsed_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all scans and parse their timestamps."""
    return parse_timestamps(read_table(spark, data_dir, "scans"))


def read_visits_from_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw scans and compact them into one visit per store, MAC address and day."""
    return compact(filter_same_day_scans(read_parsed_scans(spark, data_dir)))


def read_unparsed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the visit history, excluding sidecar files, for callers that parse only a subset."""
    return (
        read_table(spark, data_dir, "visit_history")
        .filter(~is_side_file())
        .drop("file_path")
    )


def stored_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the visit history, excluding sidecar files, and parse its timestamps."""
    return parse_timestamps(read_unparsed_visits(spark, data_dir))


def stored_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the store, MAC and date of stored visits to avoid loading or parsing timestamps."""
    return read_unparsed_visits(spark, data_dir).select("store", "mac", "dt")


def listed_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store names from the configured store list."""
    return read_table(spark, data_dir, "stores").select("store")


def campaign_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, unparsed campaign requests."""
    return read_table(spark, data_dir, "campaigns")


def populate_inbox(warehouse: Warehouse, data_dir: str) -> str:
    """Write the uploads in ``scan_files`` to the warehouse inbox as files and return its path."""
    land_uploads(read_table(warehouse.spark, data_dir, "scan_files"), warehouse.inbox)
    return warehouse.inbox
