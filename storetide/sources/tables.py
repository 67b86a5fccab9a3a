"""The input tables, each stored as ``NAME.parquet`` in one data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "scans": (
        "store string, mac string, first_seen string, last_seen string, power int, "
        "received_at timestamp_ntz"
    ),
    "visit_history": (
        "store string, dt date, mac string, first_seen string, last_seen string, power int, "
        "file_path string"
    ),
    "scan_files": "file_path string, store string, received_at timestamp_ntz, body string",
    "stores": "store string, chain string, region string",
    "campaigns": (
        "campaign_id bigint, store string, campaign_name string, campaign_type string, "
        "campaign_start string, campaign_end string, requested_at timestamp_ntz"
    ),
    "run_requests": "run_id bigint, job string, fired_at timestamp_ntz, store_list array<string>",
    "device_labels": "label_id bigint, store string, mac string, device_kind string",
    "opt_outs": "opt_out_id bigint, mac string, requested_at timestamp_ntz",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def to_store_df(spark: SparkSession, stores: DataFrame | Iterable[str]) -> DataFrame:
    """Return a DataFrame with a single ``store`` column.

    A DataFrame input must already have one row per store; a list of names is deduplicated.
    """
    if isinstance(stores, DataFrame):
        return stores.select("store")
    names = F.lit(sorted(set(stores) - {None})).cast("array<string>")
    return spark.range(1, numPartitions=1).select(F.explode(names).alias("store"))
