"""Streaming all-time crossover: detect when a store first shares a MAC address with another."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storetide.operators.crossover import (
    filter_listed_stores,
    compute_first_shared_times,
)
from storetide.operators.visits import filter_same_day_scans, parse_timestamps
from storetide.sinks.logs import BatchLog
from storetide.sinks.warehouse import Warehouse
from storetide.streaming.runner import start_stream


def get_shared_address_log(warehouse: Warehouse) -> BatchLog:
    """Return the log of shared MAC addresses, with one row per store and address."""
    schema = "store string, mac string, shared_at timestamp_ntz, first_store string"
    return warehouse.batch_log("shared_addresses", schema)


def _build_sighting_state(scans: DataFrame) -> DataFrame:
    """Build one state row per MAC address and store, plus a rollup per address (null ``scope``).

    Each row holds its ``first`` sighting and its number of ``stores``. It is ``new`` if all its
    scans arrived in one micro-batch, which relies on ``current_timestamp`` being fixed per batch.
    """
    scope = F.explode(F.array("store", F.lit(None))).alias("scope")
    scoped_df = scans.select("*", scope, F.current_timestamp().alias("batch_time"))
    return scoped_df.groupBy("mac", "scope").agg(
        F.min(F.struct(F.col("received_at").alias("since"), "store")).alias("first"),
        F.size(F.collect_set("store")).alias("stores"),
        (F.min("batch_time") == F.max("batch_time")).alias("new"),
    )


def _find_newly_shared(state_df: DataFrame) -> DataFrame:
    """Return new sightings of shared addresses, plus first sightings that just became shared."""
    is_rollup = F.col("scope").isNull()
    is_new = F.col("new")
    # For a known address, the rollup row supplies its first store, which may not be in this batch.
    sightings_df = state_df.filter(is_rollup != is_new).select(
        "mac", "first.*", "stores", "new"
    )
    prior_store_count = F.col("stores") - F.count_if(is_new).over(
        Window.partitionBy("mac")
    )
    flagged_df = sightings_df.withColumn(
        "unreported", is_new | (prior_store_count == 1)
    )
    return compute_first_shared_times(flagged_df).filter("unreported")


def start_crossover(
    warehouse: Warehouse,
    scans: DataFrame,
    listed: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Emit each listed store and MAC address pair once a second listed store has seen the address.

    An address can appear at another store years later, so first sightings stay in Spark's state
    store indefinitely. State is kept on disk, and a micro-batch only accesses its own addresses.
    """

    def process_batch(state_df: DataFrame, batch_id: int) -> None:
        get_shared_address_log(warehouse).write(_find_newly_shared(state_df), batch_id)

    valid_df = filter_same_day_scans(
        parse_timestamps(scans.filter(F.col("mac").isNotNull()))
    )
    state_df = _build_sighting_state(
        filter_listed_stores(valid_df.select("store", "mac", "received_at"), listed)
    )
    return start_stream(
        warehouse, "crossover", state_df, process_batch, interval, "update"
    )
