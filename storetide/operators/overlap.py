"""Audience overlap between pairs of stores.

Store pairs are generated only from shared devices, so the 90% of devices seen at a single store
add no pairing cost. An *audience* is a DataFrame of distinct (store, device) rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storetide.functions.addresses import is_device_mac
from storetide.functions.columns import ordered_pair
from storetide.operators.graphs import connected_components
from storetide.operators.skew import join_aggregate, salted_join
from storetide.session import materialize

PAIR_KEY = ["store_a", "store_b"]
# A device seen at more stores than this is high-reach; no single task handles all its stores.
STORES_PER_BLOCK = 64


def get_store_audiences(visits: DataFrame) -> DataFrame:
    """Return distinct (store, device) rows for real device addresses."""
    return (
        visits.filter(is_device_mac())
        .select("store", F.col("mac").alias("device"))
        .distinct()
    )


def with_reach(audience: DataFrame) -> DataFrame:
    """Add ``reach``, the number of stores where each device was seen."""
    return audience.withColumn("reach", F.count("*").over(Window.partitionBy("device")))


def join_both_stores(pairs: DataFrame, store_stats: DataFrame) -> DataFrame:
    """Join a one-row-per-store table to both sides of each pair, suffixed ``_a`` and ``_b``."""
    for side in "ab":
        suffixed_stats = store_stats.toDF(
            *(f"{name}_{side}" for name in store_stats.columns)
        )
        pairs = join_aggregate(pairs, suffixed_stats, [f"store_{side}"])
    return pairs


def count_shared_devices(
    audience_with_reach: DataFrame, block_size: int = STORES_PER_BLOCK
) -> DataFrame:
    """Count ``shared`` devices for each overlapping store pair, given :func:`with_reach` output.

    Each device's stores are hashed into blocks of about ``block_size`` (usually a single block).
    A pair of blocks forms a tile. Identical tiles are aggregated across devices and distributed
    over the cluster before each distinct tile is exploded into a bounded number of store pairs.
    """
    num_blocks = F.ceil(F.col("reach") / block_size)
    block = F.col("block")
    other_block = F.col("other")
    tiles = (
        audience_with_reach.filter(F.col("reach") > 1)
        .groupBy(
            "device", "reach", F.pmod(F.xxhash64("store"), num_blocks).alias("block")
        )
        .agg(F.sort_array(F.collect_list("store")).alias("stores"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .groupBy("device", F.least(block, other_block), F.greatest(block, other_block))
        .agg(
            F.max(F.when(block <= other_block, F.col("stores"))).alias("rows"),
            F.max(F.when(block >= other_block, F.col("stores"))).alias("columns"),
        )
        .groupBy("rows", "columns")
        .agg(F.count("*").alias("devices"))
    )
    return (
        tiles.withColumn("two_blocks", F.col("rows") != F.col("columns"))
        .withColumn("store_a", F.explode("rows"))
        .withColumn("store_b", F.explode("columns"))
        .filter(F.col("two_blocks") | (F.col("store_a") < F.col("store_b")))
        .groupBy(*ordered_pair(*PAIR_KEY))
        .agg(F.sum("devices").alias("shared"))
    )


def _add_high_reach_devices(
    pair_counts: DataFrame, high_reach: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Add high-reach devices to the counts of pairs that could meet their threshold with them."""
    high_reach_a, high_reach_b = (
        high_reach.withColumnRenamed("store", side) for side in PAIR_KEY
    )
    qualifying_stores = (
        high_reach.groupBy("store")
        .agg(F.count("*").alias("widespread"))
        .join(thresholds, "store")
        .filter(F.col("widespread") >= F.col("needed"))
        .select(F.col("store").alias("store_a"))
    )
    high_reach_pairs = salted_join(
        join_aggregate(high_reach_a, qualifying_stores, ["store_a"]),
        high_reach_b,
        ["device"],
    )
    high_reach_pairs = high_reach_pairs.filter(
        F.col("store_a") != F.col("store_b")
    ).select(*ordered_pair(*PAIR_KEY))
    candidates = pair_counts.select(PAIR_KEY).unionByName(high_reach_pairs).distinct()
    matches = salted_join(candidates, high_reach_a, ["store_a"]).join(
        high_reach_b, ["store_b", "device"]
    )
    combined_counts = pair_counts.unionByName(
        matches.select(*PAIR_KEY, F.lit(1).alias("shared"))
    )
    return combined_counts.groupBy(PAIR_KEY).agg(F.sum("shared").alias("shared"))


def find_pairs_meeting_threshold(
    audience_with_reach: DataFrame,
    thresholds: DataFrame,
    block_size: int = STORES_PER_BLOCK,
) -> DataFrame:
    """Return exactly the pairs whose shared device count meets either store's ``needed`` value.

    ``audience_with_reach`` is the materialized output of :func:`with_reach`, and ``thresholds`` has
    one row per store. A faulty address seen at every store would generate all possible pairs
    without qualifying any on its own. High-reach devices therefore generate candidate pairs only
    for stores that could meet their threshold with such devices alone. Otherwise they only add to
    the counts of pairs generated by other devices.
    """
    is_high_reach = F.col("reach") > block_size
    pair_counts = count_shared_devices(
        audience_with_reach.filter(~is_high_reach), block_size
    )
    high_reach = audience_with_reach.filter(is_high_reach).select("store", "device")
    if not high_reach.isEmpty():
        pair_counts = _add_high_reach_devices(
            materialize(pair_counts), high_reach, thresholds
        )
    return join_both_stores(pair_counts, thresholds).filter(
        F.col("shared") >= F.least("needed_a", "needed_b")
    )


def compute_pair_overlap(visits: DataFrame) -> DataFrame:
    """Compute the shared device count and Jaccard similarity of each overlapping store pair."""
    audience = get_store_audiences(visits)
    audience_sizes = audience.groupBy("store").agg(F.count("*").alias("devices"))
    union_size = F.col("devices_a") + F.col("devices_b") - F.col("shared")
    return join_both_stores(
        count_shared_devices(with_reach(audience)), audience_sizes
    ).select(
        *PAIR_KEY,
        F.col("shared").alias("shared_devices"),
        "devices_a",
        "devices_b",
        (F.col("shared") / union_size).alias("jaccard"),
    )


def find_trade_areas(
    visits: DataFrame, min_devices: int = 3, min_percent: int = 5
) -> DataFrame:
    """Assign each store to a trade area and add the area's store and device counts.

    Two stores are linked if they share at least ``min_devices`` devices and ``min_percent`` of the
    smaller audience. An area is a connected component of these links, named after its first store.
    """
    audience_with_reach = materialize(with_reach(get_store_audiences(visits)))
    min_shared = F.greatest(
        F.lit(min_devices), F.ceil(F.count("*") * min_percent / 100)
    )
    thresholds = audience_with_reach.groupBy("store").agg(min_shared.alias("needed"))
    components = connected_components(
        find_pairs_meeting_threshold(audience_with_reach, thresholds).select(PAIR_KEY)
    )
    store_areas = thresholds.join(
        components.withColumnRenamed("node", "store"), "store", "left"
    ).select(
        "store",
        F.coalesce("component", "store").alias("area"),
        F.coalesce("size", F.lit(1)).alias("area_stores"),
    )
    area_devices = join_aggregate(audience_with_reach, store_areas, ["store"]).groupBy(
        "area"
    )
    area_devices = area_devices.agg(F.count_distinct("device").alias("area_devices"))
    return join_aggregate(store_areas, area_devices, ["area"]).select(
        *store_areas.columns, "area_devices"
    )
