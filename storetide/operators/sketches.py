"""Approximate metrics from bounded-size sketches and samples, when exact results are not needed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetide.functions.addresses import is_device_mac
from storetide.functions.times import month_start, week_start_sunday
from storetide.operators.overlap import (
    PAIR_KEY,
    find_pairs_meeting_threshold,
    with_reach,
)
from storetide.operators.skew import join_aggregate
from storetide.operators.visits import filter_valid_device_spans, visit_minutes
from storetide.session import materialize

# Sketches retain about 2**13 hashes: exact below that, with about 1.1% relative error above.
SKETCH_BITS = 13
PERCENTILES = [25, 50, 75, 90, 99]
# Accuracy for percentile_approx: the inverse of the relative rank error.
RANK_ACCURACY = 2_000
# Frequent-items counters per store. An address's count error is at most 0.18% of the store's scans.
TRACKED_ADDRESSES = 1_500


def hash_address_to_fraction(salt: str) -> Column:
    """Hash each address to a stable, uniform value in [0, 1). Different salts are independent."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), "mac"), 11) / float(2**53)


def build_daily_sketches(visits: DataFrame) -> DataFrame:
    """Build a mergeable theta ``sketch`` of devices per store and day.

    Unlike HyperLogLog, a union of theta sketches does not depend on row order.
    Addresses are hashed first because the sketch would skip empty strings.
    """
    sketch = F.theta_sketch_agg(F.xxhash64("mac"), SKETCH_BITS)
    return (
        visits.filter(is_device_mac())
        .groupBy("store", "dt")
        .agg(sketch.alias("sketch"))
    )


def estimate_devices_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate weekly, monthly and all-time device counts, per store and overall (null store)."""
    period_starts = F.create_map(
        *(F.lit("week"), week_start_sunday("dt")),
        *(F.lit("month"), month_start("dt")),
        *(F.lit("all"), F.lit(None).cast("date")),
    )
    period_cols = ["period", "period_start"]
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS))
    return (
        sketches.select("store", "sketch", F.explode(period_starts).alias(*period_cols))
        .groupingSets([[*period_cols, "store"], period_cols], *period_cols, "store")
        .agg(F.round(estimate).cast("long").alias("devices"))
    )


def sample_audiences(visits: DataFrame, sample_size: int = 2**SKETCH_BITS) -> DataFrame:
    """Return each store's ``devices`` count and roughly its ``sample_size`` lowest ``hashes``.

    All stores use the same hash function, so a shared device sampled for a larger store is also
    sampled for a smaller one.
    """
    hashes = visits.filter(is_device_mac()).select(
        "store", hash_address_to_fraction("audience").alias("hash")
    )
    distinct_hashes = hashes.distinct()
    audience_sizes = distinct_hashes.groupBy("store").agg(F.count("*").alias("devices"))
    return (
        join_aggregate(distinct_hashes, audience_sizes, ["store"])
        .filter(F.col("hash") < sample_size / F.col("devices"))
        # Aggregate in a separate stage so AQE can split a skewed store's partition in the join.
        .hint("rebalance")
        .groupBy("store", "devices")
        .agg(F.sort_array(F.collect_list("hash")).alias("hashes"))
    )


def find_similar_audiences(samples: DataFrame, min_jaccard: float = 0.025) -> DataFrame:
    """Find store pairs whose estimated ``jaccard`` similarity is at least ``min_jaccard``.

    ``samples`` is the output of :func:`sample_audiences`.
    """
    sample_size = F.size("hashes")
    thresholds = samples.select(
        "store",
        "devices",
        (F.col("devices") / sample_size).alias("scale"),
        F.ceil(sample_size * min_jaccard).alias("needed"),
    )
    audience_with_reach = with_reach(
        samples.select("store", F.explode("hashes").alias("device"))
    )
    pairs = find_pairs_meeting_threshold(
        materialize(audience_with_reach.filter(F.col("reach") > 1)), thresholds
    )
    size_a = F.col("devices_a")
    size_b = F.col("devices_b")
    larger_store_scale = F.when(size_a > size_b, F.col("scale_a")).otherwise(
        F.col("scale_b")
    )
    intersection_size = F.least(F.col("shared") * larger_store_scale, size_a, size_b)
    jaccard = intersection_size / (size_a + size_b - intersection_size)
    return pairs.select(*PAIR_KEY, jaccard.alias("jaccard")).filter(
        F.col("jaccard") >= min_jaccard
    )


def estimate_dwell_percentiles(
    visits: DataFrame, percentiles: list[int] = PERCENTILES
) -> DataFrame:
    """Estimate dwell time percentiles in minutes, per store and overall (null store)."""
    fractions = [percent / 100 for percent in percentiles]
    dwell_stats = (
        filter_valid_device_spans(visits)
        .select("store", visit_minutes().cast("double").alias("minutes"))
        .rollup("store")
        .agg(
            F.count("*").alias("visits"),
            F.percentile_approx("minutes", fractions, RANK_ACCURACY).alias("estimates"),
        )
    )
    entries = F.explode(F.map_from_arrays(F.lit(percentiles), "estimates"))
    percentile_rows = dwell_stats.select("*", entries.alias("percentile", "minutes"))
    return percentile_rows.select("store", "percentile", "visits", "minutes")


def find_heavy_hitters(scans: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find addresses estimated to have at least ``min_share`` of their store's scans, in one pass.

    Each task keeps a frequent-items sketch per store, and only the sketches are shuffled.
    """
    max_items = F.lit(2 * int(1 / min_share))
    top_addresses = F.call_function(
        "approx_top_k", F.col("mac"), max_items, F.lit(TRACKED_ADDRESSES)
    )
    return (
        scans.filter(F.col("mac").isNotNull())
        .groupBy("store")
        .agg(top_addresses.alias("busiest"), F.count("*").alias("store_scans"))
        .select("store", F.inline("busiest").alias("mac", "scans"), "store_scans")
        .filter(F.col("scans") >= min_share * F.col("store_scans"))
    )


def sample_device_panel(visits: DataFrame, weight: int = 10) -> DataFrame:
    """Sample one in ``weight`` devices by address hash alone and return all their device-days."""
    sampled_visits = visits.filter(
        is_device_mac() & (hash_address_to_fraction("panel") < 1 / weight)
    )
    return sampled_visits.select(
        "store", "mac", "dt", F.lit(weight).alias("weight")
    ).distinct()
