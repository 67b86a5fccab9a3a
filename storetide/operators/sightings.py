"""Find stores whose sensors detect the same device at the same time.

The overlap of two scans begins at the later start time. At that point, the longest overlap with
another store comes from its *leading* scan: the one that has already started and ends last. To
avoid a pairwise self-join of scans, each store's scans are reduced to a timeline of leading spans,
and each start time is looked up in the other stores' timelines.

In this module, times are epoch seconds and days are epoch days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storetide.functions.columns import as_column, ordered_pair
from storetide.functions.times import epoch_seconds
from storetide.operators.skew import join_aggregate, salted_join
from storetide.operators.visits import filter_valid_device_spans
from storetide.session import materialize

SECONDS_PER_DAY = 86_400
SLOT_SECONDS = 300


def _bucket_index(time_col: Column | str, bucket_seconds: int) -> Column:
    return F.floor(as_column(time_col) / bucket_seconds)


def _get_multi_store_spans(spans: DataFrame) -> DataFrame:
    """Return each device's spans for every ``day`` on which multiple stores detected it.

    A span that crosses midnight is replicated only to later days on which the device starts a scan,
    since an overlap can only begin on those days. Even a fifty-year clock error thus adds few rows.
    """
    daily_ends = materialize(
        spans.groupBy("mac", "store", "day").agg(F.max("end").alias("end"))
    )
    start_days = daily_ends.select("mac", F.col("day").alias("later_day")).distinct()
    overnight_spans = daily_ends.filter(
        _bucket_index("end", SECONDS_PER_DAY) > F.col("day")
    )
    carryover_spans = materialize(
        salted_join(overnight_spans, start_days, ["mac"])
        .filter(
            F.col("later_day").between(
                F.col("day") + 1, _bucket_index("end", SECONDS_PER_DAY)
            )
        )
        .select("mac", "store", F.col("later_day").alias("day"), "end")
    )
    by_device_day = daily_ends.unionByName(carryover_spans).groupBy("mac", "day")
    multi_store_days = by_device_day.agg(
        F.count_distinct("store").alias("stores")
    ).filter(F.col("stores") > 1)
    daily_spans = spans.unionByName(
        carryover_spans.withColumn("start", F.col("day") * SECONDS_PER_DAY - 1)
    )
    return join_aggregate(daily_spans, multi_store_days, ["mac", "day"], "left_semi")


def _get_leading_spans(daily_spans: DataFrame) -> DataFrame:
    """Drop spans contained in another of the same device, store and day; add ``leads_until``."""
    start_window = Window.partitionBy("mac", "store", "day").orderBy("start")
    max_previous_end = F.max("end").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_start = F.coalesce(
        F.lead("start").over(start_window), (F.col("day") + 1) * SECONDS_PER_DAY
    )
    return (
        daily_spans.groupBy("mac", "store", "day", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("earlier_end", max_previous_end)
        .filter(F.col("earlier_end").isNull() | (F.col("end") > F.col("earlier_end")))
        .withColumn("leads_until", F.least("end", next_start - 1))
        .drop("earlier_end")
    )


def find_concurrent_store_pairs(scans: DataFrame) -> DataFrame:
    """Compute the count of concurrently detected devices and the longest overlap per store pair."""
    spans = filter_valid_device_spans(scans).select(
        "mac",
        "store",
        epoch_seconds("first_seen").alias("start"),
        epoch_seconds("last_seen").alias("end"),
    )
    spans = spans.withColumn("day", _bucket_index("start", SECONDS_PER_DAY))
    leading_spans = materialize(
        _get_leading_spans(materialize(_get_multi_store_spans(spans)))
    )

    slots = F.sequence(
        _bucket_index("start", SLOT_SECONDS), _bucket_index("leads_until", SLOT_SECONDS)
    )
    timelines = leading_spans.withColumnRenamed("store", "store_a").withColumn(
        "slot", F.explode(slots)
    )
    start_events = leading_spans.filter(
        _bucket_index("start", SECONDS_PER_DAY) == F.col("day")
    ).select(
        "mac",
        "day",
        _bucket_index("start", SLOT_SECONDS).alias("slot"),
        F.col("store").alias("store_b"),
        F.col("start").alias("moment"),
        F.col("end").alias("own_end"),
    )
    return (
        salted_join(start_events, timelines, ["mac", "day", "slot"])
        .filter(F.col("moment").between(F.col("start"), F.col("leads_until")))
        .filter(F.col("store_a") != F.col("store_b"))
        .groupBy(*ordered_pair("store_a", "store_b"))
        .agg(
            F.count_distinct("mac").alias("devices"),
            F.max(F.least("end", "own_end") - F.col("moment")).alias(
                "longest_overlap_seconds"
            ),
        )
    )
