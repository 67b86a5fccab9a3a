"""Predict which new stores a device is most likely to visit next.

A device's *home* is the store it visited on the most days. Co-visit counts between each device's
home and its other stores give every store a ranking of neighbours. Recommendations are the top
unvisited neighbours of the device's home, followed by the stores with the most distinct devices.

A device that visited ``reach`` stores excludes at most that many entries from a ranking. Looking
up the first ``reach + top_k`` ranks is therefore exact, and the cost stays linear in the visits.
"""

import datetime
import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storetide.functions.addresses import is_device_mac
from storetide.session import materialize

# Bands per unit of ln(device count). Any count falls into one of fewer than 700 bands.
BAND_DENSITY = 16
VISITED, NEIGHBOUR, POPULAR = range(3)


def _build_device_store_history(visits: DataFrame) -> DataFrame:
    """Return one row per device and store with the device's ``home``, ``reach`` and ``all_days``."""
    device_window = Window.partitionBy("mac")
    device_stores = visits.groupBy("mac", "store").agg(
        F.count_distinct("dt").alias("days")
    )
    return device_stores.select(
        "mac",
        "store",
        F.max_by("store", F.struct("days", "store")).over(device_window).alias("home"),
        F.count("*").over(device_window).alias("reach"),
        F.sum("days").over(device_window).alias("all_days"),
    )


def _rank_neighbour_stores(history: DataFrame) -> DataFrame:
    """Rank the neighbours of each ``home`` store by co-visit count, as ``place``."""
    symmetric_pairs = F.stack(F.lit(2), "home", "store", "store", "home").alias(
        "home", "store"
    )
    co_visits = history.filter(F.col("store") != F.col("home")).select(symmetric_pairs)
    rank = F.row_number().over(
        Window.partitionBy("home").orderBy(F.desc("count"), "store")
    )
    return (
        co_visits.groupBy("home", "store")
        .count()
        .select("home", "store", rank.alias("place"))
    )


def _rank_by_popularity(history: DataFrame) -> DataFrame:
    """Rank stores globally by device count, ranking within size bands and adding band offsets."""
    band = F.floor(F.log("count") * BAND_DENSITY).cast("int")
    stores = history.groupBy("store").count().withColumn("band", band)
    band_sizes = dict(stores.groupBy("band").count().collect())
    bands = sorted(band_sizes, reverse=True)
    offsets = [*itertools.accumulate(map(band_sizes.get, bands), initial=0)][:-1]
    offset_by_band = F.map_from_arrays(
        F.lit(bands).cast("array<int>"), F.lit(offsets).cast("array<long>")
    )
    rank_in_band = F.row_number().over(
        Window.partitionBy("band").orderBy(F.desc("count"), "store")
    )
    return stores.select(
        "store", (offset_by_band[F.col("band")] + rank_in_band).alias("place")
    )


def predict_next_stores(
    visits: DataFrame, cutoff_date: datetime.date, top_k: int = 3, min_days: int = 2
) -> DataFrame:
    """Return up to ``top_k`` unvisited stores per device, with ``rank`` starting at 1.

    Devices need at least ``min_days`` visit days before ``cutoff_date``, summed across stores.
    """
    history = materialize(
        _build_device_store_history(
            visits.filter(is_device_mac() & (F.col("dt") < cutoff_date))
        )
    )
    visited = history.filter(F.col("all_days") >= min_days)
    candidate_ranks = F.explode(F.sequence(F.lit(1), F.col("reach") + top_k)).alias(
        "place"
    )
    lookups = visited.filter(F.col("store") == F.col("home")).select(
        "mac", "home", candidate_ranks
    )

    def build_candidates(df: DataFrame, origin: int) -> DataFrame:
        sort_key = F.struct(
            F.lit(origin).alias("origin"), F.col("place").cast("long").alias("place")
        )
        return df.select("mac", "store", sort_key.alias("order"))

    rank = F.row_number().over(Window.partitionBy("mac").orderBy("order"))
    return (
        build_candidates(visited.withColumn("place", F.lit(0)), VISITED)
        .unionByName(
            build_candidates(
                lookups.join(_rank_neighbour_stores(history), ["home", "place"]),
                NEIGHBOUR,
            )
        )
        .unionByName(
            build_candidates(
                lookups.join(_rank_by_popularity(history), "place"), POPULAR
            )
        )
        .groupBy("mac", "store")
        .agg(F.min("order").alias("order"))
        .filter(F.col("order.origin") != VISITED)
        .select("mac", rank.alias("rank"), "store")
        .filter(F.col("rank") <= top_k)
    )
