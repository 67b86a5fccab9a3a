"""Crossover: how many of a store's addresses were also seen at another store.

Stores are never compared pairwise. Visits are first deduplicated by store and address, so a window
partitioned by address holds at most one row per store, regardless of how often the address was
seen.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storetide.functions.times import week_start_sunday


def filter_listed_stores(df: DataFrame, listed_stores: DataFrame) -> DataFrame:
    """Keep only rows whose store is in ``listed_stores``."""
    return df.join(listed_stores, "store", "left_semi")


def is_crossover(list_size: Column, *scope_cols: str, address: str = "mac") -> Column:
    """Return true if another store in the same scope also saw the address.

    Expects distinct (scope, store, address) rows. In a single-store list there is nothing to
    compare with, so all non-null addresses count.
    """
    store_count = F.count("*").over(Window.partitionBy(*scope_cols, address))
    return F.col(address).isNotNull() & ((store_count > 1) | (list_size == 1))


def mark_crossover(
    store_macs: DataFrame, listed_stores: DataFrame, *period_cols: str
) -> DataFrame:
    """Filter distinct (period, store, mac) rows to listed stores and add the ``crosses`` flag."""
    list_size = listed_stores.agg(F.count("*")).scalar()
    return filter_listed_stores(store_macs, listed_stores).withColumn(
        "crosses", is_crossover(list_size, *period_cols)
    )


def compute_crossover(
    visits: DataFrame, listed_stores: DataFrame, *period_cols: str
) -> DataFrame:
    """Count devices shared with another listed store, per listed store and period with visits."""
    store_macs = visits.select("store", *period_cols, "mac").distinct()
    flagged = mark_crossover(store_macs, listed_stores, *period_cols)
    return flagged.groupBy("store", *period_cols).agg(
        F.count_if("crosses").alias("num_devices")
    )


def compute_first_shared_times(first_sightings: DataFrame) -> DataFrame:
    """Compute when each address first became shared for each store.

    Expects one row per store and mac, with the first-seen time in ``since``. For the first store,
    the address becomes shared when a second store sees it; other stores use their own ``since``.
    Returns store, mac, ``shared_at`` and ``first_store`` for addresses seen at multiple stores.
    """
    mac_window = Window.partitionBy("mac").orderBy("since", "store")
    is_first = F.row_number().over(mac_window) == 1
    shared_at = F.when(is_first, F.lead("since").over(mac_window)).otherwise(
        F.col("since")
    )
    shared_times = first_sightings.withColumns(
        {"shared_at": shared_at, "first_store": F.first("store").over(mac_window)}
    )
    return shared_times.filter(F.col("shared_at").isNotNull()).drop("since")


def compute_crossover_growth(visits: DataFrame, listed_stores: DataFrame) -> DataFrame:
    """Compute each listed store's cumulative crossover for every week in which it increased."""
    visits_with_mac = visits.filter(F.col("mac").isNotNull())
    first_days = visits_with_mac.groupBy("store", "mac").agg(F.min("dt").alias("since"))
    weekly = (
        compute_first_shared_times(filter_listed_stores(first_days, listed_stores))
        .groupBy("store", week_start_sunday("shared_at").alias("week_start"))
        .agg(F.count("*").alias("newly_shared"))
    )
    cumulative_window = Window.partitionBy("store").orderBy("week_start")
    return weekly.withColumn(
        "num_devices", F.sum("newly_shared").over(cumulative_window)
    )
