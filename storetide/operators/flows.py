"""Device transitions between stores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storetide.functions.addresses import is_device_mac
from storetide.functions.aggregates import sum_if
from storetide.functions.times import hour_start, seconds_between
from storetide.operators.graphs import pagerank
from storetide.session import materialize


def _filter_timed_visits(visits: DataFrame) -> DataFrame:
    return visits.filter(is_device_mac() & F.col("first_seen").isNotNull())


def count_same_day_transitions(visits: DataFrame) -> DataFrame:
    """Count transitions between consecutive same-day arrivals for each ordered pair of stores.

    Only a device's first arrival per store and day is used, so a window partition holds at most
    one row per store.
    """
    arrivals = _filter_timed_visits(visits).groupBy("mac", "dt", "store")
    arrivals = arrivals.agg(F.min("first_seen").alias("time"))
    device_day_window = Window.partitionBy("mac", "dt").orderBy("time", "store")
    transitions = arrivals.select(
        "mac",
        F.lag("store").over(device_day_window).alias("from_store"),
        F.col("store").alias("to_store"),
        seconds_between(F.lag("time").over(device_day_window), "time").alias("seconds"),
    )
    routes = (
        transitions.filter(F.col("from_store").isNotNull())
        .groupBy("from_store", "to_store")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("mac").alias("devices"),
            F.avg("seconds").alias("mean_seconds"),
        )
    )
    outflow = F.sum("moves").over(Window.partitionBy("from_store"))
    return routes.withColumn("share", F.col("moves") / outflow)


def with_previous_store(visits: DataFrame) -> DataFrame:
    """Return each distinct device visit with the store of the previous visit, across all dates.

    Visits can be heavily skewed toward one address, so they are first windowed by hour. Only the
    first and last visit of each hour then share a window partition spanning the full history.
    """
    order_cols = ["first_seen", "store"]
    hour_window = Window.partitionBy("mac", "hour").orderBy(*order_cols)
    adjacent_stores = {
        "before": F.lag("store").over(hour_window),
        "after": F.lead("store").over(hour_window),
    }
    distinct_visits = (
        _filter_timed_visits(visits)
        .select("mac", *order_cols)
        .distinct()
        .withColumn("hour", hour_start("first_seen"))
        .withColumns(adjacent_stores)
    )
    non_boundary_hour = F.when(
        F.col("before").isNotNull() & F.col("after").isNotNull(), F.col("hour")
    )
    cross_hour_window = Window.partitionBy("mac", non_boundary_hour).orderBy(
        *order_cols
    )
    previous_store = F.coalesce("before", F.lag("store").over(cross_hour_window))
    return distinct_visits.select(
        "mac", *order_cols, previous_store.alias("previous_store")
    )


def compute_anchor_scores(visits: DataFrame) -> DataFrame:
    """Compute each store's PageRank ``score`` and inflow in the store transition graph."""
    source_store = F.nullif("previous_store", "store")
    flows = materialize(
        with_previous_store(visits)
        .groupBy(source_store.alias("source"), F.col("store").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    is_transition = F.col("source").isNotNull()
    inflow = sum_if(is_transition, "weight").alias("inflow")
    stores = flows.groupBy(F.col("target").alias("node")).agg(inflow)
    scores = pagerank(stores.select("node"), flows.filter(is_transition))
    return scores.join(stores, "node").withColumnRenamed("node", "store")
