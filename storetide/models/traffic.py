"""Daily traffic model and forecast.

A day's device count is modelled as the store's weekday baseline (``usual``) times a ``day_factor``
shared by all stores, which captures effects such as holidays. Window partitions here hold at most
one row per day for a store.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storetide.operators.skew import join_aggregate
from storetide.operators.visits import count_daily_devices
from storetide.session import materialize

# Pseudo-count of devices that smooths each factor toward 1.
PRIOR_DEVICES = 10
# Cap on a store's weight in a shared factor, in devices, so that busy stores do not dominate.
FULL_WEIGHT_DEVICES = 50
HALF_LIFE_DAYS = 28
RECENT_WEEKS = 5
# Days above this multiple of the typical device count are outliers and are excluded from the fit.
OUTLIER_FACTOR = 3


def _weekday_baseline(exposure: Column) -> Column:
    """Return weekday devices per unit of exposure, with the store mean as a one-day prior."""
    store_window = Window.partitionBy("store")
    weekday_window = Window.partitionBy("store", "weekday")
    devices = F.sum("known")
    days = F.sum(F.when(F.col("known").isNotNull(), exposure))
    store_mean = devices.over(store_window) / days.over(store_window)
    weekday_devices, weekday_days = (
        F.zeroifnull(total.over(weekday_window)) for total in (devices, days)
    )
    return (weekday_devices + store_mean) / (weekday_days + 1)


def estimate_shared_factors(
    daily: DataFrame, expected_col: str, keys: list[str], prior: float = PRIOR_DEVICES
) -> DataFrame:
    """Estimate the observed-to-expected device ratio (``factor``) and its ``evidence`` per key."""
    weight = 1 / (1 + F.col(expected_col) / FULL_WEIGHT_DEVICES)
    evidence = F.sum(weight * F.col("known")) + prior
    factor = evidence / (F.sum(weight * F.col(expected_col)) + prior)
    by_key = daily.dropna(subset=["known", *keys]).groupBy(keys)
    return by_key.agg(factor.alias("factor"), evidence.alias("evidence"))


def fit_daily_traffic(daily: DataFrame) -> DataFrame:
    """Add ``weekday``, ``usual``, ``day_factor``, its ``evidence``, and the ``expected`` devices.

    ``daily`` holds store, dt and the observed device count ``known``, which is null on days
    excluded from the fit. It is read twice and should be materialized.
    """
    daily = daily.withColumn("weekday", F.weekday("dt"))
    factors = estimate_shared_factors(
        daily.withColumn("usual", _weekday_baseline(F.lit(1))), "usual", ["dt"]
    )
    return (
        join_aggregate(
            daily, factors.withColumnRenamed("factor", "day_factor"), ["dt"], "left"
        )
        .fillna({"day_factor": 1.0, "evidence": PRIOR_DEVICES})
        .withColumn("usual", _weekday_baseline(F.col("day_factor")))
        .withColumn("expected", F.col("usual") * F.col("day_factor"))
    )


def forecast_devices(
    visits: DataFrame,
    start_date: datetime.date,
    horizon_days: int = 14,
    min_history: int = 28,
) -> DataFrame:
    """Forecast each store's daily devices for ``horizon_days``, using data before ``start_date``.

    The day factor is the median over recent occurrences of the weekday, so it is robust to a single
    holiday. A store's drift from its baseline is exponentially weighted toward recent days. Stores
    with fewer than ``min_history`` observed days get no forecast.
    """
    history = count_daily_devices(visits.filter(F.col("dt") < start_date))
    weekday_median = F.median("devices").over(
        Window.partitionBy("store", F.weekday("dt"))
    )
    is_inlier = F.col("devices") <= OUTLIER_FACTOR * weekday_median + PRIOR_DEVICES
    fitted = fit_daily_traffic(
        materialize(history.withColumn("known", F.when(is_inlier, F.col("devices"))))
    )
    age = F.datediff(F.max("dt").over(Window.partitionBy("store")), "dt")
    weight = F.when(F.col("known").isNotNull(), F.pow(0.5, age / HALF_LIFE_DAYS))
    weeks_back = F.row_number().over(
        Window.partitionBy("store", "weekday").orderBy(F.desc("dt"))
    )
    weekday_stats = (
        fitted.withColumns({"weight": weight, "weeks_back": weeks_back})
        .groupBy("store", "weekday")
        .agg(
            F.count("*").alias("days"),
            F.median(
                F.when(F.col("weeks_back") <= RECENT_WEEKS, F.col("expected"))
            ).alias("level"),
            F.sum(F.col("weight") * F.col("known") / F.col("day_factor")).alias(
                "known"
            ),
            F.sum(F.col("weight") * F.col("usual")).alias("usual"),
        )
    )
    store_stats = weekday_stats.groupBy("store").agg(
        F.sum("days").alias("days"),
        F.map_from_entries(F.collect_list(F.struct("weekday", "level"))).alias(
            "levels"
        ),
        F.avg("level").alias("mean_level"),
        ((F.sum("known") + PRIOR_DEVICES) / (F.sum("usual") + PRIOR_DEVICES)).alias(
            "drift"
        ),
    )
    forecast_dates = F.explode(
        F.sequence(F.lit(start_date), F.date_add(F.lit(start_date), horizon_days - 1))
    )
    level = F.coalesce(F.try_element_at("levels", F.weekday("dt")), "mean_level")
    return (
        store_stats.filter(F.col("days") >= min_history)
        .withColumn("dt", forecast_dates)
        .select("store", "dt", F.round(level * F.col("drift"), 3).alias("forecast"))
    )
