"""Traffic trends over the full history, by day, week, month, time of day and chain.

Window functions run on aggregated data, so they see at most one row per store and day or hour.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storetide.functions.addresses import is_device_mac
from storetide.functions.aggregates import (
    most_frequent_label,
    count_distinct_days_in_month,
)
from storetide.functions.columns import null_safe_join_condition
from storetide.functions.times import date_of, month_start, week_start_sunday
from storetide.operators.metrics import (
    DAYS_PER_WEEK,
    count_arrivals,
    compute_period_metrics,
)
from storetide.operators.visits import count_daily_devices, visit_minutes


def compute_daily_trends(visits: DataFrame) -> DataFrame:
    """Compute traffic metrics and the peak hour per store and day from compacted visits."""
    hourly = visits.groupBy("store", "dt", F.hour("first_seen").alias("hour")).agg(
        F.count("*").alias("arrived"),
        F.count("mac").alias("devices"),
        F.sum(visit_minutes()).alias("minutes"),
    )
    return hourly.groupBy("store", "dt").agg(
        F.sum("arrived").alias("visits"),
        F.sum("devices").alias("devices"),
        (F.sum("minutes") / F.sum("arrived")).alias("duration"),
        most_frequent_label("hour", "arrived").alias("peak_hour"),
        F.max("arrived").alias("peak_visits"),
    )


def _lag_devices(period_index: Column, offset: int) -> Column:
    store_window = Window.partitionBy("store").orderBy(period_index)
    return F.max("devices").over(store_window.rangeBetween(-offset, -offset))


def compute_monthly_trends(visits: DataFrame) -> DataFrame:
    """Compute metrics per store and calendar month of arrival, with the prior-year device count."""
    visits_with_month = visits.withColumn("month", month_start(date_of("first_seen")))
    monthly = compute_period_metrics(
        visits_with_month.filter(F.col("first_seen").isNotNull()), "month"
    )
    month_index = F.year("month") * 12 + F.month("month")
    return monthly.withColumn("devices_year_before", _lag_devices(month_index, 12))


def rank_weekday_hours(visits: DataFrame) -> DataFrame:
    """Count arrivals per store, weekday and hour, and rank them by their mean per open day."""
    hourly = count_arrivals(
        visits.filter(F.col("first_seen").isNotNull()),
        date_of("first_seen").alias("day"),
        F.hour("first_seen").alias("hour"),
    )
    open_days = F.size(
        F.collect_set("day").over(Window.partitionBy("store", "weekday"))
    )
    weekday_hour_stats = (
        hourly.repartition("store")
        .withColumn("weekday", F.weekday("day") + 1)
        .withColumn("open_days", open_days)
        .groupBy("store", "weekday", "hour")
        .agg(
            F.sum("visits").alias("visits"),
            (F.sum("visits") / F.max("open_days")).alias("mean_visits"),
        )
    )
    rank_window = Window.partitionBy("store").orderBy(F.desc("mean_visits"))
    return weekday_hour_stats.withColumn("busy_rank", F.rank().over(rank_window))


def detect_anomalous_days(
    visits: DataFrame,
    lookback_weeks: int = 8,
    min_weeks: int = 4,
    z_threshold: float = 3,
) -> DataFrame:
    """Return days whose device count is an outlier against the trailing median for that weekday.

    ``z_threshold`` is in standard deviations, approximated as the square root of the expected
    count.
    """
    lookback_window = (
        Window.partitionBy("store", F.weekday("dt"))
        .orderBy(F.unix_date("dt"))
        .rangeBetween(-lookback_weeks * DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    daily = count_daily_devices(visits).withColumn(
        "usual", F.sort_array(F.collect_list("devices").over(lookback_window))
    )
    num_weeks = F.size("usual")
    lower, upper = (
        F.get("usual", (n / 2).cast("int")) for n in (num_weeks - 1, num_weeks)
    )
    with_baseline = daily.filter(num_weeks >= min_weeks).withColumn(
        "expected", (lower + upper) / 2
    )
    residual = F.col("devices") - F.col("expected")
    return (
        with_baseline.filter(residual * residual > z_threshold**2 * F.col("expected"))
        .withColumn("direction", F.when(residual > 0, "high").otherwise("low"))
        .drop("usual")
    )


def compute_weekly_growth(visits: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute each listed store's week-over-week device ratio and rank it within its chain."""
    weekly = (
        visits.filter(is_device_mac())
        .groupBy("store", week_start_sunday("dt").alias("week_start"))
        .agg(F.count_distinct("mac").alias("devices"))
        .withColumn(
            "previous_devices", _lag_devices(F.unix_date("week_start"), DAYS_PER_WEEK)
        )
        .filter(F.col("previous_devices").isNotNull())
        .join(stores, "store")
        .withColumn("growth", F.col("devices") / F.col("previous_devices"))
    )
    in_chain = F.col("chain").isNotNull()
    # Independent stores are not ranked, so partition them by store to avoid null-key skew.
    chain_window = Window.partitionBy(
        "chain", "week_start", F.when(~in_chain, F.col("store"))
    )
    rank = F.when(in_chain, F.rank().over(chain_window.orderBy(F.desc("growth"))))
    return weekly.select(
        "store", "week_start", "chain", "devices", "previous_devices", "growth"
    ).withColumn("chain_rank", rank)


def _explode_rollup_levels(*levels: str) -> Column:
    level_columns = {level: F.col(level) for level in levels} | {
        "all": F.lit(None).cast("string")
    }
    entries = [
        expr
        for level, column in level_columns.items()
        for expr in (F.lit(level), column)
    ]
    return F.explode(F.create_map(*entries)).alias("level", "name")


def rollup_by_chain(visits: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up monthly traffic by store, chain, region and overall, with distinct device counts."""
    device_visits = visits.filter(is_device_mac()).withColumn(
        "month", month_start("dt")
    )
    group_keys = ["month", "level", "name"]
    totals = (
        device_visits.groupBy("store", "month", "mac")
        .agg(count_distinct_days_in_month("dt").alias("days"))
        .groupBy("store", "month")
        .agg(F.sum("days").alias("days"), F.count("*").alias("audience"))
        .join(stores, "store")
        .select(
            "month",
            _explode_rollup_levels("store", "chain", "region"),
            "days",
            "audience",
        )
        .groupBy(group_keys)
        .agg(
            F.sum("days").alias("device_days"),
            F.sum("audience").alias("audience"),
            F.count("*").alias("active_stores"),
        )
    )
    # Device counts are not additive across stores, so higher levels need their own distinct count.
    distinct_counts = (
        device_visits.select("store", "month", "mac")
        .join(stores, "store")
        .select("month", _explode_rollup_levels("chain", "region"), "mac")
        .groupBy(group_keys)
        .agg(F.count_distinct("mac").alias("devices"))
    )
    joined = totals.alias("sums").join(
        distinct_counts.alias("wide"),
        null_safe_join_condition("sums", "wide", group_keys),
        "left",
    )
    return joined.select(
        *(f"sums.{key}" for key in group_keys),
        "device_days",
        F.coalesce("devices", "audience").alias("devices"),
        "active_stores",
    )
