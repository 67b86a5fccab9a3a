"""Loyalty metrics: retention, visit frequency and time between visits.

All metrics are based on *device-days*: the distinct days on which a real device visited a store.
They are collected per store and device in one shuffle. Each resulting array has at most one entry
per day, regardless of how many rows the device has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storetide.functions.addresses import is_device_mac
from storetide.functions.aggregates import count_distinct_days_in_month
from storetide.functions.times import month_start, week_start_sunday
from storetide.operators.histograms import exact_percentile, with_ranks
from storetide.operators.metrics import DAYS_PER_WEEK
from storetide.operators.visits import latest_day


def build_device_days(visits: DataFrame) -> DataFrame:
    """Return one row per store, device and ``dt``, with its position in the visit history.

    Adds ``earlier_days`` (a count), ``first_day``, ``previous_day`` and ``next_day`` at the store,
    and ``first_anywhere``. The last needs a second shuffle, which Spark skips if it is not used.
    """
    visit_histories = (
        visits.filter(is_device_mac())
        .groupBy("store", "mac")
        .agg(F.sort_array(F.collect_set("dt")).alias("days"))
        .withColumn("first_day", F.get("days", 0))
        .withColumn(
            "first_anywhere", F.min("first_day").over(Window.partitionBy("mac"))
        )
    )
    device_days = visit_histories.select(
        "*", F.posexplode("days").alias("earlier_days", "dt")
    )
    day_index = F.col("earlier_days")
    adjacent_days = {
        "previous_day": F.get("days", day_index - 1),
        "next_day": F.get("days", day_index + 1),
    }
    return device_days.withColumns(adjacent_days).drop("days")


def count_rolling_devices(
    visits: DataFrame, window_sizes: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct devices per store over each trailing N-day window, as ``devices_N``.

    A device enters the count on its first visit or after a gap of at least N days, and leaves it
    N days after a visit with no other in between. Running sums of entries and exits give each
    day's count without exploding a visit into every window that contains it.
    """
    days_since_previous = F.datediff("dt", "previous_day")
    days_until_next = F.datediff("next_day", "dt")
    deltas = [
        F.count_if(gap.isNull() | (gap >= size)).alias(f"{name}_{size}")
        for size in window_sizes
        for name, gap in (
            ("entering", days_since_previous),
            ("leaving", days_until_next),
        )
    ]
    daily = build_device_days(visits).groupBy("store", "dt").agg(*deltas)
    store_window = Window.partitionBy("store").orderBy(F.unix_date("dt"))
    counts = []
    for size in window_sizes:
        entries = F.sum(f"entering_{size}").over(store_window)
        exits = F.sum(f"leaving_{size}").over(
            store_window.rangeBetween(Window.unboundedPreceding, -size)
        )
        counts.append((entries - F.coalesce(exits, F.lit(0))).alias(f"devices_{size}"))
    return daily.select("store", "dt", *counts)


def count_new_and_returning_devices(visits: DataFrame) -> DataFrame:
    """Count devices per store and day that are new to the store, returning, or new to all stores."""
    is_new = F.col("dt") == F.col("first_day")
    return (
        build_device_days(visits)
        .groupBy("store", "dt")
        .agg(
            F.count_if(is_new).alias("new_devices"),
            F.count_if(~is_new).alias("returning_devices"),
            F.count_if(F.col("dt") == F.col("first_anywhere")).alias("new_everywhere"),
        )
    )


def compute_weekly_retention(visits: DataFrame) -> DataFrame:
    """Compute weekly retention per store, with cohorts defined by the week of the first visit."""
    device_weeks = build_device_days(visits.withColumn("dt", week_start_sunday("dt")))
    weeks_later = (F.datediff("dt", "first_day") / DAYS_PER_WEEK).cast("int")
    counts = device_weeks.groupBy(
        "store",
        F.col("first_day").alias("cohort_week"),
        weeks_later.alias("weeks_later"),
    ).agg(F.count("*").alias("devices"))
    cohort_size = F.max("devices").over(Window.partitionBy("store", "cohort_week"))
    return counts.withColumns(
        {"cohort_size": cohort_size, "retention": F.col("devices") / cohort_size}
    )


def compute_monthly_frequency(visits: DataFrame) -> DataFrame:
    """Count devices by store, month and days visited, with repeat visits and traffic share."""
    counts = (
        visits.filter(is_device_mac())
        .groupBy("store", month_start("dt").alias("month"), "mac")
        .agg(count_distinct_days_in_month("dt").alias("days"))
        .groupBy("store", "month", "days")
        .agg(F.count("*").alias("devices"))
    )
    traffic = F.col("devices") * F.col("days")
    return counts.withColumns(
        {
            "repeat_visits": traffic - F.col("devices"),
            "traffic_share": traffic
            / F.sum(traffic).over(Window.partitionBy("store", "month")),
        }
    )


def compute_visit_gaps(
    visits: DataFrame, min_visit_days: int = 3, lapse_days: int = 28
) -> DataFrame:
    """Summarize the days between a device's visits and count lapsed regular visitors per store.

    A device seen at the store on at least ``min_visit_days`` days has lapsed if the data extends
    more than ``lapse_days`` days past its last visit.
    """
    is_lapsed = (
        F.col("next_day").isNull()
        & (F.col("earlier_days") + 1 >= min_visit_days)
        & (F.datediff(latest_day(visits), "dt") > lapse_days)
    )
    histogram = (
        build_device_days(visits)
        .select(
            "store",
            F.datediff("next_day", "dt").alias("gap"),
            is_lapsed.alias("lapsed"),
        )
        .groupBy("store", "gap")
        .agg(F.count("gap").alias("times"), F.count_if("lapsed").alias("lapsed"))
    )
    ranked = with_ranks(histogram, "gap", "store")
    return ranked.groupBy("store").agg(
        F.sum("times").alias("gaps"),
        F.try_divide(F.sum(F.col("gap") * F.col("times")), F.sum("times")).alias(
            "mean_gap"
        ),
        exact_percentile("gap", 50).alias("median_gap"),
        exact_percentile("gap", 90).alias("p90_gap"),
        F.sum("lapsed").alias("lapsed_devices"),
    )
