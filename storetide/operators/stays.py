"""Dwell time metrics: sessions, occupancy, visit duration and resident devices."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storetide.functions.addresses import is_device_mac
from storetide.functions.aggregates import (
    most_frequent_label,
    count_distinct_days_in_month,
    sum_if,
)
from storetide.functions.times import epoch_seconds, month_start, seconds_between
from storetide.operators.histograms import exact_percentile, with_ranks
from storetide.operators.visits import (
    compact,
    filter_valid_device_spans,
    filter_same_day_scans,
    visit_minutes,
)

SESSION_GAP = datetime.timedelta(minutes=30)
SHORT_VISIT_MINUTES = 5
LONG_VISIT_MINUTES = 240

# Sensors report a power at or above this sentinel value when they have no reading.
NO_READING = -1


def power_reading() -> Column:
    """Return the scan's power in dBm, or null if the sensor had no reading."""
    return F.when(F.col("power") < NO_READING, F.col("power"))


def merge_spans(
    spans: DataFrame, gap: datetime.timedelta, *agg_exprs: Column
) -> DataFrame:
    """Merge the spans of each store and device into sessions separated by more than ``gap``.

    Spans that start in the same time bucket of length ``gap`` always share a session, so they are
    pre-aggregated before the shuffle. The window then holds one row per bucket, regardless of the
    number of scans. ``agg_exprs`` are applied in both aggregations and must preserve their input
    column's name, e.g. ``sum("scans").alias("scans")``.
    """
    time_bucket = F.floor(epoch_seconds("first_seen") / max(gap.total_seconds(), 1))
    bounds = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    bucketed_spans = spans.groupBy("store", "mac", time_bucket).agg(*bounds, *agg_exprs)

    device_window = Window.partitionBy("store", "mac").orderBy("first_seen")
    prev_max_end = F.max("last_seen").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.col("first_seen") > prev_max_end + F.lit(gap)
    return (
        bucketed_spans.withColumn("opens", is_session_start)
        .withColumn("session", F.count_if("opens").over(device_window))
        .groupBy("store", "mac", "session")
        .agg(*bounds, *agg_exprs)
        .withColumnsRenamed({"first_seen": "session_start", "last_seen": "session_end"})
        .drop("session")
    )


def sessionize(scans: DataFrame, gap: datetime.timedelta = SESSION_GAP) -> DataFrame:
    """Group scans into sessions per store and device, split by inactivity rather than by date."""
    spans = filter_valid_device_spans(scans).withColumn("scans", F.lit(1))
    return merge_spans(
        spans, gap, F.sum("scans").alias("scans"), F.min("power").alias("power")
    )


def compute_daily_peak_occupancy(visits: DataFrame) -> DataFrame:
    """Compute peak concurrent devices, peak time and total device-seconds per store and day.

    Arrivals and departures are pre-aggregated per second, so the running sum covers at most
    86,401 rows a day, even for the busiest store.
    """
    departure_time = F.col("last_seen") + F.lit(datetime.timedelta(seconds=1))
    arrival = (
        F.col("first_seen"),
        F.lit(1),
        seconds_between("first_seen", "last_seen"),
    )
    departure = (departure_time, F.lit(-1), F.lit(0).cast("long"))
    events = F.stack(F.lit(2), *arrival, *departure).alias("time", "change", "seconds")
    occupancy_deltas = (
        filter_valid_device_spans(visits)
        .select("store", "dt", events)
        .groupBy("store", "dt", "time")
        .agg(F.sum("change").alias("change"), F.sum("seconds").alias("seconds"))
    )
    occupancy = F.sum("change").over(Window.partitionBy("store", "dt").orderBy("time"))
    return (
        occupancy_deltas.withColumn("present", occupancy)
        .groupBy("store", "dt")
        .agg(
            F.max("present").alias("peak_devices"),
            most_frequent_label("time", "present").alias("peak_time"),
            F.sum("seconds").alias("device_seconds"),
        )
    )


def compute_daily_capture_rate(
    scans: DataFrame, min_power: int = -70, min_seconds: int = 300
) -> DataFrame:
    """Compute the share of detected devices that entered, per store and day.

    A device counts as having entered if its visit reaches both ``min_power`` and ``min_seconds``.
    """
    max_power = F.max(power_reading()).alias("strength")
    visits = compact(filter_same_day_scans(scans.filter(is_device_mac())), max_power)
    meets_min_duration = seconds_between("first_seen", "last_seen") >= min_seconds
    entered_count = F.count_if((F.col("strength") >= min_power) & meets_min_duration)
    return visits.groupBy("store", "dt").agg(
        F.count("*").alias("detected"),
        entered_count.alias("entered"),
        (entered_count / F.count("*")).alias("capture_rate"),
    )


def compute_monthly_dwell(visits: DataFrame) -> DataFrame:
    """Compute exact visit duration percentiles per store and month from a histogram of minutes."""
    histogram = (
        filter_valid_device_spans(visits)
        .groupBy(
            "store", month_start("dt").alias("month"), visit_minutes().alias("minutes")
        )
        .agg(F.count("*").alias("times"))
    )
    ranked = with_ranks(histogram, "minutes", "store", "month")
    return ranked.groupBy("store", "month").agg(
        F.sum("times").alias("visits"),
        exact_percentile("minutes", 50).alias("median_minutes"),
        exact_percentile("minutes", 90).alias("p90_minutes"),
        sum_if(F.col("minutes") < SHORT_VISIT_MINUTES, "times").alias("short_visits"),
        sum_if(F.col("minutes") >= LONG_VISIT_MINUTES, "times").alias("long_visits"),
    )


def aggregate_by_residency(visits: DataFrame, min_days: int = 10) -> DataFrame:
    """Aggregate each store and month into one row per resident device and one for all others.

    A resident device, such as a staff phone or POS terminal, has a long visit on at least
    ``min_days`` days of the month. ``resident`` holds its MAC address and is null in the
    non-resident row.
    """
    long_visit_date = F.when(F.col("minutes") >= LONG_VISIT_MINUTES, F.col("dt"))
    device_stats = (
        visits.filter(is_device_mac())
        .withColumn("minutes", visit_minutes())
        .groupBy("store", month_start("dt").alias("month"), "mac")
        .agg(
            count_distinct_days_in_month(long_visit_date).alias("long_days"),
            F.sum("minutes").alias("minutes"),
            F.count("minutes").alias("timed"),
        )
    )
    resident_mac = F.when(F.col("long_days") >= min_days, F.col("mac")).alias(
        "resident"
    )
    return device_stats.groupBy("store", "month", resident_mac).agg(
        F.count("*").alias("devices"),
        F.sum("minutes").alias("minutes"),
        F.sum("timed").alias("timed"),
    )


def compute_residency_metrics(residency_totals: DataFrame) -> DataFrame:
    """Compute device counts and mean visit minutes for residents and non-residents.

    Expects the output of :func:`aggregate_by_residency`.
    """
    is_resident = F.col("resident").isNotNull()

    def mean_duration_if(condition: Column) -> Column:
        return F.try_divide(sum_if(condition, "minutes"), sum_if(condition, "timed"))

    return residency_totals.groupBy("store", "month").agg(
        sum_if(is_resident, "devices").alias("residents"),
        sum_if(~is_resident, "devices").alias("other_devices"),
        mean_duration_if(is_resident).alias("resident_duration"),
        mean_duration_if(~is_resident).alias("other_duration"),
    )
