"""Data quality checks for invalid scans, address variants, duplicates, gaps and late data."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storetide.functions.addresses import (
    NORMALIZED_PLACEHOLDER_MAC,
    is_device_mac,
    is_randomized_mac,
    is_well_formed_mac,
)
from storetide.functions.aggregates import sum_if
from storetide.functions.columns import evaluate_once
from storetide.functions.times import at_hour, date_of, minutes_between, parse_timestamp
from storetide.operators.crossover import filter_listed_stores
from storetide.operators.metrics import fill_missing
from storetide.operators.visits import (
    compact,
    is_within_visit_day,
    filter_same_day_scans,
    visit_minutes,
    parse_timestamps,
)
from storetide.sources.locations import is_side_file

# The hour at which the daily job reports on the previous day.
DAILY_RUN_HOUR = 3


def judge_scans(raw_scans: DataFrame) -> DataFrame:
    """Add ``reason`` to the unmodified raw scans: the first failed validation check, or ``ok``."""
    parsed_times = evaluate_once(
        began=parse_timestamp("first_seen"), ended=parse_timestamp("last_seen")
    )
    start_time = F.col("began")
    end_time = F.col("ended")
    reason = (
        F.when(start_time.isNull() | end_time.isNull(), "bad_time")
        .when(end_time < start_time, "reversed")
        .when(end_time > F.col("received_at"), "future")
        .when(date_of(start_time) != date_of(end_time), "crosses_midnight")
        .when(~is_device_mac(), "no_mac")
        .when(~is_well_formed_mac(), "bad_mac")
        .otherwise("ok")
    )
    return raw_scans.select("*", parsed_times).select(
        *raw_scans.columns, reason.alias("reason")
    )


def count_reasons(validated_scans: DataFrame) -> DataFrame:
    """Count total and distinct scans per store and reason, with their share of the store total."""
    counts = (
        validated_scans.groupBy(
            "store", "reason", "mac", "first_seen", "last_seen", "power"
        )
        .agg(F.count("*").alias("copies"))
        .groupBy("store", "reason")
        .agg(F.sum("copies").alias("scans"), F.count("*").alias("distinct_scans"))
    )
    store_total = F.sum("scans").over(Window.partitionBy("store"))
    return counts.withColumn("share", F.col("scans") / store_total)


def count_address_variants(normalized_scans: DataFrame) -> DataFrame:
    """Count scans without a usable ``address``, raw MAC variants and distinct devices per store."""
    address = F.col("address")
    is_device = address != NORMALIZED_PLACEHOLDER_MAC
    address_counts = normalized_scans.groupBy("store", "address").agg(
        F.count("*").alias("scans"),
        F.count_distinct(F.when(is_device, F.col("mac"))).alias("spellings"),
    )
    return address_counts.groupBy("store").agg(
        sum_if(address.isNull(), "scans").alias("invalid_scans"),
        sum_if(~is_device, "scans").alias("blank_scans"),
        F.sum("spellings").alias("spellings"),
        F.count_if(is_device).alias("devices"),
        F.count_if(is_device & is_randomized_mac(address)).alias("private_devices"),
    )


def audit_folders(history: DataFrame) -> DataFrame:
    """Count files, duplicate visits and invalid visits per daily partition of the text history."""
    partition_cols = ["store", "dt"]
    file_stats = history.groupBy(partition_cols).agg(
        F.count_if(is_side_file()).alias("side_rows"),
        F.count_if(~is_side_file()).alias("visits"),
        F.count_distinct(F.when(~is_side_file(), F.col("file_path"))).alias(
            "data_files"
        ),
    )
    issue_counts = (
        parse_timestamps(history.filter(~is_side_file()))
        .groupBy(*partition_cols, "mac")
        .agg(
            (F.count("*") - 1).alias("surplus"),
            F.count_if(~is_within_visit_day()).alias("damaged"),
        )
        .groupBy(partition_cols)
        .agg(
            F.sum("surplus").alias("surplus_visits"),
            F.sum("damaged").alias("damaged_visits"),
        )
    )
    needs_repair = F.col("surplus_visits") + F.col("damaged_visits") > 0
    return fill_missing(file_stats, issue_counts, partition_cols).withColumn(
        "needs_repair", needs_repair
    )


def find_missing_days(
    visits: DataFrame,
    listed: DataFrame,
    start_date: datetime.date,
    end_date: datetime.date,
) -> DataFrame:
    """Find each listed store's gaps (consecutive missing days) in the inclusive date range."""
    observed_days = (
        visits.filter(F.col("dt").between(start_date, end_date))
        .select("store", "dt")
        .distinct()
    )
    end_sentinels = listed.select("store", F.date_add(F.lit(end_date), 1).alias("dt"))
    previous_day = F.lag("dt").over(Window.partitionBy("store").orderBy("dt"))
    gaps = (
        filter_listed_stores(observed_days, listed)
        .unionByName(end_sentinels)
        .select(
            "store",
            F.coalesce(F.date_add(previous_day, 1), F.lit(start_date)).alias(
                "gap_start"
            ),
            F.date_sub("dt", 1).alias("gap_end"),
        )
    )
    return gaps.withColumn("days", F.datediff("gap_end", "gap_start") + 1).filter(
        F.col("days") > 0
    )


def misses_daily_run(day: Column | str) -> Column:
    """Return whether a scan arrived too late for the daily report on the given day."""
    return F.col("received_at") >= at_hour(F.date_add(day, 1), DAILY_RUN_HOUR)


def build_visits_with_lateness(scans: DataFrame) -> DataFrame:
    """Compact scans into visits, adding ``late_scans`` and the times seen by the daily job."""
    return compact(
        filter_same_day_scans(scans).withColumn("late", misses_daily_run("dt")),
        F.count_if("late").alias("late_scans"),
        F.min(F.when(~F.col("late"), F.col("first_seen"))).alias("reported_first"),
        F.max(F.when(~F.col("late"), F.col("last_seen"))).alias("reported_last"),
    )


def compute_restated_days(visits: DataFrame) -> DataFrame:
    """Compute reported and final metrics for days with late-arriving scans.

    ``visits`` is the output of :func:`build_visits_with_lateness`.
    """
    was_reported = F.col("mac").isNotNull() & F.col("reported_first").isNotNull()
    daily_metrics = visits.groupBy("store", "dt").agg(
        F.sum("late_scans").alias("late_scans"),
        F.count_if(was_reported).alias("reported_devices"),
        F.count("mac").alias("final_devices"),
        F.avg(minutes_between("reported_first", "reported_last")).alias(
            "reported_duration"
        ),
        F.avg(visit_minutes()).alias("final_duration"),
    )
    return daily_metrics.filter(F.col("late_scans") > 0)
