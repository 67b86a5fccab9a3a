"""Sensor health checks for delivery delays, clock faults and duplicate uploads."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetide.functions.times import date_of, minutes_between
from storetide.operators.histograms import exact_percentile, with_ranks
from storetide.operators.quality import misses_daily_run
from storetide.operators.skew import join_aggregate
from storetide.session import materialize
from storetide.sources.locations import is_side_file

# Default maximum scan age on arrival. Older timestamps are attributed to a sensor clock reset.
MAX_AGE_DAYS = 365


def _with_clock_flags(scans: DataFrame, max_age_days: int) -> DataFrame:
    """Add the ``ahead`` and ``reset`` clock fault flags, which are null without a timestamp."""
    last_seen = F.col("last_seen")
    received_at = F.col("received_at")
    reset_cutoff = received_at - F.lit(datetime.timedelta(max_age_days))
    return scans.withColumns(
        {"ahead": last_seen > received_at, "reset": last_seen < reset_cutoff}
    )


def compute_delivery_delays(
    scans: DataFrame, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Compute exact delivery delay percentiles in minutes and the ``late_share`` per store.

    A scan is late if it misses the daily run for its day. The ``scans`` column counts those with a
    measurable delay. The rest are counted by reason: missing timestamp, clock ahead or clock reset.
    """
    exclusion_reasons = {
        "untimed_scans": F.col("last_seen").isNull(),
        "ahead_scans": F.col("ahead"),
        "reset_scans": F.col("reset"),
    }
    has_valid_clock = ~F.col("ahead") & ~F.col("reset")
    delay_minutes = F.when(
        has_valid_clock, minutes_between("last_seen", "received_at")
    ).alias("minutes")
    histogram = (
        _with_clock_flags(scans, max_age_days)
        .groupBy("store", delay_minutes)
        .agg(
            F.count_if(has_valid_clock).alias("times"),
            F.count_if(has_valid_clock & misses_daily_run(date_of("last_seen"))).alias(
                "late"
            ),
            *(
                F.count_if(condition).alias(name)
                for name, condition in exclusion_reasons.items()
            ),
        )
    )
    return (
        with_ranks(histogram, "minutes", "store")
        .groupBy("store")
        .agg(
            F.sum("times").alias("scans"),
            exact_percentile("minutes", 50).alias("median_minutes"),
            exact_percentile("minutes", 90).alias("p90_minutes"),
            exact_percentile("minutes", 99).alias("p99_minutes"),
            F.try_divide(F.sum("late"), F.sum("times")).alias("late_share"),
            *(F.sum(name).alias(name) for name in exclusion_reasons),
        )
    )


def find_clock_faults(scans: DataFrame, max_age_days: int = MAX_AGE_DAYS) -> DataFrame:
    """Find stores and receipt dates with future-dated or implausibly old scans.

    These scans create visits on days that are never reported and are missing from their actual day.
    """
    flagged_scans = _with_clock_flags(scans.dropna(subset="last_seen"), max_age_days)
    by_store_day = flagged_scans.groupBy("store", date_of("received_at").alias("dt"))
    counts = by_store_day.agg(
        F.count("*").alias("scans"),
        F.count_if("ahead").alias("ahead_scans"),
        F.count_if("reset").alias("reset_scans"),
    )
    faulty_count = F.col("ahead_scans") + F.col("reset_scans")
    return counts.filter(faulty_count > 0).withColumn(
        "faulty_share", faulty_count / F.col("scans")
    )


def find_duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Find uploads that duplicate a store's earlier file content and add the ``original_path``."""
    file_digests = materialize(
        uploads.filter(~is_side_file() & (F.col("body") != "")).select(
            "store", "file_path", "received_at", F.sha2("body", 256).alias("digest")
        )
    )
    dedup_key = ["store", "digest"]
    earliest_upload = F.min(F.struct("received_at", "file_path"))
    originals = file_digests.groupBy(dedup_key).agg(
        earliest_upload["file_path"].alias("original_path")
    )
    return (
        join_aggregate(file_digests, originals, dedup_key)
        .filter(F.col("file_path") != F.col("original_path"))
        .drop("digest")
    )
