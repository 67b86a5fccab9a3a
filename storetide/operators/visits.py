"""Build visits from scans.

A *scan* is a single sensor record: a MAC address with first-seen and last-seen timestamps. A
*visit* aggregates the scans for one store, address and day. Addresses are compared without
normalization, and scans with a null address form a single visit per store and day.
"""

import datetime
import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from storetide.functions.addresses import is_device_mac
from storetide.functions.columns import evaluate_once, null_safe_join_condition
from storetide.functions.times import date_of, minutes_between, parse_timestamp

VISIT_KEY = ["store", "mac", "dt"]
TIME_COLUMNS = ["first_seen", "last_seen"]


def _is_string_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def parse_timestamps(
    df: DataFrame, time_columns: list[str] = TIME_COLUMNS
) -> DataFrame:
    """Parse ``time_columns`` as timestamps if they are strings. Invalid values become null."""
    if not _is_string_column(df, time_columns[0]):
        return df
    other_columns = [name for name in df.columns if name not in time_columns]
    parsed = evaluate_once(**{name: parse_timestamp(name) for name in time_columns})
    return df.select(*other_columns, parsed).select(df.columns)


def filter_by_arrival_month(visits: DataFrame, months: list[int]) -> DataFrame:
    """Return visits that start in the given months of any year.

    String timestamps are prefiltered by substring to avoid parsing rows from other months.
    """
    if _is_string_column(visits, "first_seen"):
        month_filters = (
            F.col("first_seen").contains(f"-{month:02}-") for month in months
        )
        visits = visits.filter(
            functools.reduce(operator.or_, month_filters, F.lit(False))
        )
    return parse_timestamps(visits).filter(F.month("first_seen").isin(months))


def has_unreadable_time() -> Column:
    """Return true if a raw scan's ``first_seen`` or ``last_seen`` cannot be parsed."""
    return (
        parse_timestamp("first_seen").isNull() | parse_timestamp("last_seen").isNull()
    )


def visit_minutes() -> Column:
    """Return the visit duration in whole minutes, negative if the timestamps are reversed."""
    return minutes_between("first_seen", "last_seen")


def is_within_visit_day(
    first_seen: str = "first_seen", last_seen: str = "last_seen"
) -> Column:
    """Return true if both timestamps of a stored visit fall on ``dt``, else false (never null)."""
    is_on_visit_day = (date_of(first_seen) == F.col("dt")) & (
        date_of(last_seen) == F.col("dt")
    )
    return F.coalesce(is_on_visit_day, F.lit(False))


def received_within(max_delay: datetime.timedelta) -> Column:
    """Return true if a scan was received between ``last_seen`` and ``max_delay`` after it."""
    return F.col("received_at").between(
        F.col("last_seen"), F.col("last_seen") + F.lit(max_delay)
    )


def filter_same_day_scans(scans: DataFrame) -> DataFrame:
    """Return scans that start and end on the same date, adding that date as ``dt``."""
    dated = scans.withColumn("dt", date_of("first_seen"))
    return dated.filter(date_of("last_seen") == F.col("dt"))


def filter_valid_device_spans(df: DataFrame) -> DataFrame:
    """Return scans or visits with a valid device MAC and non-null, correctly ordered timestamps."""
    return df.filter(is_device_mac() & (F.col("first_seen") <= F.col("last_seen")))


def compact(dated: DataFrame, *extras: Column) -> DataFrame:
    """Aggregate rows into one visit per store, MAC address and ``dt``.

    Takes the earliest start, latest end and lowest power. This is idempotent and order-independent,
    so visits can be compacted again with new scans. ``extras`` are additional aggregate
    expressions over each visit's scans.
    """
    return dated.groupBy(VISIT_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("power").alias("power"),
        *extras,
    )


def get_dropped_scans(raw_scans: DataFrame) -> DataFrame:
    """Return the raw scans excluded from visits, with their original values and a ``reason``."""
    dates = evaluate_once(
        first_day=date_of(parse_timestamp("first_seen")),
        last_day=date_of(parse_timestamp("last_seen")),
    )
    is_same_day = F.col("first_day") == F.col("last_day")
    reason = F.when(is_same_day.isNull(), "bad_time").when(
        ~is_same_day, "crosses_midnight"
    )
    labeled_scans = raw_scans.select("*", dates).select(
        *raw_scans.columns, reason.alias("reason")
    )
    return labeled_scans.filter(F.col("reason").isNotNull())


def compute_visit_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the visits that upserting ``incoming`` would add or change, with their merged values.

    ``change`` is ``inserted`` or ``updated``. Both inputs must be compacted.
    """
    joined = incoming.alias("new").join(
        existing.alias("old"), null_safe_join_condition("new", "old", VISIT_KEY), "left"
    )
    merge_exprs = {
        "first_seen": F.least("new.first_seen", "old.first_seen"),
        "last_seen": F.greatest("new.last_seen", "old.last_seen"),
        "power": F.least("new.power", "old.power"),
    }
    merged_values = [expr.alias(name) for name, expr in merge_exprs.items()]
    old_values = F.struct(*(f"old.{name}" for name in merge_exprs))
    change_type = F.when(F.col("old.dt").isNull(), "inserted").otherwise("updated")
    return joined.filter(F.struct(*merged_values) != old_values).select(
        *(f"new.{key}" for key in VISIT_KEY),
        *merged_values,
        change_type.alias("change"),
    )


def count_daily_devices(visits: DataFrame) -> DataFrame:
    """Count distinct valid devices per store and day, returning columns store, dt and devices."""
    by_day = visits.filter(is_device_mac()).groupBy("store", "dt")
    return by_day.agg(F.count_distinct("mac").alias("devices"))


def latest_day(visits: DataFrame) -> Column:
    """Return the latest date with a valid device at any store, as a scalar subquery."""
    return visits.filter(is_device_mac()).agg(F.max("dt")).scalar()
