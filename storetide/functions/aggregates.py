"""Aggregate expressions shared by several operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storetide.functions.columns import as_column


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching the condition; 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, as_column(value))), F.lit(0))


def most_frequent_label(label_col: str, count_col: str) -> Column:
    """Return the label with the highest count, breaking ties by the smallest label."""
    return F.min_by(label_col, F.struct(-F.col(count_col), label_col))


def count_distinct_days_in_month(day: Column | str) -> Column:
    """Count the distinct non-null dates in a group. All dates must fall in the same month.

    Uses a bitmask with one bit per day to avoid the extra shuffle of a distinct count.
    """
    day_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth(day))
    return F.coalesce(F.bit_count(F.bit_or(day_bit)), F.lit(0))
