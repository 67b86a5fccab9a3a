"""Exact percentiles from histograms, which stay small regardless of a group's row count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_ranks(histogram: DataFrame, value_col: str, *group_cols: str) -> DataFrame:
    """Add each group's cumulative and total sums of ``times`` for :func:`exact_percentile`."""
    group_window = Window.partitionBy(*group_cols)
    row_count = F.sum("times")
    return histogram.withColumns(
        {
            "rows_up_to": row_count.over(group_window.orderBy(value_col)),
            "rows_in_all": row_count.over(group_window),
        }
    )


def exact_percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value with at least ``percent`` of its group's rows at or below it."""
    return F.min(
        F.when(
            F.col("rows_up_to") * 100 >= F.col("rows_in_all") * percent,
            F.col(value_col),
        )
    )
