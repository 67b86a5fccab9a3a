"""General helpers for building column expressions."""

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive expressions for a ``select`` so each is evaluated only once per row.

    Spark inlines a plain projection into every filter that references it, which would parse the
    same text several times. A single-row generator prevents this while still allowing predicate
    pushdown on other columns.
    """
    return F.inline(
        F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
    )


def null_safe_join_condition(left: str, right: str, join_keys: Iterable[str]) -> Column:
    """Build a null-safe equality condition on the join keys of two aliased DataFrames."""
    conditions = (
        F.col(f"{left}.{key}").eqNullSafe(F.col(f"{right}.{key}")) for key in join_keys
    )
    return functools.reduce(operator.and_, conditions)


def ordered_pair(first: str, second: str) -> list[Column]:
    """Return both columns under their original names, with the smaller value in the first."""
    return [
        F.least(first, second).alias(first),
        F.greatest(first, second).alias(second),
    ]
