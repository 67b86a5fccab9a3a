"""Training data preparation for MLlib."""

import contextlib
import math
from collections.abc import Iterator

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetide.session import cached, materialize

ROWS_PER_TASK = 100_000


def as_vector(*features: Column | str) -> Column:
    """Assemble the features into an MLlib vector.

    Null becomes 0, since Spark may build the vector even for rows that a filter then drops.
    """
    return array_to_vector(F.array(*map(F.zeroifnull, features)).cast("array<double>"))


@contextlib.contextmanager
def training_set(examples: DataFrame, *keys: str) -> Iterator[tuple[DataFrame, int]]:
    """Yield the examples, cached for iterative fitting, and their row count.

    MLlib's random draws depend on partitioning and row order. Both are determined by ``keys``,
    which must be unique, so a fit is reproducible regardless of the cluster or input partitioning.
    """
    materialized = materialize(examples)
    row_count = materialized.count()
    num_partitions = max(1, math.ceil(row_count / ROWS_PER_TASK))
    with cached(
        materialized.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    ) as partitioned:
        yield partitioned, row_count
