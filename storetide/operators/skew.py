"""Join helpers that keep partitions balanced when join keys are skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetide.session import get_task_count

ROWS_PER_SALT = 64


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a many-to-many inner or left join, salting the hot keys.

    Adaptive query execution (AQE) detects skew by input size, so it misses keys where a few
    megabytes produce billions of matches. Each hot key's left rows are hashed into salt buckets of
    about ``rows_per_salt`` rows, and its right rows are replicated once per bucket. Other keys are
    not replicated.
    """
    salt_counts = left.groupBy(keys).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("salts")
    )
    hot_keys = salt_counts.filter(F.col("salts") > 1)
    num_salts = F.coalesce("salts", F.lit(1))
    salted_left = left.join(hot_keys, keys, "left").select(
        *left.columns, F.pmod(F.xxhash64(*left.columns), num_salts).alias("salt")
    )
    replicated_right = right.join(hot_keys, keys, "left").select(
        *right.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt")
    )
    salted_keys = [*keys, "salt"]
    num_partitions = get_task_count(left.sparkSession)
    partitioned_left, partitioned_right = (
        df.repartition(num_partitions, *salted_keys)
        for df in (salted_left, replicated_right)
    )
    return partitioned_left.join(
        partitioned_right.hint("merge"), salted_keys, how
    ).drop("salt")


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to an aggregate that has one row per key.

    Spark would otherwise run the join in the same stage as the aggregation, where AQE cannot split
    a hot key. Rebalancing the aggregate adds a shuffle boundary that allows the split.
    """
    return df.join(aggregate_df.hint("rebalance"), keys, how)
