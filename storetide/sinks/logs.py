"""Parquet tables that streams append to, one micro-batch at a time.

Each row is stored with its batch ID. A batch replayed after a restart sees the same earlier
batches and replaces its own rows, which gives exactly-once semantics.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetide import filesystem
from storetide.session import cached, repartition_by_key
from storetide.sinks.tables import (
    SMALL_FILES,
    PartitionedTable,
    cluster_for_write,
    collect_partition_values,
    semi_join,
    anti_join,
)

Reducer = Callable[[DataFrame], DataFrame]

BATCHES_PER_FOLDER = 1024
# Marks the files appended since their partition was created or last compacted.
DELTA_FILE_PREFIX = "added-"


def make_latest_reducer(*keys: str) -> Reducer:
    """Build a reducer that keeps the row with the latest batch ID for each key."""

    def keep_latest(df: DataFrame) -> DataFrame:
        latest_values = (
            F.max_by(name, "batch").alias(name)
            for name in df.columns
            if name not in keys
        )
        return repartition_by_key(df, list(keys)).groupBy(*keys).agg(*latest_values)

    return keep_latest


def make_sum_reducer(value_col: str) -> Reducer:
    """Build a reducer that sums ``value_col`` by the other data columns and drops zero totals."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        keys = df.drop(value_col, "batch").columns
        grouped = repartition_by_key(df, keys).groupBy(keys)
        total = F.sum(value_col).cast(df.schema[value_col].dataType).alias(value_col)
        return grouped.agg(total, F.max("batch").alias("batch")).filter(
            F.col(value_col) != 0
        )

    return sum_by_key


class AppendLog:
    """A log in which each batch appends files to ``table`` without rewriting existing data.

    A partition is compacted only when its delta file count exceeds both its base file count and
    ``SMALL_FILES``. Compaction also applies the optional ``fold`` reducer to merge rows across
    batches.
    """

    def __init__(
        self, table: PartitionedTable, columns: list[str], fold: Reducer | None
    ):
        self.table, self.columns = table, columns
        self._fold = fold or (lambda df: df)
        self._arriving = f"{table.path}.arriving"
        self._last_batch = f"{table.path}.last_batch"

    def read(self) -> DataFrame:
        """Read all rows and apply the reducer."""
        return self._fold(self.table.read()).select(self.columns)

    def _is_cluttered(self, partition: str) -> bool:
        is_delta = [
            name.startswith(DELTA_FILE_PREFIX)
            for name in self.table.file_sizes(partition)
        ]
        return is_delta.count(True) > max(SMALL_FILES, is_delta.count(False))

    def _add(self, df: DataFrame, batch_id: int) -> list[str]:
        table, spark = self.table, self.table.spark
        batch_df = df.withColumn("batch", F.lit(batch_id).cast("long"))
        writer = batch_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(table.by).parquet(self._arriving)
        partitions = filesystem.list_partition_values(spark, self._arriving, table.by)

        last_batch_id, _, last_partitions = filesystem.read_marker(
            spark, self._last_batch
        ).partition(":")
        if last_batch_id == str(batch_id):
            table.rewrite(
                last_partitions.split(),
                lambda existing_df: existing_df.filter(F.col("batch") != batch_id),
            )
        table.recover()
        existing_partitions = set(table.partitions()).intersection(partitions)
        table.rewrite(
            sorted(filter(self._is_cluttered, existing_partitions)), self._fold
        )

        filesystem.write_marker(
            spark, self._last_batch, f"{batch_id}:{' '.join(partitions)}"
        )
        filesystem.ensure_directory(spark, table.path)
        for value in partitions:
            source, target = (
                f"{root}/{table.by}={value}" for root in (self._arriving, table.path)
            )
            if value in existing_partitions:
                filesystem.move_files(spark, source, target, DELTA_FILE_PREFIX)
            else:
                filesystem.move(spark, source, target)
        return partitions


class BatchLog(AppendLog):
    """A log partitioned by batch ID range, for output and for state only recent batches need."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, fold: Reducer | None = None
    ):
        table = PartitionedTable(
            spark, path, f"{schema}, batch bigint, part bigint", by="part"
        )
        super().__init__(table, table.columns[:-2], fold)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""
        partition_col = F.lit(batch_id // BATCHES_PER_FOLDER).alias("part")
        self._add(df.select(*self.columns, partition_col), batch_id)

    def since(self, batch_id: int) -> DataFrame:
        """Read the rows from ``batch_id`` onward, including the ``batch`` column."""
        self.table.recover()
        first_part = batch_id // BATCHES_PER_FOLDER
        recent_df = self.table.read(
            part for part in self.table.partitions() if int(part) >= first_part
        )
        return recent_df.filter(F.col("batch") >= batch_id).drop("part")

    def of_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by the given batch."""
        return self.since(batch_id).filter(F.col("batch") == batch_id).drop("batch")


class DayLog(AppendLog):
    """A log partitioned by ``dt``, for streams that must retain every day's state indefinitely.

    Scans can arrive arbitrarily late, so no watermark could safely evict rows from a state store.
    In this log, old partitions add no processing cost until a batch contains a scan for them.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, fold: Reducer | None = None
    ):
        table = PartitionedTable(spark, path, f"{schema}, batch bigint")
        super().__init__(table, table.columns[:-1], fold)

    def write(self, df: DataFrame, batch_id: int) -> list[str]:
        """Write one micro-batch and return the affected days."""
        return self._add(cluster_for_write(df.select(self.columns), "dt"), batch_id)

    def write_unseen(self, df: DataFrame, keys: list[str], batch_id: int) -> list[str]:
        """Write the rows whose key is absent from earlier batches and return the affected days."""
        with cached(df):
            existing_df = semi_join(
                self.before(batch_id, collect_partition_values(df)), df, keys
            )
            return self.write(anti_join(df, existing_df, keys), batch_id)

    def days(self) -> list[str]:
        """Return the sorted date partition values."""
        self.table.recover()
        return self.table.partitions()

    def of_days(self, days: Iterable[str]) -> DataFrame:
        """Read the rows for the given days, including the ``batch`` column."""
        self.table.recover()
        return self.table.read(days)

    def of_batch(self, batch_id: int, days: Iterable[str]) -> DataFrame:
        """Read the rows written by the current batch for the given days."""
        return self.of_days(days).filter(F.col("batch") == batch_id).drop("batch")

    def before(self, batch_id: int, days: Iterable[str]) -> DataFrame:
        """Read the rows written before ``batch_id`` for the given days."""
        return self.of_days(days).filter(F.col("batch") < batch_id).drop("batch")
