"""Parquet tables whose interrupted writes can be retried without losing or duplicating rows.

Each table expects one writer at a time.
"""

import hashlib
from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storetide import filesystem
from storetide.functions.columns import null_safe_join_condition
from storetide.session import FILE_ROWS, setting, repartition_by_key

# Number of small files a partition can accumulate before it is worth compacting.
SMALL_FILES = 32
MAX_PUSHDOWN_STORES = 200
MAX_OPEN_FILES = 16


def make_table_name(kind: str, path: str) -> str:
    """Build a unique table name from ``kind`` and a hash of ``path``."""
    return f"{kind}_{hashlib.sha256(path.encode()).hexdigest()[:12]}"


def sql_text(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    return left.alias("rows").join(
        right.alias("others"), null_safe_join_condition("rows", "others", keys), how
    )


def semi_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows of ``left`` whose join key is in ``right``, using null-safe equality.

    Spark broadcasts the keys if they are small enough, which avoids shuffling ``left``.
    """
    return _null_safe_join(left, right.select(keys), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows of ``left`` whose join key is not in ``right``, using null-safe equality."""
    return _null_safe_join(left, right.select(keys), keys, "left_anti")


def filter_to_matching_stores(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the stores in ``reference_df``, using predicate pushdown for short lists."""
    stores = reference_df.select("store").distinct()
    store_names = [row.store for row in stores.limit(MAX_PUSHDOWN_STORES + 1).collect()]
    if len(store_names) > MAX_PUSHDOWN_STORES:
        return semi_join(df, stores, ["store"])
    return df.filter(F.col("store").isin(store_names))


def collect_partition_values(df: DataFrame, column: str = "dt") -> list[str]:
    """Collect a partition column's distinct values, such as days or buckets, as sorted strings."""
    values = df.select(column).distinct().select(F.col(column).cast("string"))
    return sorted(row[0] for row in values.collect())


def cluster_for_write(df: DataFrame, *by: str) -> DataFrame:
    """Rebalance ``df`` for a partitioned write, sorting each partition by store if present.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    sort_cols = [name for name in (*by, "store") if name in df.columns]
    return df.hint("rebalance", *by).sortWithinPartitions(*sort_cols)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let each task write to several output partitions concurrently.

    By default a task buffers and sorts all its rows, just to write one partition at a time.
    """
    return setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES)
    )


def overwrite_partitions(df: DataFrame, path: str, *by: str) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    writer = cluster_for_write(df, *by).write.mode("overwrite").partitionBy(*by)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)


class Table:
    """A Parquet table with a fixed schema, which reads as empty until it is written."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.columns = self.schema.fieldNames()

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return filesystem.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._load([self.path] if self.exists() else [], self.schema)

    def _load(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(*null_cols).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(schema.fieldNames())

    def _folders(self, column: str, values: Iterable[str]) -> list[str]:
        existing = set(filesystem.list_partition_values(self.spark, self.path, column))
        return [
            f"{self.path}/{column}={value}"
            for value in sorted(existing.intersection(values))
        ]


class KeyLedger(Table):
    """An append-only table with one row per key, such as a record of completed runs."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: list[str] | None = None
    ):
        super().__init__(spark, path, schema)
        self.keys = keys or self.columns

    def read(self) -> DataFrame:
        """Read and deduplicate by key, as an append may also commit a killed append's files."""
        return repartition_by_key(super().read(), self.keys).dropDuplicates(self.keys)

    def unrecorded(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the ledger."""
        if not self.exists():
            return df
        return anti_join(df, semi_join(super().read(), df, self.keys), self.keys)

    def record(self, df: DataFrame) -> None:
        """Append the distinct rows of ``df`` whose key is not in the ledger."""
        new_df = self.unrecorded(df.select(self.columns).distinct())
        if not (self.exists() and new_df.isEmpty()):
            new_df.write.mode("append").option("maxRecordsPerFile", FILE_ROWS).parquet(
                self.path
            )


class PartitionedTable(Table):
    """A table partitioned by day, week or bucket, and sorted by store within each file.

    Partitioning by store as well would create millions of tiny files; sorting lets readers use
    Parquet statistics to skip other stores instead.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType, by: str = "dt"
    ):
        super().__init__(spark, path, schema)
        self.by = by
        self._staged = Table(spark, f"{path}.staged", self.schema)
        self._rewriting = f"{path}.rewriting"

    def partitions(self) -> list[str]:
        """Return the existing partition values as sorted strings."""
        return filesystem.list_partition_values(self.spark, self.path, self.by)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions without listing the files of the others."""
        if partitions is None:
            return super().read()
        selected = sorted(partitions)
        df = self._load(self._folders(self.by, selected), self.schema)
        return (
            df.filter(f"{self.by} IN ({', '.join(map(sql_text, selected))})")
            if selected
            else df
        )

    def file_sizes(self, partition: str) -> dict[str, int]:
        """Return the size in bytes of each file in a partition, keyed by file name."""
        return filesystem.file_sizes(self.spark, f"{self.path}/{self.by}={partition}")

    def _write(self, df: DataFrame, replacing: bool) -> None:
        if replacing:
            overwrite_partitions(df.select(self.columns), self.path, self.by)
        else:
            writer = cluster_for_write(df.select(self.columns), self.by).write.mode(
                "append"
            )
            writer.partitionBy(self.by).parquet(self.path)

    def clear(self, partitions: Iterable[str] | None = None) -> None:
        """Truncate the given partitions, or the whole table by default."""
        for path in (
            [self.path] if partitions is None else self._folders(self.by, partitions)
        ):
            writer = (
                self._load([], self.schema).write.mode("overwrite").partitionBy(self.by)
            )
            writer.option("partitionOverwriteMode", "static").parquet(path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which must not read from this table."""
        self.recover()
        self._write(df, replacing=True)

    def append(self, df: DataFrame) -> None:
        """Append the rows of ``df`` to their partitions."""
        self.recover()
        self._write(df, replacing=False)

    def replace(self, partitions: list[str], keys: DataFrame, df: DataFrame) -> None:
        """Delete the rows matching ``keys`` from the given partitions and insert ``df``."""
        self.recover()
        if not self._folders(self.by, partitions):
            self.overwrite(df)
            return

        def replace_matching_rows(existing_df: DataFrame) -> DataFrame:
            return anti_join(existing_df, keys, keys.columns).unionByName(
                df.select(self.columns)
            )

        self.rewrite(partitions, replace_matching_rows)

    def rewrite(
        self, partitions: list[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the given partitions by applying ``transform`` to their rows.

        Spark deletes the old partition directory before moving in the new one, and a failure in
        between would lose the only copy. The new rows are therefore staged next to the table first.
        """
        self.recover()
        if partitions:
            transformed_df = transform(self.read(partitions)).select(self.columns)
            transformed_df.write.mode("overwrite").parquet(self._staged.path)
            filesystem.write_marker(self.spark, self._rewriting, " ".join(partitions))
            self._publish_staged(partitions)

    def recover(self) -> None:
        """Complete an interrupted rewrite. Writers call this before reading the table."""
        if partitions := filesystem.read_marker(self.spark, self._rewriting).split():
            self._publish_staged(partitions)

    def _publish_staged(self, partitions: list[str]) -> None:
        staged_df = self._staged.read()
        self._write(staged_df, replacing=True)
        self.clear(
            set(partitions).difference(collect_partition_values(staged_df, self.by))
        )
        filesystem.write_marker(self.spark, self._rewriting, "")
