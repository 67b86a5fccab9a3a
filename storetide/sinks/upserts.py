"""Tables whose upsert cost is roughly proportional to the number of new rows."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetide import filesystem
from storetide.sinks.tables import (
    SMALL_FILES,
    PartitionedTable,
    make_table_name,
    sql_text,
)

# Compact a date partition once its pending data reaches this fraction of its base size. This limits
# write amplification to a few times the partition size.
MAX_PENDING_RATIO = 0.25
NUM_PARTITIONS = 8


class MergingTable(PartitionedTable):
    """A date-partitioned, merge-on-read table that stages small upserts in a separate table.

    ``merge`` reduces each key's rows to one and must tolerate duplicate rows. Any write other than
    an upsert first compacts all pending rows into the base table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self._merge = merge
        self._settled = PartitionedTable(spark, path, self.schema)
        self._waiting = PartitionedTable(spark, f"{path}.waiting", self.schema)

    def _waiting_days(self) -> list[str]:
        return list(filter(self._waiting.file_sizes, self._waiting.partitions()))

    def _merged(self, days: list[str]) -> DataFrame:
        return self._merge(
            self._settled.read(days).unionByName(self._waiting.read(days))
        )

    def _is_due(self, day: str) -> bool:
        pending_sizes, base_sizes = (
            t.file_sizes(day).values() for t in (self._waiting, self._settled)
        )
        has_too_many_files = len(pending_sizes) > max(SMALL_FILES, len(base_sizes))
        return has_too_many_files or sum(pending_sizes) >= MAX_PENDING_RATIO * sum(
            base_sizes
        )

    def _fold(self, days: list[str]) -> None:
        self._settled.rewrite(days, lambda _: self._merged(days))
        if days:
            self._waiting.clear(None if days == self._waiting_days() else days)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given date partitions (all by default), merging in pending upserts."""
        selected = None if partitions is None else set(partitions)
        days = [
            day for day in self._waiting_days() if selected is None or day in selected
        ]
        df = self._settled.read(selected)
        return (
            df.filter(~F.col("dt").isin(days)).unionByName(self._merged(days))
            if days
            else df
        )

    def upsert(self, df: DataFrame) -> None:
        """Stage the rows and rewrite only the partitions that are due for compaction."""
        self._settled.recover()
        filesystem.ensure_directory(self.spark, self.path)
        self._waiting.append(df)
        self._fold(list(filter(self._is_due, self._waiting_days())))

    def recover(self) -> None:
        """Complete any interrupted rewrite and compact all pending upserts."""
        self._fold(self._waiting_days())


class BucketedTable(PartitionedTable):
    """A catalog table bucketed by ``keys``, so joins and aggregations on them do not shuffle it.

    Buckets are distributed across a few ``part`` partitions, which can be rewritten independently.
    The first write fixes the bucket count, after which ``buckets`` is ignored.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: list[str], buckets: int
    ):
        super().__init__(spark, path, f"{schema}, part int", by="part")
        self._keys = keys
        self._name = make_table_name("bucketed", path)
        self._fixed_buckets = f"{path}.buckets"
        self.buckets = int(
            filesystem.read_marker(spark, self._fixed_buckets) or buckets
        )

    def _in_catalog(self) -> str:
        if not self.spark.catalog.tableExists(self._name):
            filesystem.ensure_directory(self.spark, self.path)
            self.spark.sql(
                f"CREATE TABLE {self._name} ({self.schema.toDDL()}) USING parquet "
                "OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (part) "
                f"CLUSTERED BY ({', '.join(self._keys)}) INTO {self.buckets} BUCKETS "
                f"LOCATION {sql_text(self.path)}"
            )
            partition_specs = " ".join(
                f"PARTITION (part={part})" for part in range(NUM_PARTITIONS)
            )
            self.spark.sql(
                f"ALTER TABLE {self._name} ADD IF NOT EXISTS {partition_specs}"
            )
        self.spark.catalog.refreshTable(self._name)
        return self._name

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default)."""
        df = self.spark.table(self._in_catalog()) if self.exists() else super().read()
        return (
            df if partitions is None else df.filter(df.part.isin(*map(int, partitions)))
        )

    def with_part(self, df: DataFrame) -> DataFrame:
        """Add the ``part`` partition column, derived from each row's bucket."""
        bucket = F.pmod(F.hash(*self._keys), F.lit(self.buckets))
        return df.withColumn("part", bucket % NUM_PARTITIONS)

    def _write(self, df: DataFrame, replacing: bool) -> None:
        if not self.exists():
            filesystem.write_marker(self.spark, self._fixed_buckets, str(self.buckets))
        bucketed_df = df.select(self.columns).repartition(self.buckets, *self._keys)
        bucketed_df.write.insertInto(self._in_catalog(), overwrite=replacing)
