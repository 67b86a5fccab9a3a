"""The warehouse directory that holds all job output."""

import contextlib
import itertools
import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storetide import filesystem
from storetide.operators.visits import compact
from storetide.session import run_in_parallel, configure_file_listing, make_unique_path
from storetide.sinks.logs import BatchLog, DayLog, Reducer
from storetide.sinks.tables import (
    KeyLedger,
    PartitionedTable,
    Table,
    make_table_name,
    sql_text,
)
from storetide.sinks.upserts import MergingTable

VISIT_SCHEMA = (
    "store string, mac string, dt date, first_seen timestamp_ntz, last_seen timestamp_ntz, "
    "power int"
)
SCAN_SCHEMA = f"{VISIT_SCHEMA}, received_at timestamp_ntz, file_path string"
DAYS_PER_STATEMENT = 500


class Warehouse:
    """Provides access to the tables under one root and registers the visit table in the catalog.

    ``visit_table`` is the catalog name for querying visits with SQL. By default it is derived
    from the root, so names never collide between warehouses.
    """

    def __init__(self, spark: SparkSession, root: str, visit_table: str | None = None):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.visit_table = visit_table or make_table_name("visits", self.root)
        if not re.fullmatch(r"\w+(\.\w+){0,2}", self.visit_table):
            raise ValueError(f"not a table name: {self.visit_table!r}")
        configure_file_listing(spark)
        self.inbox = self.path("inbox")
        self.scans = self.day_log("scans", SCAN_SCHEMA)
        self.visits = MergingTable(spark, self.path("visits"), VISIT_SCHEMA, compact)
        self.visit_days = self.ledger("visit_days", "store string, dt date")
        self.expired_days = self.ledger("expired_days", "dt date")

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(spark, make_unique_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path of a table or directory in the warehouse."""
        return f"{self.root}/{name}"

    def partitioned(
        self, name: str, schema: str | StructType, partition_col: str = "dt"
    ) -> PartitionedTable:
        """Return a table that is overwritten one partition at a time."""
        return PartitionedTable(self.spark, self.path(name), schema, partition_col)

    def ledger(
        self, name: str, schema: str, keys: list[str] | None = None
    ) -> KeyLedger:
        """Return a table that records each key once."""
        return KeyLedger(self.spark, self.path(name), schema, keys)

    def batch_log(
        self, name: str, schema: str, reducer: Reducer | None = None
    ) -> BatchLog:
        """Return a table that a stream writes per micro-batch."""
        return BatchLog(self.spark, self.path(name), schema, reducer)

    def day_log(self, name: str, schema: str, reducer: Reducer | None = None) -> DayLog:
        """Return a table that a stream writes per micro-batch and reads back by day."""
        return DayLog(self.spark, self.path(name), schema, reducer)

    def save(self, name: str, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Overwrite an entire table with ``df`` and read it back."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_cols).parquet(self.path(name))
        return Table(self.spark, self.path(name), df.schema).read()

    def progress(self, job: str) -> str:
        """Return a job's latest progress marker, or an empty string if it has none."""
        return filesystem.read_marker(self.spark, self.path(f"progress/{job}"))

    def note_progress(self, job: str, marker: str) -> None:
        """Save a progress marker so the job can resume after an interruption."""
        filesystem.write_marker(self.spark, self.path(f"progress/{job}"), marker)

    def once(self, name: str, step: Callable[[], object]) -> None:
        """Run a warehouse setup step unless it has already completed."""
        if not self.progress(name):
            step()
            self.note_progress(name, "finished")

    @contextlib.contextmanager
    def counted_before(
        self, job: str, request: str, counts_df: DataFrame
    ) -> Iterator[DataFrame]:
        """Snapshot the counts of the data the block will delete, and yield the snapshot.

        If the block is interrupted, a retry of the same ``request`` reuses the original counts,
        because some of the data will already have been deleted.
        """
        if self.progress(job) != request:
            self.save(f"{job}_counts", counts_df)
            self.note_progress(job, request)
        yield Table(self.spark, self.path(f"{job}_counts"), counts_df.schema).read()
        self.note_progress(job, "")

    def register(self, store_days_df: DataFrame, days: list[str]) -> None:
        """Make store days visible to readers of the visit table, skipping any already registered.

        Adds one catalog partition for each of ``days``. There are too many (store, dt) pairs for
        the catalog, so they go in ``visit_days``, where they can be looked up without a table scan.
        """
        run_in_parallel(
            self.spark,
            lambda: self._catalog_days(days),
            lambda: self.visit_days.record(store_days_df),
        )

    def refresh(self) -> None:
        """Invalidate the visit table's cached file listing after files have been replaced."""
        if self.spark.catalog.tableExists(self.visit_table):
            self.spark.catalog.refreshTable(self.visit_table)

    def _catalog_days(self, days: list[str]) -> None:
        if not self.spark.catalog.tableExists(self.visit_table):
            filesystem.ensure_directory(self.spark, self.visits.path)
            self.spark.sql(
                f"CREATE TABLE {self.visit_table} ({VISIT_SCHEMA}) "
                f"USING parquet PARTITIONED BY (dt) LOCATION {sql_text(self.visits.path)}"
            )
            days = sorted({*days, *self.visits.partitions()})
        for day_batch in itertools.batched(days, DAYS_PER_STATEMENT):
            partition_specs = " ".join(f"PARTITION (dt='{day}')" for day in day_batch)
            self.spark.sql(
                f"ALTER TABLE {self.visit_table} ADD IF NOT EXISTS {partition_specs}"
            )
        self.refresh()
