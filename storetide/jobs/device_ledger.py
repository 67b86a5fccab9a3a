"""The device ledger: the first and last day each MAC address was seen at each store.

It supports all-time crossover queries without scanning the full history. A day's addresses span
all buckets, so upserts use merge-on-read to avoid a rewrite: new or extended date ranges are
appended and then merged at read time. :func:`compact_ledger` periodically merges them on disk.
"""

import zlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storetide.session import get_task_count
from storetide.sinks.upserts import BucketedTable
from storetide.sinks.warehouse import Warehouse

LEDGER_SCHEMA = "store string, mac string, first_day date, last_day date"
LEDGER_KEY = ["store", "mac"]
# Each upsert adds a file to each bucket. Exceeding this threshold triggers compaction.
FILES_PER_BUCKET = 16
RECORDED_DAYS_MARKER = "visit_days_in_ledger"


def ledger_table(warehouse: Warehouse, buckets: int | None = None) -> BucketedTable:
    """Return the ledger table. A new one uses ``buckets`` (default: shuffle partition count)."""
    spark = warehouse.spark
    path = warehouse.path("device_ledger")
    return BucketedTable(
        spark, path, LEDGER_SCHEMA, LEDGER_KEY, buckets or get_task_count(spark)
    )


def _aggregate_date_ranges(
    entries: DataFrame, start_col: str = "first_day", end_col: str = "last_day"
) -> DataFrame:
    return entries.groupBy(LEDGER_KEY).agg(
        F.min(start_col).alias("first_day"), F.max(end_col).alias("last_day")
    )


def find_new_entries(ledger: DataFrame, sightings: DataFrame) -> DataFrame:
    """Aggregate (store, mac, dt) rows into date ranges, excluding those the ledger covers."""
    candidates = _aggregate_date_ranges(
        sightings.filter(F.col("mac").isNotNull()), "dt", "dt"
    )
    is_covered = [
        *(candidates[key] == ledger[key] for key in LEDGER_KEY),
        ledger.first_day <= candidates.first_day,
        ledger.last_day >= candidates.last_day,
    ]
    return candidates.join(ledger, is_covered, "left_anti")


def record_sightings(
    warehouse: Warehouse, sightings: DataFrame, buckets: int | None = None
) -> None:
    """Upsert (store, mac, dt) rows. Only the input is shuffled, to match the ledger's bucketing."""
    table = ledger_table(warehouse, buckets)
    table.recover()
    table.append(table.with_part(find_new_entries(table.read(), sightings)))
    file_count = sum(
        len(table.file_sizes(partition)) for partition in table.partitions()
    )
    if file_count > FILES_PER_BUCKET * table.buckets:
        compact_ledger(warehouse)


def sync_ledger_from_visits(warehouse: Warehouse) -> DataFrame:
    """Upsert new and rewritten visit partitions into the ledger, and return its entries."""
    visits = warehouse.visits
    visits.recover()
    warehouse.refresh()
    files_by_day = {
        day: " ".join(sorted(visits.file_sizes(day))) for day in visits.partitions()
    }
    day_by_version = {
        f"{day}:{zlib.crc32(names.encode())}": day
        for day, names in files_by_day.items()
    }
    if (
        new_versions := day_by_version.keys()
        - warehouse.progress(RECORDED_DAYS_MARKER).split()
    ):
        record_sightings(
            warehouse, visits.read(day_by_version[version] for version in new_versions)
        )
        warehouse.note_progress(RECORDED_DAYS_MARKER, " ".join(day_by_version))
    return ledger_table(warehouse).read()


def compact_ledger(warehouse: Warehouse) -> None:
    """Compact the ledger to one entry per store and MAC address, one partition at a time."""
    table = ledger_table(warehouse)
    table.recover()
    for partition in table.partitions():
        table.rewrite(
            [partition],
            lambda entries: table.with_part(_aggregate_date_ranges(entries)),
        )


def read_ledger(warehouse: Warehouse) -> DataFrame:
    """Return one row per store and MAC address, with the count of ``other_stores`` that saw it."""
    entries = _aggregate_date_ranges(ledger_table(warehouse).read())
    return entries.withColumn(
        "other_stores", F.count("*").over(Window.partitionBy("mac")) - 1
    )
