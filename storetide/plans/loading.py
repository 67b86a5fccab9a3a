"""Queries that load the scan table, the visit table and the device ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetide.functions.columns import null_safe_join_condition
from storetide.jobs import device_ledger, scan_table, visit_table
from storetide.jobs.uploads import ingest_uploads
from storetide.operators.visits import (
    VISIT_KEY,
    filter_same_day_scans,
    parse_timestamps,
)
from storetide.plans.inputs import populate_inbox, stored_sightings, read_parsed_scans
from storetide.sinks.warehouse import Warehouse
from storetide.sources.feed import build_receipt_slices
from storetide.sources.tables import read_table
from storetide.sources.uploads import FIELDS
from storetide.sources.visit_folders import write_visit_folders
from storetide.streaming.uploads import get_bad_line_log


def scan_file_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the sensor uploads and return every line, marked as loaded or quarantined."""
    warehouse = warehouse or Warehouse.fresh(spark)
    ingest_uploads(warehouse, populate_inbox(warehouse, data_dir), header_by_name=True)
    loaded = (
        warehouse.scans.read()
        .dropna(subset="file_path")
        .withColumn("status", F.lit("ok"))
    )
    lines = loaded.unionByName(
        get_bad_line_log(warehouse).read(), allowMissingColumns=True
    )
    return lines.select("file_path", "store", "status", *FIELDS)


def scan_retention(
    spark: SparkSession,
    data_dir: str,
    run_day: date = date(2024, 4, 28),
    keep_days: int = 30,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Delete expired scans from the scan table once their visits have been persisted."""
    warehouse = warehouse or Warehouse.fresh(spark)
    scan_table.load_initial_scans(warehouse, read_table(spark, data_dir, "scans"))
    return scan_table.expire_scans(warehouse, run_day, keep_days)


def visit_backfill(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the visit table from all raw scans."""
    warehouse = warehouse or Warehouse.fresh(spark)
    return visit_table.backfill_visits(warehouse, read_table(spark, data_dir, "scans"))


def visit_history_import(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the visit history as daily CSV folders and import them into the visit table."""
    warehouse = warehouse or Warehouse.fresh(spark)
    csv_dir = warehouse.path("text_visits")
    write_visit_folders(read_table(spark, data_dir, "visit_history"), csv_dir)
    return visit_table.import_folders(warehouse, csv_dir)


def late_scan_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the scans into the visit table and return each visit with its change type."""
    warehouse = warehouse or Warehouse.fresh(spark)
    history = read_table(spark, data_dir, "visit_history")
    warehouse.once(
        "history_in_visits", lambda: visit_table.import_history(warehouse, history)
    )
    changes = visit_table.merge_visits(
        warehouse, filter_same_day_scans(read_parsed_scans(spark, data_dir))
    )
    visits = warehouse.visits.read().alias("visit")
    joined = visits.join(
        changes.alias("merged"),
        null_safe_join_condition("visit", "merged", VISIT_KEY),
        "left",
    )
    return joined.select("visit.*", F.coalesce("change", F.lit("kept")).alias("change"))


def device_ledger_merge(
    spark: SparkSession,
    data_dir: str,
    batches: int = 2,
    buckets: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Seed the device ledger from the visit history, then merge scan batches in order received."""
    warehouse = warehouse or Warehouse.fresh(spark)
    history = stored_sightings(spark, data_dir)
    scans = read_table(spark, data_dir, "scans")
    warehouse.once(
        "history_in_ledger",
        lambda: device_ledger.record_sightings(warehouse, history, buckets),
    )
    for batch_filter in build_receipt_slices(scans, batches):
        device_ledger.record_sightings(
            warehouse,
            filter_same_day_scans(parse_timestamps(scans.filter(batch_filter))),
        )
    return device_ledger.read_ledger(warehouse)
