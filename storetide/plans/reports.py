"""Scheduled reports and the run requests that trigger them.

The daily report reads the raw scans; the others read the visit history. With ``from_warehouse``,
they read only the required date partitions of the warehouse's scan or visit table, and all-time
crossover is computed from the device ledger.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from storetide.jobs import reporting
from storetide.jobs.device_ledger import sync_ledger_from_visits
from storetide.jobs.dispatch import dispatch_runs, publish_runs
from storetide.jobs.scan_table import load_initial_scans
from storetide.jobs.uploads import ingest_uploads, report_from_uploads
from storetide.operators.runs import validate_requests, compute_crossover_by_list
from storetide.operators.visits import filter_by_arrival_month
from storetide.plans.inputs import (
    populate_inbox,
    listed_stores,
    stored_sightings,
    stored_visits,
    read_unparsed_visits,
)
from storetide.sinks.warehouse import Warehouse
from storetide.sources.tables import read_table

UPLOAD_NIGHTS = tuple(date(2024, 4, 28) + timedelta(offset) for offset in range(8))


def _resolve_stores(
    spark: SparkSession, data_dir: str, stores: list[str] | None
) -> reporting.Stores:
    return listed_stores(spark, data_dir) if stores is None else stores


def daily_job(
    spark: SparkSession,
    data_dir: str,
    run_day: date = date(2024, 3, 11),
    stores: list[str] | None = None,
    warehouse: Warehouse | None = None,
    from_warehouse: bool = False,
) -> DataFrame:
    """Save the previous day's visits and publish hourly arrivals, devices and mean duration."""
    warehouse = warehouse or Warehouse.fresh(spark)
    scans = None if from_warehouse else read_table(spark, data_dir, "scans")
    return reporting.run_daily(
        warehouse, scans, _resolve_stores(spark, data_dir, stores), run_day
    )


def nightly_upload_job(
    spark: SparkSession,
    data_dir: str,
    run_days: Sequence[date] = UPLOAD_NIGHTS,
    stores: list[str] | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Ingest new uploads into the scan table and publish the daily report for each run day."""
    warehouse = warehouse or Warehouse.fresh(spark)
    load_initial_scans(warehouse, read_table(spark, data_dir, "scans"))
    ingest_uploads(warehouse, populate_inbox(warehouse, data_dir), header_by_name=True)
    return reporting.run_nights(
        warehouse, _resolve_stores(spark, data_dir, stores), run_days
    )


def weekly_job(
    spark: SparkSession,
    data_dir: str,
    run_day: date = date(2024, 3, 3),
    stores: list[str] | None = None,
    warehouse: Warehouse | None = None,
    from_warehouse: bool = False,
) -> DataFrame:
    """Publish last week's daily visits, devices, repeat customers, mean duration and crossover."""
    warehouse = warehouse or Warehouse.fresh(spark)
    selected_stores = _resolve_stores(spark, data_dir, stores)
    if from_warehouse:
        device_history = sync_ledger_from_visits(warehouse)
        visits = warehouse.visits.read()
    else:
        device_history = stored_sightings(spark, data_dir)
        visits = stored_visits(spark, data_dir)
    return reporting.run_weekly(
        warehouse, visits, selected_stores, run_day, device_history
    )


def monthly_job(
    spark: SparkSession,
    data_dir: str,
    run_day: date = date(2024, 2, 1),
    stores: list[str] | None = None,
    same_year: bool = False,
    warehouse: Warehouse | None = None,
    from_warehouse: bool = False,
) -> DataFrame:
    """Publish weekly visits, devices, repeat customers and mean duration for the run month."""
    warehouse = warehouse or Warehouse.fresh(spark)
    selected_stores = _resolve_stores(spark, data_dir, stores)
    if from_warehouse:
        days = map(date.fromisoformat, warehouse.visits.partitions())
        visits = warehouse.visits.read(
            str(day) for day in days if day.month == run_day.month
        )
    else:
        visits = filter_by_arrival_month(
            read_unparsed_visits(spark, data_dir), [run_day.month]
        )
    return reporting.run_monthly(warehouse, visits, selected_stores, run_day, same_year)


def scheduled_run_dispatch(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process each scheduler event once, for the stores and period it requests."""
    warehouse = warehouse or Warehouse.fresh(spark)
    requests = read_table(spark, data_dir, "run_requests")
    return dispatch_runs(warehouse, requests, read_unparsed_visits(spark, data_dir))


def scheduled_report_publishing(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the full report for each scheduler event's job and stores."""
    warehouse = warehouse or Warehouse.fresh(spark)
    requests = read_table(spark, data_dir, "run_requests")
    return publish_runs(warehouse, requests, read_unparsed_visits(spark, data_dir))


def crossover_by_store_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute device crossover among the stores in each weekly request."""
    requests = read_table(spark, data_dir, "run_requests")
    return compute_crossover_by_list(
        validate_requests(requests), stored_sightings(spark, data_dir)
    )


def files_to_weekly_report(
    spark: SparkSession,
    data_dir: str,
    run_day: date = date(2024, 5, 5),
    stores: list[str] | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Process pending uploads end to end into the scan table, visit table and weekly metrics."""
    warehouse = warehouse or Warehouse.fresh(spark)
    inbox = populate_inbox(warehouse, data_dir)
    return report_from_uploads(
        warehouse, inbox, _resolve_stores(spark, data_dir, stores), run_day
    )


def late_scan_restatement(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Restate published daily reports affected by late-arriving scans."""
    warehouse = warehouse or Warehouse.fresh(spark)
    return reporting.restate_late_days(warehouse, read_table(spark, data_dir, "scans"))
