"""Jobs that ingest sensor uploads into the scan table and compute weekly metrics."""

import datetime

from pyspark.sql import DataFrame

from storetide.jobs.reporting import Stores
from storetide.jobs.scan_table import merge_pending_scans
from storetide.jobs.visit_table import merge_visits
from storetide.operators.metrics import (
    DAYS_PER_WEEK,
    fill_missing,
    compute_period_metrics,
    build_store_days,
)
from storetide.sinks.warehouse import Warehouse
from storetide.sources.tables import to_store_df
from storetide.sources.uploads import stream_upload_lines
from storetide.streaming.uploads import start_scan_loader


def ingest_uploads(
    warehouse: Warehouse, inbox: str, header_by_name: bool = False
) -> None:
    """Load new inbox files into the scan table and quarantine, processing each file once."""
    lines = stream_upload_lines(warehouse.spark, inbox)
    start_scan_loader(
        warehouse, lines, header_by_name=header_by_name
    ).awaitTermination()


def report_week(
    warehouse: Warehouse, stores: Stores, run_day: datetime.date
) -> DataFrame:
    """Write and return each listed store's metrics for the seven days before ``run_day``."""
    stores_df = to_store_df(warehouse.spark, stores)
    days = [
        str(run_day - datetime.timedelta(offset + 1)) for offset in range(DAYS_PER_WEEK)
    ]
    metrics_df = compute_period_metrics(warehouse.visits.read(days), listed=stores_df)
    report_df = fill_missing(
        build_store_days(stores_df, run_day), metrics_df, ["store"]
    )
    table = warehouse.partitioned("weekly_figures", report_df.schema)
    table.replace([str(run_day)], stores_df, report_df)
    return table.read([str(run_day)]).join(stores_df, "store", "left_semi").drop("dt")


def report_from_uploads(
    warehouse: Warehouse, inbox: str, stores: Stores, run_day: datetime.date
) -> DataFrame:
    """Ingest, merge and report. Each stage reads the previous one's output and skips completed work."""
    ingest_uploads(warehouse, inbox)
    merge_pending_scans(warehouse, merge_visits)
    return report_week(warehouse, stores, run_day)
