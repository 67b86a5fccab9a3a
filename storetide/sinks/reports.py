"""CSV reports delivered to stores, with one small file per store, metric and day."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetide.functions.names import to_path_segment
from storetide.session import get_task_count
from storetide.sinks.tables import PartitionedTable
from storetide.sinks.text_files import csv_line, write_csv_files, write_files
from storetide.sinks.warehouse import Warehouse

REPORTS_DIR = "reports"


@dataclass(frozen=True)
class Report:
    """A scheduled report consisting of a visit time series and a set of scalar metrics.

    ``figures`` maps each scalar metric's name to its CSV header.
    """

    name: str
    series: str
    bucket: str
    bucket_type: str
    figures: dict[str, str]

    def table(self, warehouse: Warehouse) -> PartitionedTable:
        """Return the table of published metrics for all stores and days, for SQL users."""
        schema = f"store string, dt date, metric string, {self.bucket} {self.bucket_type}, value double"
        return warehouse.partitioned(f"{self.name}_metrics", schema)


DAILY = Report(
    name="daily",
    series="unique_per_hour",
    bucket="time",
    bucket_type="timestamp_ntz",
    figures={"daily_total_unique": "visits", "daily_avg_duration": "duration"},
)
WEEKLY = Report(
    name="weekly",
    series="unique_per_day_by_week",
    bucket="day",
    bucket_type="date",
    figures={
        "weekly_total_unique": "visits",
        "weekly_total_repeat_customers": "repeat_customers",
        "weekly_avg_duration": "duration",
        "weekly_crossover": "num_devices",
        "total_crossover": "num_devices",
    },
)
MONTHLY = Report(
    name="monthly",
    series="monthly_unique_per_week",
    bucket="week",
    bucket_type="date",
    figures={
        "monthly_total_unique": "visits",
        "monthly_total_repeat": "repeat_customers",
        "monthly_avg_duration": "duration",
    },
)


def _report_path(*parts: Column) -> Column:
    segments = [part.cast("string") for part in parts]
    path = F.concat(
        F.concat_ws("/", to_path_segment(F.col("store")), *segments), F.lit(".csv")
    )
    return path.alias("path")


def publish_metrics(
    warehouse: Warehouse,
    report: Report,
    metrics: DataFrame,
    store_days: DataFrame,
    days: list[str],
) -> DataFrame:
    """Overwrite a report's metrics for the given store-days, in both its table and CSV files.

    Each metric is written to ``reports/STORE/METRIC/DAY.csv``. An empty series still gets a file,
    so no stale output from an earlier run remains. Returns the persisted metrics.
    """
    table = report.table(warehouse)
    table.replace(days, store_days, metrics)
    saved_metrics = table.read(days).join(store_days, ["store", "dt"], "left_semi")

    metric, value = F.col("metric"), F.col("value")
    path = _report_path(metric, F.col("dt"))
    headers = {report.series: f"{report.bucket},visits"} | report.figures
    header_map = F.create_map(
        *(F.lit(text) for entry in headers.items() for text in entry)
    )
    files = store_days.select(
        "store", "dt", F.explode(header_map).alias("metric", "header")
    )
    duration_metrics = [
        name for name, header in headers.items() if header == "duration"
    ]
    text = (
        F.when(metric == report.series, csv_line(report.bucket, value.cast("long")))
        .when(metric.isin(duration_metrics), csv_line(value))
        .otherwise(csv_line(value.cast("long")))
    )
    lines = saved_metrics.select(
        path, text.alias("text"), F.col(report.bucket).alias("position")
    )
    write_csv_files(files.select(path, "header"), lines, warehouse.path(REPORTS_DIR))
    return saved_metrics


def publish_campaigns(
    warehouse: Warehouse, campaigns: DataFrame, hourly_visits: DataFrame
) -> None:
    """Write ``target.csv`` and ``compare.csv`` to ``reports/STORE/campaigns/NAME``.

    ``campaigns`` holds one request per store and name; ``hourly_visits`` holds their time series.
    """
    path = _report_path(
        F.lit("campaigns"), to_path_segment(F.col("campaign_name")), F.col("series")
    )
    files = campaigns.withColumn("series", F.explode(F.lit(["target", "compare"])))
    files = files.select(
        "campaign_id", "series", path, F.lit("hour,time,visits").alias("header")
    )
    lines = hourly_visits.join(files, ["campaign_id", "series"]).select(
        "path",
        csv_line("hour", "time", "visits").alias("text"),
        F.col("hour").alias("position"),
    )
    write_csv_files(files, lines, warehouse.path(REPORTS_DIR))


def publish_run_results(warehouse: Warehouse, results: DataFrame) -> None:
    """Write the metrics of scheduled runs to ``reports/STORE/JOB/DAY.csv``."""
    metric_cols = ["visits", "devices", "duration"]
    distinct_results = results.select(
        "store", "job", "output_day", *metric_cols
    ).distinct()
    text = F.concat(F.lit(",".join(metric_cols) + "\n"), csv_line(*metric_cols))
    files = distinct_results.repartition(
        get_task_count(warehouse.spark), "store", "job"
    ).select(_report_path(F.col("job"), F.col("output_day")), text.alias("text"))
    write_files(files, warehouse.path(REPORTS_DIR))
