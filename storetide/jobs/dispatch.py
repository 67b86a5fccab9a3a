"""Jobs that process scheduled run requests exactly once.

Requests are processed oldest first, in batches of ``days_per_step`` run days. Each batch makes one
pass over the visits and is then marked as finished. Requests with an unknown job or no stores are
written to ``quarantine/run_requests``. Visit timestamps may still be strings, in which case only
those needed by the batch are parsed.
"""

import functools
import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from storetide.operators.metrics import get_previous_week_range
from storetide.operators.runs import (
    explode_run_stores,
    validate_requests,
    assign_slots,
    run_figures,
    build_run_reports,
)
from storetide.operators.visits import filter_by_arrival_month, parse_timestamps
from storetide.session import FILE_ROWS, bounded_tasks, run_in_parallel, materialize
from storetide.sinks.reports import (
    DAILY,
    MONTHLY,
    WEEKLY,
    Report,
    publish_metrics,
    publish_run_results,
)
from storetide.sinks.tables import KeyLedger, collect_partition_values
from storetide.sinks.warehouse import Warehouse

DAYS_PER_STEP = 183
RESULT_SCHEMA = (
    "run_id bigint, store string, job string, output_day date, visits bigint, devices bigint, "
    "duration double"
)
VALUE_SCHEMA = (
    "run_id bigint, store string, metric string, bucket timestamp_ntz, value double"
)

# Output directory for each metric, by report type.
METRIC_FOLDERS = {
    "daily": {
        "visits": "unique_per_hour",
        "unique": "daily_total_unique",
        "duration": "daily_avg_duration",
    },
    "weekly": {
        "visits": "unique_per_day_by_week",
        "unique": "weekly_total_unique",
        "repeat": "weekly_total_repeat_customers",
        "duration": "weekly_avg_duration",
        "crossover": "weekly_crossover",
        "total_crossover": "total_crossover",
    },
    "monthly": {
        "visits": "monthly_unique_per_week",
        "unique": "monthly_total_unique",
        "repeat": "monthly_total_repeat",
        "duration": "monthly_avg_duration",
    },
}


def finished_runs(warehouse: Warehouse) -> KeyLedger:
    """Return the ledger of runs whose metrics are fully stored and published."""
    return warehouse.ledger("finished_runs", "run_id bigint")


def select_visits_for_runs(visits: DataFrame, run_days: Sequence[Row]) -> DataFrame:
    """Select visits for sorted ``run_days`` and assign slots, with one filter per slot type."""
    first_day = get_previous_week_range(run_days[0].run_day)[0]
    last_day = get_previous_week_range(run_days[-1].run_day)[1]
    months = sorted({row.run_day.month for row in run_days if row.monthly})
    visits_in_range = parse_timestamps(
        visits.filter(F.col("dt").between(first_day, last_day))
    )
    return assign_slots(visits_in_range, filter_by_arrival_month(visits, months))


def _process_pending_runs(
    warehouse: Warehouse,
    finished_ledger: KeyLedger,
    requests: DataFrame,
    visits: DataFrame,
    days_per_step: int,
    process_batch: Callable[[DataFrame, DataFrame], None],
) -> None:
    validated = materialize(finished_ledger.unrecorded(validate_requests(requests)))
    pending = validated.filter(F.col("problem").isNull())
    schedule = pending.groupBy("run_day").agg(
        F.bool_or(F.col("job") == "monthly").alias("monthly")
    )
    run_days, _ = run_in_parallel(
        warehouse.spark,
        schedule.collect,
        lambda: warehouse.save(
            "quarantine/run_requests", validated.dropna(subset="problem")
        ),
    )
    for batch in itertools.batched(sorted(run_days), days_per_step):
        runs = pending.filter(
            F.col("run_day").between(batch[0].run_day, batch[-1].run_day)
        )
        with bounded_tasks(visits):
            process_batch(runs, select_visits_for_runs(visits, batch))
        finished_ledger.record(runs)


def dispatch_runs(
    warehouse: Warehouse,
    requests: DataFrame,
    visits: DataFrame,
    days_per_step: int = DAYS_PER_STEP,
) -> DataFrame:
    """Publish three metrics per store for each pending request, and return results for all runs."""
    results_ledger = warehouse.ledger("run_results", RESULT_SCHEMA, ["run_id", "store"])

    def process_batch(runs: DataFrame, slotted_visits: DataFrame) -> None:
        metrics = materialize(
            run_figures(runs, slotted_visits).select(results_ledger.columns), FILE_ROWS
        )
        run_in_parallel(
            warehouse.spark,
            lambda: results_ledger.record(metrics),
            lambda: publish_run_results(warehouse, metrics),
        )

    _process_pending_runs(
        warehouse,
        finished_runs(warehouse),
        requests,
        visits,
        days_per_step,
        process_batch,
    )
    return results_ledger.read()


def _publish_report(warehouse: Warehouse, report: Report, owned: DataFrame) -> None:
    metrics = owned.filter(F.col("job") == report.name)
    metrics = metrics.replace(METRIC_FOLDERS[report.name], subset=["metric"])
    values = metrics.withColumn(report.bucket, F.col("bucket").cast(report.bucket_type))
    if days := collect_partition_values(metrics):
        publish_metrics(
            warehouse, report, values, metrics.select("store", "dt").distinct(), days
        )


def publish_runs(
    warehouse: Warehouse,
    requests: DataFrame,
    visits: DataFrame,
    days_per_step: int = DAYS_PER_STEP,
) -> DataFrame:
    """Publish the full report for each pending request, and return metric values for all runs.

    Writes the same files as the daily, weekly and monthly jobs. If several requests target the
    same file, the one with the latest ``fired_at`` takes precedence.
    """
    reports_ledger = warehouse.ledger(
        "run_reports", VALUE_SCHEMA, ["run_id", "store", "metric", "bucket"]
    )
    run_stores = explode_run_stores(validate_requests(requests))
    runs_by_output = run_stores.groupBy("job", "store", F.col("output_day").alias("dt"))
    latest_runs = runs_by_output.agg(
        F.max(F.struct("fired_at", "run_id"))["run_id"].alias("run_id")
    )

    def process_batch(runs: DataFrame, slotted_visits: DataFrame) -> None:
        reports = materialize(
            build_run_reports(runs, slotted_visits, visits), FILE_ROWS
        )
        latest_reports = materialize(
            reports.join(latest_runs, ["run_id", "store"]), FILE_ROWS
        )
        run_in_parallel(
            warehouse.spark,
            lambda: reports_ledger.record(reports),
            *(
                functools.partial(_publish_report, warehouse, report, latest_reports)
                for report in (DAILY, WEEKLY, MONTHLY)
            ),
        )

    finished_ledger = warehouse.ledger("published_runs", "run_id bigint")
    _process_pending_runs(
        warehouse, finished_ledger, requests, visits, days_per_step, process_batch
    )
    return reports_ledger.read()
