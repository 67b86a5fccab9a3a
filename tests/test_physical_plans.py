"""Tests for physical plan properties that determine whether queries scale."""

import inspect
import re

import pytest
from pyspark.sql import Row

from storetide.jobs import device_ledger
from storetide.jobs.dispatch import select_visits_for_runs
from storetide.jobs.visit_table import backfill_visits
from storetide.operators.metrics import compute_weekly_metrics
from storetide.plans import inputs
from storetide.plans.catalog import get_named_queries
from storetide.plans.statements import list_sql_queries
from tests.tables import day, moment, scan

QUERIES = get_named_queries()
READ_ONLY_QUERIES = [
    name
    for name in list_sql_queries()
    if "warehouse" not in inspect.signature(QUERIES[name]).parameters
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def nothing_is_small(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_cross_join_forced_broadcast_or_row_wise_python_udf(
    spark, plan_of, empty_data, name
):
    plan = plan_of(QUERIES[name](spark, empty_data))
    assert not re.findall("CartesianProduct|Broadcast|BatchEvalPython", plan)


def test_cohort_retention_prunes_timestamp_columns(spark, plan_of, small_data):
    read_schemas = re.findall(
        "ReadSchema: (.*)", plan_of(QUERIES["cohort_retention"](spark, small_data))
    )
    assert read_schemas == ["struct<store:string,dt:date,mac:string,file_path:string>"]


def test_each_timestamp_column_is_parsed_once(spark, plan_of, small_data):
    assert plan_of(inputs.read_visits_from_scans(spark, small_data)).count("RLIKE") == 2


def test_weekly_metrics_date_filter_is_pushed_down(spark, plan_of, small_data):
    readers = (inputs.stored_visits, inputs.stored_sightings, inputs.listed_stores)
    report_df = compute_weekly_metrics(
        *(reader(spark, small_data) for reader in readers), day("2024-03-03")
    )
    pushed_filters = re.findall(
        "PushedFilters: (.*)\nReadSchema: .*first_seen", plan_of(report_df)
    )
    assert pushed_filters and all(
        "GreaterThanOrEqual(dt,2024-02-25)" in filters for filters in pushed_filters
    )


def test_visit_table_queries_prune_date_partitions(spark, plan_of, warehouse, frame):
    backfill_visits(warehouse, frame("scans", [scan("a", "x", "2024-03-01 10:00")]))
    plan = plan_of(
        spark.table(warehouse.visit_table).filter("dt = '2024-03-01' AND store = 'a'")
    )
    assert re.search(r"PartitionFilters: .*= 2024-03-01", plan)
    assert "EqualTo(store,a)" in plan


def test_monthly_request_preserves_date_filter_pushdown(spark, plan_of, empty_data):
    run_days = [Row(run_day=day("2024-03-01"), monthly=True)]
    plan = plan_of(
        select_visits_for_runs(inputs.read_unparsed_visits(spark, empty_data), run_days)
    )
    day_filters, month_filters = re.findall("PushedFilters: (.*)", plan)
    assert (
        "GreaterThanOrEqual(dt,2024-02-23), LessThanOrEqual(dt,2024-02-29)"
        in day_filters
    )
    assert "StringContains(first_seen,-03-)" in month_filters


def test_crossover_by_store_list_pushes_down_week_range(spark, plan_of, data):
    data_dir = data(run_requests=[(1, "weekly", moment("2024-03-03 04:00"), ["a"])])
    plan = plan_of(QUERIES["crossover_by_store_list"](spark, data_dir))
    assert "GreaterThanOrEqual(dt,2024-02-25), LessThanOrEqual(dt,2024-03-02)" in plan


def test_campaign_target_does_not_build_comparison_rows(spark, plan_of, empty_data):
    assert "compare]" not in plan_of(QUERIES["campaign_target"](spark, empty_data))


@pytest.mark.usefixtures("nothing_is_small")
def test_upsert_does_not_shuffle_ledger(plan_of, warehouse, frame):
    rows = [("a", mac, day("2024-03-01")) for mac in "xy"]
    sightings_df = frame("store string, mac string, dt date", rows)
    device_ledger.record_sightings(warehouse, sightings_df, buckets=16)
    plan = plan_of(
        device_ledger.find_new_entries(
            device_ledger.ledger_table(warehouse).read(), sightings_df
        )
    )
    plan_tree = plan.split("\n\n")[0]
    ledger_side = plan_tree[plan_tree.rindex("+- Sort") :]
    assert "Scan parquet" in ledger_side and "Exchange" not in ledger_side
