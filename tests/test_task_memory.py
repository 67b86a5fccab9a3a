"""Tests that task count scales with input size while rows per task stay bounded."""

import contextlib
import itertools
import os
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from storetide.operators.runs import validate_requests, assign_slots, build_run_reports
from storetide.operators.skew import salted_join
from storetide.plans import quality, reports, streams
from storetide.plans.inputs import stored_visits
from storetide.session import bounded_tasks, run_in_parallel, setting, get_task_count
from storetide.sinks.text_files import csv_line, write_csv_files
from storetide.sources.tables import read_table
from storetide.streaming.arrivals import read_hourly_counts
from storetide.streaming.silence import read_alerts
from tests.support import assert_matches_reference_sql, watched_stages
from tests.tables import moment, scan, visit

STORES = [f"store{index}" for index in range(20)]
SIGHTINGS = [
    (store, f"x{device}", f"2024-03-0{day} 10:{device % 60:02}")
    for store, day, device in itertools.product(STORES, range(1, 5), range(500))
]
REQUESTS = [
    (run_id, job, moment("2024-03-05 04:00"), STORES)
    for run_id, job in enumerate(["daily", "weekly", "monthly"])
]
REPLAY_QUERY_NAMES = [
    "stream_campaign_monitor",
    "stream_crossover",
    "stream_hourly_arrivals",
    "stream_scan_dedup",
    "stream_sensor_silence",
]
# Use one shuffle partition and tiny partition sizes so the test data behaves like a large table.
SMALL_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.files.maxPartitionBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
}


@pytest.fixture
def outgrown_session(spark):
    """Apply Spark settings sized for far less data and check that the job restores them."""
    with contextlib.ExitStack() as stack:
        for key, value in SMALL_PARTITION_CONF.items():
            stack.enter_context(setting(spark, key, value))
        initial_settings = get_task_settings(spark)
        yield
        assert get_task_settings(spark) == initial_settings


def get_task_settings(spark) -> dict[str, str]:
    prefixes = tuple(
        f"spark.sql.{group}"
        for group in ("shuffle", "files", "adaptive", "maxConcurrent")
    )
    return {
        key: value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefixes)
    }


def peak_avg_shuffle_rows_per_task(stages: list) -> float:
    """Return the highest per-stage average of shuffle records read per task."""
    return max(
        stage.shuffleReadRecords() / max(stage.numCompleteTasks(), 1)
        for stage in stages
    )


@pytest.mark.usefixtures("outgrown_session")
@pytest.mark.parametrize(
    "name", ["scheduled_run_dispatch", "scheduled_report_publishing"]
)
def test_scheduled_runs_distribute_visits_across_tasks(spark, data, name):
    data_dir = data(
        visit_history=[visit(*sighting) for sighting in SIGHTINGS],
        run_requests=REQUESTS,
    )
    with watched_stages(spark) as stages:
        assert_matches_reference_sql(
            getattr(reports, name)(spark, data_dir), name, data_dir
        )
    assert 0 < peak_avg_shuffle_rows_per_task(stages) < len(SIGHTINGS) / 4


def test_requested_stores_are_not_broadcast(spark, data, capsys):
    data_dir = data(
        visit_history=[visit(*sighting) for sighting in SIGHTINGS],
        run_requests=REQUESTS,
    )
    runs = validate_requests(read_table(spark, data_dir, "run_requests"))
    visits = stored_visits(spark, data_dir)
    build_run_reports(runs, assign_slots(visits, visits), visits).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [" in line]
    time_key_joins = [line for line in joins if re.search(r"\b(slot|period|dt)#", line)]
    assert len(time_key_joins) == 5
    assert not [line for line in time_key_joins if "Broadcast" in line]


def test_results_of_many_equivalent_requests_are_read_across_tasks(spark, data):
    hours = [f"2024-03-04 {hour:02}:00" for hour in range(24)]
    requests = [
        (run_id, "daily", moment("2024-03-05 04:00"), STORES) for run_id in range(2000)
    ]
    visits = [visit(store, "x", hour) for store in STORES for hour in hours]
    data_dir = data(visit_history=visits, run_requests=requests)
    with watched_stages(spark) as stages:
        num_rows = reports.scheduled_report_publishing(spark, data_dir).count()
    assert num_rows == len(requests) * len(STORES) * (len(hours) + 2)
    rows_per_task = (
        stage.inputRecords() / max(stage.numCompleteTasks(), 1) for stage in stages
    )
    assert 0 < max(rows_per_task) < num_rows / 4


def test_large_ledger_is_deduplicated_across_tasks(spark, warehouse):
    ledger = warehouse.ledger("long", "id bigint")
    num_keys = 500_000
    spark.range(num_keys).union(spark.range(10)).write.parquet(ledger.path)
    with setting(spark, "spark.sql.shuffle.partitions", "1"), watched_stages(
        spark
    ) as stages:
        assert ledger.read().count() == num_keys
    assert 0 < peak_avg_shuffle_rows_per_task(stages) < num_keys / 4


def join_with_itself(rows, _folder) -> None:
    assert sorted(salted_join(rows, rows, ["id"]).collect()) == sorted(rows.collect())


def write_as_reports(rows, folder) -> None:
    path = (F.col("id") % 100).cast("string").alias("path")
    lines = rows.select(
        path, csv_line("id").alias("text"), F.col("id").alias("position")
    )
    files = lines.select("path", F.lit("id").alias("header")).distinct()
    run_in_parallel(
        rows.sparkSession, lambda: write_csv_files(files, lines, str(folder))
    )


@pytest.mark.parametrize("step", [join_with_itself, write_as_reports])
def test_publishing_sort_parallelism_scales_with_table_size(spark, tmp_path, step):
    def measure_sorted_rows_per_task(num_files: int) -> float:
        table_path = str(tmp_path / f"table{num_files}")
        spark.range(1000 * num_files, numPartitions=num_files).write.parquet(table_path)
        df = spark.read.parquet(table_path)
        with bounded_tasks(df), watched_stages(spark) as stages:
            step(df, tmp_path / f"reports{num_files}")
        return peak_avg_shuffle_rows_per_task(
            [max(stages, key=lambda stage: stage.shuffleReadRecords())]
        )

    initial_task_count = get_task_count(spark)
    assert 0 < measure_sorted_rows_per_task(8) <= measure_sorted_rows_per_task(2)
    assert get_task_count(spark) == initial_task_count


def get_copy_stage_memory(stages: list) -> list[int]:
    """Return the peak execution memory, in bytes, of each stage that read and wrote all scans."""
    copy_stages = (
        s for s in stages if s.inputRecords() == s.outputRecords() == len(SIGHTINGS)
    )
    return [stage.peakExecutionMemory() for stage in copy_stages]


@pytest.mark.usefixtures("outgrown_session")
def test_validation_splits_scans_without_buffering_and_counts_across_tasks(spark, data):
    data_dir = data(scans=[scan(*sighting) for sighting in SIGHTINGS])
    with watched_stages(spark) as stages:
        assert_matches_reference_sql(
            quality.scan_validation(spark, data_dir), "scan_validation", data_dir
        )
    assert get_copy_stage_memory(stages) == [0]
    assert 0 < peak_avg_shuffle_rows_per_task(stages) < len(SIGHTINGS) / 4


def test_single_row_group_is_deduplicated_across_tasks(spark, tmp_path, monkeypatch):
    num_scans, num_distinct = 500_000, 300_000
    spark.range(num_scans, numPartitions=1).selectExpr(
        "'a' AS store",
        f"string(id % {num_distinct}) AS mac",
        "'2024-03-01 10:00:00' AS first_seen",
        "'2024-03-01 10:10:00' AS last_seen",
        "-60 AS power",
        f"make_timestamp_ntz(2024, 3, 1, if(id < {num_distinct}, 12, 11), 0, 0) AS received_at",
    ).write.parquet(str(tmp_path / "scans.parquet"))
    original_foreach_batch = DataStreamWriter.foreachBatch
    rows_per_task = []

    def spy_foreach_batch(writer, write_batch):
        def count_and_write(batch, batch_id):
            partition_counts = batch.groupBy(F.spark_partition_id()).count()
            rows_per_task.extend(num_rows for _, num_rows in partition_counts.collect())
            write_batch(batch, batch_id)

        return original_foreach_batch(writer, count_and_write)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", spy_foreach_batch)
    deduplicated = streams.stream_scan_dedup(spark, str(tmp_path))
    hourly_counts = dict(deduplicated.groupBy(F.hour("received_at")).count().collect())
    assert hourly_counts == {
        11: num_scans - num_distinct,
        12: 2 * num_distinct - num_scans,
    }
    assert sum(rows_per_task) == num_scans
    assert max(rows_per_task) < num_scans / 4


def test_replay_state_partitions_scale_with_input_splits(spark, data, warehouse, root):
    data_dir = data(
        scans=[scan(*sighting) for sighting in SIGHTINGS],
        stores=[(store, None, None) for store in STORES],
    )
    num_splits = 2 * get_task_count(spark)
    split_bytes = os.path.getsize(f"{data_dir}/scans.parquet") // num_splits
    with setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes)):
        crossover = streams.stream_crossover(spark, data_dir, warehouse=warehouse)
    assert_matches_reference_sql(crossover, "stream_crossover", data_dir)
    assert len(list(root.glob("checkpoints/crossover/state/0/[0-9]*"))) >= num_splits


def test_hourly_counts_are_aggregated_across_tasks(spark, warehouse):
    log = warehouse.day_log(
        "hourly_arrivals", "store string, dt date, hour int, visits bigint"
    )
    num_stores = 300_000
    key_exprs = ("string(id) AS store", "DATE '2024-03-01' AS dt", "10 AS hour")
    for batch_id, delta in enumerate(["1L", "-(id % 2)"]):
        log.write(
            spark.range(num_stores).selectExpr(*key_exprs, f"{delta} AS visits"),
            batch_id,
        )
    with setting(spark, "spark.sql.shuffle.partitions", "1"), watched_stages(
        spark
    ) as stages:
        counts = read_hourly_counts(warehouse).groupBy("visits").count().collect()
    assert counts == [(1, num_stores // 2)]
    assert 0 < peak_avg_shuffle_rows_per_task(stages) < num_stores / 3


def test_latest_alert_state_is_computed_across_tasks(spark, warehouse):
    schema = "store string, silent_since timestamp_ntz, resumed_at timestamp_ntz"
    log = warehouse.batch_log("silence_alerts", schema)
    num_stores = 300_000
    key_exprs = ("string(id) AS store", "TIMESTAMP_NTZ '2024-03-01' AS silent_since")
    for batch_id, (step, resumed_at) in enumerate([(1, "NULL"), (2, "'2024-03-03'")]):
        resumed_expr = f"cast({resumed_at} AS timestamp_ntz) AS resumed_at"
        log.write(
            spark.range(0, num_stores, step).selectExpr(*key_exprs, resumed_expr),
            batch_id,
        )
    with setting(spark, "spark.sql.shuffle.partitions", "1"), watched_stages(
        spark
    ) as stages:
        counts = dict(read_alerts(warehouse).groupBy("resumed_at").count().collect())
    assert counts == {None: num_stores // 2, moment("2024-03-03"): num_stores // 2}
    assert 0 < peak_avg_shuffle_rows_per_task(stages) < num_stores / 3
