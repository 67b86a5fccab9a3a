"""Tests for failure recovery and idempotent writes in the table and file sinks."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from storetide.session import (
    materialize,
    scratch_scope,
    get_shared_folder,
    working_space,
)
from storetide.sinks import logs, tables
from storetide.sinks.text_files import csv_line, write_csv_files
from storetide.sinks.warehouse import Warehouse
from tests.support import (
    list_parquet_files,
    read_lines,
    collect_sorted_rows,
    stopped_at,
)
from tests.tables import day

SCHEMA = "store string, dt date, value int"
FIRST = day("2024-03-01")
SECOND = day("2024-03-02")


@pytest.fixture
def table(warehouse, frame):
    metrics_table = warehouse.partitioned("figures", SCHEMA)
    metrics_table.overwrite(
        frame(SCHEMA, [("a", FIRST, 1), ("b", FIRST, 2), ("a", SECOND, 3)])
    )
    return metrics_table


def test_table_is_empty_before_first_write(warehouse):
    assert (
        warehouse.visits.read().collect()
        == warehouse.visits.read([str(FIRST)]).collect()
        == []
    )


def test_replace_preserves_other_stores_and_partitions(table, frame, root):
    original_files = list_parquet_files(root / "figures" / f"dt={SECOND}")
    table.replace(
        [str(FIRST)], frame("store string", [("a",)]), frame(SCHEMA, [("a", FIRST, 9)])
    )
    assert collect_sorted_rows(table.read()) == [
        ("a", FIRST, 9),
        ("a", SECOND, 3),
        ("b", FIRST, 2),
    ]
    assert list_parquet_files(root / "figures" / f"dt={SECOND}") == original_files


def test_rewrite_can_empty_a_partition(table):
    table.rewrite([str(FIRST), str(SECOND)], lambda df: df.filter("store = 'b'"))
    assert collect_sorted_rows(table.read()) == [("b", FIRST, 2)]


def test_recover_completes_interrupted_rewrite_after_partition_loss(table, frame):
    with stopped_at(tables, "overwrite_partitions"):
        table.rewrite(
            [str(FIRST)], lambda df: df.withColumn("value", F.col("value") * 10)
        )
    frame("store string", []).write.mode("overwrite").parquet(
        f"{table.path}/dt={FIRST}"
    )
    table.recover()
    assert collect_sorted_rows(table.read()) == [
        ("a", FIRST, 10),
        ("a", SECOND, 3),
        ("b", FIRST, 20),
    ]


def test_ledger_deduplicates_keys(warehouse, frame):
    ledger = warehouse.ledger("runs", "run int")
    ledger.record(frame("run int", [(1,), (1,), (2,)]))
    ledger.record(frame("run int", [(2,), (3,)]))
    assert collect_sorted_rows(warehouse.spark.read.parquet(ledger.path)) == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(ledger.unrecorded(frame("run int", [(3,), (4,)]))) == [
        (4,)
    ]


def test_retried_batch_overwrites_previous_attempt(warehouse, frame):
    log = warehouse.batch_log("log", SCHEMA)
    for batch_id, value in [(0, 1), (1, 2), (1, 3)]:
        log.write(frame(SCHEMA, [("a", FIRST, value)]), batch_id)
    assert collect_sorted_rows(log.read(), "value") == [(1,), (3,)]
    latest = warehouse.batch_log("log", SCHEMA, logs.make_latest_reducer("store", "dt"))
    assert collect_sorted_rows(latest.read()) == [("a", FIRST, 3)]


def test_log_compaction_recovers_from_failure(warehouse, frame, root, monkeypatch):
    monkeypatch.setattr(logs, "SMALL_FILES", 1)
    log = warehouse.day_log("log", SCHEMA, logs.make_sum_reducer("value"))
    batch = frame(SCHEMA, [("a", FIRST, 1)])
    for batch_id in range(3):
        log.write(batch, batch_id)
    with stopped_at(tables, "overwrite_partitions"):
        log.write(batch, 3)
    for batch_id in (3, 3, 4):
        log.write(batch, batch_id)
    assert collect_sorted_rows(log.read()) == [("a", FIRST, 5)]
    assert collect_sorted_rows(log.table.read(), "value", "batch") == [
        (1, 3),
        (1, 4),
        (3, 2),
    ]
    assert len(list_parquet_files(root / "log")) == 3


def test_retried_batch_is_not_deduplicated_against_itself(warehouse, frame):
    log = warehouse.day_log("log", SCHEMA)
    keys = ["store", "dt"]
    log.write_unseen(frame(SCHEMA, [(None, FIRST, 1)]), keys, 0)
    for _ in range(2):
        log.write_unseen(frame(SCHEMA, [(None, FIRST, 2), ("b", FIRST, 3)]), keys, 1)
    assert collect_sorted_rows(log.read()) == [(None, FIRST, 1), ("b", FIRST, 3)]


def test_csv_files_are_ordered_quoted_and_written_even_if_empty(frame, tmp_path):
    files = frame(
        "path string, header string", [("a/full.csv", "name"), ("b/empty.csv", "name")]
    )
    rows = [("a/full.csv", 2, 'say "hi", twice'), ("a/full.csv", 1, "first")]
    lines = frame("path string, position int, name string", rows)
    write_csv_files(files, lines.withColumn("text", csv_line("name")), str(tmp_path))
    assert read_lines(tmp_path / "a/full.csv") == [
        "name",
        "first",
        '"say ""hi"", twice"',
    ]
    assert read_lines(tmp_path / "b/empty.csv") == ["name"]


def test_scratch_files_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    with scratch_scope(spark):
        scratch_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists() and scratch_file.is_relative_to(
            get_shared_folder(spark)
        )
    assert not scratch_file.exists()


def test_working_space_deletes_intermediate_files_and_preserves_result(spark):
    with working_space(spark) as persist_result:
        intermediate = materialize(spark.range(3))
        result = persist_result(intermediate.filter("id > 0"))
    assert not Path(intermediate.inputFiles()[0].removeprefix("file://")).exists()
    assert collect_sorted_rows(result) == [(1,), (2,)]


def test_warehouse_rejects_sql_injection_in_table_name(spark, root):
    with pytest.raises(ValueError, match="not a table name"):
        Warehouse(spark, str(root), "visits; select 1")
