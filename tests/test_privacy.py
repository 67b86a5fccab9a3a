"""Tests for opt-out erasure and the pseudonymized export. All MACs and secrets are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from storetide.jobs import privacy
from storetide.jobs.device_ledger import record_sightings
from storetide.jobs.scan_table import load_initial_scans
from storetide.jobs.visit_table import import_history
from storetide.operators.visits import parse_timestamps
from storetide.plans.privacy import opt_out_erasure
from storetide.session import get_shared_folder
from storetide.sinks import tables
from tests.support import list_parquet_files, collect_sorted_rows, stopped_at
from tests.tables import moment, scan, visit

GONE = "AA:BB:CC:00:00:01"
KEPT = "AA:BB:CC:00:00:02"
PLACEHOLDER = "00:00:00:00:00:00"


def read_all_parquet_as_text(directory) -> str:
    return str(
        [
            pq.ParquetFile(path).read().to_pylist()
            for path in directory.rglob("*.parquet")
        ]
    )


@pytest.fixture
def erase(warehouse, frame):
    scans = [
        scan("a", mac, "2024-03-01 10:00")
        for mac in (GONE, GONE.lower(), PLACEHOLDER, None)
    ]
    history = [
        visit("a", GONE, "2024-02-01 10:00"),
        visit("a", KEPT, "2024-02-02 10:00"),
    ]
    privacy.archive_raw_tables(
        warehouse, frame("scans", scans), frame("visit_history", history)
    )
    raw_requests = enumerate([" aa-bb-cc-00-00-01", PLACEHOLDER, "AA:BB"])
    opt_outs_df = frame(
        "opt_outs", [(*request, moment("2024-04-01")) for request in raw_requests]
    )

    def run_erasure():
        return privacy.erase_opt_outs(
            warehouse, opt_outs_df, privacy.get_tables_with_addresses(warehouse)
        )

    return run_erasure


def test_erasure_removes_all_mac_variants_from_every_file(
    spark, warehouse, erase, root
):
    unaffected_partition = root / "archive/visit_history/dt=2024-02-02"
    files_before = list_parquet_files(unaffected_partition)
    assert collect_sorted_rows(erase()) == [
        ("scans", "a", 2, 2, 1),
        ("visit_history", "a", 1, 1, 1),
    ]
    assert GONE not in read_all_parquet_as_text(root).upper()
    assert list_parquet_files(unaffected_partition) == files_before
    quarantined_df = spark.read.parquet(warehouse.path("quarantine/opt_outs"))
    assert collect_sorted_rows(quarantined_df, "opt_out_id") == [(1,), (2,)]


def test_erasure_covers_scan_table_visit_table_and_ledger(
    warehouse, frame, erase, root
):
    load_initial_scans(warehouse, frame("scans", [scan("a", GONE, "2024-03-01 10:00")]))
    visits_df = import_history(
        warehouse, privacy.get_archive_tables(warehouse)["visit_history"].read()
    )
    record_sightings(warehouse, visits_df)
    assert warehouse.spark.table(warehouse.visit_table).count() == 2
    assert {("visits", 1), ("device_ledger", 1)} < set(
        collect_sorted_rows(erase(), "source", "erased_rows")
    )
    assert GONE not in read_all_parquet_as_text(root).upper()
    assert collect_sorted_rows(warehouse.spark.table(warehouse.visit_table), "mac") == [
        (KEPT,)
    ]


def test_interrupted_erasure_is_completed_and_reported_on_retry(spark, erase, root):
    shared_dir = Path(get_shared_folder(spark))
    files_before = list_parquet_files(shared_dir)
    with stopped_at(tables, "overwrite_partitions"):
        erase()
    assert collect_sorted_rows(erase()) == [
        ("scans", "a", 2, 2, 1),
        ("visit_history", "a", 1, 1, 1),
    ]
    assert GONE not in read_all_parquet_as_text(root).upper()
    assert list_parquet_files(shared_dir) == files_before


def test_rerun_does_not_reingest_erased_rows(spark, data, warehouse):
    scans = [scan("a", mac, "2024-03-01 10:00") for mac in (GONE, KEPT)]
    data_dir = data(scans=scans, opt_outs=[(1, GONE, moment("2024-04-01"))])
    for expected_erased in (1, 0):
        report_df = opt_out_erasure(spark, data_dir, warehouse)
        assert collect_sorted_rows(report_df, "erased_rows", "remaining_rows") == [
            (expected_erased, 1)
        ]


def test_erasure_raises_if_opted_out_mac_remains(erase, monkeypatch):
    monkeypatch.setattr(tables.PartitionedTable, "rewrite", lambda *_: None)
    with pytest.raises(privacy.IncompleteErasureError):
        erase()


def test_export_contains_no_raw_macs_secrets_or_stale_tokens(warehouse, frame, root):
    visits_df = parse_timestamps(
        frame("visit_history", [visit("a", KEPT, "2024-02-02 10:00")])
    )
    old_token = (
        privacy.export_pseudonymized_visits(warehouse, visits_df, "old-secret")
        .first()
        .token
    )
    privacy.export_pseudonymized_visits(warehouse, visits_df, "new-secret")
    exported_text = read_all_parquet_as_text(root / "exports/visits/dt=2024-02-02")
    assert "token" in exported_text
    assert not any(value in exported_text for value in (KEPT, "secret", old_token))
