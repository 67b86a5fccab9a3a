"""Tests for the scan table that stages uploads for the daily job, and for scan retention."""

import re

import pytest

from storetide.jobs import scan_table
from storetide.jobs.reporting import run_daily
from storetide.jobs.visit_table import read_stored_scans
from storetide.plans.loading import scan_file_ingest, scan_retention, visit_backfill
from storetide.plans.reports import (
    daily_job,
    files_to_weekly_report,
    nightly_upload_job,
)
from storetide.plans.streams import stream_file_to_visits
from storetide.sinks import tables
from tests.support import (
    list_parquet_files,
    read_lines,
    collect_sorted_rows,
    stopped_at,
)
from tests.tables import day, moment, scan

STORES = [("a", None, None)]
RUN_DAY = day("2024-05-02")


def upload(file_name: str, received_at: str, *macs: str) -> tuple:
    lines = (f"{mac},2024-05-01 10:00:00,2024-05-01 10:30:00,-60" for mac in macs)
    return (
        file_name,
        "a",
        moment(received_at),
        "\n".join(["mac,first_seen,last_seen,power", *lines]),
    )


@pytest.mark.parametrize("load", [files_to_weekly_report, stream_file_to_visits])
def test_rebuilding_a_day_preserves_uploaded_visits(spark, data, warehouse, root, load):
    files = [upload("1.csv", "2024-05-02", "x", "mac")]
    raw_scans = [scan("a", "y", "2024-05-01 09:00")]
    data_dir = data(scan_files=files, scans=raw_scans, stores=STORES)
    load(spark, data_dir, warehouse=warehouse)
    daily_job(spark, data_dir, RUN_DAY, warehouse=warehouse)
    assert read_lines(root / "reports/a/daily_total_unique/2024-05-01.csv") == [
        "visits",
        "3",
    ]
    assert collect_sorted_rows(visit_backfill(spark, data_dir, warehouse), "mac") == [
        ("mac",),
        ("x",),
        ("y",),
    ]


def test_ingest_preserves_received_at_and_skips_all_headers(spark, data, warehouse):
    timestamps = ["1969-12-31 23:59:59.5", "2024-03-10 02:30:00.000001"]
    files = [
        upload(f"_{index}", timestamp, "x", "mac")
        for index, timestamp in enumerate(timestamps)
    ]
    scan_file_ingest(spark, data(scan_files=files), warehouse)
    stored = collect_sorted_rows(
        warehouse.scans.read(), "file_path", "mac", "received_at"
    )
    assert stored == [
        ("_0", "x", moment(timestamps[0])),
        ("_1", "x", moment(timestamps[1])),
    ]


def test_nightly_job_prunes_partitions_and_excludes_late_uploads(
    spark, data, warehouse, capsys
):
    files = [
        upload("1", "2024-05-02 02:59:59", "x"),
        upload("2", "2024-05-02 03:00", "late"),
    ]
    raw_scans = [scan("a", "y", "2024-05-01 09:00"), scan("a", "y", "2024-04-30 09:00")]
    data_dir = data(scan_files=files, scans=raw_scans, stores=STORES)
    for _ in range(2):
        report = nightly_upload_job(spark, data_dir, [RUN_DAY], warehouse=warehouse)
        expected = [("daily_avg_duration", 20.0), ("daily_total_unique", 2.0)]
        assert (
            collect_sorted_rows(report.filter("time IS NULL"), "metric", "value")
            == expected
        )
    assert (warehouse.scans.read().count(), warehouse.visits.read().count()) == (4, 2)

    daily_scans = read_stored_scans(warehouse, ["2024-05-01"])
    daily_scans.explain("formatted")
    assert re.search(r"PartitionFilters: .*= 2024-05-01", capsys.readouterr().out)
    assert all("dt=2024-05-01" in path for path in daily_scans.inputFiles())


@pytest.fixture
def ageing(data):
    """Provide a visit spanning the retention cutoff, an expired scan and a recent scan."""
    return data(
        scans=[
            scan("a", "x", "2024-03-28 23:00", minutes=59),
            scan("a", "x", "2024-03-28 22:00", minutes=60, delay_hours=1),
            scan("a", None, "2024-03-01 10:00", minutes=-1),
            scan("b", "x", "2024-04-20 10:00", minutes=0),
        ]
    )


def test_retention_recovers_from_failure_and_later_runs_do_not_truncate_visits(
    spark, ageing, warehouse, root
):
    with stopped_at(tables, "overwrite_partitions", call=2, after=True):
        scan_retention(spark, ageing, warehouse=warehouse)
    recent_files = list_parquet_files(root / "scans/dt=2024-04-20")
    assert collect_sorted_rows(scan_retention(spark, ageing, warehouse=warehouse)) == [
        ("a", 2, 1, moment("2024-03-29"), 2, 119 * 60 - 60),
        ("b", 0, 1, moment("2024-04-20 10:00"), 0, 0),
    ]
    assert warehouse.scans.read().count() == 2
    assert list_parquet_files(root / "scans/dt=2024-04-20") == recent_files

    original_visits = collect_sorted_rows(warehouse.visits.read())
    run_daily(warehouse, None, ["a"], day("2024-03-29"))
    scan_retention(spark, ageing, day("2024-04-29"), warehouse=warehouse)
    assert collect_sorted_rows(warehouse.visits.read()) == original_visits


def test_scans_do_not_expire_before_visits_are_stored(
    spark, ageing, warehouse, monkeypatch
):
    monkeypatch.setattr(scan_table, "merge_visits", lambda *_: None)
    with pytest.raises(scan_table.VisitsNotStoredError):
        scan_retention(spark, ageing, warehouse=warehouse)
    assert warehouse.scans.read().count() == 4
