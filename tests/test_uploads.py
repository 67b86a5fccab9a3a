"""Tests for the upload pipeline, from inbox files to scans, visits and weekly metrics."""

import itertools

import pytest

from storetide.jobs import uploads
from storetide.sinks.logs import BatchLog
from storetide.sources.uploads import land_uploads, stream_upload_lines
from storetide.streaming.uploads import get_bad_line_log, start_visit_updater
from tests.odd_rows import EDGE_CASE_STORES
from tests.support import list_parquet_files, collect_sorted_rows, stopped_at
from tests.tables import day, moment

# Synthetic malformed lines: one truncated, one with unparseable timestamps.
CUT = "x, 2024-05-01 10:0"
BAD_TIME = "x, yesterday, today, -60"


def line(mac: str, hour: int) -> str:
    return f"{mac}, 2024-05-01 {hour}:00:00, 2024-05-01 {hour}:30:00, -60"


@pytest.fixture
def upload(tmp_path):
    """Return a helper that writes a file to the inbox and returns the inbox path."""

    def write_upload(relative_path: str, *lines: str) -> str:
        path = tmp_path / "inbox" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\r\n".join(["mac, first_seen, last_seen, power", *lines]))
        return str(tmp_path / "inbox")

    return write_upload


def test_bad_lines_are_quarantined_and_sidecar_files_skipped(warehouse, upload):
    upload("a/2024-05-01/1.csv.metadata", line("y", 10))
    inbox = upload("a/2024-05-01/1.csv", line("x", 10), "", CUT, BAD_TIME)
    uploads.ingest_uploads(warehouse, inbox)
    assert collect_sorted_rows(warehouse.scans.read(), "store", "mac", "power") == [
        ("a", "x", -60)
    ]
    assert collect_sorted_rows(get_bad_line_log(warehouse).read()) == [
        ("2024-05-01/1.csv", "a", "bad_fields", CUT),
        ("2024-05-01/1.csv", "a", "bad_time", BAD_TIME),
    ]


def test_edge_case_store_and_file_names_round_trip_through_inbox(warehouse, frame):
    names = sorted(itertools.product([*EDGE_CASE_STORES, "@"], repeat=2))
    files = [
        (name, store, moment("2024-05-02"), line("x", 10)) for store, name in names
    ]
    land_uploads(frame("scan_files", files), warehouse.inbox)
    uploads.ingest_uploads(warehouse, warehouse.inbox)
    assert collect_sorted_rows(warehouse.scans.read(), "store", "file_path") == names


def test_files_are_ingested_exactly_once(warehouse, upload):
    with stopped_at(BatchLog, "write", call=2, after=True):
        uploads.ingest_uploads(warehouse, upload("a/1.csv", line("x", 10)))
    for _ in range(2):
        uploads.ingest_uploads(warehouse, upload("a/2.csv", line("y", 11)))
    assert collect_sorted_rows(warehouse.scans.read(), "mac") == [("x",), ("y",)]


def test_pipeline_resumes_from_last_completed_stage(warehouse, upload, root):
    upload("a/1.csv", line("x", 10), line("y", 10))
    args = (
        warehouse,
        upload("b/1.csv", line("x", 12)),
        ["a", "b", "c"],
        day("2024-05-05"),
    )
    with stopped_at(uploads, "merge_visits"):
        uploads.report_from_uploads(*args)
    scan_files = list_parquet_files(root / "scans")
    with stopped_at(uploads, "report_week"):
        uploads.report_from_uploads(*args)
    visit_files = list_parquet_files(root / "visits")

    report = collect_sorted_rows(uploads.report_from_uploads(*args))
    assert report == [
        ("a", 2, 2, 0, 30.0, 1),
        ("b", 1, 1, 0, 30.0, 1),
        ("c", 0, 0, 0, None, 0),
    ]
    assert (
        list_parquet_files(root / "scans"),
        list_parquet_files(root / "visits"),
    ) == (scan_files, visit_files)


def test_visits_update_incrementally_across_restart(spark, warehouse, upload):
    upload("a/1.csv", line("x", 12), CUT)
    inbox = upload("a/2.csv", line("x", 10))

    def process_pending_uploads():
        lines = stream_upload_lines(spark, inbox, files_per_batch=1)
        start_visit_updater(warehouse, lines).awaitTermination()

    with stopped_at(warehouse, "register", call=2):
        process_pending_uploads()
    upload("a/3.csv", line("x", 10), line("x", 14))
    process_pending_uploads()
    expected = (moment("2024-05-01 10:00"), moment("2024-05-01 14:30"))
    assert collect_sorted_rows(warehouse.visits.read(), "first_seen", "last_seen") == [
        expected
    ]
    assert collect_sorted_rows(get_bad_line_log(warehouse).read(), "line") == [(CUT,)]
