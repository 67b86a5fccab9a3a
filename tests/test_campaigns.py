"""Test the campaign job's output files. The malicious names are synthetic test data."""

import pytest

from storetide.jobs.campaigns import (
    process_campaign_request,
    process_campaign_requests,
    run_campaigns,
)
from storetide.operators.visits import parse_timestamps
from tests.support import read_lines, collect_sorted_rows
from tests.tables import moment, visit

SALE_DAY = "2024-02-02"
HISTORY = [
    visit("a", "x", f"2024-02-{time}") for time in ("02 15:10", "02 09:30", "01 10:00")
]


def request(
    campaign_id, name="sale", start=SALE_DAY, end=SALE_DAY, store="a", kind="compareAll"
):
    return (
        campaign_id,
        store,
        name,
        kind,
        start,
        end,
        moment(f"2024-03-{campaign_id:02}"),
    )


@pytest.fixture
def serve(warehouse, frame):
    visits_df = parse_timestamps(frame("visit_history", HISTORY))
    return lambda *requests: run_campaigns(
        warehouse, frame("campaigns", requests), visits_df
    )


def test_processes_all_requests_and_publishes_only_latest(serve, root):
    series_df = serve(request(2), request(1, start="2024-02-01"))
    header = "hour,time,visits"
    pre_campaign_line = "2024-02-01 10:00:00,2024-02-01,1"
    campaign_lines = [
        "2024-02-02 09:00:00,2024-02-02,1",
        "2024-02-02 15:00:00,2024-02-02,1",
    ]
    assert read_lines(root / "reports/a/campaigns/sale/target.csv") == [
        header,
        *campaign_lines,
    ]
    assert read_lines(root / "reports/a/campaigns/sale/compare.csv") == [
        header,
        pre_campaign_line,
        *campaign_lines,
    ]
    assert collect_sorted_rows(series_df.groupBy("campaign_id").count()) == [
        (1, 6),
        (2, 5),
    ]


def test_campaign_names_cannot_cause_path_traversal(serve, root):
    names = ["..", "../../b", "/tmp/x", "a/b", "", None, "n" * 999]
    serve(*(request(campaign_id, name) for campaign_id, name in enumerate(names, 1)))
    target_files = list(root.parent.rglob("target.csv"))
    assert len(target_files) == len(names)
    assert {path.parent.parent for path in target_files} == {
        root / "reports/a/campaigns"
    }


def test_invalid_requests_are_quarantined(spark, serve, warehouse):
    series_df = serve(
        request(1, end="2024-02-30"),
        request(2, store="A"),
        request(3, end="2024-02-01"),
        request(4, kind="other"),
    )
    quarantined_df = spark.read.parquet(warehouse.path("quarantine/campaign_requests"))
    expected_errors = [(1, "bad_dates"), (2, "unknown_store"), (3, "reversed_dates")]
    assert (
        collect_sorted_rows(quarantined_df, "campaign_id", "problem") == expected_errors
    )
    assert set(collect_sorted_rows(series_df, "campaign_id", "series")) == {
        (3, "compare")
    }


def test_single_request_leaves_other_campaigns_unchanged(serve, warehouse, frame, root):
    serve(request(1), request(2, "other"))
    other_mtimes = {
        path: path.stat().st_mtime_ns
        for path in root.glob("reports/a/campaigns/other/*")
    }
    visits_df = parse_timestamps(frame("visit_history", HISTORY))
    result_df = process_campaign_request(
        warehouse, visits_df, "a", "sale", "compareAll", *["2024-02-01"] * 2
    )
    assert collect_sorted_rows(result_df.drop("campaign_id")) == [
        ("served", 1, 3, 1, 3, True)
    ]
    target_lines = read_lines(root / "reports/a/campaigns/sale/target.csv")
    assert target_lines[1:] == ["2024-02-01 10:00:00,2024-02-01,1"]
    assert len(other_mtimes) == 2 and other_mtimes == {
        path: path.stat().st_mtime_ns for path in other_mtimes
    }


def test_superseded_request_is_processed_but_not_published(warehouse, frame, root):
    visits_df = parse_timestamps(frame("visit_history", HISTORY))
    result_df = None
    for row in (request(2), request(1, start="2024-02-01")):
        result_df = process_campaign_requests(
            warehouse, frame("campaigns", [row]), visits_df, result_df
        )
    assert collect_sorted_rows(result_df, "status", "target_visits") == [("served", 3)]
    assert len(read_lines(root / "reports/a/campaigns/sale/target.csv")) == 1 + 2
