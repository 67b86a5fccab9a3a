"""Tests for the output and rerun behavior of the scheduled reporting jobs."""

from storetide.jobs import device_ledger, dispatch
from storetide.jobs.reporting import (
    restate_late_days,
    run_daily,
    run_monthly,
    run_weekly,
)
from storetide.operators.visits import parse_timestamps
from tests.support import read_lines, collect_sorted_rows, stopped_at
from tests.tables import day, moment, scan, visit

RUN_DAY = day("2024-03-11")
SCANS = [
    scan("a", "x", "2024-03-10 02:30", 10),
    scan("a", "y", "2024-03-10 14:00", 21),
    scan("b", "x", "2024-03-10 16:00", 5),
    scan("a", "x", "2024-03-09 09:00", 2),
]


def test_daily_job_publishes_three_metrics_per_store(warehouse, frame, root):
    run_daily(warehouse, frame("scans", SCANS), ["a", "closed"], RUN_DAY)
    reports = {
        str(path.relative_to(root / "reports")): read_lines(path)
        for path in root.rglob("*.csv")
    }
    hourly_lines = ["time,visits", "2024-03-10 02:00:00,1", "2024-03-10 14:00:00,1"]
    assert reports == {
        "a/unique_per_hour/2024-03-10.csv": hourly_lines,
        "a/daily_total_unique/2024-03-10.csv": ["visits", "2"],
        "a/daily_avg_duration/2024-03-10.csv": ["duration", "15.5"],
        "closed/unique_per_hour/2024-03-10.csv": ["time,visits"],
        "closed/daily_total_unique/2024-03-10.csv": ["visits", "0"],
        "closed/daily_avg_duration/2024-03-10.csv": ["duration", ""],
    }


def test_daily_rerun_overwrites_its_stores_and_registers_them_once(
    spark, warehouse, frame, root
):
    run_daily(warehouse, frame("scans", SCANS), ["a", "b"], RUN_DAY)
    run_daily(warehouse, frame("scans", SCANS[1:]), ["a"], RUN_DAY)
    assert collect_sorted_rows(spark.table(warehouse.visit_table), "store", "mac") == [
        ("a", "y"),
        ("b", "x"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(warehouse.visit_days.path), "store"
    ) == [("a",), ("b",)]
    assert read_lines(root / "reports/a/daily_total_unique/2024-03-10.csv") == [
        "visits",
        "1",
    ]


def test_scans_with_unparseable_timestamps_are_quarantined(spark, warehouse, frame):
    # The malformed timestamp is synthetic test data.
    malformed_scan = ("a", "z", "10/03/2024", None, -60, moment("2024-03-10 12:00"))
    run_daily(warehouse, frame("scans", [*SCANS, malformed_scan]), ["a"], RUN_DAY)
    quarantined = spark.read.parquet(warehouse.path("quarantine/unreadable_scans"))
    assert collect_sorted_rows(quarantined, "mac", "first_seen") == [
        ("z", "10/03/2024")
    ]


def test_reports_are_not_published_before_visits_are_written(warehouse, frame, root):
    with stopped_at(warehouse.visits, "replace"):
        run_daily(warehouse, frame("scans", SCANS), ["a"], RUN_DAY)
    assert not (root / "reports").exists()


def test_weekly_and_monthly_reports_use_visits_from_daily_job(warehouse, frame, root):
    for run_day in (day("2024-03-10"), RUN_DAY):
        run_daily(warehouse, frame("scans", SCANS), ["a", "b"], run_day)
    visits = warehouse.visits.read()
    device_ledger.record_sightings(warehouse, visits)
    ledger = device_ledger.read_ledger(warehouse)
    run_weekly(warehouse, visits, ["a", "b"], day("2024-03-10"), ever_seen=ledger)
    run_monthly(warehouse, visits, ["a", "b"], day("2024-03-01"))

    def read_report(metric, report_date):
        return read_lines(root / f"reports/a/{metric}/{report_date}.csv")

    assert read_report("unique_per_day_by_week", "2024-03-10") == [
        "day,visits",
        "2024-03-09,1",
    ]
    assert read_report("weekly_crossover", "2024-03-10") == ["num_devices", "0"]
    assert read_report("total_crossover", "2024-03-10") == ["num_devices", "1"]
    assert read_report("monthly_unique_per_week", "2024-03-01") == [
        "week,visits",
        "2024-03-04,3",
    ]
    assert read_report("monthly_total_repeat", "2024-03-01") == [
        "repeat_customers",
        "1",
    ]


def test_weekly_rerun_overwrites_previous_output(warehouse, frame, root):
    for history in ([visit("a", "x", "2024-03-09 10:00")], []):
        report = run_weekly(
            warehouse, parse_timestamps(frame("visit_history", history)), ["a"], RUN_DAY
        )
    assert collect_sorted_rows(report, "value") == [(None,), (0,), (0,), (0,), (0,)]
    assert read_lines(root / "reports/a/unique_per_day_by_week/2024-03-11.csv") == [
        "day,visits"
    ]


def test_only_days_with_late_scans_are_restated(warehouse, frame, root):
    run_daily(warehouse, frame("scans", SCANS), ["a", "b"], RUN_DAY)
    unaffected_report = root / "reports/b/daily_total_unique/2024-03-10.csv"
    original_mtime = unaffected_report.stat().st_mtime_ns
    late_scan = scan("a", "z", "2024-03-10 22:50", 10, delay_hours=4)
    restated = restate_late_days(warehouse, frame("scans", [*SCANS, late_scan]))
    assert collect_sorted_rows(
        restated, "store", "reported_devices", "final_devices"
    ) == [("a", 2, 3)]
    assert read_lines(root / "reports/a/daily_total_unique/2024-03-10.csv") == [
        "visits",
        "3",
    ]
    assert unaffected_report.stat().st_mtime_ns == original_mtime


def test_dispatch_resumes_only_unfinished_runs_after_failure(
    spark, warehouse, frame, root
):
    requests = frame(
        "run_requests",
        [
            (1, "daily", moment("2024-03-02 03:00"), ["a", "a", None]),
            (2, "weekly", moment("2024-03-03 04:00"), ["a"]),
            (3, "hourly", moment("2024-03-03 04:00"), ["a"]),
            (4, "daily", moment("2024-03-03 03:00"), []),
        ],
    )

    def run_dispatch(*macs):
        history = frame(
            "visit_history", [visit("a", mac, "2024-03-01 10:00") for mac in macs]
        )
        return dispatch.dispatch_runs(
            warehouse, requests, parse_timestamps(history), days_per_step=1
        )

    with stopped_at(dispatch, "run_figures", call=2):
        run_dispatch("x")
    assert collect_sorted_rows(dispatch.finished_runs(warehouse).read()) == [(1,)]
    assert collect_sorted_rows(run_dispatch("x", "y"), "run_id", "devices") == [
        (1, 1),
        (2, 2),
    ]
    published = read_lines(root / "reports/a/daily/2024-03-01.csv")
    assert published == ["visits,devices,duration", "1,1,10.0"]
    rejected = spark.read.parquet(warehouse.path("quarantine/run_requests"))
    assert collect_sorted_rows(rejected, "run_id", "problem") == [
        (3, "unknown_job"),
        (4, "no_stores"),
    ]


def test_weekly_request_publishes_six_metrics_and_latest_takes_precedence(
    warehouse, frame, root
):
    history = frame(
        "visit_history", [visit(store, "x", "2024-03-01 10:00") for store in "ab"]
    )
    stores_by_time = {"05:00": ["a", "c"], "04:00": ["a", "b"]}
    requests = [
        (run_id, "weekly", moment(f"2024-03-03 {time}"), stores)
        for run_id, (time, stores) in enumerate(stores_by_time.items())
    ]
    for batch in (requests[:1], requests * 2):
        metrics = dispatch.publish_runs(
            warehouse, frame("run_requests", batch), history
        )
    crossover = metrics.filter("store = 'a' AND metric = 'crossover'")
    assert collect_sorted_rows(crossover, "run_id", "value") == [(0, 0), (1, 1)]
    assert {
        path.parent.name: read_lines(path)[1] for path in root.glob("reports/a/*/*.csv")
    } == {
        "unique_per_day_by_week": "2024-03-01,1",
        "weekly_total_unique": "1",
        "weekly_total_repeat_customers": "0",
        "weekly_avg_duration": "10.0",
        "weekly_crossover": "0",
        "total_crossover": "0",
    }
