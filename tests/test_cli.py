"""Test the command-line interface."""

import datetime

import pyarrow.parquet as pq
import pytest

from storetide.cli import TODAY, main
from storetide.sources.tables import SCHEMAS
from storetide.streaming.crossover import get_shared_address_log
from tests.support import read_lines, collect_sorted_rows
from tests.tables import to_arrow_table, scan, visit


def test_job_accepts_run_day_store_and_path_options(spark, data, root, tmp_path):
    data_dir = data(scans=[scan("a", "x", "2025-01-01 10:00")])
    output_dir = str(tmp_path / "result")
    path_args = ["--data", data_dir, "--warehouse", str(root), "--output", output_dir]
    main(["daily_job", *path_args, "--run-day", "2025-01-02", "--stores", "a", "b"])
    assert read_lines(root / "reports/a/daily_total_unique/2025-01-01.csv") == [
        "visits",
        "1",
    ]
    assert spark.read.parquet(output_dir).count() == 5


def test_weekly_and_monthly_jobs_read_daily_job_output(spark, data, root):
    data_dir = data(
        scans=[scan("a", "x", "2025-01-01 10:00")], stores=[("a", None, None)]
    )
    common_args = [
        "--data",
        data_dir,
        "--warehouse",
        str(root),
        "--run-day",
        "2025-01-02",
    ]
    main(["daily_job", *common_args])
    for period in ("weekly", "monthly"):
        main([f"{period}_job", *common_args, "--from-warehouse"])
        assert read_lines(root / f"reports/a/{period}_total_unique/2025-01-02.csv") == [
            "visits",
            "1",
        ]


def test_run_day_defaults_to_today(spark, data, root):
    yesterday = TODAY - datetime.timedelta(1)
    data_dir = data(
        scans=[scan("a", "x", f"{yesterday} 10:00")], stores=[("a", None, None)]
    )
    main(["daily_job", "--data", data_dir, "--warehouse", str(root)])
    assert read_lines(root / f"reports/a/daily_total_unique/{yesterday}.csv") == [
        "visits",
        "1",
    ]


def test_campaign_on_request_writes_report(spark, data, root):
    data_dir = data(visit_history=[visit("a", "x", "2025-01-01 10:00")])
    request_args = ["--request", "a", "sale", "compareAll", "2025-01-01", "2025-01-02"]
    main(
        [
            "campaign_on_request",
            "--data",
            data_dir,
            "--warehouse",
            str(root),
            *request_args,
        ]
    )
    assert len(read_lines(root / "reports/a/campaigns/sale/target.csv")) == 2


def test_watch_runs_streaming_query(data, warehouse, root, tmp_path):
    feed_dir = tmp_path / "feed"
    scans = [scan(store, "x", "2025-01-01 10:00") for store in "ab"]
    feed_dir.mkdir()
    pq.write_table(to_arrow_table(SCHEMAS["scans"], scans), feed_dir / "1.parquet")
    data_dir = data(stores=[("a", None, None), ("b", None, None)])
    main(
        [
            "watch",
            "crossover",
            "--source",
            str(feed_dir),
            "--warehouse",
            str(root),
            "--data",
            data_dir,
        ]
    )
    assert collect_sorted_rows(get_shared_address_log(warehouse).read(), "store") == [
        ("a",),
        ("b",),
    ]


@pytest.mark.parametrize(
    ("words", "complaint"),
    [
        ("daily_job --data d", "--warehouse"),
        ("daily_job --data d --warehouse w --run-day 2025-02-30", "invalid day"),
        ("pseudonymous_visit_export --data d --warehouse w", "--secret"),
        ("watch crossover --source s --warehouse w", "needs --data"),
    ],
)
def test_rejects_missing_or_invalid_arguments(capsys, words, complaint):
    with pytest.raises(SystemExit):
        main(words.split())
    assert complaint in capsys.readouterr().err
