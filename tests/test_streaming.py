"""Tests that scan stream results are independent of micro-batch boundaries and restarts."""

import itertools

import pyarrow.parquet as pq
import pytest

from storetide.plans import streams
from storetide.plans.campaigns import campaign_on_request
from storetide.sources.feed import stream_scans
from storetide.sources.tables import SCHEMAS
from storetide.streaming import arrivals, live_devices, sessions, silence
from tests.support import collect_sorted_rows
from tests.tables import to_arrow_table, moment, scan

REPLAY_QUERIES = [
    streams.stream_scan_dedup,
    streams.stream_hourly_arrivals,
    streams.stream_live_devices,
    streams.stream_sessions,
    streams.stream_crossover,
    streams.stream_campaign_monitor,
    streams.stream_sensor_silence,
    campaign_on_request,
]


@pytest.fixture
def send(spark, warehouse, tmp_path):
    """Return a helper that adds a scan file to the feed and runs a stream until it catches up."""
    feed_dir = tmp_path / "feed"
    file_ids = itertools.count()
    feed_dir.mkdir()

    def process_scans(start_query, *scans):
        pq.write_table(
            to_arrow_table(SCHEMAS["scans"], scans),
            feed_dir / f"{next(file_ids)}.parquet",
        )
        query = start_query(warehouse, stream_scans(spark, str(feed_dir)))
        query.awaitTermination()
        return query

    return process_scans


def test_late_scan_moves_visit_to_earlier_hour(send, warehouse):
    send(arrivals.start_hourly_arrivals, scan("a", "x", "2024-03-10 09:00"))
    assert collect_sorted_rows(arrivals.read_hourly_counts(warehouse)) == [
        ("a", moment("2024-03-10 09:00"), 1)
    ]
    send(
        arrivals.start_hourly_arrivals,
        scan("a", "x", "2024-03-10 02:30", delay_hours=900),
    )
    assert collect_sorted_rows(arrivals.read_hourly_counts(warehouse)) == [
        ("a", moment("2024-03-10 02:00"), 1)
    ]


def test_late_scan_merges_sessions_only_within_allowed_lateness(send, warehouse):
    send(
        sessions.start_sessions,
        *(scan("a", "x", f"2024-03-10 {hour}:00") for hour in (10, 11)),
    )
    assert sessions.read_current_sessions(warehouse).count() == 2
    late_scans = [
        scan("a", "x", "2024-03-10 10:30", delay_hours=hours) for hours in (3, 3.01)
    ]
    send(sessions.start_sessions, *late_scans)
    merged_session = (
        "a",
        "x",
        moment("2024-03-10 10:00"),
        moment("2024-03-10 11:10"),
        3,
    )
    assert collect_sorted_rows(sessions.read_current_sessions(warehouse)) == [
        merged_session
    ]
    assert sessions.get_untimely_scan_log(warehouse).read().count() == 1


def test_silence_alert_stays_open_until_scans_resume(send, warehouse):
    def send_and_read_alerts(store, timestamp):
        send(silence.start_silence_watch, scan(store, "x", timestamp, minutes=0))
        return collect_sorted_rows(silence.read_alerts(warehouse))

    assert (
        send_and_read_alerts("a", "2024-03-09 12:00")
        == send_and_read_alerts("b", "2024-03-10 12:00")
        == []
    )
    assert send_and_read_alerts("b", "2024-03-10 12:01") == [
        ("a", moment("2024-03-09 12:00"), None)
    ]
    closed_alert = ("a", moment("2024-03-09 12:00"), moment("2024-03-10 15:00"))
    assert send_and_read_alerts("a", "2024-03-10 15:00") == [closed_alert]


def test_live_devices_evicts_expired_window_state(send, warehouse):
    for hour in (10, 14, 15):
        query = send(
            live_devices.start_live_devices, scan("a", "x", f"2024-03-10 {hour}:10")
        )
    assert query.lastProgress.stateOperators[0].numRowsRemoved == 1
    assert (
        collect_sorted_rows(live_devices.read_window_counts(warehouse), "devices")
        == [(1,)] * 9
    )
