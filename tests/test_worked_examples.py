"""Edge-case tests for the queries, using small inputs and hand-calculated expected results.

All MAC addresses and malformed timestamps are synthetic.
"""

import datetime

import pytest

from storetide.plans.catalog import get_named_queries
from storetide.streaming.dedup import get_unreadable_scan_log
from tests.support import collect_sorted_rows
from tests.tables import day, moment, scan, visit

PLACEHOLDER = "00:00:00:00:00:00"
ADDRESS = "A2:11:22:33:44:55"
SUNDAY = day("2024-01-07")
JANUARY = day("2024-01-01")


def date_at_offset(offset: int) -> datetime.date:
    """Return the date `offset` days after SUNDAY."""
    return SUNDAY + datetime.timedelta(offset)


def make_visits(
    store: str, mac: str | None, *offsets: int, minutes: float = 10
) -> list[tuple]:
    return [
        visit(store, mac, f"{date_at_offset(offset)} 10:00", minutes)
        for offset in offsets
    ]


def crowd(store: str, device_counts: dict[int, int]) -> list[tuple]:
    """Build visit rows for a store from a mapping of day offset to device count."""
    batches = (
        make_visits(store, f"x{n}", offset)
        for offset, count in device_counts.items()
        for n in range(count)
    )
    return [row for rows in batches for row in rows]


def campaign(campaign_id: int, store: str, start_offset: int, end_offset: int) -> tuple:
    return (
        campaign_id,
        store,
        "sale",
        "compareAll",
        str(date_at_offset(start_offset)),
        str(date_at_offset(end_offset)),
        moment("2024-01-01"),
    )


@pytest.fixture
def run(spark, data):
    """Return a function that runs a named query with the given options and rows per table."""

    def run_query(name: str, options: dict | None = None, **tables) -> list[tuple]:
        return collect_sorted_rows(
            get_named_queries()[name](spark, data(**tables), **options or {})
        )

    return run_query


def test_rolling_windows_span_7_and_28_days(run):
    history = (
        make_visits("a", "x", 0, 0)
        + make_visits("a", "y", 6, 7, 27, 28)
        + make_visits("a", PLACEHOLDER, 1)
    )
    assert run("rolling_unique_devices", visit_history=history) == [
        ("a", date_at_offset(0), 1, 1, 1),
        ("a", date_at_offset(6), 1, 2, 2),
        ("a", date_at_offset(7), 1, 1, 2),
        ("a", date_at_offset(27), 1, 1, 2),
        ("a", date_at_offset(28), 1, 1, 1),
    ]


def test_device_is_globally_new_at_every_store_visited_on_first_day(run):
    history = (
        make_visits("a", "x", 0, 1)
        + make_visits("b", "x", 0)
        + make_visits("c", "x", 1)
        + make_visits("c", None, 1)
    )
    assert run("new_and_returning", visit_history=history) == [
        ("a", date_at_offset(0), 1, 0, 1),
        ("a", date_at_offset(1), 0, 1, 0),
        ("b", date_at_offset(0), 1, 0, 1),
        ("c", date_at_offset(1), 1, 0, 0),
    ]


def test_cohorts_use_calendar_weeks_starting_on_sunday(run):
    history = make_visits("a", "x", 0, 6, 21) + make_visits("a", "y", 6, 7)
    assert run("cohort_retention", visit_history=history) == [
        ("a", SUNDAY, 0, 2, 2, 1.0),
        ("a", SUNDAY, 1, 1, 2, 0.5),
        ("a", SUNDAY, 3, 1, 2, 0.5),
    ]


def test_visit_frequency_counts_distinct_days(run):
    assert run(
        "visit_frequency",
        visit_history=make_visits("a", "x", 0, 0) + make_visits("a", "y", 0, 1, 2),
    ) == [
        ("a", JANUARY, 1, 1, 0, 0.25),
        ("a", JANUARY, 3, 1, 2, 0.75),
    ]


def test_regular_visitor_lapses_after_more_than_28_days(run):
    history = (
        make_visits("a", "lapsed", 0, 1, 3)
        + make_visits("a", "not yet", 0, 1, 4)
        + make_visits("b", "z", 32)
    )
    assert run("return_gaps", visit_history=history) == [
        ("a", 4, 1.75, 1, 3, 1),
        ("b", 0, None, None, None, 0),
    ]


def test_peak_hour_ties_resolve_to_earliest_hour(run):
    scans = [
        scan("a", "x", "2024-03-10 15:00", 4.9),
        scan("a", None, "2024-03-10 02:30", -1.9),
    ]
    actual = run("daily_metrics_history", scans=scans * 2)
    assert actual == [("a", day("2024-03-10"), 2, 1, 1.5, 2, 1)]


def test_weekly_crossover_counts_only_listed_stores_in_same_week(run):
    history = (
        make_visits("a", "x", 0, 6)
        + make_visits("a", "y", 6)
        + make_visits("a", None, 1, 2)
    )
    history += (
        make_visits("b", "x", 3)
        + make_visits("b", "y", 7)
        + make_visits("unlisted", "y", 6)
    )
    stores = [("a", None, None), ("b", None, None)]
    assert run("weekly_metrics_history", visit_history=history, stores=stores) == [
        ("a", date_at_offset(0), 5, 2, 2, 10.0, 1),
        ("b", date_at_offset(0), 1, 1, 0, 10.0, 1),
        ("b", date_at_offset(7), 1, 1, 0, 10.0, 0),
    ]
    assert run("total_crossover_history", visit_history=history, stores=stores) == [
        (store, date_at_offset(7 * week), 1, week + 1)
        for store in "ab"
        for week in (0, 1)
    ]


def test_monthly_metrics_compare_with_same_month_of_previous_year(run):
    history = crowd("a", {-365: 2, 0: 1, 31: 1})
    assert run("monthly_metrics_history", visit_history=history) == [
        ("a", day("2023-01-01"), 2, 2, 0, 10.0, None),
        ("a", JANUARY, 1, 1, 0, 10.0, 2),
        ("a", day("2024-02-01"), 1, 1, 0, 10.0, None),
    ]


def test_hours_with_equal_traffic_share_a_rank(run):
    history = [
        *make_visits("a", None, 0, 1, 7),
        visit("a", "x", f"{date_at_offset(7)} 23:59", 0),
    ]
    assert run("weekday_hour_profile", visit_history=history) == [
        ("a", 1, 10, 1, 1.0, 1),
        ("a", 7, 10, 2, 1.0, 1),
        ("a", 7, 23, 1, 0.5, 3),
    ]


def test_rollup_groups_stores_with_null_chain_together(run):
    stores = [("a", None, "north"), ("b", None, None)]
    history = (
        make_visits("a", "x", 0, 1)
        + make_visits("b", "x", 0)
        + make_visits("unlisted", "y", 0)
    )
    assert [
        row[1:] for row in run("chain_rollup", visit_history=history, stores=stores)
    ] == [
        ("all", None, 3, 1, 2),
        ("chain", None, 3, 1, 2),
        ("region", None, 1, 1, 1),
        ("region", "north", 2, 1, 1),
        ("store", "a", 2, 1, 1),
        ("store", "b", 1, 1, 1),
    ]


def test_growth_ties_share_a_rank_and_null_chain_is_unranked(run):
    stores = [("a", "k", None), ("b", "k", None), ("c", "k", None), ("d", None, None)]
    history = (
        crowd("a", {0: 1, 7: 2}) + crowd("b", {0: 2, 7: 4}) + crowd("c", {6: 2, 7: 1})
    )
    history += crowd("d", {0: 1, 13: 1, 21: 1})
    assert run("store_growth_ranking", visit_history=history, stores=stores) == [
        ("a", date_at_offset(7), "k", 2, 1, 2.0, 1),
        ("b", date_at_offset(7), "k", 4, 2, 2.0, 1),
        ("c", date_at_offset(7), "k", 1, 2, 0.5, 3),
        ("d", date_at_offset(7), None, 1, 1, 1.0, None),
    ]


def test_anomaly_requires_over_3_deviations_and_at_least_4_baseline_weeks(run):
    baseline = {0: 3, 7: 3, 14: 5, 21: 30}
    history = crowd("at the limit", baseline | {28: 10}) + crowd(
        "beyond", baseline | {28: 11}
    )
    history += crowd("quiet", {0: 16, 7: 16, 14: 16, 21: 16, 56: 3})
    assert run("traffic_anomalies", visit_history=history) == [
        ("beyond", date_at_offset(28), 11, 4.0, "high"),
        ("quiet", date_at_offset(56), 3, 16.0, "low"),
    ]


def test_lift_counts_only_observed_days(run):
    campaigns = [campaign(1, "a", 1, 5), campaign(2, "a", 8, 9), campaign(3, "A", 1, 5)]
    assert run(
        "campaign_lift", visit_history=crowd("a", {0: 1, 5: 3}), campaigns=campaigns
    ) == [
        (1, 1, 3.0, 2.0, 1.5),
        (2, 0, None, 2.0, None),
        (3, 0, None, None, None),
    ]


def test_acquisition_counts_returns_within_28_days_of_campaign_end(run):
    history = (
        make_visits("a", "regular", 0, 1, 9)
        + make_visits("a", "back", 1, 30)
        + make_visits("a", "late", 2, 31)
    )
    history += make_visits("b", "back", 1) + make_visits("b", "late", 1)
    actual = run(
        "campaign_acquisition",
        visit_history=history,
        campaigns=[campaign(1, "a", 1, 2)],
    )
    assert actual == [(1, 3, 2, 1, 1)]


def test_control_group_excludes_stores_with_campaign_in_28_day_lookback(run):
    stores = [
        ("a", "k", None),
        ("control", "k", None),
        ("busy", "k", None),
        ("lone", None, None),
    ]
    campaigns = [
        *(campaign(1, "a", 29, 30), campaign(2, "control", 0, 0)),
        *(campaign(3, "busy", 0, 1), campaign(4, "lone", 29, 30)),
    ]
    history = crowd("a", {0: 9, 1: 2, 30: 6}) + crowd("control", {28: 2, 29: 3, 31: 9})
    tables = {"visit_history": history + crowd("busy", {29: 9}), "stores": stores}
    actual = run("campaign_control_comparison", campaigns=campaigns, **tables)
    assert actual == [
        (1, 1, 2, 6, 2, 3, 2.0),
        (2, 1, 0, 0, 0, 9, None),
        (3, 1, 0, 0, 0, 11, None),
    ]


def test_gap_of_exactly_30_minutes_continues_session(run):
    starts = ["2024-03-09 23:50:00", "2024-03-10 00:30:00", "2024-03-10 01:10:01"]
    actual = run("visit_sessions", scans=[scan("a", "x", start) for start in starts])
    assert [row[2:5] for row in actual] == [
        (moment(starts[0]), moment("2024-03-10 00:40"), 2),
        (moment(starts[2]), moment("2024-03-10 01:20:01"), 1),
    ]


def test_occupancy_counts_simultaneous_departure_and_arrival_as_overlapping(run):
    arrivals = {"x": "10:00:00", "y": "10:10:00", "z": "10:20:00", None: "10:10:00"}
    actual = run(
        "peak_occupancy",
        scans=[scan("a", mac, f"2024-03-10 {time}") for mac, time in arrivals.items()],
    )
    assert actual == [("a", day("2024-03-10"), 2, moment("2024-03-10 10:10"), 1800)]


def test_store_entry_requires_300_second_dwell_and_minus_70_rssi(run):
    readings = {
        "in": (5, -70),
        "brief": (299 / 60, -40),
        "weak": (9, -71),
        "no reading": (9, -1),
    }
    scans = [
        scan("a", mac, "2024-03-10 10:00", *reading)
        for mac, reading in readings.items()
    ]
    assert run("capture_rate", scans=scans) == [("a", day("2024-03-10"), 4, 1, 0.25)]


def test_dwell_percentiles_are_not_interpolated(run):
    history = [
        row
        for dwell in (-1, 4.9, 5, 239.9, 240)
        for row in make_visits("a", "x", 0, minutes=dwell)
    ]
    assert run("dwell_distribution", visit_history=history) == [
        ("a", JANUARY, 4, 5, 240, 1, 1)
    ]


def test_device_with_4_hour_dwell_on_10_days_is_stored_as_resident(
    spark, run, warehouse
):
    history = make_visits("a", "staff", *range(10), minutes=240)
    history += make_visits("a", "x", 0, *range(9), minutes=300)
    actual = run("resident_devices", {"warehouse": warehouse}, visit_history=history)
    assert actual == [("a", JANUARY, 1, 1, 240.0, 300.0)]
    residents_df = spark.read.parquet(warehouse.path("resident_devices"))
    assert collect_sorted_rows(residents_df, "store", "month", "mac") == [
        ("a", JANUARY, "staff")
    ]


def test_scans_are_stored_as_usable_or_quarantined_by_first_failed_check(
    spark, run, warehouse
):
    scans = [
        *[scan("a", ADDRESS, "2024-03-10 10:00")] * 2,
        ("a", None, "2024-03-10", None, -60, moment("2024-03-10")),
        scan("a", None, "2024-03-10 00:01", -2, delay_hours=-1),
        scan("a", None, "2024-03-10 23:55", delay_hours=-1 / 3600),
        scan("a", None, "2024-03-10 23:55"),
        scan("a", PLACEHOLDER, "2024-03-10 10:00"),
        scan("a", ADDRESS[:-1], "2024-03-10 10:00"),
    ]
    reasons = [
        "bad_mac",
        "bad_time",
        "crosses_midnight",
        "future",
        "no_mac",
        "reversed",
    ]
    expected = [
        ("a", "ok", 2, 1, 0.25),
        *(("a", reason, 1, 1, 0.125) for reason in reasons),
    ]
    assert run("scan_validation", {"warehouse": warehouse}, scans=scans) == sorted(
        expected
    )
    usable_df, quarantined_df = (
        spark.read.parquet(warehouse.path(f"checked_scans/verdict={verdict}"))
        for verdict in ("usable", "quarantined")
    )
    assert collect_sorted_rows(usable_df, "mac") == [(ADDRESS,)] * 2
    assert collect_sorted_rows(quarantined_df, "reason") == [
        (reason,) for reason in reasons
    ]


def test_deduplication_keeps_first_record_and_logs_malformed_scans(run, warehouse):
    duplicates = [
        scan("a", None, "2024-03-10 10:00", delay_hours=hours) for hours in (0, 0, 72)
    ]
    malformed_scan = ("a", "x", "10/03/2024", None, -60, moment("2024-03-10"))
    actual = run(
        "stream_scan_dedup",
        {"warehouse": warehouse},
        scans=[*duplicates, malformed_scan],
    )
    assert [row[-1] for row in actual] == [moment("2024-03-10 10:10")]
    assert collect_sorted_rows(get_unreadable_scan_log(warehouse).read()) == [
        malformed_scan
    ]


def test_mac_address_formats_normalize_to_one_device(run):
    macs = [
        ADDRESS,
        ADDRESS.lower(),
        "A2-11-22-33-44-55 ",
        "A0" * 6,
        "000000000000",
        "A2:11",
        None,
    ]
    scans = [scan("a", mac, "2024-03-10 10:00") for mac in macs]
    assert run("address_cleanup", scans=scans) == [("a", 2, 1, 4, 2, 1)]


def test_missing_days_are_grouped_into_contiguous_ranges(run):
    period = {"first_day": date_at_offset(0), "last_day": date_at_offset(5)}
    stores = [(name, None, None) for name in "ab"]
    history = make_visits("a", None, 0, 3)
    assert run("missing_visit_days", period, visit_history=history, stores=stores) == [
        ("a", date_at_offset(1), date_at_offset(2), 2),
        ("a", date_at_offset(4), date_at_offset(5), 2),
        ("b", date_at_offset(0), date_at_offset(5), 6),
    ]


def test_transitions_break_timestamp_ties_by_store_name(run):
    history = (
        make_visits("b", "x", 0) + make_visits("a", "x", 0) + make_visits("a", "y", 0)
    )
    history.append(visit("c", "y", f"{date_at_offset(0)} 10:01"))
    assert run("store_transitions", visit_history=history) == [
        ("a", "b", 1, 1, 0.0, 0.5),
        ("a", "c", 1, 1, 60.0, 0.5),
    ]
    expected_overlap = [("a", "b", 1, 2, 1, 0.5), ("a", "c", 1, 2, 1, 0.5)]
    assert run("store_pair_overlap", visit_history=history) == expected_overlap


def test_companions_require_arrivals_within_60_seconds_on_3_days(run):
    arrivals = {
        "w": "10:00:00",
        "x": "10:01:00",
        "y": "10:02:00",
        "too late": "10:03:01",
    }
    history = [
        visit("a", mac, f"{date_at_offset(n)} {time}")
        for mac, time in arrivals.items()
        for n in range(3)
    ]
    actual = run(
        "companion_groups", visit_history=history + make_visits("a", "twice", 0, 1, 1)
    )
    assert actual == [(mac, "w", 3) for mac in "wxy"]


def test_adjacent_scans_are_reported_with_zero_second_overlap(run):
    starts = {
        "a": "2024-03-09 23:55:00",
        "b": "2024-03-10 00:05:00",
        "c": "2024-03-10 00:05:01",
    }
    scans = [scan(store, "x", start) for store, start in starts.items()]
    assert run("simultaneous_sightings", scans=scans) == [
        ("a", "b", 1, 0),
        ("b", "c", 1, 599),
    ]


def test_delay_profile_accounts_for_every_scan(run):
    delay_hours = [0, 1, 48, 48.001, -50 / 3600]
    scans = [
        scan("a", "x", "2024-03-10 10:00", delay_hours=delay) for delay in delay_hours
    ]
    scans.append(("b", "x", None, "soon", -60, moment("2024-03-10")))
    assert run("scan_delay_profile", {"max_age_days": 2}, scans=scans) == [
        ("a", 3, 60, 2880, 2880, 1 / 3, 0, 1, 1),
        ("b", 0, None, None, None, None, 1, 0, 0),
    ]
    assert run("sensor_clock_faults", {"max_age_days": 2}, scans=scans) == [
        ("a", day("2024-03-10"), 3, 1, 0, 1 / 3),
        ("a", day("2024-03-12"), 2, 0, 1, 0.5),
    ]


def test_duplicate_uploads_are_detected_per_store(run):
    uploads = [
        ("2.csv", "a", 1),
        ("1.csv", "a", 2),
        ("3.csv", "b", 3),
        ("4.metadata", "a", 4),
    ]
    files = [
        (path, store, moment(f"2024-05-0{day_of_month}"), "text")
        for path, store, day_of_month in uploads
    ]
    actual = run("resent_uploads", scan_files=files)
    assert actual == [("a", "1.csv", moment("2024-05-02"), "2.csv")]
