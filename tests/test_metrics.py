"""Tests for visit compaction and report metrics, using inputs small enough to verify by hand."""

from storetide.operators import metrics
from storetide.operators.crossover import compute_crossover
from storetide.operators.visits import compact, filter_same_day_scans, parse_timestamps
from storetide.sources.tables import to_store_df
from tests.support import collect_sorted_rows
from tests.tables import day, moment, scan, visit


def test_compact_merges_scan_time_ranges_and_keeps_min_power(frame):
    scans = [
        scan("a", "x", "2024-03-10 12:00", power=-45),
        scan("a", "x", "2024-03-10 09:00", power=-70),
        scan("a", "x", "2024-03-10 10:00", power=-9),
        scan("a", "x", "2024-03-10 23:55", power=-99),
    ]
    visits_df = compact(filter_same_day_scans(parse_timestamps(frame("scans", scans))))
    time_range = moment("2024-03-10 09:00"), moment("2024-03-10 12:10")
    expected = ("a", "x", day("2024-03-10"), *time_range, -70)
    assert (
        collect_sorted_rows(visits_df)
        == collect_sorted_rows(compact(visits_df))
        == [expected]
    )


def test_null_macs_count_as_one_repeat_customer_but_not_as_a_device(frame):
    history = [
        visit("a", mac, f"2024-03-0{day_of_month} 10:00", minutes)
        for mac, day_of_month, minutes in [
            (None, 1, 1),
            (None, 2, 2),
            ("x", 1, 3),
            ("x", 2, -2.5),
        ]
    ]
    visits_df = parse_timestamps(frame("visit_history", history))
    assert collect_sorted_rows(metrics.compute_period_metrics(visits_df)) == [
        ("a", 4, 1, 2, 1.0)
    ]
    assert collect_sorted_rows(metrics.count_unique_devices(visits_df)) == [("a", 1)]
    assert collect_sorted_rows(metrics.repeat_customers(visits_df)) == [("a", 2)]
    assert collect_sorted_rows(metrics.compute_mean_duration(visits_df)) == [("a", 1.0)]


def test_crossover_counts_only_other_listed_stores(spark, frame):
    sightings = [("a", "x"), ("b", "x"), ("a", "y"), ("c", "y"), ("a", "z"), ("a", "z")]
    visits_df = frame(
        "store string, mac string", [*sightings, ("a", None), ("b", None)]
    )
    assert collect_sorted_rows(
        compute_crossover(visits_df, to_store_df(spark, ["a", "b"]))
    ) == [("a", 1), ("b", 1)]
    assert collect_sorted_rows(
        compute_crossover(visits_df, to_store_df(spark, ["a", "closed"]))
    ) == [("a", 0)]


def test_crossover_counts_all_devices_for_single_store_list(spark, frame):
    visits_df = frame(
        "store string, mac string", [("a", "x"), ("a", "y"), ("a", None), ("b", "x")]
    )
    assert collect_sorted_rows(
        compute_crossover(visits_df, to_store_df(spark, ["a", "a", None]))
    ) == [("a", 2)]


def test_monthly_metrics_include_all_years_unless_same_year_is_set(spark, frame):
    history = [visit("a", "x", "2023-03-01 10:00"), visit("a", "y", "2024-03-31 10:00")]
    visits_df = parse_timestamps(frame("visit_history", history))
    stores_df = to_store_df(spark, ["a"])

    def get_report_weeks(same_year):
        report_df = metrics.compute_monthly_metrics(
            visits_df, stores_df, day("2024-03-01"), same_year
        )
        return collect_sorted_rows(report_df.dropna(subset="week"), "week")

    assert get_report_weeks(same_year=False) == [
        (day("2023-02-27"),),
        (day("2024-03-25"),),
    ]
    assert get_report_weeks(same_year=True) == [(day("2024-03-25"),)]


def test_previous_week_range_covers_seven_days_before_run_date():
    assert metrics.get_previous_week_range(day("2024-03-03")) == (
        day("2024-02-25"),
        day("2024-03-02"),
    )
