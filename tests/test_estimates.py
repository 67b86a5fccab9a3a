"""Tests that approximate queries meet their error bounds and samples are unbiased and stable."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from storetide.operators import sketches
from storetide.plans import estimates
from storetide.plans.quality import device_sample
from storetide.session import materialize
from tests.support import run_duckdb_query, collect_sorted_rows
from tests.tables import day, read_rows


@pytest.fixture(params=["large_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_audience_visits(spark, store: str, start_id: int, end_id: int):
    """Create one store visit per device ID in [start_id, end_id), spread over ten days."""
    dt = F.date_add(F.lit(day("2024-01-01")), (F.col("id") % 10).cast("int"))
    mac = F.col("id").cast("string")
    return (
        spark.range(start_id, end_id)
        .select(F.lit(store), mac, dt)
        .toDF("store", "mac", "dt")
    )


def test_approx_unique_devices_within_tolerance_for_every_period(spark, data_dir):
    comparison_rows = run_duckdb_query(
        data_dir,
        """
        WITH periods AS (
            SELECT store, mac, unnest(['week', 'month', 'all']) AS period,
                unnest([week_start, month, NULL]) AS period_start
            FROM device_days
        ),
        exact AS (
            SELECT (period, period_start, store) AS cell, count(DISTINCT mac) AS counted
            FROM periods GROUP BY period, period_start, ROLLUP (store)
        )
        SELECT counted, devices FROM exact FULL JOIN found ON cell = (period, period_start, store)
        """,
        found=estimates.approx_unique_devices(spark, data_dir),
    )
    assert all(
        abs(estimate - exact) <= max(2, 0.05 * exact)
        for exact, estimate in comparison_rows
    )


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    sketches_df = materialize(
        sketches.build_daily_sketches(make_audience_visits(spark, "a", 0, 1_000_000))
    )
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 140_000
    all_time_df = sketches.estimate_devices_by_period(sketches_df).filter(
        "period = 'all'"
    )
    assert [row.devices for row in all_time_df.collect()] == pytest.approx(
        [1e6, 1e6], rel=0.05
    )


def test_approx_store_overlap_includes_similar_and_excludes_dissimilar_pairs(
    spark, data_dir
):
    comparison_rows = run_duckdb_query(
        data_dir,
        "SELECT coalesce(shared_devices / (devices_a + devices_b - shared_devices), 0), jaccard "
        "FROM store_pairs FULL JOIN found USING (store_a, store_b)",
        found=estimates.approx_store_overlap(spark, data_dir),
    )
    for exact, estimate in comparison_rows:
        assert (
            exact < 0.04
            if estimate is None
            else exact >= 0.01 and abs(estimate - exact) <= 0.015
        )


def test_overlap_within_tolerance_when_audiences_exceed_sample_size(spark):
    id_ranges = {
        "a": (0, 100_000),
        "b": (0, 100_000),
        "c": (60_000, 260_000),
        "d": (0, 5_000),
    }
    visits_df, *other_dfs = (
        make_audience_visits(spark, store, *bounds)
        for store, bounds in id_ranges.items()
    )
    for other_df in other_dfs:
        visits_df = visits_df.union(other_df)
    samples_df = materialize(sketches.sample_audiences(visits_df))
    assert samples_df.agg(F.max(F.size("hashes"))).first()[0] < 9_000
    actual = {
        a + b: jaccard
        for a, b, jaccard in sketches.find_similar_audiences(samples_df).collect()
    }
    expected = {"ab": 1, "ac": 4 / 26, "bc": 4 / 26, "ad": 0.05, "bd": 0.05}
    assert actual == pytest.approx(expected, abs=0.015)


def test_dwell_quantile_rank_error_is_at_most_one_percent(spark, data_dir):
    minutes_by_store = collections.defaultdict(list)
    durations_sql = (
        "SELECT minutes, store FROM device_visits WHERE first_seen <= last_seen"
    )
    for minutes, store in run_duckdb_query(data_dir, durations_sql):
        minutes_by_store[store].append(minutes)
        minutes_by_store[None].append(minutes)
    quantile_rows = estimates.approx_dwell_quantiles(spark, data_dir).collect()
    assert len(quantile_rows) == len(sketches.PERCENTILES) * len(minutes_by_store)
    for store, percentile, visit_count, estimate in quantile_rows:
        low, high = (
            math.ceil((percentile + offset) * visit_count / 100) - 1
            for offset in (-1, 1)
        )
        assert visit_count == len(minutes_by_store[store])
        assert minutes_by_store[store][low] <= estimate <= minutes_by_store[store][high]


def test_approx_noisy_addresses_detects_and_counts_heavy_hitters(spark, data_dir):
    comparison_rows = run_duckdb_query(
        data_dir,
        """
        SELECT counted, sum(counted) OVER (PARTITION BY store), found.scans, store_scans
        FROM (SELECT store, mac, count(*) AS counted FROM scans WHERE mac IS NOT NULL GROUP BY ALL)
        FULL JOIN found USING (store, mac)
        """,
        found=estimates.approx_noisy_addresses(spark, data_dir),
    )
    for exact, total, estimate, store_scans in comparison_rows:
        if estimate is None:
            assert exact < 0.02 * total
        else:
            assert exact >= 0.01 * total and store_scans == total
            assert abs(estimate - exact) <= math.ceil(0.005 * total)


def test_panel_contains_full_history_for_ten_percent_of_devices(spark, data_dir):
    panel_df = estimates.device_panel_sample(spark, data_dir)
    history_sql = (
        "SELECT store, mac, dt, 10 FROM device_days SEMI JOIN panel USING (mac)"
    )
    assert collect_sorted_rows(panel_df) == run_duckdb_query(
        data_dir, history_sql, panel=panel_df
    )
    [(device_count,)] = run_duckdb_query(
        data_dir, "SELECT count(DISTINCT mac) FROM device_days"
    )
    sampled_count = panel_df.select("mac").distinct().count()
    assert abs(sampled_count - device_count / 10) <= 1 + 1.5 * math.sqrt(device_count)


def test_panel_membership_is_stable_as_data_grows(spark, data, small_data):
    subset_dir = data(visit_history=read_rows(small_data, "visit_history")[::2])
    full_panel_df = estimates.device_panel_sample(spark, small_data)
    history_sql = (
        "SELECT store, mac, dt, 10 FROM device_days SEMI JOIN panel USING (mac)"
    )
    expected = run_duckdb_query(subset_dir, history_sql, panel=full_panel_df)
    assert (
        collect_sorted_rows(estimates.device_panel_sample(spark, subset_dir))
        == expected
    )


def test_device_sample_returns_ten_raw_macs(spark, odd_data):
    sample_counts = collections.Counter(
        collect_sorted_rows(device_sample(spark, odd_data))
    )
    assert sample_counts.total() == 10
    assert sample_counts <= collections.Counter(
        run_duckdb_query(odd_data, "SELECT mac FROM scans")
    )
