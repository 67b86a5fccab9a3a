"""Tests that evaluate models on holdout data and check for data leakage."""

import numpy as np
import pandas as pd
import pytest

from storetide.models.device_kinds import HOLDOUT_SUFFIXES, DEVICE_KINDS
from storetide.plans import predictions
from tests.support import run_duckdb_query, assert_same_rows, collect_sorted_rows
from tests.tables import day, read_rows, scan, visit

CUTOFF = day("2024-02-04")


def unexplained_variance_ratio(features: pd.DataFrame, clusters: pd.Series) -> float:
    residuals = features - features.groupby(clusters).transform("mean")
    return (
        np.square(residuals).to_numpy().sum()
        / np.square(features - features.mean()).to_numpy().sum()
    )


def test_device_kinds_match_holdout_labels(spark, large_data):
    [(label_count, accuracy, resident_recall)] = run_duckdb_query(
        large_data,
        f"""
        SELECT count(*), avg((predicted_kind = device_kind)::INT),
            avg((predicted_kind IN {DEVICE_KINDS[2:]})::INT) FILTER (device_kind IN {DEVICE_KINDS[2:]})
        FROM found JOIN device_labels USING (store, mac)
        WHERE device_kind IN {DEVICE_KINDS} AND mac[-1] IN {HOLDOUT_SUFFIXES}
        """,
        found=predictions.device_kind_classifier(spark, large_data),
    )
    assert label_count > 100 and accuracy >= 0.85 and resident_recall >= 0.6


def test_classifier_covers_every_device_without_holdout_leakage(spark, data, odd_data):
    predicted_rows = collect_sorted_rows(
        predictions.device_kind_classifier(spark, odd_data)
    )
    devices_sql = (
        "SELECT DISTINCT store, mac FROM scans WHERE mac <> '00:00:00:00:00:00'"
    )
    assert [row[:2] for row in predicted_rows] == run_duckdb_query(
        odd_data, devices_sql
    )
    assert {row[2] for row in predicted_rows} <= set(DEVICE_KINDS)

    labels = [
        (
            (*label[:3], "fixture")
            if (label[2] or "").endswith(tuple(HOLDOUT_SUFFIXES))
            else label
        )
        for label in read_rows(odd_data, "device_labels")
    ]
    relabeled_dir = data(
        scans=read_rows(odd_data, "scans")[::-1], device_labels=labels[::-1]
    )
    assert (
        collect_sorted_rows(predictions.device_kind_classifier(spark, relabeled_dir))
        == predicted_rows
    )


def test_classifier_falls_back_to_dwell_time_without_labels(spark, data):
    minutes_by_kind = {"customer": 20, "fixture": 1300, "passerby": 1, "staff": 400}
    scans = [
        scan("a", kind, "2024-03-10 01:00", minutes)
        for kind, minutes in minutes_by_kind.items()
    ]
    predictions_df = predictions.device_kind_classifier(spark, data(scans=scans))
    assert collect_sorted_rows(predictions_df) == [
        ("a", kind, kind) for kind in minutes_by_kind
    ]


@pytest.mark.parametrize(
    ("kind", "count"), [("staff", 19), ("staff", 1), ("customer", 2)]
)
def test_classifier_learns_from_few_labels(spark, data, kind, count):
    scans = [scan("a", f"{i}x", "2024-03-10 10:00", minutes=1) for i in range(30)]
    labels = [(i, "a", f"{i}x", kind) for i in range(count)]
    predictions_df = predictions.device_kind_classifier(
        spark, data(scans=scans, device_labels=labels)
    )
    assert collect_sorted_rows(predictions_df, "predicted_kind") == [(kind,)] * 30


def test_forecast_outperforms_store_mean_baseline(spark, large_data):
    [(store_day_count, error_ratio)] = run_duckdb_query(
        large_data,
        """
        SELECT count(*), sum(abs(devices - forecast)) / sum(abs(devices - mean))
        FROM found JOIN daily_devices USING (store, dt) JOIN (
            SELECT store, avg(devices) AS mean FROM daily_devices
            WHERE dt < '2024-02-18' GROUP BY ALL
        ) USING (store)
        """,
        found=predictions.traffic_forecast(spark, large_data),
    )
    assert store_day_count > 1000 and error_ratio <= 0.9


def test_forecast_captures_weekly_seasonality_despite_outlier(spark, data):
    days = pd.date_range("2023-12-01", "2024-02-17").date
    baseline_counts = {
        date: 20 if date.weekday() == 5 else 5 for date in days if date.weekday() != 6
    }
    counts = baseline_counts | {day("2024-02-07"): 400}
    history = [
        visit("a", str(i), f"{date} 10:00")
        for date in counts
        for i in range(counts[date])
    ]
    history += [visit("young", "x", f"{date} 10:00") for date in days[:27]]
    forecast = collect_sorted_rows(
        predictions.traffic_forecast(spark, data(visit_history=history))
    )
    assert [store for store, _, _ in forecast] == ["a"] * 14
    sunday_forecast, *open_day_forecasts = (devices for _, _, devices in forecast[:7])
    assert open_day_forecasts == pytest.approx([5, 5, 5, 5, 5, 20], rel=0.25)
    assert 5 <= sunday_forecast <= 20


def test_return_propensity_meets_auc_and_brier_score_thresholds(spark, large_data):
    scored_rows = run_duckdb_query(
        large_data,
        """
        SELECT probability, max(dt) >= '2024-02-04'
        FROM found JOIN device_days USING (store, mac) GROUP BY store, mac, probability
        """,
        found=predictions.return_propensity(spark, large_data),
    )
    probability, returned = map(pd.Series, zip(*scored_rows))
    ranks = probability.rank()
    roc_auc = 0.5 + (ranks[returned].mean() - ranks[~returned].mean()) / len(ranks)
    assert roc_auc >= 0.85
    assert np.square(probability - returned).mean() <= 0.75 * returned.var()


def test_return_propensity_favors_frequent_visitors_without_training_period(
    spark, data
):
    sightings = [
        ("once", "02-01"),
        ("twice", "02-01"),
        ("twice", "02-02"),
        ("later", "02-04"),
    ]
    history = [visit("a", mac, f"2024-{date} 10:00") for mac, date in sightings]
    one_time_visitor, repeat_visitor = collect_sorted_rows(
        predictions.return_propensity(spark, data(visit_history=history))
    )
    assert 0 < one_time_visitor[2] < repeat_visitor[2] < 1


def test_return_propensity_is_near_zero_when_no_devices_return(spark, data):
    history = [visit("a", str(i), "2024-01-01 10:00") for i in range(200)]
    history.append(visit("a", "new", "2024-01-29 10:00"))
    propensity_df = predictions.return_propensity(spark, data(visit_history=history))
    assert propensity_df.first().probability < 0.02


def test_next_store_prediction_meets_hit_rate_threshold(spark, large_data):
    [(device_count, hit_rate)] = run_duckdb_query(
        large_data,
        """
        WITH tried AS (
            SELECT mac, store FROM audiences SEMI JOIN found USING (mac)
            WHERE first_day >= '2024-02-04'
        )
        SELECT count(DISTINCT mac), count(DISTINCT mac) FILTER (rank > 0) / count(DISTINCT mac)
        FROM tried LEFT JOIN found USING (mac, store)
        """,
        found=predictions.next_store_prediction(spark, large_data),
    )
    assert device_count > 200 and hit_rate >= 0.5


def test_next_store_ranks_neighbours_above_popular_stores_and_excludes_visited(
    spark, data
):
    routes = {
        "loyal": "aa",
        "tie": "ab",
        "most": "ccdef",
        "all": "ffedcba",
        "once": "a",
    }
    routes |= {f"local{i}": store for i, store in enumerate("dddee")}
    history = [
        visit(store, mac, f"2024-01-0{day_of_month} 10:00")
        for mac, stores in routes.items()
        for day_of_month, store in enumerate(stores, 1)
    ]
    predicted_rows = collect_sorted_rows(
        predictions.next_store_prediction(spark, data(visit_history=history))
    )
    predictions_by_mac = pd.DataFrame(
        predicted_rows, columns=["mac", "rank", "store"]
    ).groupby("mac")
    assert predictions_by_mac["store"].sum().to_dict() == {
        "loyal": "bfd",
        "tie": "fde",
        "most": "ab",
    }
    assert predictions_by_mac["rank"].max().to_dict() == {
        "loyal": 3,
        "tie": 3,
        "most": 2,
    }


@pytest.mark.parametrize(
    "query",
    [
        predictions.traffic_forecast,
        predictions.return_propensity,
        predictions.next_store_prediction,
    ],
    ids=lambda query: query.__name__,
)
def test_predictions_ignore_future_data_duplicates_and_row_order(
    spark, data, small_data, query
):
    pre_cutoff_rows = [
        row for row in read_rows(small_data, "visit_history") if row[1] < CUTOFF
    ]
    expected = collect_sorted_rows(
        query(
            spark,
            data(visit_history=pre_cutoff_rows[::-1] + pre_cutoff_rows[::7]),
            CUTOFF,
        )
    )
    assert expected
    assert_same_rows(collect_sorted_rows(query(spark, small_data, CUTOFF)), expected)


def test_return_propensity_scores_every_recent_device_in_edge_case_data(
    spark, odd_data
):
    propensity_df = predictions.return_propensity(spark, odd_data).where(
        "probability BETWEEN 0 AND 1"
    )
    assert collect_sorted_rows(propensity_df, "store", "mac") == run_duckdb_query(
        odd_data,
        "SELECT DISTINCT store, mac FROM device_days WHERE DATE '2024-02-04' - dt BETWEEN 1 AND 28",
    )


@pytest.mark.parametrize("tables", ["large_data", "odd_data"])
def test_stores_are_clustered_by_hourly_traffic_profile(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    hourly_sql = (
        "SELECT store, hour(first_seen), count(*) FROM stored_visits GROUP BY ALL"
    )
    hourly_visits = pd.DataFrame(
        run_duckdb_query(data_dir, hourly_sql), columns=["store", "hour", "visits"]
    ).dropna()
    counts = hourly_visits.pivot(index="store", columns="hour", values="visits").fillna(
        0
    )
    counts = counts[counts.sum(axis=1) >= 100]
    clusters_df = predictions.store_profile_clusters(spark, data_dir)
    expected = list(zip(counts.index, counts.sum(axis=1), counts.idxmax(axis=1)))
    assert collect_sorted_rows(clusters_df, "store", "visits", "peak_hour") == expected
    clusters = pd.Series(dict(collect_sorted_rows(clusters_df, "store", "cluster")))
    assert set(clusters) == {0, 1, 2, 3}
    assert (
        unexplained_variance_ratio(counts.div(counts.sum(axis=1), axis=0), clusters)
        <= 0.35
    )


@pytest.mark.parametrize("tables", ["large_data", "odd_data"])
def test_devices_are_segmented_by_visit_pattern(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    segment_rows = collect_sorted_rows(predictions.visitor_segments(spark, data_dir))
    assert [row[:4] for row in segment_rows] == run_duckdb_query(
        data_dir,
        "SELECT mac, count(DISTINCT dt), count(DISTINCT store), max(max(dt)) OVER () - max(dt) "
        "FROM device_days GROUP BY mac",
    )
    features = pd.DataFrame(
        np.log(
            [
                (days, stores, 1 + recency)
                for _, days, stores, recency, _ in segment_rows
            ]
        )
    )
    segments = pd.Series(row[4] for row in segment_rows)
    assert set(segments) == {0, 1, 2, 3, 4}
    assert unexplained_variance_ratio(features, segments) <= 0.25
