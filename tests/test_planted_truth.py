"""Tests for estimates that source tables cannot verify, using synthetic ground truth."""

import datetime

import numpy as np
import pandas as pd
import pytest

from storetide.plans.predictions import campaign_causal_effect, people_count_estimate
from tests.support import run_duckdb_query, collect_sorted_rows
from tests.tables import moment, scan, visit

DAYS = pd.date_range("2024-01-01", periods=70).date


def test_campaign_effects_are_recovered_within_confidence_intervals(spark, data):
    rng = np.random.default_rng(1)
    # Seasonal confounder: traffic rises at all stores in the campaign weeks, campaign or not.
    seasonality = np.where((np.arange(70) >= 30) & (np.arange(70) < 50), 1.5, 1.0)
    history, campaigns, true_effects = [], [], {}
    for i in range(80):
        store, base_rate = f"store{i}", rng.uniform(8, 20) * seasonality
        counts = rng.poisson(base_rate * np.tile(rng.uniform(0.6, 1.4, 7), 10))
        if i < 50:
            start = 30 + i % 14
            extra_visits = rng.poisson(base_rate[start : start + 7] * 0.5 * (i % 2))
            counts[start : start + 7] += extra_visits
            true_effects[i] = extra_visits.sum()
            dates = str(DAYS[start]), str(DAYS[start + 6])
            campaigns.append(
                (i, store, "sale", "compareAll", *dates, moment("2024-01-01"))
            )
        for date, count in zip(DAYS, counts):
            history += [
                visit(store, str(device), f"{date} 10:00") for device in range(count)
            ]
    stores = [(f"store{i}", f"chain{i % 3}", None) for i in range(70)]

    data_dir = data(visit_history=history, campaigns=campaigns, stores=stores)
    estimates = (
        campaign_causal_effect(spark, data_dir)
        .toPandas()
        .set_index("campaign_id")
        .sort_index()
    )
    ground_truth = pd.Series(true_effects)
    assert estimates["extra_visits"].sum() == pytest.approx(
        ground_truth.sum(), rel=0.15
    )
    assert (
        ground_truth.between(estimates["extra_low"], estimates["extra_high"]).mean()
        >= 0.88
    )
    assert (estimates["extra_low"][ground_truth > 0] > 0).mean() >= 0.8


def test_edge_case_campaigns_have_visit_counts_and_valid_or_null_estimates(
    spark, odd_data
):
    effects_df = campaign_causal_effect(spark, odd_data)
    assert collect_sorted_rows(
        effects_df, "campaign_id", "observed_days", "visits"
    ) == run_duckdb_query(
        odd_data,
        "SELECT campaign_id, count(DISTINCT dt), count(dt) FROM campaign_periods c "
        "LEFT JOIN device_days d ON d.store = c.store AND dt BETWEEN first_day AND last_day "
        "GROUP BY ALL",
    )
    for row in effects_df.dropna(subset="extra_visits").collect():
        assert row.observed_days > 0
        assert row.extra_low <= row.extra_visits <= row.extra_high <= row.visits


def simulate_store_day(
    rng, date, rotation_rate: float, second_device_rate: float, companion_rate: float
) -> tuple:
    """Return one day of simulated scans and the true customer count.

    Of the 500 customer parties, some rotate their MAC address, some carry a second device,
    and some consist of two people.
    """

    def make_scan(first_octet: str, offset_seconds: float, minutes: float) -> tuple:
        mac = ":".join(
            [first_octet, *(f"{octet:02X}" for octet in rng.integers(256, size=5))]
        )
        start = moment(f"{date} 08:00") + datetime.timedelta(
            seconds=int(offset_seconds)
        )
        return scan("a", mac, str(start), minutes)

    scans = [
        make_scan("A0", 0, 480),
        *(make_scan("A2", rng.uniform(0, 36_000), 1) for _ in range(100)),
    ]
    customer_count = 500
    for _ in range(customer_count):
        offset_seconds, minutes = rng.uniform(0, 36_000), int(rng.integers(10, 60))
        mac_draw, party_draw = rng.random(2)
        scans.append(
            make_scan("A2" if mac_draw < 0.5 else "A0", offset_seconds, minutes)
        )
        if mac_draw < rotation_rate:
            scans.append(make_scan("A6", offset_seconds + 60 * minutes + 20, 15))
        if party_draw < second_device_rate + companion_rate:
            scans.append(make_scan("A4", offset_seconds + rng.integers(30), minutes))
            customer_count += party_draw >= second_device_rate
    store, mac, *rest = scans[-1]
    return [*scans, (store, mac.lower(), *rest), (store, None, *rest)], customer_count


@pytest.mark.parametrize(
    ("changing", "carrying", "accompanied", "carried_share"),
    [(0, 0, 0, 0.5), (0.2, 0.15, 0.15, 0.5), (0.2, 0.3, 0, 1)],
)
def test_people_count_is_accurate_given_known_second_device_share(
    spark, data, changing, carrying, accompanied, carried_share
):
    rng = np.random.default_rng(2)
    rates = changing, carrying, accompanied
    daily_scans, true_counts = zip(
        *(simulate_store_day(rng, date, *rates) for date in DAYS[:20])
    )
    data_dir = data(scans=[row for rows in daily_scans for row in rows])
    estimates_df = people_count_estimate(spark, data_dir, carried_share)
    daily_means = estimates_df.drop("store", "dt").toPandas().mean()
    assert (
        daily_means["passersby"],
        daily_means["staff"],
        daily_means["fixtures"],
    ) == (100, 1, 0)
    assert daily_means["changed_addresses"] == pytest.approx(changing * 500, abs=15)
    assert daily_means["second_devices"] == pytest.approx(carrying * 500, abs=15)
    assert daily_means["people"] == pytest.approx(np.mean(true_counts), rel=0.04)


def test_devices_with_rotating_macs_are_counted_once(spark, data):
    scans = [
        scan(
            "a",
            f"A2:00:00:00:{hour}:0{slot}",
            f"2024-03-01 {hour}:{slot}0",
            minutes=9.5,
        )
        for hour in range(10, 20)
        for slot in range(4)
    ]
    assert collect_sorted_rows(
        people_count_estimate(spark, data(scans=scans)), "people"
    ) == [(10,)]


def test_people_count_never_exceeds_address_count_on_edge_case_data(spark, odd_data):
    estimate_rows = people_count_estimate(spark, odd_data).collect()
    assert len(estimate_rows) == len({(row.store, row.dt) for row in estimate_rows}) > 0
    for row in estimate_rows:
        assert (
            row.addresses
            == row.passersby + row.staff + row.fixtures + row.customer_addresses
        )
        assert 0 <= row.people <= row.customer_addresses
