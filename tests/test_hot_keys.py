"""Tests that skew-handling code paths return the same results as the standard paths."""

import random

import pytest
from pyspark.sql import functions as F

from storetide.operators import overlap
from storetide.operators.companions import CompanionRule, find_companions
from storetide.operators.skew import salted_join
from storetide.plans.inputs import stored_sightings, stored_visits
from storetide.plans.network import trade_areas
from storetide.plans.quality import simultaneous_sightings
from tests.support import (
    run_duckdb_query,
    assert_matches_reference_sql,
    count_shuffled_and_written_rows,
    collect_sorted_rows,
)
from tests.tables import scan, visit


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(frame, how):
    keys = ["hot"] * 200 + ["cold", "unmatched", None]
    left_df = frame("key string, number int", [(key, i) for i, key in enumerate(keys)])
    right_df = frame(
        "key string, value int", [("hot", 1), ("hot", 1), ("cold", 2), (None, 3)]
    )
    joined_df = salted_join(left_df, right_df, ["key"], how, rows_per_salt=5)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )
    assert (
        joined_df.filter("key = 'hot'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 4
    )


def test_blockwise_shared_device_counts_match_reference(spark, odd_data):
    audiences_df = overlap.with_reach(
        overlap.get_store_audiences(stored_sightings(spark, odd_data))
    )
    expected = run_duckdb_query(
        odd_data, "SELECT store_a, store_b, shared_devices FROM store_pairs"
    )
    assert (
        collect_sorted_rows(overlap.count_shared_devices(audiences_df, block_size=2))
        == expected
    )


@pytest.mark.parametrize("widespread", [2, 3])
def test_trade_areas_count_macs_seen_at_every_store(spark, data, widespread):
    rng = random.Random(3)
    stores = [f"store{i}" for i in range(70)]
    sightings = [(store, f"faulty{i}") for store in stores for i in range(widespread)]
    sightings += [(store, f"{store}-{i}") for store in stores[5:] for i in range(70)]
    sightings += [
        (store, f"shared{i}") for i in range(40) for store in rng.sample(stores, 2)
    ]
    data_dir = data(
        visit_history=[visit(*pair, "2024-01-01 10:00") for pair in sightings]
    )
    assert_matches_reference_sql(trade_areas(spark, data_dir), "trade_areas", data_dir)


@pytest.mark.parametrize("crowd", [0, 2, 1000])
def test_companion_groups_are_independent_of_crowd_threshold(spark, data, crowd):
    rng = random.Random(4)

    def generate_arrival_time(day: int) -> str:
        return f"2024-01-0{day} 10:0{rng.randrange(5)}:{rng.choice('03')}0"

    history = [
        visit("a", f"x{i}", generate_arrival_time(day), dwell_minutes)
        for day in range(1, 7)
        for i in range(40)
        for dwell_minutes in rng.sample(
            [5, 5.5, 7, 8, 10, 13, 16, 20], rng.choice([1, 1, 2])
        )
    ]
    history += [
        visit("b", f"y{i}", f"2024-01-0{day} 09:00") for day in "123" for i in range(30)
    ]
    data_dir = data(visit_history=history)
    groups_df = find_companions(
        stored_visits(spark, data_dir), CompanionRule(crowd=crowd)
    )
    assert_matches_reference_sql(groups_df, "companion_groups", data_dir)
    assert groups_df.select("group_mac").distinct().count() > 2


def test_find_companions_scales_linearly_with_device_count(spark, data):
    def measure_row_io(device_count: int) -> int:
        rng = random.Random(5)
        job_group = f"crowd of {device_count}"
        history = [
            visit(
                "a",
                f"x{i}",
                f"2024-01-0{day} 1{rng.randrange(6)}:00:0{rng.randrange(9)}",
            )
            for day in "123"
            for i in range(device_count)
        ]
        visits_df = stored_visits(spark, data(visit_history=history))
        spark.sparkContext.setJobGroup(job_group, job_group)
        assert find_companions(visits_df).select("group_mac").distinct().count() == 6**3
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return count_shuffled_and_written_rows(spark, job_group)

    assert measure_row_io(6000) < 2.2 * measure_row_io(3000)


def test_simultaneous_sightings_match_reference_for_hot_mac(spark, data):
    rng = random.Random(6)
    scans = [
        scan(f"store{i}", "x", f"2024-03-01 10:0{minute}:{rng.randrange(60):02}", 0.5)
        for i in range(60)
        for minute in range(5)
    ]
    data_dir = data(scans=scans)
    assert_matches_reference_sql(
        simultaneous_sightings(spark, data_dir), "simultaneous_sightings", data_dir
    )
