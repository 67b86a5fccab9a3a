"""Test that a small batch's cost is independent of existing data for other stores and days."""

import functools
import itertools

import pyarrow.parquet as pq
import pytest

from storetide.sources.feed import stream_scans
from storetide.sources.tables import SCHEMAS
from storetide.sources.uploads import stream_upload_lines
from storetide.streaming.arrivals import start_hourly_arrivals
from storetide.streaming.campaigns import start_campaign_monitor
from storetide.streaming.crossover import start_crossover
from storetide.streaming.dedup import start_dedup
from storetide.streaming.sessions import start_sessions
from storetide.streaming.uploads import start_visit_updater
from tests.support import count_shuffled_and_written_rows, collect_sorted_rows
from tests.tables import to_arrow_table, moment, scan

STORES = [f"store{i}" for i in range(50)]
HISTORY = [
    scan(store, f"x{device}", f"2024-03-0{day} {device % 24:02}:{device // 24:02}")
    for store, day, device in itertools.product(STORES, range(1, 5), range(400))
]
SINGLE_SCAN = scan("store7", "x12", "2024-03-02 11:30")
NEW_DEVICE_SCAN = scan("store7", "new", "2024-03-02 11:30")
EPOCH_START_SCAN = (*SINGLE_SCAN[:2], "1970-01-01 00:00:00", *SINGLE_SCAN[3:])
SMALL_BATCH_ROW_LIMIT = 60


@pytest.mark.parametrize(
    ("start", "table", "last"),
    [
        (start_hourly_arrivals, None, SINGLE_SCAN),
        (start_dedup, None, SINGLE_SCAN),
        (start_sessions, None, EPOCH_START_SCAN),
        (start_crossover, "stores", SINGLE_SCAN),
        (start_campaign_monitor, "campaigns", NEW_DEVICE_SCAN),
    ],
    ids=["arrivals", "dedup", "sessions", "crossover", "campaigns"],
)
def test_single_scan_shuffles_and_writes_few_rows(
    spark, warehouse, frame, tmp_path, start, table, last
):
    campaign_fields = (
        "sale",
        "compareAll",
        "2024-03-01",
        "2024-03-09",
        moment("2024-02-01"),
    )
    rows_by_table = {
        "stores": [(store, None, None) for store in STORES],
        "campaigns": [(i, store, *campaign_fields) for i, store in enumerate(STORES)],
    }
    static_dfs = [frame(table, rows_by_table[table])] if table else []
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    for batch_id, scans in enumerate([HISTORY, [last]]):
        pq.write_table(
            to_arrow_table(SCHEMAS["scans"], scans), feed_dir / f"{batch_id}.parquet"
        )
        query = start(warehouse, stream_scans(spark, str(feed_dir)), *static_dfs)
        query.awaitTermination()
    assert (
        0 < count_shuffled_and_written_rows(spark, query.runId) < SMALL_BATCH_ROW_LIMIT
    )


def test_single_line_upload_does_not_rewrite_date_partition(spark, warehouse, tmp_path):
    for batch_id, scans in enumerate([HISTORY, [SINGLE_SCAN]]):
        for store, store_scans in itertools.groupby(scans, key=lambda row: row[0]):
            path = tmp_path / f"inbox/{store}/{batch_id}.csv"
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(
                "\n".join(",".join(map(str, row[1:5])) for row in store_scans)
            )
        query = start_visit_updater(
            warehouse, stream_upload_lines(spark, f"{tmp_path}/inbox")
        )
        query.awaitTermination()
    assert (
        0 < count_shuffled_and_written_rows(spark, query.runId) < SMALL_BATCH_ROW_LIMIT
    )

    def collect_first_seen(read_visits) -> list[tuple]:
        predicate = "store = 'store7' AND mac = 'x12' AND dt = '2024-03-02'"
        return collect_sorted_rows(read_visits().filter(predicate), "first_seen")

    expected = [(moment("2024-03-02 11:30"),)]
    assert collect_first_seen(warehouse.visits.read) == expected
    warehouse.visits.recover()
    warehouse.refresh()
    read_from_catalog = functools.partial(spark.table, warehouse.visit_table)
    assert (
        collect_first_seen(read_from_catalog)
        == collect_first_seen(warehouse.visits.read)
        == expected
    )
