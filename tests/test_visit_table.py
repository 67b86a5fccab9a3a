"""Tests for visit table backfills, merges and imports, and for the device ledger."""

from storetide.jobs import device_ledger, visit_table
from storetide.operators.visits import filter_same_day_scans, parse_timestamps
from storetide.sinks import tables
from storetide.sources.locations import is_side_file
from storetide.sources.tables import read_table
from storetide.sources.visit_folders import read_visit_folders, write_visit_folders
from tests.support import list_parquet_files, collect_sorted_rows, stopped_at
from tests.tables import day, moment, scan, visit

SCANS = [
    scan("a", None, "2024-03-01 10:00"),
    scan("a", "x", "2024-03-02 10:00"),
    scan("a", "y", "2024-03-02 23:55"),
]


def test_interrupted_backfill_reprocesses_only_unfinished_days(
    spark, warehouse, frame, root
):
    scans = frame("scans", SCANS)
    first_partition = root / "visits/dt=2024-03-01"
    with stopped_at(warehouse.visits, "overwrite", call=2):
        visit_table.backfill_visits(warehouse, scans, days_per_step=1)
    original_files = list_parquet_files(first_partition)
    resumed_rows = collect_sorted_rows(
        visit_table.backfill_visits(warehouse, scans), "mac"
    )
    assert original_files and list_parquet_files(first_partition) == original_files

    assert (
        collect_sorted_rows(visit_table.backfill_visits(warehouse, scans), "mac")
        == resumed_rows
    )
    assert resumed_rows == [(None,), ("x",)]
    assert list_parquet_files(first_partition) != original_files
    dropped = spark.read.parquet(warehouse.path("quarantine/dropped_scans"))
    assert collect_sorted_rows(dropped, "mac", "reason") == [("y", "crosses_midnight")]


def test_merge_upserts_visits_and_rewrites_only_changed_partitions(
    warehouse, frame, root
):
    visit_table.backfill_visits(warehouse, frame("scans", SCANS))
    original_files = list_parquet_files(root / "visits/dt=2024-03-02")
    late_scans = [
        scan("a", None, "2024-03-01 08:00"),
        scan("b", "x", "2024-03-01 08:00"),
        SCANS[1],
    ]
    same_day_scans = filter_same_day_scans(parse_timestamps(frame("scans", late_scans)))
    changes = visit_table.merge_visits(warehouse, same_day_scans)
    assert collect_sorted_rows(changes, "store", "change") == [
        ("a", "updated"),
        ("b", "inserted"),
    ]
    assert list_parquet_files(root / "visits/dt=2024-03-02") == original_files
    assert visit_table.merge_visits(warehouse, same_day_scans).count() == 0
    assert warehouse.visits.read().count() == 3


def test_interrupted_merge_can_be_retried(warehouse, frame):
    visit_table.backfill_visits(warehouse, frame("scans", SCANS))
    same_day_scans = filter_same_day_scans(
        parse_timestamps(frame("scans", [scan("a", "x", "2024-03-02 08:00")]))
    )
    with stopped_at(tables, "overwrite_partitions"):
        visit_table.merge_visits(warehouse, same_day_scans)
    visit_table.merge_visits(warehouse, same_day_scans)
    expected = [(moment("2024-03-01 10:00"),), (moment("2024-03-02 08:00"),)]
    assert collect_sorted_rows(warehouse.visits.read(), "first_seen") == expected


def test_edge_case_rows_round_trip_through_visit_folders(spark, odd_data, tmp_path):
    history = read_table(spark, odd_data, "visit_history")
    write_visit_folders(history, str(tmp_path))
    actual = read_visit_folders(spark, str(tmp_path)).drop("file_path")
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        history.filter(~is_side_file()).drop("file_path")
    )


def test_import_deduplicates_rerun_output_and_is_idempotent(
    spark, warehouse, root, tmp_path
):
    partition_dir = tmp_path / "text/corner shop/dt=2024-03-01"
    partition_dir.mkdir(parents=True)
    template = '"{}"," 2024-03-01 10:00:00"," 2024-03-01 {}:00:00","-60"\n'
    (partition_dir / "a.csv").write_text(
        "mac,first_seen,last_seen,power\n" + template.format("x", 11)
    )
    (partition_dir / "b.csv").write_text(template.format("x", 12))
    (partition_dir / "a.csv.metadata").write_text(template.format("y", 11))

    imported = visit_table.import_folders(warehouse, str(tmp_path / "text"))
    expected = ("corner shop", "x", day("2024-03-01"), moment("2024-03-01 12:00"))
    assert collect_sorted_rows(imported, "store", "mac", "dt", "last_seen") == [
        expected
    ]
    quarantined = spark.read.parquet(warehouse.path("quarantine/damaged_visits"))
    assert collect_sorted_rows(quarantined, "mac", "file_path") == [
        ("mac", "corner shop/dt=2024-03-01/a.csv")
    ]

    original_files = list_parquet_files(root / "visits")
    visit_table.import_folders(warehouse, str(tmp_path / "text"))
    assert list_parquet_files(root / "visits") == original_files
    assert spark.table(warehouse.visit_table).count() == 1


def test_import_processes_stores_in_batches(warehouse, tmp_path):
    stores = ["a", "a*", "b[1]", "c?", "cc"]
    for store in stores:
        partition_dir = tmp_path / f"text/{store}/dt=2024-03-01"
        partition_dir.mkdir(parents=True)
        (partition_dir / "a.csv").write_text(
            "x, 2024-03-01 10:00:00, 2024-03-01 11:00:00,-60\n"
        )
    imported = visit_table.import_folders(
        warehouse, str(tmp_path / "text"), stores_per_step=2
    )
    assert collect_sorted_rows(imported, "store") == [(store,) for store in stores]


def test_audit_registers_each_partition_once(spark, warehouse, frame):
    history = [visit("a", "x", "2024-03-01 10:00"), visit("b", "x", "2024-03-02 10:00")]
    for rows in (history[:1], history):
        visit_table.audit_history(warehouse, frame("visit_history", rows))
    assert collect_sorted_rows(
        spark.read.parquet(warehouse.visit_days.path), "store"
    ) == [("a",), ("b",)]
    assert spark.sql(f"SHOW PARTITIONS {warehouse.visit_table}").count() == 2
    assert collect_sorted_rows(spark.table(warehouse.visit_table), "store", "mac") == [
        ("a", "x"),
        ("b", "x"),
    ]


def test_recreated_catalog_table_recovers_existing_partitions(spark, warehouse, frame):
    visit_table.backfill_visits(warehouse, frame("scans", SCANS[:1]))
    spark.sql(f"DROP TABLE {warehouse.visit_table}")
    visit_table.backfill_visits(warehouse, frame("scans", SCANS[1:]))
    assert spark.table(warehouse.visit_table).count() == 2


def test_ledger_handles_duplicate_and_out_of_order_batches(warehouse, frame):
    first_day = day("2024-03-01")
    second_day = day("2024-03-02")
    later_batch = [("a", "x", second_day), ("b", "x", second_day)]
    earlier_batch = [("a", "x", first_day), ("a", None, first_day)]
    for batch in (later_batch, earlier_batch, later_batch):
        device_ledger.record_sightings(
            warehouse, frame("store string, mac string, dt date", batch)
        )
    expected = [
        ("a", "x", first_day, second_day, 1),
        ("b", "x", second_day, second_day, 1),
    ]
    assert collect_sorted_rows(device_ledger.read_ledger(warehouse)) == expected
    assert device_ledger.ledger_table(warehouse).read().count() == 3

    device_ledger.compact_ledger(warehouse)
    assert collect_sorted_rows(device_ledger.read_ledger(warehouse)) == expected
    assert device_ledger.ledger_table(warehouse).read().count() == 2


def test_ledger_auto_compacts_and_preserves_bucket_count(warehouse, frame, monkeypatch):
    monkeypatch.setattr(device_ledger, "FILES_PER_BUCKET", 2)
    for index in (1, 2, 3):
        sightings = frame(
            "store string, mac string, dt date", [("a", "x", day(f"2024-03-0{index}"))]
        )
        device_ledger.record_sightings(warehouse, sightings, buckets=index)
    table = device_ledger.ledger_table(warehouse)
    assert table.buckets == 1
    assert collect_sorted_rows(table.read()) == [
        ("a", "x", day("2024-03-01"), day("2024-03-03"), 0)
    ]


def test_ledger_sync_processes_only_changed_partitions(warehouse, frame, monkeypatch):
    visit_table.backfill_visits(warehouse, frame("scans", SCANS))
    assert collect_sorted_rows(
        device_ledger.sync_ledger_from_visits(warehouse), "store", "mac"
    ) == [("a", "x")]
    late_scans = filter_same_day_scans(
        parse_timestamps(frame("scans", [scan("b", "x", "2024-03-01 08:00")]))
    )
    visit_table.merge_visits(warehouse, late_scans)
    recorded = []
    monkeypatch.setattr(
        device_ledger, "record_sightings", lambda _, df: recorded.append(df)
    )
    for _ in range(2):
        device_ledger.sync_ledger_from_visits(warehouse)
    assert [set(collect_sorted_rows(df, "dt")) for df in recorded] == [
        {(day("2024-03-01"),)}
    ]
