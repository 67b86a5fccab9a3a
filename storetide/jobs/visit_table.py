"""Jobs that load, backfill and repair the visit table."""

import functools
import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetide.functions.columns import evaluate_once
from storetide.functions.times import parse_timestamp
from storetide.operators.quality import audit_folders
from storetide.operators.visits import (
    VISIT_KEY,
    compact,
    get_dropped_scans,
    is_within_visit_day,
    filter_same_day_scans,
    compute_visit_changes,
    parse_timestamps,
)
from storetide.session import cached, run_in_parallel, materialize
from storetide.sinks.tables import collect_partition_values, semi_join, anti_join
from storetide.sinks.warehouse import Warehouse
from storetide.sources.locations import is_side_file
from storetide.sources.visit_folders import read_visit_folders, list_store_folders

BACKFILL_MARKER = "backfill"


def read_stored_scans(warehouse: Warehouse, days: list[str]) -> DataFrame:
    """Read the scan table partitions for ``days``, projected to the visit schema.

    For days with expired scans, the stored visits are included as a substitute for the deleted
    scans.
    """
    warehouse.visits.recover()
    scans = filter_same_day_scans(warehouse.scans.of_days(days)).select(
        warehouse.visits.columns
    )
    if not warehouse.expired_days.exists():
        return scans
    return scans.union(
        semi_join(warehouse.visits.read(days), warehouse.expired_days.read(), ["dt"])
    )


def backfill_visits(
    warehouse: Warehouse, raw_scans: DataFrame, days_per_step: int = 61
) -> DataFrame:
    """Rebuild the visits for every day in ``raw_scans`` and return the visit table.

    Scans are compacted in one pass, then written and checkpointed ``days_per_step`` days at a time,
    so an interrupted backfill resumes with the remaining days. The checkpoint is cleared on success,
    so the next backfill overwrites all days. Scans that cannot be assigned to a day are written to
    ``quarantine/dropped_scans`` with the reason. Data uploaded for the same days is preserved.
    """
    raw_scan_day = F.substring(F.trim("first_seen"), 1, len("yyyy-MM-dd"))

    def write_pending_days() -> None:
        completed_days = warehouse.progress(BACKFILL_MARKER).split()
        pending_scans = parse_timestamps(
            raw_scans.filter(~raw_scan_day.isin(completed_days))
        )
        visits = materialize(compact(filter_same_day_scans(pending_scans)))
        for batch in itertools.batched(collect_partition_values(visits), days_per_step):
            days = list(batch)
            batch_visits = visits.filter(F.col("dt").between(days[0], days[-1]))
            if not set(days).isdisjoint(warehouse.scans.days()):
                batch_visits = materialize(
                    compact(
                        batch_visits.unionByName(read_stored_scans(warehouse, days))
                    )
                )
            warehouse.visits.overwrite(batch_visits)
            warehouse.register(batch_visits, days)
            completed_days += days
            warehouse.note_progress(BACKFILL_MARKER, " ".join(completed_days))

    run_in_parallel(
        warehouse.spark,
        write_pending_days,
        lambda: warehouse.save(
            "quarantine/dropped_scans", get_dropped_scans(raw_scans)
        ),
    )
    warehouse.note_progress(BACKFILL_MARKER, "")
    return warehouse.visits.read()


def merge_visits(warehouse: Warehouse, dated: DataFrame) -> DataFrame:
    """Upsert same-day scans or visits into the visit table and return the changed visits.

    Only partitions with changes are rewritten. The merge is idempotent, so it is safe to retry
    after an interruption.
    """
    table = warehouse.visits
    table.recover()
    if not table.partitions():
        table.overwrite(compact(dated))
        initial_visits = table.read()
        warehouse.register(initial_visits, table.partitions())
        return initial_visits.withColumn("change", F.lit("inserted"))

    incoming = materialize(compact(dated))
    days = collect_partition_values(incoming)
    changes = materialize(
        compute_visit_changes(
            semi_join(table.read(days), incoming, VISIT_KEY), incoming
        )
    )
    if changed_days := collect_partition_values(changes):
        table.replace(changed_days, changes.select(VISIT_KEY), changes)
    warehouse.register(incoming, days)
    return changes


def upsert_visits(warehouse: Warehouse, dated: DataFrame) -> None:
    """Like :func:`merge_visits`, but for streaming micro-batches, which must avoid partition rewrites.

    New visits are immediately visible through ``warehouse.visits``. They appear in the catalog table
    once their partition accumulates enough changes to be rewritten, or any other job writes visits.
    """
    with cached(compact(dated)) as incoming:
        days = collect_partition_values(incoming)
        warehouse.visits.upsert(incoming)
        warehouse.register(incoming, days)


def _parse_valid_visits(history: DataFrame) -> DataFrame:
    return parse_timestamps(history.filter(~is_side_file())).filter(
        is_within_visit_day()
    )


def import_history(warehouse: Warehouse, history: DataFrame) -> DataFrame:
    """Merge unparsed historical visits into the visit table and return the table.

    Files duplicated by reruns are deduplicated to one visit per address and day. Header rows and
    rows whose timestamps do not match their partition date go to ``quarantine/damaged_visits``.
    """
    raw_visits = history.filter(~is_side_file())
    timestamps = evaluate_once(
        began=parse_timestamp("first_seen"), ended=parse_timestamp("last_seen")
    )
    invalid_visits = (
        raw_visits.select("*", timestamps)
        .filter(~is_within_visit_day("began", "ended"))
        .select(raw_visits.columns)
    )
    run_in_parallel(
        warehouse.spark,
        lambda: merge_visits(warehouse, _parse_valid_visits(history)),
        lambda: warehouse.save("quarantine/damaged_visits", invalid_visits),
    )
    return warehouse.visits.read()


def import_folders(
    warehouse: Warehouse, root: str, stores_per_step: int | None = None
) -> DataFrame:
    """Run :func:`import_history` on daily CSV folders, reading each of their many files only once.

    Tasks list and read the files for all stores in one pass, or ``stores_per_step`` stores at a time.
    """
    spark, store_batches = warehouse.spark, []
    if stores_per_step is not None:
        store_batches = list(
            itertools.batched(list_store_folders(spark, root), stores_per_step)
        )
    batch_dfs = [
        materialize(read_visit_folders(spark, root, batch))
        for batch in store_batches or [()]
    ]
    return import_history(warehouse, functools.reduce(DataFrame.unionByName, batch_dfs))


def audit_history(warehouse: Warehouse, history: DataFrame) -> DataFrame:
    """Audit the daily folders of the raw visit history and register any new ones.

    Registering makes a folder queryable: its valid rows are merged into the visit table, one per address.
    """
    audit = warehouse.save("folder_audit", audit_folders(history))
    unregistered_visits = anti_join(
        history, warehouse.visit_days.read(), ["store", "dt"]
    )
    merge_visits(warehouse, _parse_valid_visits(unregistered_visits))
    warehouse.register(audit, collect_partition_values(audit))
    return audit
