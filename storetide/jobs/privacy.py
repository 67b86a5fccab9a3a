"""Jobs that erase data for opted-out devices and export pseudonymized visits."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetide.functions.addresses import (
    NORMALIZED_PLACEHOLDER_MAC,
    pseudonymize_mac,
    normalize_mac,
)
from storetide.functions.aggregates import sum_if
from storetide.functions.times import date_of
from storetide.jobs.device_ledger import ledger_table
from storetide.operators.skew import join_aggregate
from storetide.session import run_in_parallel, materialize, working_space
from storetide.sinks.tables import (
    PartitionedTable,
    cluster_for_write,
    collect_partition_values,
)
from storetide.sinks.warehouse import Warehouse
from storetide.sources.tables import SCHEMAS


class IncompleteErasureError(RuntimeError):
    """Raised when rows for an opted-out device remain after erasure."""


def get_archive_tables(warehouse: Warehouse) -> dict[str, PartitionedTable]:
    """Return the warehouse's rewritable copies of the raw tables, partitioned by day."""
    return {
        "scans": warehouse.partitioned("archive/scans", f"{SCHEMAS['scans']}, dt date"),
        "visit_history": warehouse.partitioned(
            "archive/visit_history", SCHEMAS["visit_history"]
        ),
    }


def get_tables_with_addresses(warehouse: Warehouse) -> dict[str, PartitionedTable]:
    """Return the archive tables, plus the scan, visit and device ledger tables if they exist."""
    derived = {
        "scan_table": warehouse.scans.table,
        "visits": warehouse.visits,
        "device_ledger": ledger_table(warehouse),
    }
    return get_archive_tables(warehouse) | {
        name: table for name, table in derived.items() if table.exists()
    }


def archive_raw_tables(
    warehouse: Warehouse, raw_scans: DataFrame, visit_history: DataFrame
) -> None:
    """Archive scans, by received date, and unparsed visits. See :func:`get_archive_tables`."""
    archives = get_archive_tables(warehouse)
    run_in_parallel(
        warehouse.spark,
        lambda: archives["scans"].overwrite(
            raw_scans.withColumn("dt", date_of("received_at"))
        ),
        lambda: archives["visit_history"].overwrite(visit_history),
    )


def _count_rows(df: DataFrame, opted_out: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows per opted-out ``address`` and raw ``mac``. Both are null for all other rows."""
    mac_counts = df.groupBy(*group_cols, "mac").agg(F.count("*").alias("rows"))
    joined = mac_counts.join(opted_out, normalize_mac() == F.col("address"), "left")
    opted_out_mac = F.when(F.col("address").isNotNull(), F.col("mac")).alias("mac")
    return joined.groupBy(*group_cols, "address", opted_out_mac).agg(
        F.sum("rows").alias("rows")
    )


def _summarize_erasure_by_store(counts: DataFrame, source: str) -> DataFrame:
    is_opted_out = F.col("address").isNotNull()
    return counts.groupBy(F.lit(source).alias("source"), "store").agg(
        sum_if(is_opted_out, "rows").alias("erased_rows"),
        sum_if(~is_opted_out, "rows").alias("remaining_rows"),
        F.count_distinct("address").alias("erased_devices"),
    )


def _materialize_row_counts(table: PartitionedTable, opted_out: DataFrame) -> DataFrame:
    table.recover()
    return materialize(_count_rows(table.read(), opted_out, "store", table.by))


def _erase_from_table(
    table: PartitionedTable, counts: DataFrame, opted_out: DataFrame
) -> None:
    """Rewrite the affected partitions without opted-out devices, and verify that none remain."""
    is_opted_out = F.col("address").isNotNull()
    affected_partitions = collect_partition_values(
        counts.filter(is_opted_out), table.by
    )
    raw_macs = counts.filter(is_opted_out).select("mac").distinct()
    table.rewrite(
        affected_partitions,
        lambda df: join_aggregate(df, raw_macs, ["mac"], "left_anti"),
    )
    if (
        _count_rows(table.read(affected_partitions), opted_out)
        .filter(is_opted_out)
        .count()
    ):
        raise IncompleteErasureError(table.path)


def erase_opt_outs(
    warehouse: Warehouse, opt_outs: DataFrame, tables: dict[str, PartitionedTable]
) -> DataFrame:
    """Delete all rows for opted-out devices from ``tables``, matching on normalized MAC address.

    Returns erased and remaining counts per ``source`` table and store. Only these counts persist
    after the run, and resuming an interrupted run with the same requests returns the same counts.
    Requests for an invalid address, or for the placeholder shared by many devices, erase nothing
    and are written to ``quarantine/opt_outs``.
    """
    spark = warehouse.spark
    is_valid = F.coalesce(normalize_mac() != NORMALIZED_PLACEHOLDER_MAC, F.lit(False))
    addresses = (
        opt_outs.filter(is_valid).select(normalize_mac().alias("address")).distinct()
    )
    with working_space(spark):
        opted_out, requests_hash, _ = run_in_parallel(
            spark,
            lambda: materialize(addresses),
            lambda: str(opt_outs.agg(F.bit_xor(F.xxhash64("opt_out_id"))).first()[0]),
            lambda: warehouse.save("quarantine/opt_outs", opt_outs.filter(~is_valid)),
        )
        count_tasks = (
            functools.partial(_materialize_row_counts, t, opted_out)
            for t in tables.values()
        )
        counts = run_in_parallel(spark, *count_tasks)
        summary = functools.reduce(
            DataFrame.union, map(_summarize_erasure_by_store, counts, tables)
        )
        with warehouse.counted_before("erasure", requests_hash, summary) as report:
            table_counts = zip(tables.values(), counts)
            run_in_parallel(
                spark,
                *(
                    functools.partial(_erase_from_table, *pair, opted_out)
                    for pair in table_counts
                ),
            )
            warehouse.refresh()
    return report


def export_pseudonymized_visits(
    warehouse: Warehouse, visits: DataFrame, secret: str
) -> DataFrame:
    """Write visits to ``exports/visits``, partitioned by day, replacing each MAC with a token."""
    token = pseudonymize_mac(secret).alias("token")
    pseudonymized = visits.select(
        "store", "dt", token, "first_seen", "last_seen", "power"
    )
    # Overwrite the entire export so no tokens generated with a previous secret remain.
    return warehouse.save(
        "exports/visits", cluster_for_write(pseudonymized, "dt"), "dt"
    )
