"""Jobs that quarantine invalid scans and normalize MAC addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetide.functions.addresses import normalize_mac
from storetide.operators import quality
from storetide.session import bounded_tasks, materialize
from storetide.sinks.tables import unsorted_writes
from storetide.sinks.warehouse import Warehouse


def validate_scans(warehouse: Warehouse, raw_scans: DataFrame) -> DataFrame:
    """Validate and partition the scans in one pass, and return counts per store and reason.

    Rows are written to ``checked_scans/verdict=usable`` or ``checked_scans/verdict=quarantined``.
    """
    verdict = F.when(F.col("reason") == "ok", "usable").otherwise("quarantined")
    classified_scans = quality.judge_scans(raw_scans).withColumn("verdict", verdict)
    with bounded_tasks(raw_scans), unsorted_writes(raw_scans.sparkSession):
        checked_scans = warehouse.save("checked_scans", classified_scans, "verdict")
        return materialize(quality.count_reasons(checked_scans))


def normalize_addresses(warehouse: Warehouse, raw_scans: DataFrame) -> DataFrame:
    """Add a normalized ``address`` column, write ``cleaned_scans``, and return counts per store."""
    cleaned_scans = raw_scans.withColumn("address", normalize_mac())
    return quality.count_address_variants(
        warehouse.save("cleaned_scans", cleaned_scans)
    )
