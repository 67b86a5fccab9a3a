"""Privacy queries: opt-out erasure and MAC address pseudonymization."""

from pyspark.sql import DataFrame, SparkSession

from storetide.jobs import privacy
from storetide.plans.inputs import stored_visits
from storetide.sinks.warehouse import Warehouse
from storetide.sources.tables import read_table

# Public placeholder, only for trying out the export. Do not use it in production.
EXAMPLE_SECRET = "example-secret"


def opt_out_erasure(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Erase opted-out devices from the warehouse, archiving scans and history on the first run."""
    warehouse = warehouse or Warehouse.fresh(spark)
    scans, history, opt_outs = (
        read_table(spark, data_dir, name)
        for name in ("scans", "visit_history", "opt_outs")
    )
    warehouse.once(
        "archive", lambda: privacy.archive_raw_tables(warehouse, scans, history)
    )
    return privacy.erase_opt_outs(
        warehouse, opt_outs, privacy.get_tables_with_addresses(warehouse)
    )


def pseudonymous_visit_export(
    spark: SparkSession,
    data_dir: str,
    secret: str = EXAMPLE_SECRET,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Export the stored visits for analysts, replacing each MAC address with a stable token."""
    warehouse = warehouse or Warehouse.fresh(spark)
    return privacy.export_pseudonymized_visits(
        warehouse, stored_visits(spark, data_dir), secret
    )
