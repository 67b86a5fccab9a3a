"""Process campaign requests as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storetide.jobs.campaigns import OUTCOME_COLUMNS, process_campaign_requests
from storetide.operators.campaigns import get_latest_requests
from storetide.session import scratch_scope
from storetide.sinks.logs import BatchLog
from storetide.sinks.warehouse import Warehouse
from storetide.streaming.runner import start_stream


def _get_outcome_log(warehouse: Warehouse) -> BatchLog:
    return warehouse.batch_log(
        "campaign_outcomes",
        "campaign_id bigint, store string, campaign_name string, requested_at timestamp_ntz, "
        "status string, target_visits bigint, compare_visits bigint, target_hours bigint, "
        "compare_hours bigint",
    )


def read_request_outcomes(warehouse: Warehouse) -> DataFrame:
    """Read each request's outcome, flagging the ``latest`` served request per output directory."""
    outcomes_df = _get_outcome_log(warehouse).read()
    latest_df = get_latest_requests(outcomes_df.filter(F.col("status") == "served"))
    flags_df = latest_df.select("campaign_id", F.lit(True).alias("latest"))
    return (
        outcomes_df.join(flags_df, "campaign_id", "left")
        .fillna(False, "latest")
        .select(OUTCOME_COLUMNS)
    )


def start_campaign_desk(
    warehouse: Warehouse,
    requests: DataFrame,
    visits: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that publishes files for each micro-batch's requests and logs the outcomes."""
    outcome_log = _get_outcome_log(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_df = outcome_log.since(0).filter(F.col("batch") < batch_id)
        with scratch_scope(warehouse.spark):
            outcome_log.write(
                process_campaign_requests(warehouse, batch_df, visits, history_df),
                batch_id,
            )

    return start_stream(warehouse, "campaign_desk", requests, process_batch, interval)
