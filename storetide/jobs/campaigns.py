"""Jobs that process campaign requests in bulk, incrementally or individually."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetide.operators.campaigns import (
    parse_supported_requests,
    has_parsed_dates,
    build_hourly_series,
    count_hourly_visits,
    get_latest_requests,
    compute_request_status,
)
from storetide.operators.skew import join_aggregate
from storetide.session import run_in_parallel, materialize
from storetide.sinks.reports import publish_campaigns
from storetide.sinks.tables import filter_to_matching_stores, semi_join
from storetide.sinks.warehouse import Warehouse

CLAIM_COLUMNS = ["campaign_id", "store", "campaign_name", "requested_at"]
OUTCOME_COLUMNS = [
    *("campaign_id", "status", "target_visits", "compare_visits"),
    *("target_hours", "compare_hours", "latest"),
]


def run_campaigns(
    warehouse: Warehouse, campaigns: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return the hourly series for every request, and publish them by store and campaign name.

    For each store and name, only the latest request with parseable dates is published.
    Unsupported campaign types are ignored. Requests with unparseable or reversed dates, or for a
    store without visits, are written to ``quarantine/campaign_requests``.
    """
    requests = parse_supported_requests(campaigns)
    requested_stores = requests.select("store").distinct()
    hourly_visits = materialize(
        count_hourly_visits(visits).join(requested_stores, "store", "left_semi")
    )
    known_stores = hourly_visits.select("store", F.lit(True).alias("known")).distinct()
    reason = (
        F.when(~has_parsed_dates(), "bad_dates")
        .when(F.col("known").isNull(), "unknown_store")
        .when(F.col("start") > F.col("end"), "reversed_dates")
    )
    enriched = join_aggregate(requests, known_stores, ["store"], "left")
    quarantined = enriched.select(*campaigns.columns, reason.alias("problem")).dropna(
        subset="problem"
    )
    latest_requests = get_latest_requests(
        enriched.filter(has_parsed_dates() & F.col("known"))
    )
    series = build_hourly_series(requests, hourly_visits)
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.save("quarantine/campaign_requests", quarantined),
        lambda: publish_campaigns(warehouse, latest_requests, series),
    )
    return series


def process_campaign_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    visits: DataFrame,
    prior_outcomes: DataFrame | None = None,
) -> DataFrame:
    """Publish reports for only these requests, and return each with its status and totals.

    A request is not published if it is superseded by a newer served request for the same store
    and campaign name, either in this batch or in ``prior_outcomes``.
    """
    hourly_visits = materialize(
        count_hourly_visits(filter_to_matching_stores(visits, requests))
    )
    outcomes = materialize(compute_request_status(requests, hourly_visits))
    is_served = F.col("status") == "served"
    current = outcomes.filter(is_served).select(CLAIM_COLUMNS)
    prior = (
        current.limit(0)
        if prior_outcomes is None
        else prior_outcomes.filter(is_served).select(CLAIM_COLUMNS)
    )
    latest_requests = get_latest_requests(
        current.union(semi_join(prior, current, ["store", "campaign_name"]))
    )
    to_publish = semi_join(outcomes, latest_requests, ["campaign_id"])
    publish_campaigns(
        warehouse, to_publish, build_hourly_series(to_publish, hourly_visits)
    )
    return outcomes


def process_campaign_request(
    warehouse: Warehouse,
    visits: DataFrame,
    store: str,
    name: str,
    campaign_type: str,
    start: str,
    end: str,
) -> DataFrame:
    """Publish one campaign as a new request, superseding earlier ones, and return its outcome."""
    fields = {
        "store": store,
        "campaign_name": name,
        "campaign_type": campaign_type,
        "campaign_start": start,
        "campaign_end": end,
    }
    request = warehouse.spark.range(1, numPartitions=1).select(
        F.col("id").alias("campaign_id"),
        *(F.lit(value).cast("string").alias(field) for field, value in fields.items()),
        F.localtimestamp().alias("requested_at"),
    )
    outcome = process_campaign_requests(warehouse, request, visits)
    return outcome.withColumn("latest", F.col("status") == "served").select(
        OUTCOME_COLUMNS
    )
