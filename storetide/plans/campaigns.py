"""Marketing campaign analysis queries."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetide.jobs.campaigns import process_campaign_request, run_campaigns
from storetide.operators import campaigns
from storetide.operators.controls import compare_with_controls
from storetide.plans.inputs import campaign_requests, stored_sightings, stored_visits
from storetide.sinks.warehouse import Warehouse
from storetide.sources.feed import replay
from storetide.sources.tables import read_table
from storetide.streaming.campaign_requests import (
    read_request_outcomes,
    start_campaign_desk,
)


def campaign_job(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each request's hourly visit counts for the campaign period and the full history."""
    warehouse = warehouse or Warehouse.fresh(spark)
    requests = campaign_requests(spark, data_dir)
    return run_campaigns(warehouse, requests, stored_visits(spark, data_dir))


def campaign_on_request(
    spark: SparkSession,
    data_dir: str,
    request: Sequence[str] | None = None,
    batches: int = 2,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Process requests as a stream, or a single ``request`` of (store, name, type, start, end)."""
    warehouse = warehouse or Warehouse.fresh(spark)
    visits = stored_visits(spark, data_dir)
    if request:
        return process_campaign_request(warehouse, visits, *request)
    requests = campaign_requests(spark, data_dir)
    feed_path = warehouse.path("feeds/campaigns")
    start_stream = functools.partial(start_campaign_desk, warehouse, visits=visits)
    replay(requests, feed_path, start_stream, batches, time="requested_at")
    return read_request_outcomes(warehouse)


def campaign_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign store's hourly visits during the campaign, without publishing."""
    requests = campaign_requests(spark, data_dir)
    return campaigns.build_target_series(requests, stored_visits(spark, data_dir))


def campaign_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign store's hourly visits over the full history, without publishing."""
    requests = campaigns.parse_supported_requests(campaign_requests(spark, data_dir))
    hourly = campaigns.count_hourly_visits(stored_visits(spark, data_dir))
    series = campaigns.build_hourly_series(requests, hourly)
    return series.filter(F.col("series") == "compare").drop("series")


def campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of daily devices during each campaign to the store's baseline."""
    requests = campaign_requests(spark, data_dir)
    return campaigns.compute_lift(requests, stored_sightings(spark, data_dir))


def campaign_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, origin and retention of the new visitors each campaign acquired."""
    requests = campaign_requests(spark, data_dir)
    return campaigns.compute_acquisition(requests, stored_sightings(spark, data_dir))


def campaign_control_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's traffic change with that of same-chain stores without a campaign."""
    requests, stores = (
        read_table(spark, data_dir, name) for name in ("campaigns", "stores")
    )
    return compare_with_controls(requests, stored_sightings(spark, data_dir), stores)
