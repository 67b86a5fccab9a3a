"""Queries that fit a model and apply it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storetide.models.campaign_effects import estimate_causal_effects
from storetide.models.clusters import cluster_stores, segment_devices
from storetide.models.device_kinds import classify_devices
from storetide.models.next_stores import predict_next_stores
from storetide.models.people import estimate_people
from storetide.models.returns import predict_return_probabilities
from storetide.models.traffic import forecast_devices
from storetide.plans.inputs import stored_sightings, stored_visits, read_parsed_scans
from storetide.sources.tables import read_table


def device_kind_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each device at each store as a customer, passer-by, staff phone or fixture."""
    labels = read_table(spark, data_dir, "device_labels")
    return classify_devices(read_parsed_scans(spark, data_dir), labels)


def people_count_estimate(
    spark: SparkSession, data_dir: str, carried_share: float = 0.5
) -> DataFrame:
    """Estimate daily customers per store from MAC address counts, itemizing each deduction."""
    labels = read_table(spark, data_dir, "device_labels")
    return estimate_people(read_parsed_scans(spark, data_dir), labels, carried_share)


def traffic_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 2, 18)
) -> DataFrame:
    """Forecast each store's daily device count for the two weeks starting on ``first_day``."""
    return forecast_devices(stored_sightings(spark, data_dir), first_day)


def campaign_causal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incremental visits from each campaign, with a 95% interval."""
    requests, stores = (
        read_table(spark, data_dir, name) for name in ("campaigns", "stores")
    )
    return estimate_causal_effects(requests, stored_sightings(spark, data_dir), stores)


def return_propensity(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 2, 4)
) -> DataFrame:
    """Predict each recent visitor's return probability for the four weeks from ``first_day``."""
    return predict_return_probabilities(stored_sightings(spark, data_dir), first_day)


def next_store_prediction(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 2, 4)
) -> DataFrame:
    """Predict the top three new stores each repeat device will visit on or after ``first_day``."""
    return predict_next_stores(stored_sightings(spark, data_dir), first_day)


def store_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four groups by their hourly traffic profile."""
    return cluster_stores(stored_visits(spark, data_dir))


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into five segments by visit frequency, store diversity and recency."""
    return segment_devices(stored_sightings(spark, data_dir))
