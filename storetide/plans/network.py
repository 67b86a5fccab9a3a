"""Network analysis of stores linked by shared devices and devices linked by co-occurring visits."""

from pyspark.sql import DataFrame, SparkSession

from storetide.operators import flows, overlap
from storetide.operators.companions import find_companions
from storetide.operators.crossover import compute_crossover_growth
from storetide.plans.inputs import listed_stores, stored_sightings, stored_visits


def total_crossover_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed store's cumulative crossover as of the end of every week."""
    return compute_crossover_growth(
        stored_sightings(spark, data_dir), listed_stores(spark, data_dir)
    )


def store_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the device overlap for each pair of stores."""
    return overlap.compute_pair_overlap(stored_sightings(spark, data_dir))


def trade_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores with overlapping audiences into trade areas."""
    return overlap.find_trade_areas(stored_sightings(spark, data_dir))


def store_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count same-day transitions between stores and measure how long they take."""
    return flows.count_same_day_transitions(stored_visits(spark, data_dir))


def store_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each store by how strongly it attracts devices that move between stores."""
    return flows.compute_anchor_scores(stored_visits(spark, data_dir))


def companion_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of devices that repeatedly arrive and leave together."""
    return find_companions(stored_visits(spark, data_dir))
