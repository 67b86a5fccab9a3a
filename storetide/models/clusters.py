"""K-means clustering of stores by hourly traffic profile and of devices by visit behaviour."""

import functools

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetide.functions.addresses import is_device_mac
from storetide.functions.aggregates import most_frequent_label
from storetide.models.training import training_set
from storetide.operators.metrics import count_arrivals
from storetide.session import run_in_parallel, materialize

NUM_KMEANS_RUNS = 3


def with_clusters(
    df: DataFrame, feature_array: Column, num_clusters: int, output_col: str
) -> DataFrame:
    """Add a cluster id column by running k-means on ``feature_array``, an array of doubles.

    Duplicate points are collapsed into one weighted point. K-means can converge to a poor local
    optimum, so the best of several runs is used. Cluster ids follow the sort order of the
    centroids to keep them stable across runs. ``df`` is read twice and should be materialized.
    """
    featurized = df.withColumn("point", feature_array)
    features = array_to_vector(F.col("point"))
    weighted_points = featurized.groupBy("point").agg(F.count("*").alias("weight"))
    with training_set(weighted_points, "point") as (examples, num_points):
        if num_points < 2:
            return df.withColumn(output_col, F.lit(0))
        vectors = examples.withColumn("features", features)
        estimators = [
            KMeans(k=num_clusters, weightCol="weight", seed=seed)
            for seed in range(NUM_KMEANS_RUNS)
        ]
        fit_tasks = [
            functools.partial(estimator.fit, vectors) for estimator in estimators
        ]
        best_model = min(
            run_in_parallel(df.sparkSession, *fit_tasks),
            key=lambda model: model.summary.trainingCost,
        )
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions = best_model.transform(featurized.withColumn("features", features))
    return predictions.select(
        *df.columns, F.get(cluster_ids, "prediction").alias(output_col)
    )


def cluster_stores(
    visits: DataFrame, num_clusters: int = 4, min_visits: int = 100
) -> DataFrame:
    """Cluster stores with at least ``min_visits`` timestamped visits by hourly arrival share."""
    timestamped_visits = visits.filter(F.col("first_seen").isNotNull())
    profiles = (
        count_arrivals(timestamped_visits, F.hour("first_seen").alias("hour"))
        .withColumnRenamed("visits", "arrived")
        .groupBy("store")
        .agg(
            F.sum("arrived").alias("visits"),
            most_frequent_label("hour", "arrived").alias("peak_hour"),
            F.map_from_entries(F.collect_list(F.struct("hour", "arrived"))).alias(
                "hours"
            ),
        )
        .filter(F.col("visits") >= min_visits)
    )
    hourly_shares = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.coalesce(F.try_element_at("hours", hour), F.lit(0))
        / F.col("visits"),
    )
    return with_clusters(
        materialize(profiles), hourly_shares, num_clusters, "cluster"
    ).drop("hours")


def segment_devices(visits: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each device a ``segment`` based on active days, store count and days since last seen.

    All three features are log-transformed, since going from one day to two is as informative as
    going from ten to twenty. Segment 0 contains the least frequent visitors.
    """
    devices = materialize(
        visits.filter(is_device_mac())
        .groupBy("mac")
        .agg(
            F.size(F.collect_set("dt")).cast("long").alias("active_days"),
            F.count_distinct("store").alias("store_count"),
            F.max("dt").alias("last_day"),
        )
    )
    idle_days = F.datediff(devices.agg(F.max("last_day")).scalar(), "last_day")
    device_features = devices.withColumn("idle_days", idle_days).drop("last_day")
    feature_array = F.array(
        F.log("active_days"), F.log("store_count"), F.log1p("idle_days")
    )
    return with_clusters(device_features, feature_array, num_segments, "segment")
