"""Classify devices as customers, passers-by, staff or fixtures from their sensor scans."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetide.functions.addresses import (
    normalize_mac,
    is_device_mac,
    is_randomized_mac,
)
from storetide.functions.times import date_of, seconds_between
from storetide.models.training import as_vector, training_set
from storetide.operators.stays import (
    LONG_VISIT_MINUTES,
    SHORT_VISIT_MINUTES,
    power_reading,
)
from storetide.session import materialize

DEVICE_KINDS = ["customer", "passerby", "staff", "fixture"]
DEVICE_KEY = ["store", "mac"]
# Labels for MAC addresses with these suffixes are held out of training for model evaluation.
HOLDOUT_SUFFIXES = ["0", "1", "2", "3"]
FIXTURE_MINUTES = 16 * 60
# Sentinel for missing values. It is below any power, hour or duration, so trees can split on it.
MISSING_FEATURE_VALUE = -200


def build_device_features(scans: DataFrame) -> DataFrame:
    """Build one feature row per store and device, including devices without valid timestamps."""
    scan_date = date_of("first_seen")
    has_valid_times = (F.col("first_seen") <= F.col("last_seen")) & (
        scan_date == date_of("last_seen")
    )
    device_scans = scans.filter(is_device_mac()).withColumns(
        {"dt": F.when(has_valid_times, scan_date), "power": power_reading()}
    )
    has_date = F.col("dt").isNotNull()
    arrival = F.min("first_seen")
    daily_stats = device_scans.groupBy(*DEVICE_KEY, "dt").agg(
        F.count("*").alias("scans"),
        F.when(has_date, seconds_between(arrival, F.max("last_seen"))).alias("seconds"),
        F.when(has_date, F.hour(arrival)).alias("hour"),
        F.max("power").alias("best_power"),
        F.sum("power").alias("power"),
        F.count("power").alias("readings"),
    )
    devices = daily_stats.groupBy(DEVICE_KEY).agg(
        F.count("dt").alias("days"),
        F.count_if(F.col("seconds") >= LONG_VISIT_MINUTES * 60).alias("long_days"),
        F.avg("scans").alias("scans_per_day"),
        (F.avg("seconds") / 60).alias("mean_minutes"),
        (F.max("seconds") / 60).alias("most_minutes"),
        F.avg("hour").alias("arrival_hour"),
        F.try_divide(F.sum("power"), F.sum("readings")).alias("mean_power"),
        F.max("best_power").alias("best_power"),
    )
    return devices.withColumn(
        "private", is_randomized_mac(normalize_mac()).cast("int")
    ).fillna(MISSING_FEATURE_VALUE)


def is_held_out() -> Column:
    """Return true for rows in the evaluation holdout set."""
    return F.substring("mac", -1, 1).isin(HOLDOUT_SUFFIXES)


def _majority_labels(labels: DataFrame) -> DataFrame:
    training_labels = labels.filter(
        F.col("device_kind").isin(DEVICE_KINDS) & ~is_held_out()
    )
    kind = F.mode("device_kind", deterministic=True)
    return training_labels.groupBy(DEVICE_KEY).agg(
        (F.array_position(F.lit(DEVICE_KINDS), kind) - 1).alias("label")
    )


def _classify_by_rules() -> Column:
    minutes = F.col("mean_minutes")
    return (
        F.when(minutes >= FIXTURE_MINUTES, "fixture")
        .when(minutes >= LONG_VISIT_MINUTES, "staff")
        .when(minutes >= SHORT_VISIT_MINUTES, "customer")
        .otherwise("passerby")
    )


def classify_devices(scans: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``predicted_kind`` per store and device from a random forest fit on manual labels.

    Falls back to dwell time rules only when there are no usable training labels.
    """
    devices = materialize(build_device_features(scans))
    features = as_vector(*(name for name in devices.columns if name not in DEVICE_KEY))
    with training_set(
        devices.join(_majority_labels(labels), DEVICE_KEY), *DEVICE_KEY
    ) as (examples, num_examples):
        if not num_examples:
            return devices.select(
                *DEVICE_KEY, _classify_by_rules().alias("predicted_kind")
            )
        classifier = RandomForestClassifier(
            numTrees=20, maxDepth=6, minInstancesPerNode=2, seed=1
        )
        model = classifier.fit(examples.withColumn("features", features))
    predictions = model.transform(devices.withColumn("features", features))
    kind = F.get(F.lit(DEVICE_KINDS), F.col("prediction").cast("int"))
    return predictions.select(*DEVICE_KEY, kind.alias("predicted_kind"))
