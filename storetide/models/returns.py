"""Predict the probability that a recent visitor returns to the store.

The model is trained on features as of one period earlier, for which outcomes are already known.
Devices with identical histories are aggregated into weighted rows, so the size of the training
set is bounded regardless of the number of devices.
"""

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storetide.functions.addresses import (
    is_device_mac,
    is_randomized_mac,
    is_well_formed_mac,
)
from storetide.models.training import as_vector, training_set
from storetide.session import materialize

PERIOD_DAYS = 28
HISTORY_COLUMNS = [
    "recent_days",
    "earlier_days",
    "idle_days",
    "newcomer",
    "private",
    "misspelled",
]


def _build_device_histories(
    visit_ages: DataFrame, offset_days: int, period_days: int
) -> DataFrame:
    """Build features as of ``offset_days`` before the cutoff, plus the ``returned`` label.

    Only devices seen in the period before that date are included.
    """

    def count_visit_days(min_age: int, max_age: int) -> Column:
        return F.size(
            F.filter("ages", lambda age: (age - offset_days).between(min_age, max_age))
        )

    past_ages = F.filter("ages", lambda age: age > offset_days)
    histories = visit_ages.select(
        "store",
        "mac",
        count_visit_days(1, period_days).alias("recent_days"),
        count_visit_days(period_days + 1, 2 * period_days).alias("earlier_days"),
        (F.array_min(past_ages) - offset_days).alias("idle_days"),
        (F.size(past_ages) == 1).cast("int").alias("newcomer"),
        is_randomized_mac("mac").cast("int").alias("private"),
        (~is_well_formed_mac()).cast("int").alias("misspelled"),
        (F.array_min("ages") <= offset_days).cast("int").alias("returned"),
    )
    return histories.filter(F.col("recent_days") > 0)


def _build_prior_examples(spark: SparkSession) -> DataFrame:
    """Build pseudo-observations of total weight 0.5 whose return odds rise with ``recent_days``."""
    outcomes = [(1, 0, 3 / 16), (1, 1, 1 / 16), (9, 0, 1 / 16), (9, 1, 3 / 16)]
    rows = (
        F.struct(*map(F.lit, (recent_days, 0, 1, 0, 0, 0, returned, weight)))
        for recent_days, returned, weight in outcomes
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def _build_feature_vector() -> Column:
    # Interaction term: a randomized MAC address seen only once has probably been rotated since.
    return as_vector(
        F.log("recent_days"),
        F.log1p("earlier_days"),
        F.log("idle_days"),
        "newcomer",
        F.col("newcomer") * F.col("private"),
        "misspelled",
    )


def predict_return_probabilities(
    visits: DataFrame, cutoff_date: datetime.date, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Predict the ``probability`` of a return visit in the period starting on ``cutoff_date``.

    Scores each store and device pair seen in the preceding period. With little or no training
    data, the regression falls back to its prior.
    """
    visit_ages = materialize(
        visits.filter(is_device_mac() & (F.col("dt") < cutoff_date))
        .groupBy("store", "mac")
        .agg(F.collect_set(F.datediff(F.lit(cutoff_date), "dt")).alias("ages"))
        .filter(F.array_min("ages") <= 2 * period_days)
    )
    outcomes = (
        _build_device_histories(visit_ages, period_days, period_days)
        .select(*HISTORY_COLUMNS, "returned", F.lit(1.0).alias("devices"))
        .union(_build_prior_examples(visits.sparkSession))
        .groupBy(*HISTORY_COLUMNS, "returned")
        .agg(F.sum("devices").alias("devices"))
    )
    current_histories = _build_device_histories(visit_ages, 0, period_days)
    with training_set(outcomes, *HISTORY_COLUMNS, "returned") as (examples, _):
        regression = LogisticRegression(
            labelCol="returned", weightCol="devices", regParam=1e-3
        )
        model = regression.fit(examples.withColumn("features", _build_feature_vector()))
    predictions = model.transform(
        current_histories.withColumn("features", _build_feature_vector())
    )
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return predictions.select("store", "mac", probability.alias("probability"))
