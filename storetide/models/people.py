"""Estimate people counts from observed MAC addresses.

Addresses are normalized, and staff, fixtures and passers-by are excluded. A person is still
double-counted if their phone rotated its MAC address during the stay, or if they carried a second
device. Both cases produce coincident events: one randomized address appears just as another
disappears (``handovers``), or two stays start and end together (``twins``).

Unrelated devices also coincide by chance, more often in busier stores. Chance coincidences are
equally frequent at a lag of a few minutes, so the count at that lag is subtracted as a baseline.
Both counts are products of per-second event counts, which avoids a self-join on stays.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storetide.functions.addresses import (
    NORMALIZED_PLACEHOLDER_MAC,
    normalize_mac,
    is_randomized_mac,
)
from storetide.functions.aggregates import sum_if
from storetide.functions.columns import evaluate_once
from storetide.functions.times import epoch_seconds
from storetide.models.device_kinds import DEVICE_KEY, classify_devices
from storetide.operators.skew import join_aggregate
from storetide.operators.visits import (
    compact,
    filter_valid_device_spans,
    filter_same_day_scans,
)
from storetide.session import materialize

COINCIDENCE_SECONDS = 60
DELAY_SECONDS = 180
# Stays that start together are treated as ending together if their durations share a band.
LENGTH_BAND_SECONDS = 600
# Sentinel band for MAC rotations. No stay duration maps to it.
HANDOVERS = -1


def _normalize_and_filter_macs(df: DataFrame) -> DataFrame:
    other_cols = [name for name in df.columns if name != "mac"]
    normalized = df.select(*other_cols, evaluate_once(mac=normalize_mac()))
    return normalized.filter(F.col("mac") != NORMALIZED_PLACEHOLDER_MAC)


def compute_coincidence_rates(stays: DataFrame) -> DataFrame:
    """Compute each store's ``handovers`` and ``twins`` per stay, net of the chance baseline."""
    arrival = epoch_seconds("first_seen")
    departure = epoch_seconds("last_seen")
    duration_band = F.floor((departure - arrival) / LENGTH_BAND_SECONDS).cast("int")
    handover_band = F.when(is_randomized_mac("mac"), HANDOVERS)
    one, zero = F.lit(1), F.lit(0)
    events = F.stack(
        F.lit(3),
        *(duration_band, arrival, one, one),
        *(handover_band, departure, one, zero),
        *(handover_band, arrival, zero, one),
    ).alias("band", "second", "leading", "following")
    counts_per_second = (
        stays.select("store", "dt", events)
        .dropna(subset="band")
        .groupBy("store", "dt", "band", "second")
        .agg(F.sum("leading").alias("leading"), F.sum("following").alias("following"))
    )

    def count_leading_events(lag_seconds: int) -> Column:
        band_window = Window.partitionBy("store", "dt", "band").orderBy("second")
        lookback_window = band_window.rangeBetween(
            -lag_seconds - COINCIDENCE_SECONDS, -lag_seconds - 1
        )
        return F.coalesce(F.sum("leading").over(lookback_window), zero)

    is_handover = F.col("band") == HANDOVERS
    baseline = count_leading_events(DELAY_SECONDS)
    # Treat half of the other arrivals in the same second as earlier.
    same_second_excess = (F.col("leading") - 1 - baseline / COINCIDENCE_SECONDS) / 2
    excess = (
        count_leading_events(0)
        - baseline
        + F.when(is_handover, 0).otherwise(same_second_excess)
    )
    stay_count = sum_if(~is_handover, "following")
    return (
        counts_per_second.withColumn("excess", F.col("following") * excess)
        .groupBy("store")
        .agg(
            (sum_if(is_handover, "excess") / stay_count).alias("handovers"),
            (sum_if(~is_handover, "excess") / stay_count).alias("twins"),
        )
    )


def estimate_people(
    scans: DataFrame, labels: DataFrame, second_device_share: float
) -> DataFrame:
    """Estimate ``people`` per store and day, with the observed address count and each deduction.

    Sensors cannot distinguish a second device from a companion. ``second_device_share`` is the
    assumed fraction of coinciding stays that belong to one person, and should be calibrated
    against a door counter.
    """
    normalized_scans = _normalize_and_filter_macs(scans)
    device_kinds = classify_devices(
        normalized_scans, _normalize_and_filter_macs(labels)
    )
    stays = materialize(
        compact(
            filter_same_day_scans(filter_valid_device_spans(normalized_scans))
        ).join(device_kinds, DEVICE_KEY)
    )
    kind = F.col("predicted_kind")
    daily_counts = stays.groupBy("store", "dt").agg(
        F.count("*").alias("addresses"),
        F.count_if(kind == "passerby").alias("passersby"),
        F.count_if(kind == "staff").alias("staff"),
        F.count_if(kind == "fixture").alias("fixtures"),
        F.count_if(kind == "customer").alias("customer_addresses"),
    )

    def clamp_rate(rate_col: str) -> Column:
        return F.least(F.greatest(rate_col, F.lit(0.0)), F.lit(1.0))

    rotated_macs = F.col("customer_addresses") * clamp_rate("handovers")
    devices = F.col("customer_addresses") - rotated_macs
    second_devices = (
        F.least(F.col("customer_addresses") * clamp_rate("twins"), devices)
        * second_device_share
    )
    rates = compute_coincidence_rates(stays.filter(kind == "customer"))
    return join_aggregate(daily_counts, rates, ["store"], "left").select(
        *daily_counts.columns,
        F.round(rotated_macs, 2).alias("changed_addresses"),
        F.round(second_devices, 2).alias("second_devices"),
        F.round(devices - second_devices, 2).alias("people"),
    )
