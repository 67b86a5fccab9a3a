"""Estimate a campaign's incremental visits: observed visits minus a counterfactual baseline.

The traffic model is fitted only on each store's non-campaign days and then imputes the campaign
days (the imputation estimator of Borusyak, Jaravel and Spiess, 2024). Other stores provide the day
effect, stores in the same chain refine it, and the store's own non-campaign days around the
campaign correct for drift. Overlapping campaigns are each attributed the joint effect.
"""

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storetide.functions.aggregates import sum_if
from storetide.models.traffic import (
    PRIOR_DEVICES,
    fit_daily_traffic,
    estimate_shared_factors,
)
from storetide.operators.campaigns import get_campaign_periods, is_during_campaign
from storetide.operators.skew import join_aggregate, salted_join
from storetide.operators.visits import count_daily_devices
from storetide.session import materialize

NEARBY_DAYS = 28
# Prior strength: a chain's own factor gets 50% weight at about this many devices per day.
CHAIN_PRIOR_DEVICES = 300


def _with_non_campaign_devices(
    daily_counts: DataFrame, periods: DataFrame
) -> DataFrame:
    """Add ``known``: the daily device count, or null on the store's campaign days."""
    campaign_starts = periods.groupBy("store", F.col("start").alias("dt")).agg(
        F.max("end").alias("end")
    )
    latest_campaign_end = F.max("end").over(Window.partitionBy("store").orderBy("dt"))
    is_non_campaign_day = F.coalesce(F.col("dt") > latest_campaign_end, F.lit(True))
    return (
        daily_counts.unionByName(campaign_starts, allowMissingColumns=True)
        .select(
            *daily_counts.columns,
            F.when(is_non_campaign_day, F.col("devices")).alias("known")
        )
        .dropna(subset="devices")
    )


def _estimate_counterfactual(daily_counts: DataFrame, stores: DataFrame) -> DataFrame:
    """Estimate the ``expected`` device count for each observed day, assuming no campaign."""
    fitted = materialize(
        fit_daily_traffic(daily_counts).join(
            stores.select("store", "chain"), "store", "left"
        )
    )
    chain_factors = estimate_shared_factors(
        fitted, "expected", ["chain", "dt"], CHAIN_PRIOR_DEVICES
    )
    expected = F.col("expected") * F.coalesce("factor", F.lit(1.0))
    return join_aggregate(
        fitted, chain_factors.drop("evidence"), ["chain", "dt"], "left"
    ).select("store", "dt", "devices", "known", "evidence", expected.alias("expected"))


def estimate_causal_effects(
    campaigns: DataFrame, visits: DataFrame, stores: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Return observed, expected and incremental visits per campaign, with a confidence interval.

    A visit is one device on one day, and the interval applies to ``extra_visits``. Estimates are
    null if the store has no observations during the campaign, or none on non-campaign days.
    """
    periods = get_campaign_periods(campaigns)
    counterfactual = _estimate_counterfactual(
        materialize(_with_non_campaign_devices(count_daily_devices(visits), periods)),
        stores,
    )

    known = F.col("known")
    expected = F.col("expected")
    is_near_campaign = F.col("dt").between(
        F.date_sub("start", NEARBY_DAYS), F.date_add("end", NEARBY_DAYS)
    )
    is_control_day = is_near_campaign & known.isNotNull()
    campaign_stats = (
        salted_join(periods, counterfactual, ["store"], "left")
        .groupBy("campaign_id", "store")
        .agg(
            F.count_if(is_during_campaign()).alias("observed_days"),
            sum_if(is_during_campaign(), "devices").alias("visits"),
            F.sum(F.when(is_during_campaign(), expected)).alias("modelled"),
            (sum_if(is_control_day, known) + PRIOR_DEVICES).alias("nearby_known"),
            (sum_if(is_control_day, expected) + PRIOR_DEVICES).alias("nearby_expected"),
            sum_if(is_during_campaign(), expected**2 / F.col("evidence")).alias(
                "factor_variance"
            ),
            F.greatest(F.avg((known - expected) ** 2 / expected), F.lit(1.0)).alias(
                "dispersion"
            ),
        )
    )
    baseline = F.col("modelled") * F.col("nearby_known") / F.col("nearby_expected")
    # Combine sampling variance from the campaign days, the drift correction and the day factors.
    counting_variance = F.col("dispersion") * (
        baseline + baseline**2 / F.col("nearby_known")
    )
    standard_error = F.sqrt(counting_variance + F.col("factor_variance"))
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * standard_error
    uplift = F.col("visits") - baseline
    estimates = {
        "expected_visits": baseline,
        "extra_visits": uplift,
        "extra_low": uplift - margin,
        "extra_high": uplift + F.least(margin, baseline),
    }
    estimate_cols = [F.round(value, 2).alias(name) for name, value in estimates.items()]
    return campaign_stats.select(
        "campaign_id", "store", "observed_days", "visits", *estimate_cols
    )
