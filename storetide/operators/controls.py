"""Compare a campaign store with control stores: those in its chain with no campaign at the time.

Joining each campaign to every store in its chain would be quadratic in chain size. Instead, each
store's timeline is split into *control periods*, the gaps between its campaigns. A store is a
control exactly when one of these periods covers the whole comparison window. Control traffic is
therefore a difference of running totals over control periods, which are aggregated by chain and
date before being joined to campaigns.

Dates are represented here as days since the Unix epoch.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storetide.functions.aggregates import sum_if
from storetide.operators.campaigns import get_campaign_periods, is_during_campaign
from storetide.operators.metrics import fill_missing
from storetide.operators.skew import salted_join
from storetide.operators.visits import count_daily_devices
from storetide.session import materialize

BASELINE_DAYS = 28
# Sentinel further from the epoch than any date with a four-digit year.
UNBOUNDED_DAYS = 10_000_000
CONTROL_PERIOD_KEY = ["chain", "quiet_from", "quiet_until"]


def _find_control_periods(
    campaign_periods: DataFrame, chain_stores: DataFrame
) -> DataFrame:
    """Find each chain store's maximal campaign-free periods longer than ``BASELINE_DAYS``."""
    sentinels = chain_stores.withColumns(
        {"start": F.lit(UNBOUNDED_DAYS), "end": F.lit(UNBOUNDED_DAYS)}
    )
    intervals = campaign_periods.drop("campaign_id").unionByName(sentinels)
    intervals = intervals.groupBy("chain", "store", "start").agg(
        F.max("end").alias("end")
    )
    store_window = Window.partitionBy("store").orderBy("start")
    preceding_window = store_window.rowsBetween(Window.unboundedPreceding, -1)
    control_periods = intervals.select(
        "chain",
        "store",
        F.coalesce(
            F.max("end").over(preceding_window) + 1, F.lit(-UNBOUNDED_DAYS)
        ).alias("quiet_from"),
        (F.col("start") - 1).alias("quiet_until"),
    )
    return control_periods.filter(
        F.col("quiet_until") - F.col("quiet_from") >= BASELINE_DAYS
    )


def _compute_control_period_totals(
    control_periods: DataFrame, daily: DataFrame, campaign_dates: DataFrame
) -> DataFrame:
    """Compute ``stores``, cumulative devices (``so_far``) and trailing devices (``recent``) per
    distinct control period, on the day before each campaign in the chain starts and on its end day.
    """
    in_control_period = F.col("dt").between(F.col("quiet_from"), F.col("quiet_until"))
    boundaries = campaign_dates.select(
        "chain", F.explode(F.array(F.col("start") - 1, "end")).alias("dt")
    )
    store_counts = control_periods.groupBy(CONTROL_PERIOD_KEY).agg(
        F.count("*").alias("stores")
    )
    boundary_counts = salted_join(store_counts, boundaries.distinct(), ["chain"])
    daily_totals = (
        boundary_counts.unionByName(
            control_periods.join(daily, "store"), allowMissingColumns=True
        )
        .filter(in_control_period)
        .groupBy(*CONTROL_PERIOD_KEY, "dt")
        .agg(F.max("stores").alias("stores"), F.sum("devices").alias("devices"))
    )
    period_window = Window.partitionBy(CONTROL_PERIOD_KEY).orderBy("dt")
    totals = {
        "so_far": F.sum("devices").over(period_window),
        "recent": F.sum("devices").over(
            period_window.rangeBetween(1 - BASELINE_DAYS, 0)
        ),
    }
    return daily_totals.withColumns(totals).filter(F.col("stores").isNotNull())


def _compute_control_traffic(campaign_dates: DataFrame, totals: DataFrame) -> DataFrame:
    """Count control stores and their devices before and during each (chain, start, end)."""
    start_totals = (
        totals.withColumn("start", F.col("dt") + 1)
        .filter(F.col("quiet_from") <= F.col("start") - BASELINE_DAYS)
        .groupBy("chain", "start", "quiet_until")
        .agg(*(F.sum(name).alias(name) for name in ("stores", "recent", "so_far")))
    )
    end_totals = totals.groupBy("chain", F.col("dt").alias("end"), "quiet_from").agg(
        F.sum("so_far").alias("so_far")
    )
    at_start = campaign_dates.join(start_totals, ["chain", "start"]).filter(
        F.col("quiet_until") >= F.col("end")
    )
    at_end = campaign_dates.join(end_totals, ["chain", "end"])
    at_end = at_end.filter(F.col("quiet_from") <= F.col("start") - BASELINE_DAYS)
    return (
        at_start.withColumn("so_far", -F.col("so_far"))
        .unionByName(at_end, allowMissingColumns=True)
        .groupBy(campaign_dates.columns)
        .agg(
            F.sum("stores").alias("control_stores"),
            F.sum("recent").alias("control_before"),
            F.sum("so_far").alias("control_during"),
        )
    )


def compare_with_controls(
    campaigns: DataFrame, visits: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute each chain store campaign's change in device-days relative to its control stores."""
    chain_stores = stores.filter(F.col("chain").isNotNull()).select("store", "chain")
    campaign_periods = get_campaign_periods(campaigns).join(chain_stores, "store")
    campaign_periods = campaign_periods.withColumns(
        {name: F.unix_date(name) for name in ("start", "end")}
    )
    daily = materialize(count_daily_devices(visits).withColumn("dt", F.unix_date("dt")))

    campaign_dates = campaign_periods.select("chain", "start", "end").distinct()
    totals = materialize(
        _compute_control_period_totals(
            _find_control_periods(campaign_periods, chain_stores), daily, campaign_dates
        )
    )
    in_baseline = F.col("dt").between(
        F.col("start") - BASELINE_DAYS, F.col("start") - 1
    )
    store_traffic = (
        salted_join(campaign_periods, daily, ["store"], "left")
        .groupBy("campaign_id", *campaign_dates.columns)
        .agg(
            sum_if(in_baseline, "devices").alias("store_before"),
            sum_if(is_during_campaign(), "devices").alias("store_during"),
        )
    )
    effect = F.try_divide(
        F.col("store_during").cast("double") * F.col("control_before"),
        F.col("store_before").cast("double") * F.col("control_during"),
    )
    return fill_missing(
        store_traffic,
        _compute_control_traffic(campaign_dates, totals),
        campaign_dates.columns,
    ).select(
        "campaign_id",
        "control_stores",
        "store_before",
        "store_during",
        "control_before",
        "control_during",
        effect.alias("effect"),
    )
