"""Impact of marketing campaigns on store traffic.

A store may have any number of overlapping campaigns. To limit join fan-out, visits are always
pre-aggregated by store and day or hour, then joined to campaigns with a salted join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storetide.functions.aggregates import sum_if
from storetide.functions.times import date_of, hour_start, parse_date
from storetide.operators.loyalty import build_device_days
from storetide.operators.metrics import count_arrivals, fill_missing
from storetide.operators.skew import salted_join
from storetide.operators.visits import count_daily_devices

# The only supported campaign type: compares the campaign period with the store's full history.
COMPARE_ALL = "compareAll"
RETURN_DAYS = 28


def with_parsed_dates(campaigns: DataFrame) -> DataFrame:
    """Add the ``start`` and ``end`` dates, which are null if parsing fails."""
    dates = {"start": parse_date("campaign_start"), "end": parse_date("campaign_end")}
    return campaigns.withColumns(dates)


def parse_supported_requests(campaigns: DataFrame) -> DataFrame:
    """Filter to requests of the supported type and apply :func:`with_parsed_dates`."""
    return with_parsed_dates(campaigns.filter(F.col("campaign_type") == COMPARE_ALL))


def has_parsed_dates() -> Column:
    """Return true if both dates were parsed, even if they are reversed."""
    return F.col("start").isNotNull() & F.col("end").isNotNull()


def get_campaign_periods(campaigns: DataFrame) -> DataFrame:
    """Return campaign_id, store, start and end for supported campaigns lasting at least a day."""
    periods = parse_supported_requests(campaigns).select(
        "campaign_id", "store", "start", "end"
    )
    return periods.filter(F.col("start") <= F.col("end"))


def is_during_campaign(date_col: str = "dt") -> Column:
    """Return true if the date is between the campaign's start and end, inclusive."""
    return F.col(date_col).between(F.col("start"), F.col("end"))


def count_hourly_visits(visits: DataFrame) -> DataFrame:
    """Count visits per store and arrival ``hour``. Visits without a timestamp share a null hour."""
    return count_arrivals(visits, hour_start("first_seen").alias("hour"))


def build_hourly_series(requests: DataFrame, hourly: DataFrame) -> DataFrame:
    """Build each request's hourly series: ``compare`` (all dates), ``target`` (campaign dates)."""
    valid_requests = requests.filter(has_parsed_dates()).select(
        "campaign_id", "store", "start", "end"
    )
    hours = salted_join(
        valid_requests, hourly.withColumn("time", date_of("hour")), ["store"]
    )
    series = F.when(is_during_campaign("time"), F.lit(["target", "compare"])).otherwise(
        F.lit(["compare"])
    )
    return hours.select(
        "campaign_id", F.explode(series).alias("series"), "hour", "time", "visits"
    )


def build_target_series(campaigns: DataFrame, visits: DataFrame) -> DataFrame:
    """Build only the ``target`` of :func:`build_hourly_series`, filtering before aggregation."""
    periods = get_campaign_periods(campaigns)
    date_ranges = periods.groupBy(F.col("store").alias("host"), "start").agg(
        F.max("end").alias("end")
    )
    dated_visits = visits.withColumn("time", date_of("first_seen"))
    join_condition = (F.col("store") == F.col("host")) & is_during_campaign("time")
    hourly = count_hourly_visits(
        dated_visits.join(date_ranges.hint("rebalance"), join_condition, "left_semi")
    )
    hours = salted_join(periods, hourly.withColumn("time", date_of("hour")), ["store"])
    return hours.filter(is_during_campaign("time")).select(
        "campaign_id", "hour", "time", "visits"
    )


def compute_request_status(campaigns: DataFrame, hourly: DataFrame) -> DataFrame:
    """Add each request's ``status`` and, if ``served``, the visit and hour counts per series."""
    aggregations = (
        F.coalesce(
            agg_func(F.when(F.col("series") == series, F.col("visits"))), F.lit(0)
        ).alias(f"{series}_{name}")
        for name, agg_func in (("visits", F.sum), ("hours", F.count))
        for series in ("target", "compare")
    )
    totals = (
        build_hourly_series(parse_supported_requests(campaigns), hourly)
        .groupBy("campaign_id")
        .agg(*aggregations)
    )
    status = (
        F.when(~F.col("campaign_type").eqNullSafe(COMPARE_ALL), "other_type")
        .when(~has_parsed_dates(), "bad_dates")
        .when(F.col("compare_hours").isNull(), "unknown_store")
        .otherwise("served")
    )
    return (
        with_parsed_dates(campaigns)
        .join(totals, "campaign_id", "left")
        .withColumn("status", status)
    )


def get_latest_requests(requests: DataFrame) -> DataFrame:
    """Return the latest request for each store and campaign name."""
    latest = F.max_by(
        F.struct(*requests.columns), F.struct("requested_at", "campaign_id")
    )
    return (
        requests.groupBy("store", "campaign_name")
        .agg(latest.alias("last"))
        .select("last.*")
    )


def compute_running_totals(periods: DataFrame, daily: DataFrame) -> DataFrame:
    """Return each campaign's daily ``visits`` with their running total, ``visits_so_far``."""
    campaign_days = salted_join(periods, daily, ["store"]).filter(is_during_campaign())
    running_total = F.sum("visits").over(
        Window.partitionBy("campaign_id").orderBy("dt")
    )
    return campaign_days.withColumn("visits_so_far", running_total)


def compute_lift(campaigns: DataFrame, visits: DataFrame) -> DataFrame:
    """Divide each campaign's mean daily devices by the store's mean over all observed days."""
    daily = salted_join(
        get_campaign_periods(campaigns), count_daily_devices(visits), ["store"], "left"
    )
    means = daily.groupBy("campaign_id").agg(
        F.count_if(is_during_campaign()).alias("observed_days"),
        F.avg(F.when(is_during_campaign(), F.col("devices"))).alias("campaign_mean"),
        F.avg("devices").alias("baseline_mean"),
    )
    return means.withColumn("lift", F.col("campaign_mean") / F.col("baseline_mean"))


def _compute_acquisition_counts(visits: DataFrame) -> DataFrame:
    """Pre-aggregate counts by store and date pair that can be summed into any campaign's audience.

    ``arrived`` and ``known_elsewhere`` are keyed by visit date and previous visit date: a device
    is counted once per campaign, on the visit whose predecessor is before the start.
    ``returning`` is a delta keyed by the device's first visit date: +1 on the earliest campaign
    end date for which a given return visit would count, and -1 on the date of that return.
    """
    day = F.col("dt")
    previous_day = F.col("previous_day")
    first_day = F.col("first_day")
    is_return = previous_day.isNotNull().cast("int")
    known_elsewhere = (previous_day.isNull() & (F.col("first_anywhere") < day)).cast(
        "int"
    )
    earliest_end = F.greatest(previous_day, F.date_sub(day, RETURN_DAYS))
    zero = F.lit(0)
    count_cols = ["arrived", "known_elsewhere", "returning"]
    entries = F.stack(
        F.lit(3),
        *(day, previous_day, F.lit(1), known_elsewhere, zero),
        *(first_day, earliest_end, zero, zero, is_return),
        *(first_day, day, zero, zero, -is_return),
    ).alias("dt", "other_day", *count_cols)
    return (
        build_device_days(visits)
        .select("store", entries)
        .filter((F.col("arrived") != 0) | (F.col("returning") != 0))
        .groupBy("store", "dt", "other_day")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def compute_acquisition(campaigns: DataFrame, visits: DataFrame) -> DataFrame:
    """Count each campaign's devices: total, new, new but seen elsewhere, and new that returned."""
    periods = get_campaign_periods(campaigns)
    other_day = F.col("other_day")
    audiences = (
        salted_join(periods, _compute_acquisition_counts(visits), ["store"])
        .filter(is_during_campaign())
        .groupBy("campaign_id")
        .agg(
            sum_if(other_day.isNull() | (other_day < F.col("start")), "arrived").alias(
                "devices"
            ),
            sum_if(other_day.isNull(), "arrived").alias("new_devices"),
            F.sum("known_elsewhere").alias("from_other_stores"),
            sum_if(other_day <= F.col("end"), "returning").alias("returned"),
        )
    )
    return fill_missing(periods.select("campaign_id"), audiences, ["campaign_id"])
