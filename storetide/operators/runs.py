"""Batch processing of scheduled run requests, each with its own job, run day and store list.

Many requests share a store and period, or a store list. Each distinct combination is computed
once, and the results are joined back to the requests at the end.

A daily run covers the previous day, a weekly run the previous seven days, and a monthly run the run
day's month in any year. Visits are grouped into *slots*: an epoch day or a month of the year.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetide.functions.times import date_of, hour_start, week_start_monday
from storetide.operators.crossover import is_crossover
from storetide.operators.metrics import (
    ADDRESS_SUM_COLUMNS,
    DAYS_PER_WEEK,
    aggregate_by_address,
    count_arrivals,
    compute_metrics_from_address_sums,
    fill_missing,
    get_previous_week_range,
)
from storetide.operators.skew import salted_join

JOBS = ("daily", "weekly", "monthly")
REPORT_KEY = ["store", "job", "period"]
SLOT_KEY = ["store", "by_month", "slot"]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and their stores, adding the run day and any validation ``problem``."""
    stores = F.array_sort(F.array_distinct(F.array_compact("store_list")))
    runs = requests.select(
        "run_id",
        "job",
        "fired_at",
        date_of("fired_at").alias("run_day"),
        stores.alias("stores"),
    ).distinct()
    is_known_job = F.coalesce(F.col("job").isin(*JOBS), F.lit(False))
    has_no_stores = F.col("stores").isNull() | (F.size("stores") == 0)
    validation_error = F.when(~is_known_job, "unknown_job").when(
        has_no_stores, "no_stores"
    )
    return runs.withColumn("problem", validation_error)


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, as Spark's size estimate ignores the growth from exploded lists."""
    return df.hint("merge")


def explode_run_stores(runs: DataFrame) -> DataFrame:
    """Explode each valid run into one row per store, with its ``period`` and ``output_day``."""
    job, run_day = F.col("job"), F.col("run_day")
    run_stores = runs.select(
        "run_id",
        "fired_at",
        F.explode("stores").alias("store"),
        "job",
        F.when(job == "daily", F.date_sub(run_day, 1))
        .otherwise(run_day)
        .alias("output_day"),
        F.when(job == "monthly", F.month(run_day))
        .otherwise(F.unix_date(run_day))
        .alias("period"),
    )
    return _disable_broadcast(run_stores)


def assign_slots(day_visits: DataFrame, month_visits: DataFrame) -> DataFrame:
    """Union the visits for daily and weekly runs with those for monthly runs, adding a slot."""
    day_slots = day_visits.withColumns(
        {"by_month": F.lit(False), "slot": F.unix_date("dt")}
    )
    month_slots = month_visits.withColumns(
        {"by_month": F.lit(True), "slot": F.month("first_seen")}
    )
    return day_slots.unionByName(month_slots)


def _days_before(run_day: Column, num_days: int) -> Column:
    return F.sequence(run_day - num_days, run_day - 1)


def _explode_report_slots(run_stores: DataFrame) -> DataFrame:
    """Explode each distinct report key into its slots. At most eight keys share a store's slot."""
    job, period = F.col("job"), F.col("period")
    slots = (
        F.when(job == "daily", _days_before(period, 1))
        .when(job == "weekly", _days_before(period, DAYS_PER_WEEK))
        .otherwise(F.array(period))
    )
    report_keys = run_stores.select(
        *REPORT_KEY, (job == "monthly").alias("by_month")
    ).distinct()
    return report_keys.withColumn("slot", F.explode(slots))


def run_figures(runs: DataFrame, slotted_visits: DataFrame) -> DataFrame:
    """Compute visits, devices, repeat customers and mean duration per valid run and store."""
    run_stores = explode_run_stores(runs)
    slot_sums = aggregate_by_address(slotted_visits, "by_month", "slot").join(
        _explode_report_slots(run_stores), SLOT_KEY
    )
    sum_exprs = (F.sum(name).alias(name) for name in ADDRESS_SUM_COLUMNS)
    address_sums = slot_sums.groupBy(*REPORT_KEY, "mac").agg(*sum_exprs)
    return fill_missing(
        run_stores,
        compute_metrics_from_address_sums(address_sums, "job", "period"),
        REPORT_KEY,
    )


def _build_run_series(runs: DataFrame, slotted_visits: DataFrame) -> DataFrame:
    """Count ``visits`` per run and store by hour, day or week, depending on the job."""
    run_stores = explode_run_stores(runs)
    job = F.col("job")
    day = date_of("hour")
    bucket_start = (
        F.when(job == "weekly", day)
        .otherwise(week_start_monday(day))
        .cast("timestamp_ntz")
    )
    bucket = (
        F.when(job == "daily", F.col("hour")).otherwise(bucket_start).alias("bucket")
    )
    hourly_counts = count_arrivals(
        slotted_visits, "by_month", "slot", hour_start("first_seen").alias("hour")
    )
    series = hourly_counts.join(_explode_report_slots(run_stores), SLOT_KEY).groupBy(
        *REPORT_KEY, bucket
    )
    return run_stores.join(series.agg(F.sum("visits").alias("visits")), REPORT_KEY)


def build_run_reports(
    runs: DataFrame, slotted_visits: DataFrame, sightings: DataFrame
) -> DataFrame:
    """Build each valid run's report in long format: run_id, store, metric, bucket and value."""

    def unpivot_metrics(df: DataFrame, *id_cols: str, **metric_cols: str) -> DataFrame:
        value_cols = [
            F.col(column).cast("double").alias(name)
            for name, column in metric_cols.items()
        ]
        return df.unpivot(["run_id", "store", *id_cols], value_cols, "metric", "value")

    scalar_cols = {
        "unique": "devices",
        "repeat": "repeat_customers",
        "duration": "duration",
    }
    scalar_rows = unpivot_metrics(
        run_figures(runs, slotted_visits), "job", **scalar_cols
    )
    scalar_rows = scalar_rows.filter(
        (F.col("job") != "daily") | (F.col("metric") != "repeat")
    ).drop("job")
    crossover = compute_crossover_by_list(runs, sightings)
    crossover_rows = unpivot_metrics(
        crossover, crossover="weekly_crossover", total_crossover="total_crossover"
    )
    series_rows = unpivot_metrics(
        _build_run_series(runs, slotted_visits), "bucket", visits="visits"
    )
    return series_rows.unionByName(
        scalar_rows.union(crossover_rows), allowMissingColumns=True
    )


def _hash_store_set(stores: Column | str) -> Column:
    return F.unhex(F.md5(F.to_json(stores)))


def _count_list_crossover(
    sightings: DataFrame, store_lists: DataFrame, output_col: str, *group_cols: str
) -> DataFrame:
    """Count crossover per list and store, aggregating addresses by store set before the join."""
    stores = F.sort_array(F.collect_set("store")).alias("stores")
    stores_by_address = sightings.groupBy(*group_cols, "mac").agg(stores)
    store_set_counts = stores_by_address.groupBy(*group_cols, "stores").agg(
        F.count("*").alias("addresses")
    )
    set_members = store_set_counts.withColumn(
        "set_id", _hash_store_set("stores")
    ).select(*group_cols, "set_id", "addresses", F.explode("stores").alias("store"))
    store_lists = store_lists.select(
        *group_cols, "list_id", "list_size", "store"
    ).distinct()
    crossover_flag = is_crossover(
        F.col("list_size"), *group_cols, "list_id", address="set_id"
    )
    matches = salted_join(store_lists, set_members, [*group_cols, "store"]).withColumn(
        "crosses", crossover_flag
    )
    by_store = matches.filter("crosses").groupBy(*group_cols, "list_id", "store")
    return by_store.agg(F.sum("addresses").alias(output_col))


def compute_crossover_by_list(runs: DataFrame, sightings: DataFrame) -> DataFrame:
    """Compute weekly and all-time crossover per store within each validated weekly run's list."""
    runs = runs.filter(F.col("job") == "weekly")
    list_cols = {"list_id": _hash_store_set("stores"), "list_size": F.size("stores")}
    run_stores = runs.withColumns(list_cols).select(
        "run_id", "run_day", *list_cols, F.explode("stores").alias("store")
    )
    report_days = run_stores.select("store", "run_day").distinct()
    report_days = report_days.withColumn(
        "dt", F.explode(_days_before(F.col("run_day"), DAYS_PER_WEEK))
    )
    run_day_bounds = runs.agg(F.min("run_day"), F.max("run_day")).first()
    first_week, last_week = (
        get_previous_week_range(day or datetime.date.max) for day in run_day_bounds
    )

    sightings_with_mac = sightings.filter(F.col("mac").isNotNull()).select(
        "store", "mac", "dt"
    )
    sightings_in_range = sightings_with_mac.filter(
        F.col("dt").between(first_week[0], last_week[1])
    )
    weekly_sightings = sightings_in_range.join(
        _disable_broadcast(report_days), ["store", "dt"]
    )
    weekly_crossover = _count_list_crossover(
        weekly_sightings, run_stores, "weekly_crossover", "run_day"
    )
    total_crossover = _count_list_crossover(
        sightings_with_mac, run_stores, "total_crossover"
    )

    with_weekly_crossover = fill_missing(
        run_stores, weekly_crossover, ["list_id", "run_day", "store"]
    )
    return fill_missing(
        with_weekly_crossover, total_crossover, ["list_id", "store"]
    ).select("run_id", "store", "weekly_crossover", "total_crossover")
