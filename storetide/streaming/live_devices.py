"""Live distinct device counts per store, over a 15-minute window that slides every 5 minutes."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storetide.functions.addresses import is_device_mac
from storetide.functions.times import to_event_time, from_event_time
from storetide.operators.visits import received_within, parse_timestamps
from storetide.sinks.logs import BatchLog, make_latest_reducer
from storetide.sinks.warehouse import Warehouse
from storetide.streaming.runner import start_stream

WINDOW, STEP = "15 minutes", "5 minutes"
MAX_DELAY = datetime.timedelta(minutes=60)
# Shard devices by hash so that a busy store does not skew one task. Shard counts are additive.
NUM_SHARDS = 64


def _get_counts_log(warehouse: Warehouse) -> BatchLog:
    schema = "store string, window_start timestamp_ntz, shard bigint, devices bigint"
    return warehouse.batch_log(
        "live_devices", schema, make_latest_reducer("store", "window_start", "shard")
    )


def read_window_counts(warehouse: Warehouse) -> DataFrame:
    """Return the latest device count for each store and window, including open windows."""
    shard_counts_df = _get_counts_log(warehouse).read()
    return shard_counts_df.groupBy("store", "window_start").agg(
        F.sum("devices").alias("devices")
    )


def start_live_devices(
    warehouse: Warehouse, scans: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Write the updated device counts after each micro-batch.

    Scans received more than ``MAX_DELAY`` late, or before their event time, are filtered out before
    they can advance the watermark, so the watermark drops no further rows. Windows that end in the
    same hour share a state store entry, which the watermark evicts an hour later.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_start = from_event_time("start").alias("window_start")
        exploded_df = batch_df.select("store", "shard", F.inline("present"))
        counts_df = exploded_df.groupBy("store", window_start, "shard").agg(
            F.count("*").alias("devices")
        )
        _get_counts_log(warehouse).write(counts_df, batch_id)

    valid_df = parse_timestamps(scans, ["last_seen"]).filter(
        is_device_mac() & received_within(MAX_DELAY)
    )
    shard = F.pmod(F.xxhash64("mac"), F.lit(NUM_SHARDS)).alias("shard")
    hourly_df = (
        valid_df.select("store", "mac", to_event_time("last_seen").alias("heard_at"))
        .withWatermark("heard_at", f"{MAX_DELAY.seconds} seconds")
        .select("store", "mac", F.window("heard_at", WINDOW, STEP))
        .withColumn("start", F.col("window.start"))
        .groupBy("store", shard, F.window("window", "1 hour"))
        .agg(F.collect_set(F.struct("start", "mac")).alias("present"))
    )
    return start_stream(
        warehouse, "live_devices", hourly_df, process_batch, interval, "update"
    )
