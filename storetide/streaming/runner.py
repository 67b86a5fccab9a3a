"""Shared startup logic and default configuration for streaming jobs."""

import contextlib
import threading
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from storetide.session import get_task_count
from storetide.sinks.warehouse import Warehouse

# RocksDB keeps state off-heap, with one memory budget per executor, and checkpoints only each
# batch's changes. No job here emits output without input, so no-data micro-batches are disabled.
# Cached data from a small batch is coalesced into few partitions to avoid writing many small files.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_start_lock = threading.Lock()


@contextlib.contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults to unset session configs so that a starting query copies them."""
    defaults = STREAM_DEFAULTS | {
        "spark.sql.shuffle.partitions": str(get_task_count(spark))
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch of ``stream_df``, checkpointing to the warehouse.

    The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.path(f"checkpoints/{name}"))
        .trigger(**trigger)
    )
    with _start_lock, _stream_defaults(warehouse.spark):
        return writer.start()
