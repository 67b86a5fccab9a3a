"""The scan feed: a directory where scans are appended as Parquet files, in order of receipt."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from storetide import filesystem
from storetide.functions.times import date_of
from storetide.session import FILE_ROWS, bounded_tasks
from storetide.sinks.tables import unsorted_writes
from storetide.sources.tables import SCHEMAS

ROWS_PER_SLICE = 10_000_000_000
BYTES_PER_BATCH = 100 << 30


def _read_feed_stream(
    spark: SparkSession, feed: str, schema: str | StructType, **options
) -> DataFrame:
    filesystem.ensure_directory(spark, feed)
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(feed)


def stream_scans(
    spark: SparkSession, feed: str, batch_bytes: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream scans from a feed directory. A backlog is read in batches, oldest files first."""
    return _read_feed_stream(
        spark, feed, SCHEMAS["scans"], maxBytesPerTrigger=batch_bytes
    )


def stream_campaign_requests(spark: SparkSession, feed: str) -> DataFrame:
    """Stream campaign requests from a feed directory."""
    return _read_feed_stream(spark, feed, SCHEMAS["campaigns"])


def build_receipt_slices(
    scans_df: DataFrame,
    num_slices: int,
    max_rows: float = math.inf,
    time: str = "received_at",
) -> list[Column]:
    """Build predicates that split scans by receipt time into ``num_slices`` similarly sized slices.

    Days are never split, so there may be fewer slices. More are created if they would otherwise
    exceed ``max_rows``.
    """
    daily_counts_df = scans_df.groupBy(date_of(time).alias("day")).count()
    daily_counts = sorted(
        daily_counts_df.select(F.col("day").cast("string"), "count").collect()
    )
    total_rows = sum(row_count for _, row_count in daily_counts)
    target_slices = max(num_slices, math.ceil(total_rows / max_rows))
    start_days, cumulative_rows = {}, 0
    for day, row_count in daily_counts:
        start_days.setdefault(
            (cumulative_rows + row_count // 2) * target_slices // total_rows, day
        )
        cumulative_rows += row_count
    time_col = F.col(time)
    bounds = [
        time_col >= F.lit(day).cast("timestamp_ntz") for day in start_days.values()
    ]
    return [lower & ~upper for lower, upper in zip(bounds, [*bounds[1:], F.lit(False)])]


def replay(
    scans_df: DataFrame,
    feed: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_slices: int,
    time: str = "received_at",
) -> None:
    """Backfill a new streaming job by replaying stored scans, oldest first.

    The scans are staged once, split by :func:`build_receipt_slices`. Each slice is moved into the
    feed after the job has processed the previous one, which preserves order however many files a
    slice has. Calling this again with the same feed resumes an interrupted replay. To replay other
    record types, pass a different ``time`` column.
    """
    spark = scans_df.sparkSession
    staging_dir = f"{feed}.waiting"
    copied_marker = f"{feed}.copied"
    # A stream copies the session config at startup, so its micro-batches also get bounded tasks.
    with bounded_tasks(scans_df):
        if filesystem.read_marker(spark, copied_marker):
            start_query(
                _read_feed_stream(spark, feed, scans_df.schema)
            ).awaitTermination()
        elif predicates := build_receipt_slices(
            scans_df, num_slices, ROWS_PER_SLICE, time
        ):
            cases = (
                F.when(predicate, slice_id)
                for slice_id, predicate in enumerate(predicates)
            )
            sliced_df = scans_df.withColumn("slice", F.coalesce(*cases))
            # Cap the file size: a row group can hold millions of scans, and tasks cannot split it.
            writer = sliced_df.write.mode("overwrite").option(
                "maxRecordsPerFile", FILE_ROWS
            )
            with unsorted_writes(spark):
                writer.partitionBy("slice").parquet(staging_dir)
            filesystem.ensure_directory(spark, feed)
            filesystem.write_marker(spark, copied_marker, "yes")
        for slice_id in sorted(
            filesystem.list_partition_values(spark, staging_dir, "slice"), key=int
        ):
            filesystem.move(
                spark, f"{staging_dir}/slice={slice_id}", f"{feed}/replay-{slice_id}"
            )
            start_query(
                _read_feed_stream(spark, feed, scans_df.schema)
            ).awaitTermination()
