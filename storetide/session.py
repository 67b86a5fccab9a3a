"""Spark session configuration and shared scratch storage for intermediate results."""

import contextlib
import contextvars
import functools
import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from storetide import filesystem

# Adaptive query execution (AQE) splits partitions skewed by store, day or MAC address at runtime.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Compressed rows expand roughly 20x in a sort or a hash table.
TASK_BYTES = 16 << 20
TASK_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Rows are several times as large in a shuffle as in Parquet.
PARTITIONS_PER_SPLIT = 6
# Similar rows compress to a few bytes each in Parquet, so they are partitioned by row count. A task
# reads up to four files, since Spark counts each as at least a quarter of ``TASK_BYTES``.
TASK_ROWS = 400_000
FILE_ROWS = TASK_ROWS // 4

_scratch_parent = contextvars.ContextVar("scratch_parent", default=None)
_min_tasks = contextvars.ContextVar("least_tasks", default=0)
_folder_lock = threading.Lock()


def build_session(
    app_name: str = "storetide", settings: dict | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    options = SESSION_DEFAULTS | (settings or {})
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@functools.cache
def _get_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="storetide-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may go without the setting. It gets a temporary
    folder, which is removed when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    with _folder_lock:
        return _get_temp_folder().name


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a path in the shared directory that is unique across runs."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit, as long-running streams require."""
    scratch_dir = filesystem.ScratchDirectory(spark, get_shared_folder(spark))
    token = _scratch_parent.set(scratch_dir.path)
    try:
        yield
    finally:
        _scratch_parent.reset(token)
        scratch_dir.remove()


def make_scratch_path(spark: SparkSession) -> str:
    """Return a new shared path that is cleaned up when the application or scratch scope ends."""
    parent = (
        _scratch_parent.get()
        or filesystem.ScratchDirectory(spark, get_shared_folder(spark)).path
    )
    return f"{parent}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame, file_rows: int | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory, so they survive executor loss.

    Downstream joins are planned from actual file sizes rather than estimates. The files last as
    long as the application or the enclosing :func:`scratch_scope`. ``file_rows`` caps the rows
    per file, so that one task's output can be read by several tasks in parallel.
    """
    path = make_scratch_path(rows.sparkSession)
    options = {"maxRecordsPerFile": file_rows} if file_rows else {}
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextlib.contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        elif previous_value != value:
            spark.conf.set(key, previous_value)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


@contextlib.contextmanager
def bounded_tasks(source: DataFrame) -> Iterator[None]:
    """Bound task size in this context by scaling the task count with a stored table's size.

    AQE coalesces small partitions of an aggregate but never splits large ones, so the initial
    shuffle partition count and :func:`get_task_count` both scale with the table. Stateful streams
    run without AQE and get one partition per input split. Session settings that already produce
    smaller tasks are preserved.
    """
    spark = source.sparkSession
    with contextlib.ExitStack() as stack:
        for key in TASK_SIZE_KEYS:
            size = min(TASK_BYTES, _parse_byte_size(spark.conf.get(key)))
            stack.enter_context(setting(spark, key, str(size)))
        # A DataFrame keeps the splits from its first plan, so create a new one to force replanning.
        num_splits = source.select("*").rdd.getNumPartitions()
        min_partitions = PARTITIONS_PER_SPLIT * num_splits
        shuffle_partitions = max(num_splits, get_task_count(spark))
        configured = spark.conf.get(
            INITIAL_PARTITIONS_KEY, spark.conf.get(SHUFFLE_PARTITIONS_KEY)
        )
        stack.enter_context(
            setting(
                spark, INITIAL_PARTITIONS_KEY, str(max(min_partitions, int(configured)))
            )
        )
        stack.enter_context(
            setting(spark, SHUFFLE_PARTITIONS_KEY, str(shuffle_partitions))
        )
        stack.callback(
            _min_tasks.reset, _min_tasks.set(max(min_partitions, _min_tasks.get()))
        )
        yield


@contextlib.contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a :func:`scratch_scope` that limits a multi-step job's disk usage to that of one step.

    Shuffle files are deleted after each step. Yields a variant of :func:`materialize` that writes
    outside the scope, so the job's result survives cleanup.
    """
    outer_context = contextvars.copy_context()
    with setting(spark, SHUFFLE_CLEANUP_KEY, "true"), scratch_scope(spark):
        yield lambda rows: outer_context.run(materialize, rows)


@contextlib.contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse in this context and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for work whose cost cannot be estimated from its input size."""
    configured = spark.conf.get(SHUFFLE_PARTITIONS_KEY, None)
    return max(
        spark.sparkContext.defaultParallelism, int(configured or 0), _min_tasks.get()
    )


def repartition_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition a Parquet-backed DataFrame by key if its row count requires multiple tasks."""
    min_partitions = math.ceil(df.count() / TASK_ROWS)
    if min_partitions <= 1:
        return df
    return df.repartition(max(min_partitions, get_task_count(df.sparkSession)), *keys)


def configure_file_listing(spark: SparkSession) -> None:
    """Limit file listing parallelism, unless the session already configures it.

    By default Spark starts a task for every path, which takes longer than reading small files.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, get_task_count(spark))


def run_in_parallel(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently, wait for all and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]
