"""Test helpers for running jobs, injecting failures and comparing results."""

import contextlib
import itertools
import uuid
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from storetide.plans.statements import load_statement, with_shared_inputs
from storetide.session import build_session
from storetide.sources.tables import SCHEMAS


def create_local_session(base_dir: Path) -> SparkSession:
    """Create a local session in a time zone whose 2024-03-10 DST gap must not affect results."""
    spark_conf = {
        "spark.master": "local[8]",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Denver",
        "spark.log.level": "ERROR",
    }
    return build_session("storetide tests", spark_conf)


def get_stage_metrics(spark: SparkSession, job_group: str) -> list:
    """Return the metrics for each stage of a completed job group."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return list(
        map(status_store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids))
    )


@contextlib.contextmanager
def watched_stages(spark: SparkSession):
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    job_group, stages = uuid.uuid4().hex, []
    spark.sparkContext.setJobGroup(job_group, job_group)
    try:
        yield stages
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages += get_stage_metrics(spark, job_group)


def count_shuffled_and_written_rows(spark: SparkSession, job_group: str) -> int:
    """Sum the shuffle write and output record counts across a completed job group's stages."""
    stages = get_stage_metrics(spark, job_group)
    return sum(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages)


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples sorted by their non-float values, nulls first."""

    def sort_key(row):
        return [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(df.select(*(columns or ["*"])).collect())


def run_duckdb_query(data_dir: str, sql: str, **dataframes: DataFrame) -> list[tuple]:
    """Run SQL in DuckDB over the input tables, shared derived inputs and given DataFrames."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        for name, df in dataframes.items():
            conn.register(name, df.toArrow())
        return sort_rows(conn.execute(with_shared_inputs(sql)).fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    def approx_row(row):
        return tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row
        )

    for row, expected_row in itertools.zip_longest(actual, expected, fillvalue=()):
        assert row == expected_row or row == approx_row(
            expected_row
        ), f"found {row}, expected {expected_row}"


def assert_matches_reference_sql(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same rows as the named query's reference SQL returns."""
    columns = ", ".join(f'"{column}"' for column in df.columns)
    assert_same_rows(
        collect_sorted_rows(df),
        run_duckdb_query(data_dir, f"SELECT {columns} FROM ({load_statement(name)})"),
    )


def list_parquet_files(directory: Path) -> set[str]:
    """List Parquet files recursively. Spark generates new file names on every write."""
    return {str(path.relative_to(directory)) for path in directory.rglob("*.parquet")}


def read_lines(path: Path) -> list[str]:
    return path.read_text("utf-8").splitlines()


@contextlib.contextmanager
def stopped_at(owner, name: str, call: int = 1, after: bool = False):
    """Inject an error just before or after a function's nth call and assert the block raises it."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(owner, name, inject_failure)
        yield
