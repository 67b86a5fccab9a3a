"""Shared fixtures for the Spark session and test data."""

import os

import pytest

from storetide.sinks.warehouse import Warehouse
from storetide.sources.tables import SCHEMAS
from tests.odd_rows import EdgeCaseRowGenerator
from tests.support import create_local_session
from tests.tables import to_arrow_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def samples():
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR names no sample tables"
    )


@pytest.fixture(scope="session")
def small_data(samples):
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def medium_data(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def large_data(samples):
    return f"{samples}/sf0.1"


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **EdgeCaseRowGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data(tmp_path_factory):
    """Return a factory that writes the given rows per table to a new data directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("data"), **rows_by_table
    )


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema (or input table name) and rows."""

    def create_df(schema: str, rows: list[tuple]):
        schema = SCHEMAS.get(schema, schema)
        return spark.createDataFrame(to_arrow_table(schema, rows), schema)

    return create_df


@pytest.fixture
def root(tmp_path):
    return tmp_path / "ware house"


@pytest.fixture
def warehouse(spark, root):
    return Warehouse(spark, str(root))
