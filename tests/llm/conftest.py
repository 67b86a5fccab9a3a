"""Fixtures for building document tables."""

import pytest
from pyspark.sql import functions as F

from storetide.llm.queries import TOKENIZER_FILENAME
from storetide.llm.wordwise import resolve_tokenizer_path

# Column names that the operators use themselves, added to every table to expose name collisions.
CONFLICTING_COLUMNS = (
    "key row found label score predicted words lines windows spans pieces matches kept n_words "
    "token_ids fingerprint leader clean_text start item_ids digest payload size"
).split()


@pytest.fixture
def table(frame):
    """Return a factory that builds a multi-partition DataFrame with extra conflicting columns."""

    def create_df(schema: str, rows: list[tuple]):
        extra_columns = {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS}
        return frame(schema, rows).repartition(3).withColumns(extra_columns)

    return create_df


@pytest.fixture
def documents(table):
    return lambda rows: table("doc_id bigint, text string", rows)


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path(TOKENIZER_FILENAME)
