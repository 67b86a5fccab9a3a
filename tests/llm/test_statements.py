"""Test the exact queries against their reference SQL on sample data and synthetic edge cases."""

import duckdb
import pyarrow.parquet as pq
import pytest

from storetide.llm import queries, statements
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_ids,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import sort_rows, collect_sorted_rows
from tests.tables import to_arrow_table

SQL_BY_QUERY = {
    queries.benchmark_contamination: statements.BENCHMARK_CONTAMINATION_SQL,
    queries.web_archive_round_trip: statements.WEB_ARCHIVE_RECORDS_SQL,
    queries.substring_dedup: statements.WORDS_OUTSIDE_REPEATS_SQL,
}
SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


@pytest.fixture
def odd_texts(spark, tmp_path):
    document_rows = [
        *make_edge_case_rows(2000),
        (102, generate_prose(101, 60)),
        (103, generate_prose(103, 60)),
    ]
    rows_by_table = {
        "documents": document_rows,
        "benchmark": [
            *with_ids([*EDGE_CASE_TEXTS, "one", generate_prose(100, 12)]),
            (None, generate_prose(101, 11)),
        ],
        "pages": [(doc_id, None, text) for doc_id, text in document_rows],
    }
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(schema, rows_by_table[name]), tmp_path / f"{name}.parquet"
        )
    return str(tmp_path)


@pytest.mark.parametrize("tables", ["small_data", "odd_texts"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = query(spark, data_dir)
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = conn.sql(SQL_BY_QUERY[query])
        assert result_df.columns == expected.columns
        assert collect_sorted_rows(result_df) == sort_rows(expected.fetchall())
