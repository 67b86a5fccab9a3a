"""Check queries against reference SQL and documented schemas on sample, edge-case and empty data."""

import functools
import re
from pathlib import Path

import pytest

from storetide.plans.catalog import get_named_queries
from storetide.plans.statements import list_sql_queries
from storetide.session import run_in_parallel
from tests.support import assert_matches_reference_sql

QUERY_GUIDE = (Path(__file__).parents[1] / "docs/queries.md").read_text("utf-8")
DOCUMENTED_QUERIES = dict(
    re.findall(r"^- \*\*(\w+)\*\*: .*\n  `(.*)`$", QUERY_GUIDE, re.MULTILINE)
)


def run(spark, name: str, data_dir: str):
    result = get_named_queries()[name](spark, data_dir)
    assert ", ".join(map(" ".join, result.dtypes)) == DOCUMENTED_QUERIES[name]
    return result


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(spark, name, small_data, odd_data, empty_data):
    def check_query(data_dir):
        assert_matches_reference_sql(run(spark, name, data_dir), name, data_dir)

    data_dirs = (small_data, odd_data, empty_data)
    run_in_parallel(
        spark, *(functools.partial(check_query, data_dir) for data_dir in data_dirs)
    )


@pytest.mark.parametrize(
    "name", sorted(get_named_queries().keys() - set(list_sql_queries()))
)
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, name, empty_data
):
    assert run(spark, name, empty_data).collect() == []


def test_documented_queries_match_catalog():
    assert DOCUMENTED_QUERIES.keys() == get_named_queries().keys()
