"""Tests that every document query handles invalid UTF-8."""

import pytest

from storetide.llm import queries
from tests.llm.corpus import generate_prose
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.license_scan,
        queries.quality_scores,
        queries.quality_rules,
        queries.bpe_round_trip,
        queries.token_shard_round_trip,
        queries.benchmark_contamination,
        queries.toxicity_scores,
        queries.substring_dedup,
        queries.simhash_groups,
    ],
    ids=lambda query: query.__name__,
)
def test_invalid_utf8_byte_is_read_as_replacement_character(
    spark, frame, tmp_path, query
):
    # The text is deliberately corrupted with an invalid UTF-8 byte.
    endings_sql = "VALUES (2L, X'78FF'), (3L, X'78EFBFBD') AS endings(doc_id, ending)"
    documents_sql = (
        f"SELECT doc_id, :text || CAST(ending AS STRING) AS text FROM {endings_sql}"
    )
    tables = {
        "documents": spark.sql(documents_sql, {"text": generate_prose(1, 60)}),
        "labels": frame(
            "doc_id bigint, quality int, toxic int", [(2, 1, 1), (3, 0, 0)]
        ),
        "benchmark": frame(
            "item_id bigint, text string", [(1, "x\N{REPLACEMENT CHARACTER}")]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    corrupted_row, replacement_row = collect_sorted_rows(
        query(spark, str(tmp_path)).drop("doc_id", "held_out", "start")
    )
    assert corrupted_row == replacement_row
