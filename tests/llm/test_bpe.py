"""Tests for byte-pair encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import json
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from storetide.llm import bpe, queries
from storetide.llm.token_shards import LibraryEncoder
from storetide.llm.wordwise import resolve_tokenizer_path
from tests.llm.corpus import make_edge_case_rows, read_sample_rows
from tests.support import sort_rows, collect_sorted_rows


def encode_with_reference_tokenizer(path: str, rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(path)
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return sort_rows(
        (
            doc_id,
            encoding.ids,
            tokenizer.decode(encoding.ids, skip_special_tokens=False),
        )
        for (doc_id, _), encoding in zip(rows, encodings)
    )


def test_merges_by_rank_then_left_to_right_and_skips_stale_entries():
    merges = [(2, 3, 23), (1, 2, 12), (1, 1, 11), (1, 23, 123)]
    ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}
    cases = [([], []), ([1], [1]), ([1, 1, 1], [11, 1]), ([1, 2, 3, 1, 2], [123, 12])]
    for symbols, expected in cases:
        assert bpe.merge_symbols(symbols, ranks, merges) == expected


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def test_edge_case_round_trip_matches_reference(documents, name):
    path = resolve_tokenizer_path(name)
    rows = [*make_edge_case_rows(), (200, "ab" * 100_000)]
    tokens_df = bpe.encode_documents(documents(rows), path)
    actual = collect_sorted_rows(
        tokens_df.select("doc_id", "token_ids", bpe.decode_token_ids(path))
    )
    assert actual == encode_with_reference_tokenizer(path, rows)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILENAME, "byte_bpe_50k.json"])
@pytest.mark.parametrize("encoder", [bpe.BytePairEncoder, LibraryEncoder])
def test_per_word_encoding_matches_full_text_reference(encoder, name):
    encode = encoder(resolve_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    fragments = (
        st.text() | st.text("aJs.,!' \n\N{COMBINING CARON}") | st.just("<|endoftext|>")
    )

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.lists(fragments).map("".join))
    def assert_matches_reference(text):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(pa.array([text])).to_pylist() == [expected]

    assert_matches_reference()


def test_decoding_skips_null_and_unknown_ids(spark, tokenizer_path):
    rows = [(1, None), (2, []), (3, [0, None, 10**6, -1, 49407]), (4, [1])]
    tokens_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    actual = collect_sorted_rows(
        tokens_df.coalesce(1).select("doc_id", bpe.decode_token_ids(tokenizer_path))
    )
    assert actual == [(1, ""), (2, ""), (3, "! <|endoftext|>"), (4, '"')]


def test_rejects_unsupported_tokenizer_options(tokenizer_path, tmp_path):
    config = json.loads(Path(tokenizer_path).read_text("utf-8"))
    config["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.BytePairEncoder(str(tmp_path / "other.json"))


def test_empty_input_returns_no_rows(documents, tokenizer_path):
    assert bpe.encode_documents(documents([]), tokenizer_path).collect() == []


def test_sample_checksums_match_reference(spark, medium_data, tokenizer_path):
    def sha256(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    rows = read_sample_rows(medium_data, "documents", "doc_id", "text")
    assert collect_sorted_rows(queries.bpe_round_trip(spark, medium_data)) == [
        (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(text.encode()),
        )
        for doc_id, ids, text in encode_with_reference_tokenizer(tokenizer_path, rows)
    ]
