"""Test that token shards round-trip losslessly and lookups match the flat token ID stream."""

import random
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from storetide.llm import queries
from storetide.llm.bpe import BytePairEncoder
from storetide.llm.token_shards import LibraryEncoder, TokenShards, write_token_shards
from storetide.llm.wavelet import WaveletMatrix
from storetide.llm.wordwise import TRAILING_PUNCTUATION, LETTERS
from tests.llm.corpus import (
    with_ids,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
)
from tests.support import sort_rows, collect_sorted_rows


def compute_expected_tokens(tokenizer_path: str, rows: list[tuple]) -> list[tuple]:
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    return sort_rows(
        (row[0], [*encoding.ids, 1]) for row, encoding in zip(rows, encodings)
    )


@pytest.mark.parametrize("length", [1, 2, 511, 512, 513, 5000])
@pytest.mark.parametrize("distinct", [1, 2, 3, 256, 257, 100_000])
def test_wavelet_matrix_queries_match_source_sequence(length, distinct):
    tokens = np.random.default_rng(length).integers(distinct, size=length) * 3 + 1
    matrix = WaveletMatrix.build(tokens)
    assert (
        matrix.tokens().tolist()
        == matrix.access(np.arange(length)).tolist()
        == tokens.tolist()
    )
    for token in {*tokens[:5], tokens.min(), tokens.max(), 0, 2, 10**7}:
        assert (
            matrix.occurrences(token).tolist()
            == np.flatnonzero(tokens == token).tolist()
        )
        assert matrix.count(token) == np.sum(tokens == token)
        assert matrix.count(token, length // 2) == np.sum(
            tokens[: length // 2] == token
        )


def test_wavelet_matrix_bits_per_token_match_alphabet_size():
    matrix = WaveletMatrix.build(np.arange(80_000) % 1000 * 49)
    assert len(matrix.planes) * 8 / matrix.length == pytest.approx(10, abs=0.1)


@pytest.mark.parametrize("encoder", [LibraryEncoder, BytePairEncoder])
def test_encoder_matches_library_on_accents_uppercase_and_punctuation(
    tokenizer_path, encoder
):
    rng = random.Random(1)
    edge_cases = ["'s", "'", "<|endoftext|>", "7", "×", "İ", "Σ", "\u0301"]

    def generate_word() -> str:
        segments = (
            (LETTERS, 5),
            (edge_cases, 1),
            (TRAILING_PUNCTUATION, 2),
            (LETTERS, 1),
        )
        return "".join(
            "".join(rng.choices(symbols, k=rng.randint(0, n)))
            for symbols, n in segments
        )

    texts = [" ".join(generate_word() for _ in range(20)) for _ in range(1000)]
    actual = encoder(tokenizer_path)(pa.array(texts)).to_pylist()
    assert actual == [
        ids[:-1] for _, ids in compute_expected_tokens(tokenizer_path, with_ids(texts))
    ]


def test_edge_case_rows_round_trip_contiguously_in_id_order(
    documents, tmp_path, tokenizer_path
):
    rows = make_edge_case_rows()
    shards = write_token_shards(
        documents(rows), str(tmp_path), tokenizer_path, 1, shard_tokens=99
    )
    actual = shards.documents().orderBy("start").collect()
    assert sort_rows(
        (row.doc_id, row.token_ids) for row in actual
    ) == compute_expected_tokens(tokenizer_path, rows)
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    end_offsets = np.cumsum([len(row.token_ids) for row in actual])
    assert [row.start for row in actual] == [0, *end_offsets[:-1]]


def test_lookups_on_stored_shards_match_token_stream(
    spark, documents, tmp_path, tokenizer_path
):
    rows = with_ids(generate_prose(seed, 50) for seed in range(60))
    write_token_shards(
        documents(rows), str(tmp_path), tokenizer_path, 1, shard_tokens=400
    )
    shard_metadata = [
        pq.read_metadata(file) for file in (tmp_path / "shards").glob("*.parquet")
    ]
    assert len(shard_metadata) > 15 and {
        metadata.num_rows for metadata in shard_metadata
    } == {1}

    shards = TokenShards(spark, str(tmp_path))
    expected = compute_expected_tokens(tokenizer_path, rows)
    stream = [
        (doc_id, offset, token)
        for doc_id, ids in expected
        for offset, token in enumerate(ids)
    ]
    positions = [0, 1, 399, 400, 4321, len(stream) - 1]
    actual = collect_sorted_rows(shards.tokens_at([-1, *positions, len(stream)]))
    assert actual == [(position, stream[position][2]) for position in positions]

    counts = Counter(token for _, _, token in stream)
    (common_token, _), *_, (rare_token, _) = counts.most_common()
    query_tokens = sorted({1, common_token, rare_token})
    assert collect_sorted_rows(shards.counts([*query_tokens, 49407])) == [
        (token, counts[token]) for token in query_tokens
    ]
    for token in (common_token, rare_token, 49407):
        expected_occurrences = [
            (i, *entry[:2]) for i, entry in enumerate(stream) if entry[2] == token
        ]
        assert collect_sorted_rows(shards.occurrences(token)) == expected_occurrences


def test_duplicate_rows_are_written_by_multiple_tasks(
    documents, tmp_path, tokenizer_path
):
    rows = [(7, generate_prose(7, 20))] * 300
    shards = write_token_shards(documents(rows), str(tmp_path), tokenizer_path, 1)
    [(_, ids)] = compute_expected_tokens(tokenizer_path, rows[:1])
    assert collect_sorted_rows(shards.documents()) == [
        (7, i * len(ids), ids) for i in range(300)
    ]
    assert len(pq.read_table(tmp_path / "starts")) == 3


def test_empty_input_produces_empty_token_stream(documents, tmp_path, tokenizer_path):
    shards = write_token_shards(documents([]), str(tmp_path), tokenizer_path, 1)
    assert shards.documents().collect() == shards.counts([1]).collect() == []


def test_sample_documents_round_trip(spark, medium_data, tokenizer_path):
    rows = read_sample_rows(medium_data, "documents", "doc_id", "text")
    expected = []
    offset = 0
    for doc_id, ids in compute_expected_tokens(tokenizer_path, rows):
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert (
        collect_sorted_rows(queries.token_shard_round_trip(spark, medium_data))
        == expected
    )
