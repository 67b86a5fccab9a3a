"""Test substring deduplication against a brute-force count of all sliding windows."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storetide.llm import queries
from storetide.llm.batches import split_words
from storetide.llm.reference_blocks import ReferenceBlock
from storetide.llm.substring_dedup import find_duplicate_substrings, remove_repeats
from tests.llm.corpus import (
    with_ids,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
)
from tests.support import sort_rows, collect_sorted_rows


def find_repeated_word_positions(texts: list, window_size: int) -> list[set[int]]:
    words_by_doc = [tuple((text or "").encode().split()) for text in texts]
    windows_by_doc = [
        [words[i : i + window_size] for i in range(len(words) - window_size + 1)]
        for words in words_by_doc
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    return [
        {
            i + k
            for i, window in enumerate(windows)
            if counts[window] > 1
            for k in range(window_size)
        }
        for windows in windows_by_doc
    ]


def compute_expected_counts(rows: list[tuple], window_size: int = 35) -> list[tuple]:
    expected = []
    for (doc_id, text), removed_positions in zip(
        rows, find_repeated_word_positions([text for _, text in rows], window_size)
    ):
        words = (text or "").encode().split()
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        expected.append((doc_id, len(words), len(removed_positions), remaining_words))
    return sort_rows(expected)


def found_in(result_df) -> list[tuple]:
    return sort_rows(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            (row.clean_text or "").encode().split(),
        )
        for row in result_df.collect()
    )


def find_covered_positions(passages: list[str], window_size: int) -> list[set[int]]:
    covered = [set() for _ in passages]
    spans = ReferenceBlock(split_words(pa.array(passages))).duplicate_spans(
        len(passages), window_size
    )
    for passage_index, start, end in zip(*spans):
        covered[passage_index].update(range(start, end))
    return covered


def test_finds_duplicate_spanning_greedy_parse_boundary():
    passages = ["a b c d e f", "a b c", "d e f", "b c d e"]
    assert find_covered_positions(passages, 4) == [
        {1, 2, 3, 4},
        set(),
        set(),
        {0, 1, 2, 3},
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("abc", min_size=1, max_size=40), min_size=1), st.integers(1, 8))
def test_block_spans_cover_exactly_the_repeated_windows(strings, window_size):
    passages = [" ".join(letters) for letters in strings]
    assert find_covered_positions(
        passages, window_size
    ) == find_repeated_word_positions(passages, window_size)


def test_handles_edge_cases_and_duplicates_at_length_threshold(documents):
    texts = [
        *(
            f"{marker}1 {generate_prose(1, 34)} {marker}2 {generate_prose(2, 35)} {marker}3"
            for marker in "xy"
        ),
        f"{generate_prose(3, 40)} between {generate_prose(3, 40)}",
        *(
            "echo " * 35,
            "again " * 36,
            "tick tock " * 18,
            "ding dong " * 19,
            "hum " * 5000,
        ),
        *(
            generate_prose(4, 50),
            generate_prose(4, 50).replace(" ", "\t \n"),
            generate_prose(4, 50).upper(),
        ),
        " ".join(generate_prose(99, 60_000).split()[-36:]),
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 200))
    assert found_in(
        find_duplicate_substrings(documents(rows))
    ) == compute_expected_counts(rows)


@pytest.mark.parametrize(("size", "block_passages"), [(1, 4096), (12, 4096), (13, 2)])
def test_handles_small_vocabulary_with_only_high_frequency_seeds(
    documents, size, block_passages
):
    rng = random.Random(size)
    rows = with_ids(
        " ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(80)
    )
    assert found_in(
        find_duplicate_substrings(documents(rows), size, block_passages)
    ) == compute_expected_counts(rows, size)


def test_handles_boilerplate_in_one_third_of_documents(documents):
    boilerplate = generate_prose(-1, 45).split()
    rows = with_ids(
        f"{generate_prose(n, 30)} {' '.join(boilerplate[: 25 + n % 21]) * (n % 3 == 0)} {generate_prose(n + 9000, 30)}"
        for n in range(2, 1500)
    )
    assert found_in(
        find_duplicate_substrings(documents(rows), block_passages=50)
    ) == compute_expected_counts(rows)


def test_merges_only_overlapping_or_adjacent_spans(documents):
    texts = [
        "a b c d e f x g h i j y",
        "a b c",
        "d e f",
        "g h i",
        "h i j",
        "no repeat here",
    ]
    result_df = find_duplicate_substrings(
        documents(with_ids(texts)), window_words=3
    ).filter("doc_id IN (0, 5)")
    assert collect_sorted_rows(result_df) == [
        (0, 12, 10, [(0, 6), (7, 11)], "x y"),
        (5, 3, 0, [], texts[5]),
    ]
    assert result_df.select("spans.first_word", "spans.end_word").count() == 2


def test_remove_repeats_preserves_whitespace_and_columns_and_drops_emptied_rows(
    documents,
):
    input_df = documents(
        [(1, "Keep\tme.\na b c\nAnd  me."), (2, "a b c"), (3, " as\n is "), (4, None)]
    )
    cleaned_df = remove_repeats(input_df, window_words=3)
    expected = [(1, "Keep\tme.\nAnd  me."), (3, " as\n is "), (4, None)]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == expected
    assert cleaned_df.columns == input_df.columns
    assert collect_sorted_rows(cleaned_df.drop("text")) == collect_sorted_rows(
        input_df.filter("doc_id <> 2").drop("text")
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short")]], ids=["empty", "no windows"]
)
def test_handles_input_with_no_windows(documents, rows):
    assert found_in(
        find_duplicate_substrings(documents(rows))
    ) == compute_expected_counts(rows)


def test_sample_documents_match_brute_force(spark, medium_data):
    expected = compute_expected_counts(
        read_sample_rows(medium_data, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(queries.substring_dedup(spark, medium_data)) == [
        (*counts, hashlib.sha256(b" ".join(words)).hexdigest())
        for *counts, words in expected
    ]
