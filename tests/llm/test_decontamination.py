"""Tests for benchmark decontamination, using brute-force n-gram matching as the reference."""

import hashlib
import re
from collections import defaultdict

import pytest

from storetide.llm import queries
from storetide.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import make_edge_case_rows, generate_prose, read_sample_rows
from tests.support import sort_rows, collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = "Which river flows through the old town of Zürich, and where does it end?"


def compute_expected_contamination(
    rows: list[tuple], items: list[tuple]
) -> list[tuple]:
    def tokenize(text):
        return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))

    ngram_index, expected = defaultdict(set), []
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[words[start : start + 10]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matched_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids.update(item_ids - {None})
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids)),
                bool(matched_positions),
            )
        )
    return sort_rows(expected)


@pytest.mark.parametrize("automaton_words", [100_000, 40])
def test_contamination_matches_reference(documents, table, automaton_words):
    passage = generate_prose(7, 30).split()
    items = [
        *((2, QUESTION), (2, "The Limmat"), (10, QUESTION), (3, " ".join(passage))),
        *(
            (4, "same " * 12),
            (5, None),
            (6, "?!"),
            (None, "Two words"),
            (7, "one"),
            (7, "one"),
        ),
    ]
    texts = [
        f"{generate_prose(1, 50_000)} {QUESTION.upper().replace('Ü', 'ü')} the LIMMAT.",
        *(" ".join(passage[:9]), " ".join(passage[5:15]), "--".join(passage * 2)),
        "someone bathe limmat oneself",
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 200))
    result_df = find_contamination(
        documents(rows), table(ITEMS_SCHEMA, items), 10, automaton_words
    )
    assert collect_sorted_rows(
        result_df.drop("spans")
    ) == compute_expected_contamination(rows, items)


def test_span_offsets_index_original_text(documents, table):
    text = "😀 é... THE\n\tlimmat!  Nothing here. (the Limmat, the-Limmat)"
    row = find_contamination(
        documents([(1, text)]), table(ITEMS_SCHEMA, [(1, "The Limmat")])
    ).first()
    matched_texts = [text[span.start : span.end] for span in row.spans]
    assert matched_texts == ["THE\n\tlimmat", "the Limmat, the-Limmat"]


def test_drop_contaminated_preserves_clean_rows(documents, table):
    documents_df = documents([(1, f"Quiz: {QUESTION}"), (2, "Which river?"), (3, None)])
    clean_df = drop_contaminated(documents_df, table(ITEMS_SCHEMA, [(1, QUESTION)]))
    assert clean_df.columns == documents_df.columns
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        documents_df.filter("doc_id > 1")
    )


def test_empty_inputs_return_no_matches(documents, table):
    result_df = find_contamination(documents([(1, "a b")]), table(ITEMS_SCHEMA, []))
    assert collect_sorted_rows(result_df) == [(1, 2, 0, [], [], False)]
    assert (
        find_contamination(documents([]), table(ITEMS_SCHEMA, [(1, "a")])).collect()
        == []
    )


def test_sample_contamination_matches_reference(spark, medium_data):
    rows = read_sample_rows(medium_data, "documents", "doc_id", "text")
    expected = compute_expected_contamination(
        rows, read_sample_rows(medium_data, "benchmark", "item_id", "text")
    )
    assert any(row[-1] for row in expected)
    assert collect_sorted_rows(queries.benchmark_contamination(spark, medium_data)) == [
        (
            *id_and_counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *id_and_counts, item_ids, is_contaminated in expected
    ]
