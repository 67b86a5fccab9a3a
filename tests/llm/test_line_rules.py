"""Tests for the line rules on handwritten pages, and for their metrics against a reference."""

import re
from collections import Counter

from storetide.llm import queries
from storetide.llm.line_rules import clean_lines
from tests.llm.corpus import (
    with_ids,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
)
from tests.support import sort_rows, collect_sorted_rows

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def compute_expected_metrics(doc_id, text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        *(doc_id, len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>"))),
        *(len(lines) - len(set(lines)), len(repeated_positions)),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def make_distinct_word_text(n_words: int) -> str:
    return " ".join(f"w{i}" for i in range(n_words)) + "."


def test_metrics_match_reference(documents):
    texts = [
        *("a a a", "a a a a", "a b c x a b c", "x\n \n \nx\nx \nx\r\nx", "<#*$%&|> 😀"),
        *(make_distinct_word_text(49), make_distinct_word_text(50)),
        *(
            "r " * 30 + make_distinct_word_text(30),
            "r " * 31 + make_distinct_word_text(30),
            "." * 200_000,
        ),
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 200))
    assert collect_sorted_rows(
        clean_lines(documents(rows)), *METRIC_COLUMNS
    ) == sort_rows(compute_expected_metrics(*r) for r in rows)


def test_failing_lines_are_removed_and_counted(documents):
    valid_lines = [
        make_distinct_word_text(60),
        "",
        'She said "it works."',
        "Write to us. help@example.org",
        "好。",
    ]
    invalid_lines = [
        *("Home | News | About us.", "Start > Shop > Shoes"),
        "This site uses cookies.",
        *("a heading without an end", "WOW!! BUY!! NOW!!", "so$$$ cheap### today."),
    ]
    page = "\n".join(
        [*invalid_lines[:3], *valid_lines[:2], *invalid_lines[3:], *valid_lines[2:]]
    )
    row = clean_lines(documents([(1, page)])).first()
    assert row.clean_text == "\n".join(valid_lines)
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 1, 3)
    assert row.lost_share == sum(map(len, invalid_lines)) / sum(
        map(len, valid_lines + invalid_lines)
    )
    assert row.kept


def test_rejects_document_when_over_half_its_text_is_removed(documents):
    body = make_distinct_word_text(60)
    texts = [
        f"{body}\n{'x' * len(body)}",
        f"{body}\n{'x' * (len(body) + 1)}",
        generate_prose(1, 20),
        None,
    ]
    actual = collect_sorted_rows(
        clean_lines(documents(with_ids(texts))), "doc_id", "base_failed", "kept"
    )
    assert actual == [
        (0, False, True),
        (1, False, False),
        (2, True, False),
        (3, True, False),
    ]


def test_empty_input_returns_no_rows(documents):
    assert clean_lines(documents([])).count() == 0


def test_evaluates_sample_documents_without_python_udfs_or_shuffle(spark, medium_data):
    result_df = queries.quality_rules(spark, medium_data)
    rows = read_sample_rows(medium_data, "documents", "doc_id", "text")
    assert collect_sorted_rows(result_df, *METRIC_COLUMNS) == sort_rows(
        compute_expected_metrics(*row) for row in rows
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)

    predictions = dict(
        collect_sorted_rows(result_df.where("not base_failed"), "doc_id", "kept")
    )
    labels = read_sample_rows(medium_data, "labels", "doc_id", "quality")
    label_matches = [
        predictions[doc_id] == quality
        for doc_id, quality in labels
        if doc_id in predictions
    ]
    assert sum(label_matches) > 0.98 * len(label_matches)
