"""Tests for license detection, against a naive reference search and on reworded notices."""

import re

from storetide.llm import queries
from storetide.llm.license_templates import TEMPLATES, LicenseTemplate
from storetide.llm.licenses import scan_licenses, compute_idf
from tests.llm.corpus import (
    with_ids,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
)
from tests.support import sort_rows, collect_sorted_rows

BASE_COLUMNS = "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"
PHRASES = {
    b"under the mit license": "mit",
    b"apache license version 2": "apache-2",
    b"cc by nc": "cc-by-nc",
}


def search_phrases_naively(doc_id, text):
    words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, labels


def test_base_phrases_match_reference(documents):
    texts = [
        "UNDER\tthe_MIT--License",
        "cc by cc by nc cc by nc nc, Apache License, Version 2.0 and CC-BY-NC",
        "mit license under the",
        "nc",
        "under the old MIT license; apache license version 20; cc by ncé; acc by nc",
        "the MIT license",
        "x cc by nc " * 5000,
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 200))
    actual = collect_sorted_rows(scan_licenses(documents(rows)), *BASE_COLUMNS)
    assert actual == sort_rows(search_phrases_naively(*row) for row in rows)


def test_each_template_matches_only_its_own_notice(documents):
    texts = [
        f"{generate_prose(1, 30)}\n# {template.text}\n{generate_prose(2, 9)}"
        for template in TEMPLATES
    ]
    actual = collect_sorted_rows(
        scan_licenses(documents(with_ids(texts))), "doc_id", "labels", "score"
    )
    assert actual == [
        (doc_id, template.label, 1.0) for doc_id, template in enumerate(TEMPLATES)
    ]


def test_fuzzy_match_allows_rewording_but_requires_key_phrases(documents):
    template = LicenseTemplate(
        "shy", "you may freely copy this quiet little work at will", ("may freely",)
    )
    texts = [
        "you may freely copy this very quiet little work at will",
        "may freely copy that quiet little work at will",
        "you may not freely copy this quiet little work at will",
        "will at work little quiet this copy may freely you",
    ]
    idf = dict.fromkeys(template.text.split(), 1.0)
    result_df = scan_licenses(documents(with_ids(texts)), [template], idf)
    assert collect_sorted_rows(result_df, "doc_id", "labels", "score") == [
        (0, "shy", 1.0),
        (1, "shy", 0.8),
        (2, "", 0.0),
        (3, "", 0.0),
    ]


def test_kelvin_sign_does_not_match_ascii_k(documents):
    documents_df = documents(with_ids(["KEEP Écrit", "\N{KELVIN SIGN}eep écrit"]))
    result_df = scan_licenses(documents_df, [LicenseTemplate("keep", "keep écrit")])
    assert collect_sorted_rows(result_df, "doc_id", "labels") == [(0, "keep"), (1, "")]


def test_idf_is_computed_across_all_documents(documents):
    idf = compute_idf(documents(with_ids(["the the mit", "The", "the", None])))
    assert idf["the"] < idf["mit"] < idf["apache"]


def test_empty_input_returns_no_rows(documents):
    assert scan_licenses(documents([])).count() == 0


def test_sample_scan_matches_reference_without_python_udfs_or_shuffle(
    spark, medium_data
):
    result_df = queries.license_scan(spark, medium_data)
    rows = read_sample_rows(medium_data, "documents", "doc_id", "text")
    assert collect_sorted_rows(result_df, *BASE_COLUMNS) == sort_rows(
        search_phrases_naively(*row) for row in rows
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
