"""Licence notice detection using a positional index of each template's rarest words.

The scan uses only built-in Spark functions and shuffles no text. The index size depends on the
templates, not the corpus, and the index is embedded in the query plan as a literal.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetide.functions.columns import evaluate_once
from storetide.llm.columns import TERM_PATTERN, sanitize_text, find_positions
from storetide.llm.license_templates import TEMPLATES, LicenseTemplate

# Replace the Kelvin sign, the only character outside A-Z that lowercases to an ASCII letter.
KELVIN_SIGN_REPLACEMENT = ("\N{KELVIN SIGN}", "\N{REPLACEMENT CHARACTER}")
INDEX_TYPE = "map<string, array<struct<template: int, position: int>>>"
CATALOG_TYPE = """array<struct<label: string, base: boolean, length: int, slack: int,
    key_phrases: array<string>,
    postings: array<struct<word: string, position: int, weight: double>>>>"""


def _extract_terms(text: str) -> list[str]:
    return re.findall(TERM_PATTERN, text.replace(*KELVIN_SIGN_REPLACEMENT).lower())


def _document_terms() -> Column:
    lowercased = F.lower(
        F.replace(sanitize_text("text"), *map(F.lit, KELVIN_SIGN_REPLACEMENT))
    )
    return F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0)


def _typed_literal(value, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def compute_idf(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> dict:
    """Compute the inverse document frequency (IDF) of each template word over all documents."""
    vocabulary = sorted(
        {word for template in templates for word in _extract_terms(template.text)}
    )
    matched_terms = F.array_intersect(
        _document_terms(), _typed_literal(vocabulary, "array<string>")
    )
    # Words are never empty, so an empty-string sentinel counts the documents in the same pass.
    exploded = documents.select(
        F.explode(F.array_append(matched_terms, "")).alias("word")
    )
    doc_freqs = defaultdict(int, exploded.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + doc_freqs[""]) / (1 + doc_freqs[word]))
        for word in vocabulary
    }


def _build_rare_word_index(
    templates: Sequence[LicenseTemplate], idf: Mapping, indexed_words: int
) -> dict:
    """Build an inverted index from each template's rarest words to (template, position) postings."""
    index = defaultdict(list)
    for template_id, template in enumerate(templates):
        ranked_terms = sorted(
            enumerate(_extract_terms(template.text)), key=lambda entry: -idf[entry[1]]
        )
        for position, word in ranked_terms[
            : indexed_words if template.key_phrases else 1
        ]:
            index[word].append({"template": template_id, "position": position})
    return index


def _build_catalog_entry(template: LicenseTemplate, idf: Mapping, slack: int) -> dict:
    words = _extract_terms(template.text)
    total_idf = sum(idf[word] for word in words)
    phrases = template.key_phrases or (template.text,)
    return {
        "label": template.label,
        "base": not template.key_phrases,
        "length": len(words),
        "slack": slack if template.key_phrases else 0,
        "key_phrases": [f" {' '.join(_extract_terms(phrase))} " for phrase in phrases],
        "postings": [
            {"word": word, "position": position, "weight": idf[word] / total_idf}
            for position, word in enumerate(words)
        ],
    }


def _find_candidate_alignments(words: Column, index: dict) -> Column:
    """Return the distinct (template, start) candidates for a document's indexed words."""
    postings = _typed_literal(index, INDEX_TYPE)

    def lookup_candidates(position: Column) -> Column:
        # Encode as strings, because Spark deduplicates an array of structs by comparing all pairs.
        return F.transform(
            postings[words[position]],
            lambda p: F.concat_ws(" ", p["template"], position - p["position"]),
        )

    positions = find_positions(words, lambda word, _: word.isin(list(index)))
    candidates = F.array_distinct(F.flatten(F.transform(positions, lookup_candidates)))
    return F.transform(candidates, lambda pair: F.split(pair, " ").cast("array<int>"))


def _score_alignment(words: Column, template: Column, start: Column) -> Column:
    """Score a template aligned at ``start`` and check that all its key phrases are present."""

    def slice_with_slack(position: Column, length: Column | int) -> Column:
        begin = F.greatest(position - template["slack"], F.lit(0))
        end = position + length + template["slack"]
        return F.slice(words, begin + 1, F.greatest(end - begin, F.lit(0)))

    def add_matched_weight(total: Column, posting: Column) -> Column:
        is_matched = F.array_contains(
            slice_with_slack(start + posting["position"], 1), posting["word"]
        )
        return total + F.when(is_matched, posting["weight"]).otherwise(0.0)

    region = F.concat_ws(
        " ", F.lit(""), slice_with_slack(start, template["length"]), F.lit("")
    )
    return F.struct(
        F.greatest(start, F.lit(0)).cast("long").alias("start"),
        template["label"].alias("label"),
        template["base"].alias("base"),
        F.round(
            F.aggregate(template["postings"], F.lit(0.0), add_matched_weight), 9
        ).alias("score"),
        F.forall(template["key_phrases"], lambda phrase: region.contains(phrase)).alias(
            "verified"
        ),
    )


def _format_labels(matches: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    idf: Mapping[str, float] | None = None,
    indexed_words: int = 3,
    min_score: float = 0.6,
    slack: int = 2,
) -> DataFrame:
    """Detect the licences declared in each document, returning one row per input row.

    Each occurrence of one of a template's ``indexed_words`` rarest words yields a candidate
    alignment. Its score is the IDF-weighted fraction of template words found within ``slack``
    words of their expected position. A match must reach ``min_score`` and contain all key phrases.
    ``idf`` defaults to :func:`compute_idf` over the documents; pass a precomputed result to skip
    that pass.

    Output columns: ``doc_id`` and ``n_words``; for base phrases, the match count ``n_base``, the
    first and last start positions ``first_word`` and ``last_word``, and ``base_labels``; for all
    templates, ``labels``, the highest ``score`` and the ``matches`` array.

    Null or empty text has no words. If nothing matches, labels are empty, start positions are null
    and the score is 0. Null or duplicate ids are passed through, and other columns are ignored.
    """
    idf = idf or compute_idf(documents, templates)
    index = _build_rare_word_index(templates, idf, indexed_words)
    catalog = _typed_literal(
        [_build_catalog_entry(template, idf, slack) for template in templates],
        CATALOG_TYPE,
    )

    words, matches = F.col("words"), F.col("matches")
    scored_candidates = F.transform(
        _find_candidate_alignments(words, index),
        lambda pair: _score_alignment(words, catalog[pair[0]], pair[1]),
    )
    valid_matches = F.filter(
        scored_candidates,
        lambda match: match["verified"] & (match["score"] >= min_score),
    )
    sorted_matches = F.sort_array(
        F.transform(valid_matches, lambda match: match.dropFields("verified"))
    )
    scanned = documents.select("doc_id", evaluate_once(words=_document_terms())).select(
        "doc_id",
        evaluate_once(n_words=F.size(words).cast("long"), matches=sorted_matches),
    )
    base_matches = F.filter(matches, lambda match: match["base"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        _format_labels(base_matches).alias("base_labels"),
        _format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
        "matches",
    )
