"""Benchmark contamination detection using an Aho-Corasick automaton.

The patterns are all word n-grams of the benchmark's questions and answers, normalised like the
documents: A-Z is lowercased, and ASCII punctuation and whitespace collapse to a single space. The
benchmark is shipped to the executors, so the documents are scanned once without a shuffle.
"""

import functools
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetide.llm.batches import sliced_udf
from storetide.llm.columns import TERM_PATTERN, document_key, sanitize_text
from storetide.session import materialize

WINDOW_WORDS = 10
# An automaton uses about 2.5 kB of task memory per benchmark word.
MAX_AUTOMATON_WORDS = 100_000

# Zero-based word indices and character offsets into the original text; ends are exclusive.
SPAN_FIELDS = ("first_word", "end_word", "start", "end")
SPANS_TYPE = f"array<struct<{', '.join(f'{field}: long' for field in SPAN_FIELDS)}>>"
FINDINGS_TYPE = f"struct<n_words: long, item_ids: array<string>, spans: {SPANS_TYPE}>"
_ARROW_SPANS_TYPE = pa.list_(pa.struct([(field, pa.int64()) for field in SPAN_FIELDS]))
_ARROW_FINDINGS_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", _ARROW_SPANS_TYPE),
    ]
)
_NORMALIZATION_TABLE = bytes(
    byte if re.match(TERM_PATTERN, chr(byte)) else ord(" ")
    for byte in bytes(range(256)).lower()
)


def _split_normalized_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_with_boundaries(words: Sequence[bytes]) -> bytes:
    """Join words with spaces and pad both ends, so patterns only match whole words."""
    return b" %b " % b" ".join(words)


def _merged(spans: Iterable[tuple]) -> list[tuple]:
    """Sort spans and merge any that overlap or are adjacent."""
    merged = []
    for first_word, end_word, start, end in sorted(spans):
        if not merged or first_word > merged[-1][1]:
            merged.append((first_word, end_word, start, end))
        elif end_word > merged[-1][1]:
            merged[-1] = (merged[-1][0], end_word, merged[-1][2], end)
    return merged


class ContaminationScanner:
    """Scans texts for n-grams of (item id, text) pairs. Each task builds its own automaton."""

    def __init__(self, items: list[tuple[str | None, str]], window_words: int):
        self._items = items
        self._window_words = window_words

    @functools.cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        item_ids_by_ngram = defaultdict(set)
        for item_id, text in self._items:
            words = _split_normalized_words(text.encode())
            size = min(len(words), self._window_words)
            for start in range(len(words) - size + 1 if words else 0):
                item_ids_by_ngram[
                    _join_with_boundaries(words[start : start + size]), size
                ].add(item_id)
        automaton = ahocorasick.Automaton()
        for (ngram, size), item_ids in item_ids_by_ngram.items():
            automaton.add_word(
                ngram.decode("latin-1"), (size, frozenset(item_ids - {None}))
            )
        automaton.make_automaton()
        return automaton

    def _scan(self, text: bytes) -> tuple:
        words = _split_normalized_words(text)
        normalized = _join_with_boundaries(words)
        matches = (
            list(self._automaton.iter(normalized.decode("latin-1")))
            if len(self._automaton)
            else []
        )
        if not matches:
            return len(words), [], []
        # A match ends on a space, and the k-th space of the normalised text follows k words.
        space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
        end_words = np.searchsorted(
            space_offsets, [end_offset for end_offset, _ in matches]
        ).tolist()
        word_offsets = [
            word.span() for word in re.finditer(TERM_PATTERN, text.lower().decode())
        ]
        spans = (
            (end - size, end, word_offsets[end - size][0], word_offsets[end - 1][1])
            for end, (_, (size, _)) in zip(end_words, matches)
        )
        item_ids = set().union(*{matched_ids for _, (_, matched_ids) in matches})
        return len(words), sorted(item_ids), _merged(spans)

    def __call__(self, texts: pa.Array) -> pa.Array:
        findings = map(self._scan, texts.cast(pa.large_binary()).to_pylist())
        return pa.array(list(findings), _ARROW_FINDINGS_TYPE)


def _build_scan_columns(
    benchmark: DataFrame, window_words: int, automaton_words: int
) -> list[Column]:
    """Split the benchmark into automaton-sized blocks and return a ``text`` scan column for each."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    total_words = (
        items.agg(
            F.sum(F.regexp_count(F.lower("text"), F.lit(TERM_PATTERN)) + 1)
        ).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_words / automaton_words)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    scanners = (
        ContaminationScanner(
            list(map(tuple, items.filter(block_id == index).distinct().collect())),
            window_words,
        )
        for index in range(n_blocks)
    )
    return [
        sliced_udf(scanner, FINDINGS_TYPE)(sanitize_text("text"))
        for scanner in scanners
    ]


def _merge_span_lists(lists: pa.Array) -> pa.Array:
    merged = [
        _merged(tuple(span.values()) for span in spans) for spans in lists.to_pylist()
    ]
    return pa.array(merged, _ARROW_SPANS_TYPE)


def _with_findings(documents: DataFrame, scans: list[Column]) -> DataFrame:
    """Return each input ``row`` with its ``n_words``, ``item_ids`` and ``spans`` across all scans."""
    row = F.struct("*").alias("row")
    key = document_key().alias("key")
    first_df, *other_dfs = (
        documents.select(row, key, scan.alias("found")).select("row", "key", "found.*")
        for scan in scans
    )
    if not other_dfs:
        return first_df
    array_cols = "item_ids", "spans"
    match_dfs = (
        df.filter(F.size("spans") > 0).select("key", *array_cols) for df in other_dfs
    )
    agg_exprs = (
        F.flatten(F.collect_set(name)).alias(f"more_{name}") for name in array_cols
    )
    extra_matches = materialize(
        functools.reduce(DataFrame.union, match_dfs).groupBy("key").agg(*agg_exprs)
    )
    item_ids, spans = (
        F.coalesce(F.concat(name, f"more_{name}"), name) for name in array_cols
    )
    return first_df.join(extra_matches, "key", "left").select(
        "row",
        "n_words",
        F.sort_array(F.array_distinct(item_ids)).alias("item_ids"),
        sliced_udf(_merge_span_lists, SPANS_TYPE)(spans).alias("spans"),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    automaton_words: int = MAX_AUTOMATON_WORDS,
) -> DataFrame:
    """Find n-gram overlap with a benchmark (``item_id``, ``text``), one row per input row.

    Output columns: ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), ``item_ids`` as
    sorted strings, the merged ``spans`` in the original text, and ``contaminated``. An item shorter
    than ``window_words`` is matched whole. Pass a question and its answer as two rows with one id.

    The benchmark's size is checked before it is collected. If it exceeds ``automaton_words``, it is
    split into blocks of about that size. Each extra block costs another pass over the documents but
    does not change the result.

    Null and empty texts have no words in either input. An item with a null id still matches but is
    omitted from ``item_ids``. Null or duplicate document ids are passed through, and other columns
    are ignored.
    """
    findings = _with_findings(
        documents, _build_scan_columns(benchmark, window_words, automaton_words)
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end_word - span.first_word,
    )
    return findings.select(
        "row.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        "item_ids",
        "spans",
        (F.size("spans") > 0).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    automaton_words: int = MAX_AUTOMATON_WORDS,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all input columns."""
    findings = _with_findings(
        documents, _build_scan_columns(benchmark, window_words, automaton_words)
    )
    return findings.filter(F.size("spans") == 0).select("row.*")
