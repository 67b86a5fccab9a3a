"""Exact substring deduplication: remove word sequences that also occur elsewhere in the corpus.

The corpus serves as its own reference. It is split into passages, which are partitioned into
reference blocks by seed, so all occurrences of a window land in the same block. Factorizing a
document against a block therefore only needs the passages assigned to it: no other part of the
document can have a long factor there. Cost scales with corpus size, not corpus size times blocks.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetide.functions.columns import evaluate_once
from storetide.llm.batches import iter_slices, split_words
from storetide.llm.columns import (
    WORD_PATTERN,
    document_key,
    sanitize_text,
    extract_words,
)
from storetide.llm.passages import PASSAGE_METADATA_SCHEMA, compute_passage_metadata
from storetide.llm.reference_blocks import ReferenceBlock
from storetide.operators.skew import join_aggregate
from storetide.session import materialize, get_task_count, working_space

WINDOW_WORDS = 35
PASSAGES_PER_BLOCK = 4096
WORD_WITH_WHITESPACE_PATTERN = rf"{WORD_PATTERN}\s*"


def _find_candidate_passages(texts: DataFrame, window_words: int) -> DataFrame:
    """Return metadata for passages with a repeated seed; only these can contain duplicates."""

    def extract_metadata(batches):
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                row_indices, columns = compute_passage_metadata(
                    batch["text"][row_slice], window_words
                )
                yield pa.record_batch(
                    {"key": batch["key"][row_slice].take(row_indices)} | columns
                )

    schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, {PASSAGE_METADATA_SCHEMA}"
    )
    with working_space(texts.sparkSession) as keep:
        metadata = materialize(texts.mapInArrow(extract_metadata, schema))
        is_repeated = ((F.count("*") > 1) | F.bool_or("seed_recurs")).alias("repeats")
        repeated_seeds = (
            metadata.groupBy("seed").agg(is_repeated).filter("repeats").select("seed")
        )
        return keep(join_aggregate(metadata, repeated_seeds, ["seed"], "left_semi"))


def _extract_passages(
    texts: DataFrame, candidates: DataFrame, window_words: int, max_variants: int
) -> DataFrame:
    """Return ``key``, ``first_word``, ``seed``, ``passage`` and ``digest`` for each candidate.

    A skewed seed with more than ``max_variants`` distinct passages, such as boilerplate that
    appears in many contexts, would overflow a block. Its passages are split into individual
    windows, each partitioned by its own hash.
    """
    variant_counts = candidates.groupBy("seed").agg(
        F.count_distinct("variant").alias("variants")
    )
    flagged_candidates = join_aggregate(
        candidates,
        variant_counts.filter(F.col("variants") > max_variants),
        ["seed"],
        "left",
    )
    is_skewed = F.col("variants").isNotNull()
    first_word = F.col("first_word")
    range_length = F.when(is_skewed, window_words).otherwise(F.col("n_words"))
    word_ranges = flagged_candidates.select(
        "key",
        F.when(~is_skewed, F.col("seed")).alias("seed"),
        range_length.alias("n_words"),
        F.explode(
            F.sequence(first_word, first_word + F.col("n_words") - range_length)
        ).alias("first_word"),
    )
    ranges_by_document = word_ranges.groupBy("key").agg(
        F.collect_set(F.struct(word_ranges.columns[1:])).alias("cuts")
    )

    def with_passage_text(word_range: Column) -> Column:
        passage_words = F.slice(
            "words", word_range["first_word"] + 1, word_range["n_words"]
        )
        return word_range.withField("passage", F.concat_ws(" ", passage_words))

    tokenized = texts.join(ranges_by_document.hint("rebalance"), "key").select(
        "key", "cuts", evaluate_once(words=extract_words("text"))
    )
    return tokenized.select(
        "key", F.inline(F.transform("cuts", with_passage_text))
    ).select(
        "key",
        "first_word",
        F.coalesce("seed", F.xxhash64("passage")).alias("seed"),
        "passage",
        F.unhex(F.sha2("passage", 256)).alias("digest"),
    )


def _find_passage_duplicate_spans(
    passages: DataFrame, window_words: int, n_blocks: int
) -> DataFrame:
    """Return each distinct passage's duplicate spans as word offsets ``[skip, stop)``."""

    def factorize_block(block: pa.Table) -> pa.Table:
        # One extra copy in the reference is enough to match a passage with any number of copies.
        reference_passages = pa.concat_tables(
            [block, block.filter(block["has_copies"])]
        )["passage"]
        reference_block = ReferenceBlock(
            split_words(reference_passages.combine_chunks())
        )
        passage_indices, starts, ends = reference_block.duplicate_spans(
            len(block), window_words
        )
        spans = {"skip": starts.astype(np.int32), "stop": ends.astype(np.int32)}
        return pa.table({"digest": block["digest"].take(passage_indices)} | spans)

    has_copies = (F.count("*") > 1).alias("has_copies")
    distinct_passages = passages.groupBy("seed", "digest", "passage").agg(has_copies)
    bucketed = distinct_passages.withColumn(
        "block", F.pmod(F.xxhash64("seed"), F.lit(n_blocks))
    ).drop("seed")
    return bucketed.groupBy("block").applyInArrow(
        factorize_block, "digest binary, skip int, stop int"
    )


def _merge_spans_by_document(raw_spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals into a ``spans`` array for each ``key``.

    With starts and ends sorted separately, a gap can only occur between an end and the next start.
    """
    starts, ends = F.col("firsts"), F.col("ends")
    merged_starts = F.filter(
        starts, lambda start, i: start > F.coalesce(F.get(ends, i - 1), start - 1)
    )
    merged_ends = F.filter(
        ends, lambda end, i: end < F.coalesce(F.get(starts, i + 1), end + 1)
    )
    spans = F.arrays_zip(
        merged_starts.alias("first_word"), merged_ends.alias("end_word")
    )
    sorted_bounds = evaluate_once(
        firsts=F.sort_array("pieces.first_word"), ends=F.sort_array("pieces.end_word")
    )
    return (
        raw_spans.groupBy("key")
        .agg(F.collect_set(F.struct("first_word", "end_word")).alias("pieces"))
        .select("key", sorted_bounds)
        .select("key", spans.alias("spans"))
    )


def _text_outside_spans(words: Column, spans: Column) -> Column:
    """Concatenate the words that fall outside the spans."""
    gap_starts = F.array_prepend(spans["end_word"], 0)
    gap_ends = F.array_append(spans["first_word"], F.size(words))
    segments = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.concat_ws("", F.slice(words, start + 1, end - start)),
    )
    return F.concat_ws("", segments)


def _find_duplicate_spans(
    documents: DataFrame, window_words: int, block_passages: int
) -> DataFrame:
    """Return the materialized ``spans`` for each document ``key`` that contains duplicates."""
    spark = documents.sparkSession
    texts = documents.select(
        document_key().alias("key"), sanitize_text("text").alias("text")
    )
    with working_space(spark) as keep:
        candidates = _find_candidate_passages(texts, window_words)
        passages = materialize(
            _extract_passages(texts, candidates, window_words, block_passages)
        )
        n_blocks = max(
            math.ceil(candidates.count() / block_passages), 4 * get_task_count(spark)
        )
        raw_spans = passages.join(
            _find_passage_duplicate_spans(passages, window_words, n_blocks), "digest"
        ).select(
            "key",
            (F.col("first_word") + F.col("skip")).alias("first_word"),
            (F.col("first_word") + F.col("stop")).alias("end_word"),
        )
        return keep(_merge_spans_by_document(raw_spans))


def _with_deduplicated_text(
    documents: DataFrame, window_words: int, block_passages: int
) -> DataFrame:
    """Return each input ``row`` with ``n_words``, ``n_removed``, ``spans`` and ``clean_text``."""
    spans = _find_duplicate_spans(documents, window_words, block_passages)
    keyed_rows = documents.select(
        document_key().alias("key"), F.struct("*").alias("row")
    )
    words = F.col("pieces")
    has_duplicates = F.col("spans").isNotNull()
    n_removed = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span.end_word - span.first_word
    )
    remaining_text = _text_outside_spans(words, F.col("spans"))
    tokenized = keyed_rows.join(spans, "key", "left").select(
        "row",
        "spans",
        evaluate_once(
            pieces=F.regexp_extract_all(
                sanitize_text("row.text"), F.lit(WORD_WITH_WHITESPACE_PATTERN), 0
            )
        ),
    )
    return tokenized.select(
        "row",
        F.size(words).cast("long").alias("n_words"),
        F.coalesce(n_removed, F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.when(has_duplicates, remaining_text)
        .otherwise(F.col("row.text"))
        .alias("clean_text"),
    )


def find_duplicate_substrings(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_passages: int = PASSAGES_PER_BLOCK,
) -> DataFrame:
    """Find the words in each input row that belong to a window that also occurs elsewhere.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``spans`` of those words (zero-based, end
    exclusive), and ``clean_text``, which omits them and their trailing whitespace. All occurrences
    are removed, including repeats within a document. Texts without duplicates are unchanged.
    Hashes are only used to group passages; words are compared exactly. ``block_passages`` controls
    the work per task and does not affect the result.

    A null text has no words. Each row is a separate document regardless of its id, so identical
    rows are duplicates of each other. Other columns are ignored.
    """
    deduplicated = _with_deduplicated_text(
        documents.select("doc_id", "text"), window_words, block_passages
    )
    return deduplicated.select("row.doc_id", *deduplicated.columns[1:])


def remove_repeats(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_passages: int = PASSAGES_PER_BLOCK,
    length_column: str = "n_chars",
) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_substrings` from ``text``.

    Rows that lose all their words are dropped. If present, ``length_column`` is recomputed for
    modified texts. All other values are unchanged.
    """
    row = F.col("row").withField("text", F.col("clean_text"))
    if length_column in documents.columns:
        clean_length = F.length("clean_text").cast(
            documents.schema[length_column].dataType
        )
        length = F.when(F.col("n_removed") > 0, clean_length).otherwise(
            F.col("row")[length_column]
        )
        row = row.withField(length_column, length)
    deduplicated = _with_deduplicated_text(documents, window_words, block_passages)
    retained_rows = deduplicated.filter(
        F.col("n_removed") < F.greatest("n_words", F.lit(1))
    )
    return retained_rows.select(row.alias("row")).select("row.*")
