"""Split texts into overlapping passages so that identical word windows share a seed.

A window's seed is its minimizer (Roberts et al., 2004): the smallest hash of its short n-grams.
The seed depends only on the window's content, and adjacent windows usually share it. A passage is
a run of consecutive windows with the same seed, so each window belongs to exactly one passage.
"""

import numpy as np
import pyarrow as pa
import xxhash

from storetide.llm.batches import (
    HASH_MULTIPLIER,
    concat_ranges,
    run_start_mask,
    split_words,
)

PASSAGE_METADATA_SCHEMA = (
    "first_word int, n_words int, seed long, seed_recurs boolean, variant short"
)


def _rolling_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of the ``length``-word n-gram starting at each position."""
    hashes = word_hashes
    for step in range(1, length):
        hashes = hashes[:-1] * HASH_MULTIPLIER + word_hashes[step:]
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def compute_passage_metadata(
    texts: pa.Array, window_words: int
) -> tuple[np.ndarray, dict]:
    """Return each passage's source text index and its ``PASSAGE_METADATA_SCHEMA`` columns.

    ``seed_recurs`` flags passages that may contain the same window twice. ``variant`` is a short
    checksum used to approximate the number of distinct passages per seed.
    """
    seed_words = -(-window_words // 3)
    ngrams_per_window = window_words - seed_words + 1
    word_ids, offsets, vocabulary = split_words(texts)
    vocabulary_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary_bytes), np.uint64
    ).take(word_ids)
    ngram_hashes = _rolling_hashes(word_hashes, seed_words)

    window_counts = np.maximum(np.diff(offsets) - window_words + 1, 0)
    window_starts = concat_ranges(offsets[:-1], window_counts)
    seeds = _sliding_minimum(ngram_hashes, ngrams_per_window)[window_starts]
    is_run_start = run_start_mask(seeds) | run_start_mask(
        np.repeat(np.arange(len(window_counts)), window_counts)
    )
    # If the seed is unchanged after its n-gram leaves the window, it must have occurred again.
    seed_recurs = (ngram_hashes[window_starts] == seeds) & ~np.roll(is_run_start, -1)
    # Periodic text can keep one seed indefinitely, so split such runs at the normal maximum length.
    run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(window_starts))
    boundaries = np.flatnonzero(
        concat_ranges(np.zeros_like(run_lengths), run_lengths) % ngrams_per_window == 0
    )

    passage_starts = window_starts[boundaries]
    passage_lengths = np.diff(boundaries, append=len(window_starts)) + window_words - 1
    text_indices = np.searchsorted(offsets, passage_starts, "right") - 1
    prefix_sums = np.cumulative_sum(word_hashes, include_initial=True)
    return text_indices, {
        "first_word": (passage_starts - offsets[text_indices]).astype(np.int32),
        "n_words": passage_lengths.astype(np.int32),
        "seed": seeds[boundaries],
        "seed_recurs": np.logical_or.reduceat(seed_recurs, boundaries),
        "variant": (
            prefix_sums[passage_starts + passage_lengths] - prefix_sums[passage_starts]
        ).astype(np.int16),
    }
