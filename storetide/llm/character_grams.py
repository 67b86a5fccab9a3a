"""Character n-gram extraction.

N-grams are taken from lowercased words padded with a space on each side, and are identified by a
64-bit hash. They are computed once per distinct word in a batch.
"""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storetide.llm.batches import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    iter_slices,
    split_words,
)

NGRAM_LENGTHS = range(3, 9)
FILTER_BITS = 20
# Bytes of words per chunk, small enough for the characters and their hashes to fit in the CPU cache.
CHUNK_BYTES = 1 << 14


def _leading_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> 64 - FILTER_BITS).view(np.int64)


def _hash_char_ngrams(
    vocabulary: pa.Array, prefix_filter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ID and hash of each n-gram, optionally filtered by hash prefix."""
    word_id_chunks = [np.empty(0, np.int32)]
    hash_chunks = [np.empty(0, np.int64)]
    words = vocabulary.to_numpy(False)
    padded_lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    for chunk in iter_slices(vocabulary, CHUNK_BYTES):
        word_ids = np.repeat(
            np.arange(chunk.start, chunk.stop, dtype=np.int32), padded_lengths[chunk]
        )
        padded = f" {'  '.join(words[chunk])} ".encode("utf-32-le")
        code_points = np.frombuffer(padded, "<u4").astype(np.uint64)
        hashes = code_points * HASH_MULTIPLIER
        for length in range(2, max(NGRAM_LENGTHS) + 1):
            hashes = (hashes[:-1] ^ code_points[length - 1 :]) * HASH_MULTIPLIER
            if length in NGRAM_LENGTHS:
                mask = word_ids[: len(hashes)] == word_ids[length - 1 :]
                if prefix_filter is not None:
                    mask &= prefix_filter.take(_leading_bits(hashes))
                indices = np.flatnonzero(mask)
                word_id_chunks.append(word_ids.take(indices))
                hash_chunks.append(hashes.take(indices).view(np.int64))
    return np.concatenate(word_id_chunks), np.concatenate(hash_chunks)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = first.astype(np.int64) << 32 | second
    pairs.sort()
    pairs = pairs.compress(run_start_mask(pairs))
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def _to_text_ngram_pairs(
    texts: TokenizedTexts, word_ids: np.ndarray, ngram_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert (word ID, n-gram ID) pairs to sorted, distinct (text index, n-gram ID) pairs."""
    text_indices = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(texts.offsets))
    ngram_counts = np.bincount(word_ids, minlength=len(texts.vocabulary))
    matched_positions = np.flatnonzero(ngram_counts.astype(bool).take(texts.codes))
    text_indices, codes = _distinct_pairs(
        text_indices.take(matched_positions), texts.codes.take(matched_positions)
    )
    ngrams_by_word = ngram_ids.astype(np.int32).take(
        np.argsort(word_ids, kind="stable")
    )
    ngrams_by_text = ngrams_by_word.take(
        concat_ranges(sizes_to_offsets(ngram_counts)[codes], ngram_counts[codes])
    )
    return _distinct_pairs(np.repeat(text_indices, ngram_counts[codes]), ngrams_by_text)


def extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return parallel arrays of text indices and n-gram IDs, plus the hashes indexed by n-gram ID."""
    tokenized = split_words(pc.utf8_lower(texts))
    word_ids, hashes = _hash_char_ngrams(tokenized.vocabulary)
    sort_order = np.argsort(hashes)
    ngram_ids = np.empty(len(hashes), np.int32)
    hashes = hashes.take(sort_order)
    is_run_start = run_start_mask(hashes)
    ngram_ids[sort_order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return *_to_text_ngram_pairs(tokenized, word_ids, ngram_ids), pa.array(
        hashes.compress(is_run_start)
    )


@dataclass
class NgramVocabulary:
    """A vocabulary of selected n-grams, whose IDs are indices into the sorted ``hashes``."""

    hashes: np.ndarray

    @functools.cached_property
    def _filter(self) -> np.ndarray:
        """A hash prefix filter that skips the binary search for most out-of-vocabulary n-grams."""
        prefix_filter = np.zeros(1 << FILTER_BITS, bool)
        prefix_filter[_leading_bits(self.hashes)] = True
        return prefix_filter

    def found_in(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (text index, n-gram ID) pairs for vocabulary n-grams in ``texts``."""
        tokenized = split_words(pc.utf8_lower(texts))
        word_ids, hashes = _hash_char_ngrams(tokenized.vocabulary, self._filter)
        ngram_ids = np.searchsorted(self.hashes, hashes)
        in_vocabulary = self.hashes.take(ngram_ids, mode="clip") == hashes
        return _to_text_ngram_pairs(
            tokenized, word_ids[in_vocabulary], ngram_ids[in_vocabulary]
        )
