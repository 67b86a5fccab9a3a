"""Relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010) against one reference block."""

from collections.abc import Iterator

import numpy as np

from storetide.llm.batches import TokenizedTexts, concat_ranges, run_start_mask


class ReferenceBlock:
    """Concatenated passages indexed by a word-level suffix array.

    Each passage ends with a unique sentinel, so matches cannot cross passage boundaries. The array
    is built by prefix doubling, and the intermediate ranks are reused to compute match lengths.
    """

    def __init__(self, passages: TokenizedTexts):
        codes, offsets, vocabulary = passages
        passage_indices = np.arange(len(offsets) - 1)
        self.starts = offsets[:-1] + passage_indices
        self.ends = offsets[1:] + passage_indices
        symbols = np.insert(codes, offsets[1:], len(vocabulary) + passage_indices)
        # Two positions have the same rank in _names[k] if their next 2**k words are equal.
        self._names = [symbols]
        for level in range(max(int((self.ends - self.starts).max()).bit_length(), 1)):
            prev_ranks, step = self._names[-1], 1 << level
            rank_pairs = prev_ranks.astype(np.int64) << 32
            rank_pairs[:-step] |= prev_ranks[step:]
            self._suffixes = np.argsort(rank_pairs)
            ranks = np.empty_like(prev_ranks)
            ranks[self._suffixes] = np.cumsum(
                run_start_mask(rank_pairs[self._suffixes])
            )
            self._names.append(ranks)
        self._ranks = np.empty_like(self._suffixes)
        self._ranks[self._suffixes] = np.arange(len(symbols))

    def _common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        length = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self._names))):
            length += (1 << level) * (ranks[left + length] == ranks[right + length])
        return length

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of each position's longest match elsewhere in the block."""
        ranks = self._ranks[positions]
        neighbours = (
            self._suffixes.take(ranks + shift, mode="wrap") for shift in (-1, 1)
        )
        return np.maximum(
            *(self._common_length(positions, neighbour) for neighbour in neighbours)
        )

    def _factors(
        self, n_passages: int, min_words: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Greedily factorize the first ``n_passages`` in lockstep, yielding starts and lengths.

        A word that occurs nowhere else is a factor of length 0. Parsing of a passage stops when
        fewer than ``min_words`` words remain.
        """
        cursors = self.starts[:n_passages]
        ends = self.ends[:n_passages]
        while len(cursors):
            lengths = self.longest_match(cursors)
            yield cursors, lengths
            cursors = cursors + np.maximum(lengths, 1)
            is_active = cursors + min_words <= ends
            cursors = cursors[is_active]
            ends = ends[is_active]

    def _across_boundaries(self, starts, lengths, min_words: int) -> np.ndarray:
        """Return positions inside factors from which a long match could cross the factor's end.

        Greedy parsing skips these positions. No such match extends past the one that starts at the
        factor's last word, so a single lookup prunes most candidates.
        """
        last_positions = starts + np.maximum(lengths, 1) - 1
        match_ends = last_positions + self.longest_match(last_positions)
        range_starts = np.maximum(starts + 1, last_positions + 2 - min_words)
        return concat_ranges(
            range_starts,
            np.maximum(
                np.minimum(last_positions, match_ends - min_words) + 1 - range_starts, 0
            ),
        )

    def duplicate_spans(
        self, n_passages: int, min_words: int
    ) -> tuple[np.ndarray, ...]:
        """Return the passage index, start and end of duplicate spans in the first ``n_passages``.

        Spans cover matches of at least ``min_words`` words. Ends are exclusive.
        """
        starts, lengths = map(
            np.concatenate, zip(*self._factors(n_passages, min_words))
        )
        crossing_starts = self._across_boundaries(starts, lengths, min_words)
        starts = np.append(starts, crossing_starts)
        lengths = np.append(lengths, self.longest_match(crossing_starts))
        is_long = lengths >= min_words
        n_symbols = len(self._ranks)
        start_counts = np.bincount(starts[is_long], minlength=n_symbols)
        is_covered = (
            np.cumsum(
                start_counts
                - np.bincount((starts + lengths)[is_long], minlength=n_symbols)
            )
            > 0
        )
        span_starts, span_ends = (
            np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
        )
        passage_indices = np.searchsorted(self.ends, span_starts)
        return (
            passage_indices,
            span_starts - self.starts[passage_indices],
            span_ends - self.starts[passage_indices],
        )
