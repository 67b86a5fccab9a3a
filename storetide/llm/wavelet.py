"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015) over the token ids of one shard.

Each token uses the minimum number of bits needed to index the shard's distinct tokens. Access,
rank and select queries each take one step per bit, without decoding the shard.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_BITS = 512
CHUNK_BITS = 1 << 16
# Row k has the first k bits of a block set.
_PREFIX_MASKS = np.packbits(np.tri(BLOCK_BITS, k=-1, dtype=bool), axis=1).view(
    np.uint64
)


class BitPlane:
    """A packed bit vector with cumulative per-block popcounts for rank and select queries."""

    def __init__(self, packed: np.ndarray, length: int):
        self._packed = packed
        self._blocks = packed.view(np.uint64).reshape(-1, BLOCK_BITS // 64)
        ones = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        self._ones_before = np.cumsum(ones) - ones
        self.zeros = length - int(ones.sum())

    def bits(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self._packed[positions // 8] >> (7 - positions % 8) & 1

    def rank(self, bit, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block, offset = np.divmod(positions, BLOCK_BITS)
        prefix_counts = np.bitwise_count(self._blocks[block] & _PREFIX_MASKS[offset])
        ones = self._ones_before[block] + prefix_counts.sum(axis=1, dtype=np.int64)
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank."""
        block_starts = np.arange(len(self._blocks)) * BLOCK_BITS
        block_ranks = self._ones_before if bit else block_starts - self._ones_before
        positions = block_starts[np.searchsorted(block_ranks, ranks, "right") - 1]
        step = BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def descend(self, bit, positions: np.ndarray) -> np.ndarray:
        """Map positions holding ``bit`` to the next plane, where zeros are ordered first."""
        return bit * self.zeros + self.rank(bit, positions)


def _iter_bit_partitions(bits: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield ``(chunk, indices)`` for the zeros, then the ones, in chunks that fit the CPU cache."""
    for mask in (~bits, bits):
        for start in range(0, len(bits), CHUNK_BITS):
            chunk = slice(start, start + CHUNK_BITS)
            yield chunk, mask[chunk].nonzero()[0]


def _plane_bytes(length: int) -> int:
    return (length // BLOCK_BITS + 1) * BLOCK_BITS // 8


@dataclass
class WaveletMatrix:
    """Stores ``length`` tokens as bit ``planes`` of their indices in the sorted ``alphabet``."""

    length: int
    alphabet: np.ndarray
    planes: bytes

    @classmethod
    def build(cls, tokens: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from a sequence of non-negative token ids."""
        is_present = np.bincount(tokens) > 0
        alphabet = np.flatnonzero(is_present).astype(np.int32)
        codes = (
            (np.cumsum(is_present) - 1)
            .astype(np.min_scalar_type(len(alphabet)))
            .take(tokens)
        )
        planes = []
        for shift in reversed(range(max(len(alphabet) - 1, 0).bit_length())):
            bits = codes & (1 << shift) != 0
            planes.append(
                np.packbits(bits).tobytes().ljust(_plane_bytes(len(tokens)), b"\0")
            )
            codes = np.concatenate(
                [
                    codes[chunk].take(indices)
                    for chunk, indices in _iter_bit_partitions(bits)
                ]
            )
        return cls(len(tokens), alphabet, b"".join(planes))

    @property
    def _packed(self) -> np.ndarray:
        return np.frombuffer(self.planes, np.uint8).reshape(
            -1, _plane_bytes(self.length)
        )

    @functools.cached_property
    def _levels(self) -> list[BitPlane]:
        return [BitPlane(packed, self.length) for packed in self._packed]

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        code = int(np.searchsorted(self.alphabet, token))
        depth = len(self._levels)
        return [
            (plane, code >> (depth - 1 - level) & 1)
            for level, plane in enumerate(self._levels)
        ]

    def _run(self, token: int, end: int) -> range:
        """Return the contiguous leaf-level range of the token's occurrences before ``end``."""
        if token not in self.alphabet:
            return range(0)
        bounds = np.array([0, end])
        for plane, bit in self._path(token):
            bounds = plane.descend(bit, bounds)
        return range(*bounds)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self._levels:
            bits = plane.bits(positions)
            codes = 2 * codes + bits
            positions = plane.descend(bits, positions)
        return self.alphabet[codes]

    def count(self, token: int, end: int | None = None) -> int:
        """Count the token's occurrences, optionally only those before position ``end``."""
        return len(self._run(token, self.length if end is None else end))

    def occurrences(self, token: int) -> np.ndarray:
        """Return the token's positions in ascending order."""
        leaf_range = self._run(token, self.length)
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, packed in enumerate(reversed(self._packed)):
            bits = np.unpackbits(packed, count=self.length).view(bool)
            codes[self.length - np.count_nonzero(bits) :] |= 1 << shift
            parent_codes = np.empty_like(codes)
            for chunk, indices in _iter_bit_partitions(bits):
                parent_codes[chunk][indices], codes = (
                    codes[: len(indices)],
                    codes[len(indices) :],
                )
            codes = parent_codes
        return self.alphabet.take(codes)
