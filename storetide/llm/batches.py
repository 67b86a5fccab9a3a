"""Helpers for processing text with NumPy and Arrow in batches of a few megabytes."""

import contextlib
import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from storetide.session import setting

DEFAULT_SLICE_SIZE = 1 << 21
BATCH_BYTES = 8_000_000
# The standard Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_value_lengths(values: pa.Array) -> np.ndarray:
    """Return the length of each list or the byte length of each string, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def pack_token_ids(id_lists: pa.ListArray) -> pa.Array:
    """Serialize each list of IDs as little-endian uint32 bytes, the format trainers expect."""
    ids = id_lists.flatten().to_numpy().astype("<u4")
    buffers = map(
        pa.py_buffer,
        (sizes_to_offsets(get_value_lengths(id_lists)) * ids.itemsize, ids),
    )
    packed = pa.Array.from_buffers(pa.large_binary(), len(id_lists), [None, *buffers])
    return packed.cast(pa.binary())


def iter_slices(
    values: pa.Array, slice_size: int = DEFAULT_SLICE_SIZE
) -> Iterator[slice]:
    """Iterate over row slices of about ``slice_size`` bytes or elements, never splitting a row."""
    starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(get_value_lengths(values))[:-1] // slice_size)
    )
    return itertools.starmap(slice, itertools.pairwise([*starts.tolist(), len(values)]))


def sliced_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = DEFAULT_SLICE_SIZE,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a string or array column.

    Task memory then depends on the largest row rather than Spark's batch size. Each task gets its
    own copy of ``func``, so it can safely keep a cache. The UDF is marked nondeterministic only to
    prevent Spark from evaluating it a second time for a filter.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, slice_size):
                yield func(batch[row_slice])

    return F.arrow_udf(process_batches, return_type).asNondeterministic()


def limit_arrow_batch_size(spark: SparkSession) -> contextlib.AbstractContextManager:
    """Temporarily cap Arrow batches sent to Python at a few megabytes, which also reduces buffering."""
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and dictionary-encode the words. Nulls yield no words."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = sizes_to_offsets(get_value_lengths(word_lists))
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    offsets -= np.searchsorted(empty_indices, offsets)
    return TokenizedTexts(np.delete(codes, empty_indices), offsets, encoded.dictionary)
