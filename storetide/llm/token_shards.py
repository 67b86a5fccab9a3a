"""On-disk tokenized corpus: a single stream of token ids, split into directly searchable shards.

    PATH/shards/   one Zstandard-compressed file per shard: wavelet matrix and document metadata
    PATH/starts/   stream offset of each writer task's first shard; written last

Each shard is a single-row Parquet file, so Spark commits it exactly once on any file system, even
if its task is retried.
"""

import functools
import itertools
import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetide.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    pack_token_ids,
    get_value_lengths,
    iter_slices,
    limit_arrow_batch_size,
)
from storetide.llm.columns import sanitize_text
from storetide.llm.wavelet import WaveletMatrix
from storetide.llm.wordwise import TOKEN_IDS_TYPE, LETTERS, WordwiseEncoder
from storetide.session import working_space

TOKENS_PER_SHARD = 1 << 21
SHARD_SCHEMA = """offset long, n_tokens long, doc_ids array<long>, doc_sizes array<long>,
    alphabet array<int>, planes binary"""
TASK_OFFSETS_SCHEMA = "task int, task_start long"
# Larger tasks get a higher hit rate in the encoder's word cache.
TASK_BYTES = 1 << 27
# Each slice of texts is matched against the entire word cache, so slices are large too.
SLICE_BYTES = 1 << 23
LOWERCASE_LETTERS = "".join(filter(str.islower, LETTERS))
LOWERCASE_WORD_PATTERN = re.compile(f"[{LOWERCASE_LETTERS}]+")
LETTER_PAIRS = [
    first + second for first in LOWERCASE_LETTERS for second in LOWERCASE_LETTERS
]


class LibraryEncoder(WordwiseEncoder):
    """Encoder backed by the tokenizers library. Does not add special tokens."""

    @functools.cached_property
    def _spellings(self) -> dict[int, str]:
        """Pre-tokenized form of each lowercase letter, which may be one character per byte."""
        pre_tokenizer = self.tokenizer.pre_tokenizer
        return {
            ord(letter): "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter)
            )
            for letter in (LOWERCASE_LETTERS if pre_tokenizer else "")
        }

    def _encode_plain(self, words: Iterable[str]) -> pa.ListArray:
        pre_tokenized = " ".join(words).translate(self._spellings).split()
        tokens_by_word = map(self.tokenizer.model.tokenize, pre_tokenized)
        return pa.array(
            [[token.id for token in tokens] for tokens in tokens_by_word],
            TOKEN_IDS_TYPE,
        )

    @functools.cached_property
    def _passes_plain_words(self) -> bool:
        """Whether lowercase words reach the model unsplit, with each letter mapped separately."""
        if not self.discards_white_space or any(
            map(str.isalpha, self.added_tokens.values())
        ):
            return False
        probes = ["".join(LETTER_PAIRS), *LETTER_PAIRS, *LOWERCASE_LETTERS]
        fast_path_ids = self._encode_plain(probes).flatten()
        return fast_path_ids.to_pylist() == self.library_ids(" ".join(probes))

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words, passing lowercase ones directly to the model if that gives the same ids."""
        if not self._passes_plain_words:
            return self._encode_together(words)
        is_lowercase = np.array(
            [LOWERCASE_WORD_PATTERN.fullmatch(word) is not None for word in words]
        )
        fast_path_ids = self._encode_plain(itertools.compress(words, is_lowercase))
        fallback_ids = self._encode_together(
            list(itertools.compress(words, ~is_lowercase))
        )
        return pa.concat_arrays([fallback_ids, fast_path_ids]).take(
            np.argsort(np.argsort(is_lowercase, stable=True))
        )

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        """Encode words in one call if possible, separated by a special token that none contains."""
        for separator_id, separator in (
            self.added_tokens.items() if self.discards_white_space else ()
        ):
            ids = np.array(self.library_ids(separator.join(["", *words, ""])), np.int32)
            boundaries = np.flatnonzero(ids == separator_id)
            if len(boundaries) == len(words) + 1:
                return to_list_array(
                    np.delete(ids, boundaries), boundaries - np.arange(len(boundaries))
                )
        return pa.array(list(map(self.library_ids, words)), TOKEN_IDS_TYPE)


class Shard(NamedTuple):
    """One shard file, with its ``start`` in the stream and shard-relative document ``offsets``."""

    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix


def _rebatch_into_shards(
    batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per shard, ending each with the document that reaches ``shard_tokens``."""
    buffered, remaining_tokens = [], shard_tokens
    for batch in batches:
        while len(batch):
            cumulative_tokens = np.cumsum(get_value_lengths(batch["token_ids"]) + 1)
            n_rows = min(
                np.searchsorted(cumulative_tokens, remaining_tokens) + 1, len(batch)
            )
            buffered.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_tokens = remaining_tokens - cumulative_tokens[n_rows - 1]
            if remaining_tokens <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_tokens = [], shard_tokens
    if buffered:
        yield pa.concat_batches(buffered)


def _build_shard_row(
    documents: pa.RecordBatch, eos_id: int, offset: int
) -> pa.RecordBatch:
    sizes = get_value_lengths(documents["token_ids"]).astype(np.int64)
    tokens = np.insert(
        documents["token_ids"].flatten().to_numpy(), np.cumsum(sizes), eos_id
    )
    matrix = WaveletMatrix.build(tokens)
    return pa.record_batch(
        {
            "offset": [offset],
            "n_tokens": [matrix.length],
            "doc_ids": to_list_array(documents["doc_id"], [0, len(sizes)]),
            "doc_sizes": [sizes + 1],
            "alphabet": [matrix.alphabet],
            "planes": [matrix.planes],
        }
    )


def _iter_shards(batch: pa.RecordBatch) -> Iterator[Shard]:
    for row in batch.to_struct_array():
        alphabet, sizes = (
            row[name].values.to_numpy() for name in ("alphabet", "doc_sizes")
        )
        matrix = WaveletMatrix(row["n_tokens"].as_py(), alphabet, row["planes"].as_py())
        yield Shard(
            row["start"].as_py(), row["doc_ids"].values, sizes_to_offsets(sizes), matrix
        )


class TokenShards:
    """Reader for the shards written by :func:`write_token_shards`."""

    def __init__(self, spark: SparkSession, path: str):
        shards = spark.read.schema(f"{SHARD_SCHEMA}, task int").parquet(
            f"{path}/shards"
        )
        task_offsets = spark.read.schema(TASK_OFFSETS_SCHEMA).parquet(f"{path}/starts")
        with_offsets = shards.join(task_offsets, "task")
        self._shards = with_offsets.withColumn(
            "start", F.col("task_start") + F.col("offset")
        )

    def _ask(
        self, query_fn: Callable[[Shard], dict], schema: str, shard_filter="true"
    ) -> DataFrame:
        def query_shards(batches):
            for shard in itertools.chain.from_iterable(map(_iter_shards, batches)):
                yield pa.record_batch(query_fn(shard))

        return self._shards.filter(shard_filter).mapInArrow(query_shards, schema)

    def documents(self, as_bytes: bool = False) -> DataFrame:
        """Return each ``doc_id`` with its ``start`` in the stream and ``token_ids``, including EOS.

        The ids are an array, or packed little-endian unsigned 32-bit integers with ``as_bytes``.
        """

        def unpack_documents(shard: Shard) -> dict:
            id_lists = to_list_array(shard.matrix.tokens(), shard.offsets)
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.offsets[:-1],
                "token_ids": pack_token_ids(id_lists) if as_bytes else id_lists,
            }

        ids_type = "binary" if as_bytes else "array<int>"
        return self._ask(
            unpack_documents, f"doc_id long, start long, token_ids {ids_type}"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token_id`` at each ``position``, omitting out-of-range positions."""
        requested = np.array(positions, np.int64)

        def lookup_tokens(shard: Shard) -> dict:
            matched_positions = requested[
                (requested >= shard.start)
                & (requested < shard.start + shard.matrix.length)
            ]
            return {
                "position": matched_positions,
                "token_id": shard.matrix.access(matched_positions - shard.start),
            }

        return self._ask(lookup_tokens, "position long, token_id int")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id``, omitting ids that never occur."""
        requested_ids = np.unique(np.array(token_ids, np.int32))

        def count_tokens(shard: Shard) -> dict:
            matched_ids = np.intersect1d(requested_ids, shard.matrix.alphabet)
            return {
                "token_id": matched_ids,
                "found": np.fromiter(map(shard.matrix.count, matched_ids), np.int64),
            }

        shard_counts = self._ask(count_tokens, "token_id int, found long")
        return shard_counts.groupBy("token_id").agg(F.sum("found").alias("occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each stream ``position`` of a token with its ``doc_id`` and document ``offset``."""

        def locate_token(shard: Shard) -> dict:
            positions = shard.matrix.occurrences(token_id)
            doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
            return {
                "position": shard.start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.offsets[doc_indices],
            }

        contains_token = F.array_contains("alphabet", token_id)
        return self._ask(
            locate_token, "position long, doc_id long, offset long", contains_token
        )


def write_token_shards(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = TOKENS_PER_SHARD,
) -> TokenShards:
    """Tokenize documents, append ``eos_id`` to each, and write to a new path in ``doc_id`` order.

    A null or empty text produces only the EOS token. Every row is written: null ids sort last, and
    rows with the same id are ordered by text hash. Documents are never split, so a long one can
    push a shard past ``shard_tokens``. Empty input gives an empty stream. Other columns are ignored.
    """
    spark = documents.sparkSession
    encode = LibraryEncoder(tokenizer_path)

    def build_shards(batches):
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], SLICE_BYTES)
        )
        tokenized = (
            pa.record_batch(
                {"doc_id": chunk["doc_id"], "token_ids": encode(chunk["text"])}
            )
            for chunk in chunks
        )
        offset = 0
        for shard in _rebatch_into_shards(tokenized, shard_tokens):
            row = _build_shard_row(shard, eos_id, offset)
            offset += row["n_tokens"][0].as_py()
            yield row

    # Break ties by source partition id so that duplicate rows can be spread across tasks.
    # Unlike a row number, the partition id is stable if the partition is recomputed.
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin"
    n_cores = spark.sparkContext.defaultParallelism
    total_bytes = F.sum(F.octet_length("text"))
    n_tasks = n_cores * math.ceil(
        (documents.agg(total_bytes).first()[0] or 1) / TASK_BYTES / n_cores
    )
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    shards = (
        texts.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(n_tasks, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", sanitize_text("text").alias("text"))
        .mapInArrow(build_shards, SHARD_SCHEMA)
        .withColumn("task", F.spark_partition_id())
    )
    with working_space(spark), limit_arrow_batch_size(spark):
        shards.write.option("maxRecordsPerFile", 1).parquet(
            f"{path}/shards", compression="zstd"
        )

    # The driver collects only one count per task, less than Spark's own per-task metadata.
    written_shards = spark.read.schema(shards.schema).parquet(f"{path}/shards")
    totals = (
        written_shards.groupBy("task")
        .agg(F.sum("n_tokens").alias("size"))
        .toArrow()
        .sort_by("task")
    )
    task_offsets = {
        "task": totals["task"],
        "task_start": sizes_to_offsets(totals["size"].to_numpy())[:-1],
    }
    manifest = spark.createDataFrame(pa.table(task_offsets), TASK_OFFSETS_SCHEMA)
    manifest.coalesce(1).write.parquet(f"{path}/starts")
    return TokenShards(spark, path)
