"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizer.json``.

The tokenizers library handles only normalisation and pre-tokenization, as configured in the file,
so that both use its Unicode tables. Merging and decoding are implemented here.
"""

import heapq
import itertools
import json
import re
from array import array
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storetide.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    pack_token_ids,
    get_value_lengths,
    sliced_udf,
    iter_slices,
)
from storetide.llm.columns import sanitize_text
from storetide.llm.wordwise import WordwiseEncoder

REMOVED_SYMBOL = -1
PIECE_CACHE_SIZE = 400_000
DECODE_SLICE_SIZE = 1 << 18
UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def merge_symbols(
    ids: Sequence[int],
    ranks: Mapping[tuple[int, int], int],
    merges: Sequence[tuple[int, int, int]],
) -> list[int]:
    """Apply (left, right, merged) BPE merge rules, lowest rank first, breaking ties left to right.

    Symbols are stored in a doubly linked list and candidate merges in a priority queue. Stale
    entries are skipped when popped, so merging n symbols takes O(n log n) time.
    """
    # The trailing sentinel serves both ends of the list, as index n and index -1.
    symbols = [*ids, REMOVED_SYMBOL]
    prev_links = list(range(-1, len(ids)))
    next_links = list(range(1, len(symbols)))
    pair_ranks = enumerate(map(ranks.get, itertools.pairwise(ids)))
    queue = [(rank, pos) for pos, rank in pair_ranks if rank is not None]
    heapq.heapify(queue)
    while queue:
        rank, pos = heapq.heappop(queue)
        left, right, merged = merges[rank]
        right_pos = next_links[pos]
        if symbols[pos] != left or symbols[right_pos] != right:
            continue
        prev_pos = prev_links[pos]
        next_pos = next_links[right_pos]
        symbols[pos], symbols[right_pos] = merged, REMOVED_SYMBOL
        next_links[pos], prev_links[next_pos] = next_pos, pos
        if (rank := ranks.get((symbols[prev_pos], merged))) is not None:
            heapq.heappush(queue, (rank, prev_pos))
        if (rank := ranks.get((merged, symbols[next_pos]))) is not None:
            heapq.heappush(queue, (rank, pos))
    return [symbol for symbol in symbols if symbol != REMOVED_SYMBOL]


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    token_options = UNSUPPORTED_TOKEN_OPTIONS + ("normalized",) * bool(
        definition["normalizer"]
    )
    unsupported = [option for option in UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in token_options
        if any(token[option] for token in added_tokens)
    ]
    if "merges" not in model or not definition["pre_tokenizer"] or unsupported:
        raise ValueError(
            f"expected a BPE tokenizer with a pre-tokenizer and without {unsupported}"
        )


class BytePairEncoder(WordwiseEncoder):
    """A BPE encoder that matches the tokenizers library's output, without adding special tokens."""

    def __init__(self, tokenizer_path: str):
        super().__init__(tokenizer_path)
        definition = json.loads(self.definition)
        _check_supported(definition)
        model = definition["model"]
        vocab = self._vocabulary = model["vocab"]
        self._suffix = model["end_of_word_suffix"] or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._ranks = {merge[:2]: rank for rank, merge in enumerate(self._merges)}
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        token_patterns = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(token_patterns) or '(?!)'})")
        self._pieces: dict[str, bytes] = {}

    def _encode_piece(self, piece: str) -> bytes:
        if (ids := self._pieces.get(piece)) is None:
            char_ids = map(
                self._vocabulary.get, [*piece[:-1], piece[-1] + self._suffix]
            )
            known_ids = [char_id for char_id in char_ids if char_id is not None]
            ids = array(
                "i", merge_symbols(known_ids, self._ranks, self._merges)
            ).tobytes()
            if len(self._pieces) < PIECE_CACHE_SIZE:
                self._pieces[piece] = ids
        return ids

    def encode_words(self, words: list[str]) -> pa.ListArray:
        normalizer = self.tokenizer.normalizer
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str

        def encode_segment(segment: str) -> bytes:
            if segment in self._added:
                return array("i", [self._added[segment]]).tobytes()
            pieces = pre_tokenize(
                normalizer.normalize_str(segment) if normalizer else segment
            )
            return b"".join([self._encode_piece(piece) for piece, _ in pieces])

        encoded_words = [
            b"".join(map(encode_segment, self._added_pattern.split(word)))
            for word in words
        ]
        ids = np.frombuffer(b"".join(encoded_words), np.int32)
        return to_list_array(
            ids, sizes_to_offsets(list(map(len, encoded_words))) // ids.itemsize
        )


class BytePairDecoder:
    """Decodes lists of token IDs to text by concatenating their vocabulary strings."""

    def __init__(self, tokenizer_path: str):
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokens, ids = zip(*tokenizer.get_vocab().items())
        self._strings = pa.array(tokens)
        self._ids = pa.array(ids, pa.int32())
        self._restorer = tokenizer.decoder

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        vocab_indices = pc.index_in(id_lists.flatten(), self._ids)
        offsets = sizes_to_offsets(get_value_lengths(id_lists))
        if vocab_indices.null_count:
            offsets = sizes_to_offsets(
                vocab_indices.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        tokens = to_list_array(self._strings.take(vocab_indices.drop_null()), offsets)
        if self._restorer is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            list(map(self._restorer.decode, tokens.to_pylist())), pa.string()
        )


def encode_text(tokenizer_path: str, text: Column | str = "text") -> Column:
    """Encode the full text as token IDs. Null and empty texts yield an empty array.

    Special tokens that appear literally in the text are encoded as such; none are added.
    """
    return sliced_udf(BytePairEncoder(tokenizer_path), "array<int>")(
        sanitize_text(text)
    )


def decode_token_ids(
    tokenizer_path: str, token_ids: Column | str = "token_ids"
) -> Column:
    """Decode token IDs to text, including special tokens. Null and unknown IDs are skipped.

    Tokens are joined with spaces unless the tokenizer file defines a decoder that restores the
    original bytes. A null or empty array yields an empty string.
    """
    return sliced_udf(BytePairDecoder(tokenizer_path), "string", DECODE_SLICE_SIZE)(
        token_ids
    )


def encode_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each input row, without a shuffle.

    Null or duplicate document IDs are passed through, and other columns are ignored.
    """
    encoded_df = documents.select(
        "doc_id", encode_text(tokenizer_path).alias("token_ids")
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


def round_trip_documents(
    documents: DataFrame, tokenizer_path: str, as_bytes: bool = False
) -> DataFrame:
    """Like :func:`encode_documents`, plus a ``decoded_text`` column showing what a model will see.

    Token IDs are returned as an array, or as little-endian uint32 bytes if ``as_bytes`` is set.
    Encoding and decoding share one Python worker per task, whereas chaining :func:`encode_text`
    and :func:`decode_token_ids` requires two.
    """
    encode = BytePairEncoder(tokenizer_path)
    decode = BytePairDecoder(tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        decoded_chunks = [
            decode(ids[row_slice]) for row_slice in iter_slices(ids, DECODE_SLICE_SIZE)
        ]
        columns = {
            "token_ids": pack_token_ids(ids) if as_bytes else ids,
            "n_tokens": get_value_lengths(ids).astype(np.int64),
            "decoded_text": pa.concat_arrays(decoded_chunks),
        }
        return pa.record_batch(columns).to_struct_array()

    ids_type = "binary" if as_bytes else "array<int>"
    result_schema = (
        f"struct<token_ids: {ids_type}, n_tokens: long, decoded_text: string>"
    )
    result_col = sliced_udf(encode_and_decode, result_schema)(sanitize_text("text"))
    return documents.select("doc_id", result_col.alias("both")).select(
        "doc_id", "both.*"
    )
