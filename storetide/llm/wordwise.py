"""Tokenize each distinct word once and assemble each text's token ids from the cached results."""

import functools
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from storetide.llm.batches import (
    TokenizedTexts,
    to_list_array,
    iter_slices,
    split_words,
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())
WORD_CACHE_SIZE = 1_000_000
BYTES_PER_CALL = 1 << 12
# ASCII punctuation, excluding characters used in contractions and special tokens.
TRAILING_PUNCTUATION = "".join(
    char for char in string.punctuation if char not in "'<|>"
)
# Western European letters, none of which has context-dependent normalization.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Normalize words such as ``Shop,`` to ``shop ,`` to reduce the number of distinct words."""
    stems = pc.ascii_rtrim(words, TRAILING_PUNCTUATION)
    suffixes = pc.utf8_ltrim(words, LETTERS)
    normalized = pc.binary_join_element_wise(pc.utf8_lower(stems), suffixes, " ")
    return pc.if_else(
        pc.equal(pc.ascii_rtrim(suffixes, TRAILING_PUNCTUATION), ""), normalized, words
    )


def _assemble_token_ids(
    texts: TokenizedTexts, ids_by_word: pa.ListArray
) -> pa.ListArray:
    ordered_ids = ids_by_word.take(texts.codes)
    return to_list_array(
        ordered_ids.values, ordered_ids.offsets.to_numpy()[texts.offsets]
    )


class WordwiseEncoder:
    """Encodes texts as lists of token ids. Subclasses implement :meth:`encode_words`.

    Words can be encoded independently only if the tokenizer discards whitespace. Otherwise, the
    whole text is passed as a single word.
    """

    def __init__(self, tokenizer_path: str):
        self.definition = Path(tokenizer_path).read_text("utf-8")
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    @functools.cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, loaded lazily by the task that uses it."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def library_ids(self, text: str) -> list[int]:
        """Encode a text directly with the ``tokenizers`` library."""
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    @property
    def added_tokens(self) -> dict[int, str]:
        """The text of each added token by id. These are matched before pre-tokenization."""
        tokens_by_id = self.tokenizer.get_added_tokens_decoder()
        return {token_id: token.content for token_id, token in tokens_by_id.items()}

    @functools.cached_property
    def discards_white_space(self) -> bool:
        """Whether whitespace only separates words and is never part of a token."""
        added_tokens_unspaced = all(
            len(token.split()) == 1 for token in self.added_tokens.values()
        )
        return added_tokens_unspaced and not self.library_ids(string.whitespace)

    @functools.cached_property
    def _respells(self) -> bool:
        """Whether the tokenizer itself ignores case and splits off trailing punctuation."""
        word_chars = LETTERS + TRAILING_PUNCTUATION
        added_tokens_safe = all(
            token.strip(word_chars) for token in self.added_tokens.values()
        )
        probes = [
            2 * letter + char for letter in LETTERS for char in TRAILING_PUNCTUATION
        ]
        original, normalized = (
            " ".join(words) for words in (probes, _normalize_words(probes).to_pylist())
        )
        return added_tokens_safe and self.library_ids(original) == self.library_ids(
            normalized
        )

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word."""
        raise NotImplementedError

    def _encoded(self, words: pa.Array) -> list[pa.ListArray]:
        batches = (
            words[rows].to_numpy(zero_copy_only=False)
            for rows in iter_slices(words, BYTES_PER_CALL)
        )
        return [self.encode_words(batch.tolist()) for batch in batches]

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct words, encoding and caching any misses."""
        if len(self._words) > WORD_CACHE_SIZE:
            # Keep the oldest entries, since frequent words tend to be cached first.
            self._words, self._ids = (
                self._words[:WORD_CACHE_SIZE],
                self._ids[:WORD_CACHE_SIZE],
            )
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, *self._encoded(uncached_words)])
        return cache_indices

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if not self.discards_white_space:
            return pa.concat_arrays(self._encoded(texts))
        words = split_words(texts.cast(pa.string()))
        word_parts = split_words(
            _normalize_words(words.vocabulary) if self._respells else words.vocabulary
        )
        cache_indices = self._places(word_parts.vocabulary)
        return _assemble_token_ids(
            words, _assemble_token_ids(word_parts, self._ids.take(cache_indices))
        )
