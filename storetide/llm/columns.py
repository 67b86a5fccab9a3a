"""Column expressions for documents, which are rows with ``doc_id`` and ``text`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are split on ASCII whitespace, which is all that Java's \s matches. Terms are extracted from
# lowercased text and are also split on ASCII punctuation and control characters.
WORD_PATTERN = r"\S+"
_SEPARATORS = (*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80))
# Java uses a lookup table for individual characters, which is several times faster than range checks.
TERM_PATTERN = "[^" + "".join(rf"\x{code:02X}" for code in _SEPARATORS) + "]+"


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def extract_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace, preserving case and punctuation."""
    # Splitting on a single character is about twice as fast as matching each word.
    normalized = F.regexp_replace(sanitize_text(text), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(normalized, " "), "")


def document_key() -> Column:
    """Build a join key that distinguishes documents even when IDs are null or duplicated."""
    # Keep this field nullable to match the stored schema; otherwise joins add a cast and an extra shuffle.
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    return F.struct("doc_id", text_hash.alias("text_hash"))


def find_positions(values: Column, predicate) -> Column:
    """Return the zero-based positions where ``predicate(value, position)`` is true."""
    return F.array_compact(
        F.transform(values, lambda value, pos: F.when(predicate(value, pos), pos))
    )
