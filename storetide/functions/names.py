"""Sanitize and escape free text for use in file and directory names.

Store, campaign and upload names are untrusted input. They may be empty or very long, or contain
slashes, ``..`` or a prefix that hides a file from Spark, so they must never be used raw in a path.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9_-]{0,79}\z"
MAX_SEGMENT_LENGTH = 200
# Matches a slash between two escaped names, but not one between the segments of a long name.
NAME_SEPARATOR_PATTERN = r"(?<!@)/|/(?!@)"


def to_path_segment(text: Column) -> Column:
    """Convert any string, including null, to a short, safe path segment.

    Safe names are unchanged. Others become a readable slug plus a hash of the full text, so
    different names never share a directory.
    """
    slug = F.regexp_replace(
        F.regexp_replace(text, r"[^A-Za-z0-9]+", "-"), r"\A-|-\z", ""
    )
    digest = F.substring(F.sha2(text, 256), 1, 32)
    return (
        F.when(text.isNull(), "~unnamed")
        .when(text.rlike(SAFE_NAME_PATTERN), text)
        .otherwise(F.concat(F.substring(slug, 1, 40), F.lit("~"), digest))
    )


def escape_name(text: Column) -> Column:
    """Percent-encode a name so that :func:`unescape_name` can restore it.

    Empty or hidden names are prefixed with ``~``. Names too long for a file system are split into
    segments joined by ``@/@``. Dots are preserved only in the CSV suffixes, since Spark would
    infer a compression codec from other extensions.
    """
    encoded = F.replace(F.url_encode(text), F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    encoded = F.regexp_replace(
        encoded, r"\.(?!(?:csv|metadata|csv\.metadata)\z)", "%2E"
    )
    prefixed = F.regexp_replace(encoded, r"\A(?=[_.]|\z)", "~")
    return F.regexp_replace(prefixed, rf"(.{{{MAX_SEGMENT_LENGTH}}})(?=.)", "$1@/@")


def unescape_name(name: Column) -> Column:
    """Decode an escaped name. Ordinary names pass through unchanged."""
    encoded = F.regexp_replace(name, r"\A~|@/@", "")
    return F.coalesce(
        F.try_url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))), name
    )
