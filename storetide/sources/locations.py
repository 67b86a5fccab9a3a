"""Derive row metadata from file paths in a ``ROOT/STORE/...`` directory tree."""

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetide import filesystem
from storetide.functions.columns import evaluate_once
from storetide.functions.names import NAME_SEPARATOR_PATTERN, unescape_name
from storetide.functions.times import epoch_micros, from_epoch_micros

# Sidecar files hold metadata for an adjacent data file and contain no scans or visits.
SIDE_FILE_SUFFIX = "metadata"
# Files received before they were written here carry the original receipt time in their name, as
# wall-clock microseconds since 1970.
RECEIPT_STAMP_PATTERN = r"received=(-?\d+)_"


def is_side_file(path: Column | str = "file_path") -> Column:
    """Return whether the path refers to a sidecar file."""
    return F.endswith(path, F.lit(SIDE_FILE_SUFFIX))


def format_receipt_stamp(received_at: Column | str) -> Column:
    """Format the prefix that :func:`receipt_time` parses from file names in a store's directory."""
    return F.format_string("received=%d_", epoch_micros(received_at))


def receipt_time() -> Column:
    """Return the source file's receipt time from its path, or else its modification time."""
    micros = F.regexp_extract(
        "_metadata.file_path", f"/{RECEIPT_STAMP_PATTERN}", 1
    ).try_cast("long")
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return F.coalesce(from_epoch_micros(micros), modified_at)


def with_location(df: DataFrame, root: str) -> DataFrame:
    """Add ``store`` and the store-relative ``file_path`` to rows read from under ``root``."""
    root_path = urlsplit(
        filesystem.qualify_path(df.sparkSession, root), allow_fragments=False
    ).path
    depth = len([segment for segment in root_path.split("/") if segment])
    prefix_pattern = rf"\A\w+:(?://[^/]*+)?(?:/[^/]++){{{depth}}}/"
    encoded_path = F.split("_metadata.file_path", prefix_pattern, 2)[1]
    return with_location_from_path(
        df, F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    )


def with_location_from_path(df: DataFrame, relative_path: Column | str) -> DataFrame:
    """Add the same columns as :func:`with_location`, given a file path relative to the root."""
    parts = F.split(
        relative_path, f"(?:{NAME_SEPARATOR_PATTERN})(?:{RECEIPT_STAMP_PATTERN})?", 2
    )
    split_df = df.select("*", evaluate_once(parts=parts))
    store, file_path = (unescape_name(F.get("parts", i)) for i in (0, 1))
    return split_df.select(*df.columns, evaluate_once(store=store, file_path=file_path))
