"""Visits stored as text in ``ROOT/STORE/dt=DATE/NAME.csv``, alongside sidecar files."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetide import filesystem
from storetide.functions.columns import evaluate_once
from storetide.functions.names import escape_name, to_path_segment
from storetide.functions.times import parse_date
from storetide.sinks.text_files import (
    CSV_OPTIONS,
    csv_line,
    escape_leading_bom,
    write_files,
)
from storetide.sources.locations import (
    SIDE_FILE_SUFFIX,
    is_side_file,
    with_location_from_path,
)
from storetide.sources.text_files import list_files, read_records

FIELDS = ("mac", "first_seen", "last_seen", "power")
# The character that ``from_csv`` treats as a line separator.
PARSER_LINE_END = "\uffff"


def write_visit_folders(history_df: DataFrame, root: str) -> None:
    """Write visit history as CSV partitioned by store and date, including sidecar files.

    Each file keeps its name, prefixed with the ID of the Spark partition that wrote it, because
    a very large directory is split across tasks and written in several parts.
    """
    stem = F.regexp_replace(
        F.substring_index("file_path", "/", -1), r"\.csv(\.metadata)?\z", ""
    )
    suffix = F.when(is_side_file(), f".csv.{SIDE_FILE_SUFFIX}").otherwise(".csv")
    sorted_df = (
        history_df.select(
            "store",
            "dt",
            *FIELDS,
            F.concat(to_path_segment(stem), suffix).alias("name"),
        )
        .hint("rebalance", "store", "dt")
        .sortWithinPartitions("store", "dt", "name")
    )
    day = F.col("dt").cast("string")
    path = F.format_string(
        "%s/dt=%s/%d-%s",
        escape_name(F.col("store")),
        day,
        F.spark_partition_id(),
        "name",
    )
    text = escape_leading_bom(csv_line(*FIELDS))
    write_files(sorted_df.select(path.alias("path"), text.alias("text")), root)


def list_store_folders(spark: SparkSession, root: str) -> list[str]:
    """List the store directory names, excluding those that Spark treats as hidden."""
    return sorted(
        name for name in filesystem.list_child_names(spark, root) if name[0] not in "._"
    )


def _parse_csv_records(records_df: DataFrame) -> DataFrame:
    """Replace each CSV ``record`` with its fields, preserving their values verbatim."""
    line_end = F.lit(PARSER_LINE_END)
    placeholder = F.lit(f"<{uuid.uuid4().hex}>")
    # Prepend an empty field so the parser does not strip a byte order mark before a MAC address.
    line = F.concat(F.lit(","), F.replace("record", line_end, placeholder))
    schema = ", ".join(f"{field} string" for field in ("padding", *FIELDS))
    # Use a null marker that never occurs in the data to tell a quoted empty MAC from a missing one.
    parsed = F.from_csv(line, schema, CSV_OPTIONS | {"nullValue": uuid.uuid4().hex})
    fields = {
        name: F.replace(f"parsed.{name}", placeholder, line_end) for name in FIELDS
    }
    parsed_df = records_df.select("*", evaluate_once(parsed=parsed))
    return parsed_df.withColumns(fields).drop("record", "parsed")


def read_visit_folders(
    spark: SparkSession, root: str, folders: Iterable[str] = ()
) -> DataFrame:
    """Read ``folders`` from :func:`list_store_folders` (all by default) as ``visit_history`` rows.

    Store and date come from the directory names, and sidecar files are never opened. Header lines
    are returned as ordinary rows, which the caller must identify.
    """
    filesystem.ensure_directory(spark, root)
    files_df = list_files(spark, root, folders).filter(~is_side_file("path"))
    source_cols = evaluate_once(
        dt=parse_date(F.regexp_extract("file_path", r"\Adt=([^/]*)/", 1)),
        file_path=F.concat_ws("/", "store", "file_path"),
    )
    blocks_df = with_location_from_path(read_records(files_df, root), "path").select(
        "store", "records", source_cols
    )
    records_df = blocks_df.select(
        "store", "dt", "file_path", F.explode("records").alias("record")
    )
    return _parse_csv_records(records_df).select(
        "store",
        "dt",
        "mac",
        "first_seen",
        "last_seen",
        F.trim("power").try_cast("int").alias("power"),
        "file_path",
    )
