"""Sensor CSV uploads, which arrive in an inbox with one directory per store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetide import filesystem
from storetide.functions.columns import evaluate_once
from storetide.functions.names import escape_name
from storetide.functions.times import parse_timestamp
from storetide.session import configure_file_listing
from storetide.sinks.text_files import escape_leading_bom, write_files
from storetide.sources.locations import (
    is_side_file,
    format_receipt_stamp,
    receipt_time,
    with_location,
)

# The fields of a line, in order. Sensors never quote them.
FIELDS = ("mac", "first_seen", "last_seen", "power")
POWER_PATTERN = r"\A-?\d{1,9}\z"
FILES_PER_BATCH = 100_000


def land_uploads(uploads_df: DataFrame, inbox: str) -> None:
    """Write uploads from a table to the inbox, prefixing each file name with its receipt time."""
    text = escape_leading_bom(F.coalesce("body", F.lit("")))
    file_name = F.concat(
        format_receipt_stamp("received_at"), escape_name(F.col("file_path"))
    )
    path = F.concat_ws("/", escape_name(F.col("store")), file_name)
    write_files(uploads_df.select(path.alias("path"), text.alias("text")), inbox)


def stream_upload_lines(
    spark: SparkSession, inbox: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the lines of each upload once, skipping sidecar files.

    ``file_path`` is relative to the store's directory. Files are ingested regardless of age.
    """
    filesystem.ensure_directory(spark, inbox)
    configure_file_listing(spark)
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge="36500d",
        maxFilesPerTrigger=files_per_batch,
    )
    received_at = receipt_time().alias("received_at")
    lines_df = reader.text(inbox).select(F.col("value").alias("line"), received_at)
    return with_location(lines_df, inbox).filter(~is_side_file())


def parse_lines(lines_df: DataFrame, header_by_name: bool = False) -> DataFrame:
    """Parse each ``line``, adding a status and, if it is ``ok``, the typed fields.

    The status is ``bad_fields`` unless there are exactly four fields, and ``bad_time`` unless both
    timestamps parse. An invalid power value just becomes null. Blank lines and headers are dropped.
    A header is a line whose first field is ``mac`` and that is not a valid scan; with
    ``header_by_name``, only the first field is checked.
    """
    split_df = lines_df.select(
        "*", evaluate_once(fields=F.split("line", ",", len(FIELDS) + 1))
    )
    mac, first_seen, last_seen, power = (
        F.trim(F.get("fields", i)) for i in range(len(FIELDS))
    )
    typed_fields = evaluate_once(
        mac=F.nullif(mac, F.lit("")),
        first_seen=parse_timestamp(first_seen),
        last_seen=parse_timestamp(last_seen),
        power=F.when(power.rlike(POWER_PATTERN), power.try_cast("int")),
    )
    parsed_df = split_df.filter(F.trim("line") != "").select("*", typed_fields)
    status = (
        F.when(F.size("fields") != len(FIELDS), "bad_fields")
        .when(F.col("first_seen").isNull() | F.col("last_seen").isNull(), "bad_time")
        .otherwise("ok")
    )
    values = [F.when(status == "ok", F.col(field)).alias(field) for field in FIELDS]
    is_header = (mac == FIELDS[0]) & ((status != "ok") | header_by_name)
    return parsed_df.filter(~is_header).select(
        *lines_df.columns, status.alias("status"), *values
    )
