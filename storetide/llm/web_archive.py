"""A content-addressed archive of WARC records (ISO 28500).

    PATH/payloads/   deduplicated payloads, keyed by SHA-256 digest
    PATH/headers/    the exact WARC and HTTP headers of each record, and its payload's digest

Records are reconstructed by joining the two tables on the digest. Headers are written last, so
their presence marks the archive as complete.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storetide.functions.columns import evaluate_once
from storetide.operators.skew import join_aggregate
from storetide.session import materialize, working_space

PAYLOAD_SCHEMA = "digest string, payload binary"
HEADER_SCHEMA = "digest string, headers binary, holds_payload boolean"
MIN_REVISIT_BYTES = 100

# Values defined by the WARC 1.1 and HTTP specifications.
CRLF = "\r\n"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"

PAGE_URN_PREFIX = "<urn:storetide:page:"
DEFAULT_CAPTURE_TIME = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)


def _digest(payload: Column | str) -> Column:
    return F.sha2(payload, 256)


def _build_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialize header lines and the terminating blank line to bytes, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(CRLF, F.lit(first_line), *lines, F.lit(CRLF)).cast("binary")


def _blank_line_end(data: Column, start: Column) -> Column:
    """Return the offset after the first blank line from ``start``, or ``start`` if not found."""
    # In Latin-1 each byte is one character, so text offsets are byte offsets.
    position = F.position(
        F.lit(BLANK_LINE.decode()), F.decode(data, "ISO-8859-1"), start + 1
    )
    return F.when(position > 0, position - 1 + len(BLANK_LINE)).otherwise(start)


def extract_header_field(name: str, headers_col: str = "headers") -> Column:
    """Return the value of a WARC header field, or null if it is missing or empty."""
    warc_header = F.substring_index(
        F.col(headers_col).cast("string"), BLANK_LINE.decode(), 1
    )
    return F.nullif(
        F.regexp_extract(warc_header, rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1), F.lit("")
    )


def extract_page_id(record_id: Column) -> Column:
    """Return the page id from a record id generated by :func:`archive_pages`, or null."""
    return F.regexp_extract(record_id, rf"^{PAGE_URN_PREFIX}(-?\d+):", 1).try_cast(
        "long"
    )


def _write_archive(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write payloads deduplicated by content, then headers. Raise on a digest collision."""
    unique_payloads = payloads.distinct().select(
        _digest("payload").alias("digest"), "payload"
    )
    unique_payloads.write.parquet(f"{path}/payloads", compression="zstd")
    stored_payloads = payloads.sparkSession.read.schema(PAYLOAD_SCHEMA).parquet(
        f"{path}/payloads"
    )
    if (
        collision := stored_payloads.groupBy("digest")
        .count()
        .filter(F.col("count") > 1)
        .first()
    ):
        raise ValueError(f"different payloads have the digest {collision['digest']}")
    headers.write.parquet(f"{path}/headers", compression="zstd")


def _build_page_headers(
    pages: DataFrame, captured_at: datetime.datetime, min_bytes: int
) -> DataFrame:
    """Build headers from ``page_id``, ``record_id``, ``uri``, ``digest`` and ``size`` columns."""
    first_page = F.min(
        F.struct(F.col("page_id").isNull(), "page_id", "record_id", "uri")
    )
    eligible_by_digest = pages.filter(F.col("size") >= min_bytes).groupBy("digest")
    originals = eligible_by_digest.agg(
        first_page.alias("original"), F.count("*").alias("copies")
    )
    pages = join_aggregate(
        pages, originals.filter(F.col("copies") > 1), ["digest"], "left"
    )

    is_revisit = F.col("copies").isNotNull() & ~F.col("original.page_id").eqNullSafe(
        F.col("page_id")
    )
    capture_date = F.lit(f"{captured_at.astimezone(datetime.UTC):%Y-%m-%dT%H:%M:%SZ}")
    http_header = _build_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("size"),
        },
    )
    warc_header = _build_header_block(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": F.col("record_id"),
            "WARC-Date": capture_date,
            "WARC-Target-URI": F.col("uri"),
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
            "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.uri")),
            "WARC-Refers-To-Date": F.when(is_revisit, capture_date),
            "Content-Type": F.lit(HTTP_RESPONSE_CONTENT_TYPE),
            "Content-Length": F.length(http_header)
            + F.when(is_revisit, 0).otherwise(F.col("size")),
        },
    )
    headers = F.concat(warc_header, http_header).alias("headers")
    return pages.select("digest", headers, (~is_revisit).alias("holds_payload"))


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime.datetime = DEFAULT_CAPTURE_TIME,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to a new archive.

    For duplicate payloads of at least ``min_revisit_bytes``, the page with the smallest id becomes
    a response record and the others become revisit records. Rows tied on that id are all
    responses, and null ids sort last. Null HTML becomes an empty payload and a null URL becomes
    ``about:blank``. Line breaks in URLs are percent-encoded. Empty input produces an empty archive,
    and extra columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    uri = F.coalesce("url", F.lit("about:blank"))
    uri = F.replace(
        F.replace(uri, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    record_id = F.format_string(
        f"{PAGE_URN_PREFIX}%s:%016x>", "page_id", F.xxhash64("url", "html")
    )
    page_metadata = pages.select(
        "page_id",
        record_id.alias("record_id"),
        uri.alias("uri"),
        _digest(payload).alias("digest"),
        F.length(payload).alias("size"),
    )
    with working_space(pages.sparkSession):
        headers = _build_page_headers(
            materialize(page_metadata), captured_at, min_revisit_bytes
        )
        _write_archive(headers, pages.select(payload.alias("payload")), path)


def archive_records(records: DataFrame, path: str) -> None:
    """Write existing WARC records from a binary ``record`` column to a new archive.

    The payload is the message body for HTTP records, and the whole content block otherwise. Null
    records are skipped. A record that does not end in a blank line fails the job.
    """
    record = F.col("record")
    valid_size = F.when(
        F.endswith(record, F.lit(BLANK_LINE)), F.length(record) - len(BLANK_LINE)
    )
    size = valid_size.otherwise(
        F.raise_error("a WARC record does not end in a blank line")
    )
    content = F.col("content")
    warc_end = _blank_line_end(content, F.lit(0))
    is_http = extract_header_field("Content-Type", "content").startswith(
        "application/http"
    )
    payload_offset = F.when(is_http, _blank_line_end(content, warc_end)).otherwise(
        warc_end
    )
    parsed = (
        records.filter(record.isNotNull())
        .select(evaluate_once(content=F.substring(record, 1, size)))
        .select("content", evaluate_once(cut=payload_offset))
        .select(
            F.substring(content, 1, "cut").alias("headers"),
            F.substr(content, F.col("cut") + 1).alias("payload"),
        )
    )
    digest = _digest("payload").alias("digest")
    holds_payload = F.lit(True).alias("holds_payload")
    with working_space(records.sparkSession):
        _write_archive(
            parsed.select(digest, "headers", holds_payload),
            parsed.select("payload"),
            path,
        )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``headers``, full ``payload``, ``digest`` and exact ``record`` bytes.

    For revisit records, ``payload`` is the referenced payload, which ``record`` does not include.
    Digests are verified on read, and a corrupt or missing payload fails the job.
    """
    headers = spark.read.schema(HEADER_SCHEMA).parquet(f"{path}/headers")
    payloads = spark.read.schema(PAYLOAD_SCHEMA).parquet(f"{path}/payloads")
    valid_payloads = payloads.filter(_digest("payload") == F.col("digest"))
    payload_error = F.raise_error(
        F.concat(F.lit("damaged or missing payload "), "digest")
    )
    joined = headers.join(valid_payloads, "digest", "left")
    resolved = joined.withColumn("payload", F.coalesce("payload", payload_error))
    inline_payload = F.when(F.col("holds_payload"), F.col("payload")).otherwise(
        F.lit(b"")
    )
    record = F.concat("headers", inline_payload, F.lit(BLANK_LINE))
    return resolved.select("headers", "payload", "digest", record.alias("record"))
