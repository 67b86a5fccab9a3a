"""Test web archive revisit references, lossless round trips and corruption detection.

All pages and records, including the malicious ones, are synthetic test data.
"""

import gzip
import hashlib
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from storetide.llm import queries
from storetide.llm.warc_files import read_warc_files, write_warc_files
from storetide.llm.web_archive import (
    archive_pages,
    archive_records,
    extract_header_field,
    read_archive,
)
from tests.llm.corpus import generate_prose, read_sample_rows
from tests.support import sort_rows, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
EMBEDDED_WARC_HEADERS = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n" * 3
)
EDGE_CASE_PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", "x" * 100)
        for page_id in (10, 9, -3, 200)
    ),
    *((page_id, "http://example.org/short", "x" * 99) for page_id in (20, 21)),
    *((page_id, "http://example.org/é", "é" * 50) for page_id in (30, 31, None)),
    *(
        (40, None, None),
        (41, "", ""),
        (42, "http://a\r\nWARC-Refers-To: <x>\r\n\r\n", EMBEDDED_WARC_HEADERS),
    ),
    *((50, "http://example.org/", generate_prose(1, 99)),) * 2,
    *(
        (51, None, generate_prose(1, 99)),
        (60, None, generate_prose(2, 200_000)),
        (None, None, generate_prose(3, 99)),
    ),
]


def expected_page_rows(pages: list[tuple]) -> list[tuple]:
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = min(
            (i for i, _, other in pages if other == html and i is not None),
            default=None,
        )
        is_revisit = len(payload) >= 100 and page_id != canonical_id
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_reference,
            )
        )
    return sort_rows(expected)


def record(warc_type: bytes, content_type: bytes, block: bytes) -> bytes:
    headers = b"WARC-Type: %b\r\ncontent-type:  %b\r\nX-Odd: \xff" % (
        warc_type,
        content_type,
    )
    return b"WARC/1.0\r\n%b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_pages_round_trip_as_response_or_revisit_records(spark, table, tmp_path, pages):
    table(PAGES_SCHEMA, pages).write.parquet(f"{tmp_path}/pages.parquet")
    assert collect_sorted_rows(
        queries.web_archive_round_trip(spark, str(tmp_path))
    ) == expected_page_rows(pages)


def test_sample_pages_round_trip(spark, medium_data):
    pages = read_sample_rows(medium_data, "pages", "page_id", "url", "html")
    assert collect_sorted_rows(
        queries.web_archive_round_trip(spark, medium_data)
    ) == expected_page_rows(pages)


def test_payloads_are_deduplicated_and_records_are_valid_warc(spark, table, tmp_path):
    archive_pages(table(PAGES_SCHEMA, EDGE_CASE_PAGES), f"{tmp_path}/archive")
    stored_payloads = pq.read_table(tmp_path / "archive/payloads")[
        "payload"
    ].to_pylist()
    assert sorted(stored_payloads) == sorted(
        {(html or "").encode() for _, _, html in EDGE_CASE_PAGES}
    )

    records_df = read_archive(spark, f"{tmp_path}/archive")
    write_warc_files(records_df, f"{tmp_path}/files")
    assert collect_sorted_rows(
        read_warc_files(spark, f"{tmp_path}/files")
    ) == collect_sorted_rows(records_df, "record")
    record_ids, referenced_ids = (
        set(collect_sorted_rows(records_df, extract_header_field(name)))
        for name in ("WARC-Record-ID", "WARC-Refers-To")
    )
    assert len(referenced_ids) == 4 and referenced_ids - record_ids == {(None,)}


def test_external_records_are_restored_byte_for_byte(spark, tmp_path):
    image = bytes(range(256)) + b"\r\n\r\n\x00"
    records = [
        record(b"warcinfo", b"application/warc-fields", b"software: none\r\n\r\nmore"),
        record(
            b"response",
            b"application/http",
            b"HTTP/1.1 200 OK\r\nAge: 1\r\n\r\n" + image,
        ),
        record(
            b"response",
            b"application/http",
            b"HTTP/1.1 200 OK\r\nAge: 2\r\n\r\n" + image,
        ),
        record(b"resource", b"image/png", image),
        record(b"request", b"application/http", b"GET / cut short"),
        record(b"metadata", b"text/plain", b""),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "in/b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[2:])))
    archive_records(read_warc_files(spark, f"{tmp_path}/in"), f"{tmp_path}/archive")
    restored = collect_sorted_rows(read_archive(spark, f"{tmp_path}/archive"), "record")
    assert restored == sort_rows((raw_record,) for raw_record in records)
    assert pq.read_table(tmp_path / "archive/payloads").num_rows == 4


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    records = [
        record(b"resource", b"text/plain", generate_prose(seed, 50).encode())
        for seed in range(30)
    ]
    records_df = spark.createDataFrame(
        [(None,), *zip(records)], "record binary"
    ).repartition(3)
    write_warc_files(records_df, f"{tmp_path}/files", file_bytes=1000)
    files = list(tmp_path.glob("files/*.warc.gz"))
    members = []
    for remaining in (file.read_bytes() for file in files):
        while remaining:
            decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert sorted(members) == sorted(records)
    assert max(file.stat().st_size for file in files) < 1500
    with pytest.raises(FileExistsError):
        write_warc_files(records_df, f"{tmp_path}/files")


@pytest.mark.parametrize("count", [0, 5])
def test_uncompressed_files_round_trip(spark, tmp_path, count):
    rows = [(record(b"resource", b"text/plain", b"%d" % i),) for i in range(count)]
    records_df = spark.createDataFrame(rows, "record binary")
    write_warc_files(records_df, f"{tmp_path}/files", compressed=False)
    assert collect_sorted_rows(read_warc_files(spark, f"{tmp_path}/files")) == rows


def test_corrupt_payload_raises_error(spark, table, tmp_path):
    archive_pages(
        table(PAGES_SCHEMA, [(1, "http://example.org/", "intact")]), f"{tmp_path}/good"
    )
    spark.read.parquet(f"{tmp_path}/good/headers").write.parquet(
        f"{tmp_path}/bad/headers"
    )
    # The payload is corrupted on purpose.
    corrupt_data = {
        "digest": [hashlib.sha256(b"intact").hexdigest()],
        "payload": [b"intacT"],
    }
    pq.write_table(pa.table(corrupt_data), tmp_path / "bad/payloads")
    with pytest.raises(Exception, match="damaged or missing payload"):
        read_archive(spark, f"{tmp_path}/bad").collect()


def test_truncated_file_raises_error(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(record(b"resource", b"text/plain", b"whole")[:-6])
    with pytest.raises(Exception, match="not of its stated length"):
        read_warc_files(spark, str(tmp_path)).collect()
