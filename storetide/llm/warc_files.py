"""Read and write ``.warc`` and ``.warc.gz`` files for exchange with crawlers and other tools."""

import gzip
import io
import itertools
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetide import filesystem
from storetide.llm.batches import limit_arrow_batch_size
from storetide.llm.web_archive import BLANK_LINE
from storetide.sinks.text_files import write_files

GZIP_MAGIC = b"\x1f\x8b"
RECORDS_PER_BATCH = 64
FILE_BYTES = 1 << 27


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield WARC records, delimited by Content-Length because a payload may contain any bytes."""
    while header := stream.readline():
        while not header.endswith(BLANK_LINE) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"not a WARC header: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(
                f"a WARC record is not of its stated length: {header[:200]!r}"
            )
        yield header + block + BLANK_LINE


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of WARC files into a binary ``record`` column.

    A malformed file fails the job. Each task loads one whole file at a time, as stored on disk, so
    files must be under 2 GB.
    """

    def parse_files(batches):
        for content in itertools.chain.from_iterable(
            batch["content"] for batch in batches
        ):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if stream.peek().startswith(GZIP_MAGIC):
                stream = gzip.open(stream)
            for records in itertools.batched(_iter_records(stream), RECORDS_PER_BATCH):
                yield pa.record_batch({"record": list(records)})

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(parse_files, "record binary")


def write_warc_files(
    records: DataFrame, path: str, compressed: bool = True, file_bytes: int = FILE_BYTES
) -> None:
    """Write a ``record`` column to a new directory of ``.warc.gz`` or uncompressed ``.warc`` files.

    Each record is compressed separately, as archive indexing and replay tools require. Files roll
    over after the record that reaches ``file_bytes``, and ``_SUCCESS`` is written last. Null
    records are skipped, empty input produces no WARC files, and other columns are ignored.
    """
    spark = records.sparkSession
    suffix = ".warc.gz" if compressed else ".warc"
    if filesystem.exists(spark, path):
        raise FileExistsError(path)

    def assign_to_files(batches):
        file_index = current_bytes = 0
        for batch in filter(len, batches):
            file_names, encoded_records = [], []
            for partition_id, record in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                if current_bytes >= file_bytes:
                    file_index, current_bytes = file_index + 1, 0
                file_names.append(f"part-{partition_id:05}-{file_index:03}{suffix}")
                encoded_records.append(
                    gzip.compress(record, 6, mtime=0) if compressed else record
                )
                current_bytes += len(encoded_records[-1])
            yield pa.record_batch({"path": file_names, "text": encoded_records})

    non_null_records = records.filter(F.col("record").isNotNull()).select(
        F.spark_partition_id(), "record"
    )
    with limit_arrow_batch_size(spark):
        write_files(
            non_null_records.mapInArrow(assign_to_files, "path string, text binary"),
            path,
        )
    filesystem.write_marker(spark, f"{path}/_SUCCESS", "")
