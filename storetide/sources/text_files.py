"""Distributed listing and reading of directory trees with many small text files.

Spark's built-in readers collect the full file listing on the driver and create a parser per file,
which costs far more than reading a few lines. Here the listing is an ordinary DataFrame.
"""

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetide import filesystem
from storetide.session import get_task_count
from storetide.sinks.text_files import BYTE_ORDER_MARK

# The paths that Spark's readers treat as hidden.
HIDDEN_PATH_PATTERN = r"(?:\A|/)(?:\.|_[^=/]*+(?!=))|\._COPYING_(?:/|\z)"
# Compression formats that only Hadoop can open. Gzip, bzip2 and Zstandard files are supported.
HADOOP_CODEC_SUFFIXES = (".deflate", ".lz4", ".snappy")
BLOCK_BYTES = 64 << 10
BATCH_BYTES = 1 << 20
FIELD_PATTERN = rb'(?:"(?:[^"]++|"")*+"?)?+[^,\n]*+'
# Matches a CSV record after a newline. Quoted fields may span multiple lines.
RECORD_PATTERN = re.compile(rb"\n(%b(?:,%b)*+)" % (FIELD_PATTERN, FIELD_PATTERN))


def list_files(
    spark: SparkSession, root: str, folders: Iterable[str] = ()
) -> DataFrame:
    """List the ``path`` (relative to ``root``) and ``size`` of each non-hidden file.

    If ``folders`` is given, only those directories are listed.
    """
    fs_factory = filesystem.make_filesystem_factory(spark, root)
    selected = list(folders)

    def list_root(_):
        fs, base_path = fs_factory()
        names = selected or [
            entry.base_name for entry in fs.get_file_info(FileSelector(base_path))
        ]
        yield pa.record_batch({"name": pa.array(names, pa.string())})

    def list_folders(batches):
        fs, base_path = fs_factory()
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            entries = [top_entry := fs.get_file_info(f"{base_path}/{name}")]
            if not top_entry.is_file:
                entries = fs.get_file_info(FileSelector(top_entry.path, recursive=True))
            if files := [entry for entry in entries if entry.is_file]:
                paths = [
                    name + entry.path.removeprefix(top_entry.path) for entry in files
                ]
                yield pa.record_batch(
                    {"path": paths, "size": [entry.size for entry in files]}
                )

    names_df = spark.range(1, numPartitions=1).mapInArrow(list_root, "name string")
    partitioned_df = names_df.filter(~F.col("name").rlike(r"\A[._]")).repartition(
        get_task_count(spark), "name"
    )
    listed = partitioned_df.mapInArrow(list_folders, "path string, size bigint")
    return listed.filter(~F.col("path").rlike(HIDDEN_PATH_PATTERN))


def read_records(listed: DataFrame, root: str) -> DataFrame:
    """Read the raw CSV ``records`` of the files from :func:`list_files`, with their ``path``.

    Each file is streamed and produces one row per block. Small files in the same directory are
    read together for disk locality, while larger files are distributed across tasks individually.
    """
    fs_factory = filesystem.make_filesystem_factory(listed.sparkSession, root)

    def read_blocks(stream: pa.NativeFile) -> Iterator[list[bytes]]:
        text = stream.read(BLOCK_BYTES).removeprefix(BYTE_ORDER_MARK.encode())
        while text:
            records = (
                RECORD_PATTERN.findall(b"\n" + text)
                if b'"' in text
                else text.split(b"\n")
            )
            if text := stream.read(max(BLOCK_BYTES, len(records[-1]))):
                text = records.pop() + text
            yield records

    def read_partition(batches):
        fs, base_path = fs_factory()
        schema = pa.schema({"path": pa.string(), "records": pa.list_(pa.binary())})
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            if path.endswith(HADOOP_CODEC_SUFFIXES):
                raise ValueError(f"unpack {path} first, or compress it with gzip")
            with fs.open_input_stream(f"{base_path}/{path}") as stream:
                for records in read_blocks(stream):
                    rows.append({"path": path, "records": records})
                    buffered_bytes += len(records) + sum(map(len, records))
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    top_dir = F.substring_index("path", "/", 1)
    partition_key = F.when(F.col("size") > BLOCK_BYTES, F.col("path")).otherwise(
        top_dir
    )
    partitioned_df = listed.repartition(
        get_task_count(listed.sparkSession), partition_key
    )
    blocks_df = partitioned_df.mapInArrow(
        read_partition, "path string, records array<binary>"
    )
    return blocks_df.withColumn(
        "records", F.array_remove(F.col("records").cast("array<string>"), "")
    )
