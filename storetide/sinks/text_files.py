"""Write text files to paths determined by the data.

Spark's built-in writers choose the file names and commit directories one by one. Users and sensors
exchange thousands of small files at a time under fixed names, so here each task writes its files
directly. Each write is atomic and idempotent, so task retries are safe.
"""

import itertools
import operator
import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetide import filesystem
from storetide.session import get_task_count

# Standard CSV: quotes are escaped by doubling and whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
BYTE_ORDER_MARK = "\ufeff"


def csv_line(*fields: Column | str) -> Column:
    """Format the fields as one CSV line with a trailing newline."""
    options = CSV_OPTIONS | {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
    return F.concat_ws("", F.to_csv(F.struct(*fields), options), F.lit("\n"))


def escape_leading_bom(text: Column) -> Column:
    """Prepend a newline if the text starts with a byte order mark, which readers would strip."""
    return F.when(
        text.startswith(BYTE_ORDER_MARK), F.concat(F.lit("\n"), text)
    ).otherwise(text)


def write_files(chunks_df: DataFrame, root: str) -> None:
    """Write each ``path`` under ``root`` as the concatenation of its ``text`` rows.

    A file's rows must be contiguous within one partition. They are streamed directly from the
    Arrow buffers, so the Python overhead is per file rather than per row.
    """
    fs_factory = filesystem.make_filesystem_factory(chunks_df.sparkSession, root)

    def split_by_path(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
        paths = pc.run_end_encode(batch["path"])
        texts = batch["text"].cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset :][
            [0, *paths.run_ends.to_pylist()]
        ]
        chunks = (data[start:end] for start, end in itertools.pairwise(bounds))
        return zip(paths.values.to_pylist(), chunks)

    def write_partition(batches):
        fs, base_path = fs_factory()
        chunks = itertools.chain.from_iterable(map(split_by_path, filter(len, batches)))
        temp_name = f".{uuid.uuid4().hex}.draft"
        current_dir = None
        for path, group in itertools.groupby(chunks, key=operator.itemgetter(0)):
            target_path = f"{base_path}/{path}"
            target_dir = posixpath.dirname(target_path)
            if target_dir != current_dir:
                fs.create_dir(current_dir := target_dir)
            temp_path = f"{target_dir}/{temp_name}"
            with fs.open_output_stream(temp_path, compression=None) as stream:
                for _, chunk in group:
                    stream.write(chunk)
            fs.move(temp_path, target_path)
        yield from ()

    binary_df = chunks_df.select("path", F.col("text").cast("binary"))
    binary_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def write_csv_files(files_df: DataFrame, lines_df: DataFrame, root: str) -> None:
    """Write one CSV file per row of ``files_df`` (path, header), even if it has no data lines.

    ``lines_df`` has path, text and position columns. Each file's lines are sorted by position.
    """
    headers_df = files_df.select("path", F.concat("header", F.lit("\n")).alias("text"))
    chunks_df = headers_df.withColumn("section", F.lit(0)).unionByName(
        lines_df.select("path", "text", "position", F.lit(1).alias("section")),
        allowMissingColumns=True,
    )
    sorted_df = chunks_df.repartition(
        get_task_count(files_df.sparkSession), "path"
    ).sortWithinPartitions("path", "section", F.col("position").asc_nulls_last())
    write_files(sorted_df, root)
