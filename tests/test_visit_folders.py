"""Tests for reading directory trees with many small CSV files."""

import gzip
import itertools

import pytest
from pyspark.sql import functions as F

from storetide.sources import text_files
from storetide.sources.visit_folders import FIELDS, read_visit_folders
from tests.support import collect_sorted_rows, watched_stages

# Synthetic test files, some deliberately malformed.
EDGE_CASE_FILES = {
    "quotes.csv": b'"a\nb",1,2,3\n"""",",",2,3\n"",,"",\nin"side,1,2,3\n"out"side,1,2,3\n',
    "widths.csv": b"a\n\n \na,b\na,b,c,4,e\n#a,b,c,4",
    "windows.csv": b'a,b,c,4\r\n"a","b","c","5"\r\n',
    "marks.csv": "\ufeffa,b,c,4\n\ufeffa,b,c,5\na\uffffb,c,d,6\n".encode(),
    "bytes.csv": b"\xff\xc3,b,c,4\n\x00,b,c,5\n",
    "unclosed.csv": b'a,b,c,4\n"a,b\nc,d',
    "empty.csv": b"",
    "packed.csv.gz": gzip.compress(b"packed,b,c,4\n"),
    "_kept=1/a.csv": b"kept,b,c,4\n",
    "_temporary/a.csv": b"hidden,b,c,4\n",
    ".draft": b"hidden,b,c,4\n",
    "a.csv._COPYING_": b"hidden,b,c,4\n",
}


def write_file(path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_small_files_do_not_increase_task_count_or_driver_result_size(spark, tmp_path):
    def measure_read_cost(files_per_day: int) -> tuple[int, int]:
        root = tmp_path / str(files_per_day)
        for store, file_index in itertools.product(range(40), range(files_per_day)):
            write_file(root / f"store{store}/dt=2024-03-01/{file_index}.csv", b"x,,,\n")
        with watched_stages(spark) as stages:
            assert read_visit_folders(spark, str(root)).count() == 40 * files_per_day
        num_tasks = sum(stage.numCompleteTasks() for stage in stages)
        return num_tasks, sum(stage.resultSize() for stage in stages)

    assert measure_read_cost(40) == pytest.approx(measure_read_cost(1), rel=0.2)


@pytest.mark.parametrize("block_bytes", [5, text_files.BLOCK_BYTES])
def test_edge_case_parsing_matches_spark_csv_reader(
    spark, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(text_files, "BLOCK_BYTES", block_bytes)
    for name, content in EDGE_CASE_FILES.items():
        write_file(tmp_path / "a/dt=2024-03-01" / name, content)
    reader = spark.read.schema(
        ", ".join(f"{field} string" for field in FIELDS)
    ).options(
        escape='"',
        nullValue="unused",
        multiLine=True,
        lineSep="\n",
        recursiveFileLookup=True,
    )
    expected = reader.csv(str(tmp_path)).withColumn(
        "power", F.col("power").try_cast("int")
    )
    assert collect_sorted_rows(
        read_visit_folders(spark, str(tmp_path)), *FIELDS
    ) == collect_sorted_rows(expected)


def test_unsupported_compression_raises_error(spark, tmp_path):
    write_file(tmp_path / "a/dt=2024-03-01/a.csv.snappy", b"x")
    with pytest.raises(Exception, match="unpack a/dt=2024-03-01/a.csv.snappy"):
        read_visit_folders(spark, str(tmp_path)).collect()
