"""Convert raw documents to token IDs: filter, deduplicate, decontaminate and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
labels and benchmark tables. All stages except the last preserve their input columns. Null, empty
and duplicate rows are handled as documented by each stage's operator, and empty input produces
empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER WORK_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from storetide import filesystem
from storetide.llm.bpe import round_trip_documents
from storetide.llm.decontamination import drop_contaminated
from storetide.llm.examples import in_fold
from storetide.llm.quality_model import drop_low_quality, train_quality_model
from storetide.llm.queries import QUALITY_HOLDOUT, TOKENIZER_FILENAME, read_table
from storetide.llm.simhash import drop_near_duplicates
from storetide.llm.substring_dedup import remove_repeats
from storetide.llm.wordwise import resolve_tokenizer_path
from storetide.session import build_session, make_scratch_path, working_space


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``."""
    train_labels = read_table(spark, sf_dir, "labels").filter(
        ~in_fold(*QUALITY_HOLDOUT)
    )
    return drop_low_quality(
        docs, train_quality_model(read_table(spark, sf_dir, "documents"), train_labels)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated substrings and drop any documents that become empty as a result."""
    return remove_repeats(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share an n-gram with any benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids``, ``n_tokens`` and the round-trip ``decoded_text`` per ``doc_id``."""
    return round_trip_documents(docs, resolve_tokenizer_path(TOKENIZER_FILENAME))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding_and_decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, passing data between stages as Parquet.

    If ``work_dir`` is provided, each stage's output is retained in a subdirectory named after the
    stage, and an interrupted run resumes after the last completed stage.
    """
    work_dir = work_dir or make_scratch_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        output_path = f"{work_dir}/{stage_name}"
        if not filesystem.exists(spark, output_path):
            staging_dir = filesystem.ScratchDirectory(spark, work_dir)
            with working_space(spark):
                stage(spark, docs, sf_dir).write.parquet(
                    f"{staging_dir.path}/{stage_name}"
                )
            filesystem.move(spark, f"{staging_dir.path}/{stage_name}", output_path)
            staging_dir.remove()
        docs = spark.read.parquet(output_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("work", help="the folder that gets each stage's output")
    folders = parser.parse_args()
    run(build_session("corpus pipeline"), folders.data, folders.work)
