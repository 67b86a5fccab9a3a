"""Queries that run each operator with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each stored as ``NAME.parquet``.
Large outputs are reported as checksums so that runs can be compared.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetide.llm import bpe, web_archive
from storetide.llm.batches import limit_arrow_batch_size
from storetide.llm.columns import extract_words
from storetide.llm.decontamination import find_contamination
from storetide.llm.examples import in_fold
from storetide.llm.licenses import scan_licenses
from storetide.llm.line_rules import clean_lines
from storetide.llm.quality_model import score_quality, train_quality_model
from storetide.llm.simhash import find_near_duplicate_groups
from storetide.llm.substring_dedup import find_duplicate_substrings
from storetide.llm.token_shards import write_token_shards
from storetide.llm.toxicity import score_toxicity, train_toxicity_model
from storetide.llm.wordwise import resolve_tokenizer_path
from storetide.session import materialize, make_scratch_path

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
# (number of folds, index of the fold held out from training)
QUALITY_HOLDOUT = (3, 1)
TOXICITY_HOLDOUT = (5, 0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("matches")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model, score every document and flag those in the holdout fold."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(*QUALITY_HOLDOUT)
    model = train_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores = score_quality(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and ``kept`` flag."""
    return clean_lines(read_table(spark, data_dir, "documents")).drop("clean_text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning checksums of the token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return bpe.round_trip_documents(
        documents, resolve_tokenizer_path(TOKENIZER_FILENAME), as_bytes=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards and read back each document's offset, token count and checksum."""
    documents = read_table(spark, data_dir, "documents")
    shards = write_token_shards(
        documents,
        make_scratch_path(spark),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        EOS_TOKEN_ID,
    )
    return shards.documents(as_bytes=True).select(
        "doc_id",
        "start",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap counts and a checksum of the matched item ids."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive and read back each record's metadata."""
    path = make_scratch_path(spark)
    web_archive.archive_pages(read_table(spark, data_dir, "pages"), path)
    return web_archive.read_archive(spark, path).select(
        web_archive.extract_page_id(
            web_archive.extract_header_field("WARC-Record-ID")
        ).alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        web_archive.extract_header_field("WARC-Type").alias("record_type"),
        web_archive.extract_page_id(
            web_archive.extract_header_field("WARC-Refers-To")
        ).alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity model, score every document and flag those in the holdout fold."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(*TOXICITY_HOLDOUT)
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    # Training fills the executor heaps, leaving little memory for large Arrow batches.
    with limit_arrow_batch_size(spark):
        scores = materialize(score_toxicity(documents, model))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate substrings and checksum the remaining words."""
    deduplicated = find_duplicate_substrings(read_table(spark, data_dir, "documents"))
    checksum = F.sha2(F.concat_ws(" ", extract_words("clean_text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", checksum.alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
