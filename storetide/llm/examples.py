"""Training data sampling and prediction helpers shared by the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetide.llm.columns import document_key, sanitize_text
from storetide.session import materialize

MAX_EXAMPLES = 50_000


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string maps to ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _deterministic_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to ``size`` rows independently of partitioning, and add a broadcast hint."""
    return F.broadcast(df.orderBy(F.xxhash64(key), key).limit(size))


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Sample up to ``max_examples`` materialized rows of ``key``, ``text`` and ``label``.

    Only the sampled ids are broadcast, so the corpus is read once without a shuffle. Labels other
    than 0 and 1, null ids, and ids with conflicting labels are dropped. Rows are deduplicated, but
    different texts with the same id remain separate examples. Null text is treated as empty.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label).cast("int").alias("label")
    ).filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    sampled_labels = _deterministic_sample(
        mean_labels.filter(F.col("label").isin(0, 1)), "doc_id", max_examples
    )
    texts = documents.select(
        "doc_id", document_key().alias("key"), sanitize_text("text").alias("text")
    )
    examples = materialize(
        texts.join(sampled_labels, "doc_id").select("key", "text", "label").distinct()
    )
    return examples.join(
        _deterministic_sample(examples.select("key"), "key", max_examples),
        "key",
        "left_semi",
    )


def select_predictions(documents: DataFrame, score: Column) -> DataFrame:
    """Select ``doc_id``, ``score`` and ``predicted``, which is 1 if the score is at least 0.5."""
    scored = documents.select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
