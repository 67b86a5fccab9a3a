"""Score toxicity with a linear classifier over character n-grams (Wang and Manning, 2012).

An n-gram's feature value is its naive Bayes log-count ratio if the text contains it, otherwise 0.
Features use presence rather than frequency, so an insult is not diluted in a long text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storetide.llm.additive_model import sigmoid
from storetide.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    sliced_udf,
    iter_slices,
    limit_arrow_batch_size,
)
from storetide.llm.character_grams import NgramVocabulary, extract_ngrams
from storetide.llm.columns import sanitize_text
from storetide.llm.examples import (
    MAX_EXAMPLES,
    sample_labelled_texts,
    select_predictions,
)
from storetide.session import materialize, working_space

# Weights of two empty pseudo-examples, by label. They allow fitting with one or both classes absent.
PRIOR_WEIGHTS = {0.0: 0.9, 1.0: 0.1}
# N-gram extraction needs about 100 bytes of memory per character, so it runs on small slices.
SLICE_BYTES = 1 << 19
TRAINING_SCHEMA = (
    StructType()
    .add("label", "double")
    .add("weight", "double")
    .add("features", VectorUDT())
)


@dataclass
class ToxicityModel:
    """Logistic regression where each of the ``grams`` in a text adds ratio * weight to the logit."""

    grams: NgramVocabulary
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float


def _count_ngrams_by_class(examples: DataFrame) -> DataFrame:
    """Count the ``clean`` and ``toxic`` examples that contain each ``gram``."""

    def count_ngrams(batches):
        for batch in batches:
            for row_slice in iter_slices(batch["text"], SLICE_BYTES):
                row_indices, ngram_indices, ngrams = extract_ngrams(
                    batch["text"][row_slice]
                )
                labels = (
                    batch["label"][row_slice].to_numpy().astype(np.int32)[row_indices]
                )
                counts = np.bincount(
                    2 * ngram_indices + labels, minlength=2 * len(ngrams)
                )
                yield pa.record_batch(
                    {"gram": ngrams, "clean": counts[::2], "toxic": counts[1::2]}
                )

    partial_counts = examples.select("text", "label").mapInArrow(
        count_ngrams, "gram long, clean long, toxic long"
    )
    return partial_counts.groupBy("gram").agg(
        *(F.sum(name).alias(name) for name in ("clean", "toxic"))
    )


def _g_statistic(
    clean_count: Column, toxic_count: Column, n_clean: int, n_toxic: int
) -> Column:
    """Compute the G statistic for the hypothesis that an n-gram is equally common in both classes."""

    def log_likelihood(n_present: Column, total: int) -> Column:
        outcomes = (
            (count, count / max(total, 1)) for count in (n_present, total - n_present)
        )
        return sum(
            F.coalesce(count * F.log(probability), F.lit(0.0))
            for count, probability in outcomes
        )

    alt_log_likelihood = log_likelihood(clean_count, n_clean) + log_likelihood(
        toxic_count, n_toxic
    )
    return 2 * (
        alt_log_likelihood
        - log_likelihood(clean_count + toxic_count, n_clean + n_toxic)
    )


def _select_discriminative_ngrams(
    examples: DataFrame, max_features: int, min_evidence: float
) -> pa.Table:
    """Return the ``gram`` and log-count ``ratio`` of the n-grams with the highest G statistic."""
    class_counts = dict(examples.groupBy("label").count().collect())
    n_clean = class_counts.get(0, 0)
    n_toxic = class_counts.get(1, 0)
    clean_count = F.col("clean")
    toxic_count = F.col("toxic")
    scored_ngrams = _count_ngrams_by_class(examples).select(
        "gram",
        (
            F.log((toxic_count + 1) / (n_toxic + 2))
            - F.log((clean_count + 1) / (n_clean + 2))
        ).alias("ratio"),
        _g_statistic(clean_count, toxic_count, n_clean, n_toxic).alias("evidence"),
    )
    significant_ngrams = scored_ngrams.where(F.col("evidence") >= min_evidence)
    return (
        significant_ngrams.orderBy(F.desc("evidence"), "gram")
        .limit(max_features)
        .toArrow()
        .sort_by("gram")
    )


def _build_training_data(
    examples: DataFrame, vocabulary: NgramVocabulary, ratios: np.ndarray
) -> DataFrame:
    """Return ``label``, ``weight`` and sparse ``features`` for the examples and the prior."""
    n_features = max(len(ratios), 1)
    arrow_schema = to_arrow_schema(TRAINING_SCHEMA)

    def build_sparse_vectors(texts: pa.Array) -> pa.Array:
        row_indices, ngram_indices = vocabulary.found_in(texts)
        offsets = sizes_to_offsets(np.bincount(row_indices, minlength=len(texts)))
        vector_fields = {
            "type": np.zeros(len(texts), np.int8),
            "size": np.full(len(texts), n_features, np.int32),
            "indices": to_list_array(ngram_indices, offsets),
            "values": to_list_array(ratios[ngram_indices], offsets),
        }
        return pa.record_batch(vector_fields).to_struct_array()

    def vectorize(batches):
        for batch in batches:
            for chunk in map(
                batch.__getitem__, iter_slices(batch["text"], SLICE_BYTES)
            ):
                columns = [
                    chunk["label"],
                    chunk["weight"],
                    build_sparse_vectors(chunk["text"]),
                ]
                yield pa.record_batch(columns, arrow_schema.names).cast(arrow_schema)

    weights = F.create_map(
        *(F.lit(value) for entry in PRIOR_WEIGHTS.items() for value in entry)
    )
    prior_examples = examples.sparkSession.range(1, numPartitions=1).select(
        F.lit(""), F.explode(weights)
    )
    weighted_examples = examples.select(
        "text", "label", F.lit(1.0).alias("weight")
    ).union(prior_examples)
    return weighted_examples.mapInArrow(vectorize, TRAINING_SCHEMA)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_features: int = 100_000,
    min_evidence: float = 10.83,
    ridge: float = 1.0,
) -> ToxicityModel:
    """Train a classifier for a 0/1 column of ``labels`` on at most ``max_examples`` documents.

    Counting and fitting both run on the executors. An n-gram is selected as a feature if its G
    statistic is at least ``min_evidence`` (the 0.1% significance level by default), and
    ``max_features`` caps the model size. See :func:`sample_labelled_texts` for label edge cases.
    With no training examples, every text scores 0.1.
    """
    with working_space(documents.sparkSession), limit_arrow_batch_size(
        documents.sparkSession
    ):
        examples = sample_labelled_texts(documents, labels, label, max_examples)
        selected_ngrams = _select_discriminative_ngrams(
            examples, max_features, min_evidence
        )
        vocabulary = NgramVocabulary(selected_ngrams["gram"].to_numpy())
        ratios = selected_ngrams["ratio"].to_numpy()
        training_data = materialize(_build_training_data(examples, vocabulary, ratios))
        # Standardising the features would undo their scaling by the log-count ratios.
        lr_model = LogisticRegression(
            weightCol="weight",
            regParam=ridge / training_data.count(),
            standardization=False,
            maxIter=50,
        ).fit(training_data)
    weights = lr_model.coefficients.toArray()[: len(ratios)]
    return ToxicityModel(vocabulary, ratios, weights, lr_model.intercept)


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return the probability that a text is toxic. A null or empty text has no features."""
    vocabulary = model.grams
    coefficients = model.weights * model.ratios
    intercept = model.intercept

    def score(texts: pa.Array) -> pa.Array:
        row_indices, ngram_indices = vocabulary.found_in(texts)
        return pa.array(
            sigmoid(
                intercept
                + np.bincount(row_indices, coefficients[ngram_indices], len(texts))
            )
        )

    return sliced_udf(score, "double", SLICE_BYTES)(sanitize_text(text))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for each input row, based only on its text.

    Null or duplicate ids are passed through, and other columns are ignored.
    """
    return select_predictions(documents, toxicity_score(model))
