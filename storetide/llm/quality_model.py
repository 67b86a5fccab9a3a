"""Text quality classification using an additive model over document-level features."""

import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from storetide.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
    sigmoid,
)
from storetide.llm.batches import to_list_array, sliced_udf
from storetide.llm.columns import sanitize_text
from storetide.llm.examples import (
    MAX_EXAMPLES,
    sample_labelled_texts,
    select_predictions,
)

# Each character class yields one feature: the fraction of the text's bytes in that class.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "full_stops": ".",
    "pauses": ",;:",
    "exclamations": "!?",
    "symbols": "#*$%&@^~=+_\\",
    "separators": "|<>/{}[]",
}
FEATURES = (
    "words",
    "word_length",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_word_pairs",
    "words_per_line",
    "finished_lines",
    "repeated_lines",
    *CHARACTER_CLASSES,
)
_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in CHARACTER_CLASSES.values()
    ],
    np.int64,
)


def _extract_features(text: bytes) -> list[float]:
    """Return the feature vector for one text, in ``FEATURES`` order."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    bigrams = list(zip(words, words[1:]))
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    char_class_counts = _BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return [
        len(words),
        sum(map(len, words)) / n_words,
        len(word_counts) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (len(bigrams) - len(set(bigrams))) / n_words,
        len(words) / n_lines,
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / n_lines,
        (len(lines) - len(set(lines))) / n_lines,
        *(char_class_counts / max(len(text), 1)),
    ]


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array(
        [_extract_features(text) for text in texts.cast(pa.large_binary()).to_pylist()],
        float,
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    settings: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a classifier for a binary column of ``labels`` on up to ``max_examples`` documents.

    Features are extracted on the executors, and only the small feature vectors and labels are
    collected. See :func:`sample_labelled_texts` for how invalid labels are handled. With no
    training examples, every text scores 0.5.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        values = _build_feature_matrix(texts).ravel()
        return to_list_array(values, np.arange(0, len(values) + 1, len(FEATURES)))

    examples = sample_labelled_texts(documents, labels, label, max_examples)
    features_df = examples.select(
        "label", sliced_udf(featurize, "array<double>")("text").alias("row")
    )
    training_data = features_df.toArrow()
    features = (
        training_data["row"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    targets = training_data["label"].to_numpy()
    # Floating-point sums are order-dependent, so sort to keep the model independent of partitioning.
    order = np.lexsort([targets, *features.T])
    return fit_additive_model(features[order], targets[order], settings)


def quality_score(model: AdditiveModel, text: Column | str = "text") -> Column:
    """Return the probability that a text is high quality. Null text is treated as empty."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(model.log_odds(_build_feature_matrix(texts))))

    return sliced_udf(score_batch, "double")(sanitize_text(text))


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for each input row, based only on its text.

    Null or duplicate ids are passed through, and other columns are ignored.
    """
    return select_predictions(documents, quality_score(model))


def drop_low_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Keep rows with a quality score of at least 0.5, preserving all input columns."""
    return documents.filter(quality_score(model) >= 0.5)
