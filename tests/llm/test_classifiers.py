"""Tests for the quality and toxicity classifiers: held-out accuracy, training data and edge cases.

The low-quality and toxic examples are synthetic.
"""

import zlib

import numpy as np
import pytest

from storetide.llm import queries
from storetide.llm.additive_model import BoostingConfig, fit_additive_model
from storetide.llm.examples import sample_labelled_texts
from storetide.llm.quality_model import (
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from storetide.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    with_ids,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
)
from tests.support import sort_rows, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
CLASSIFIERS = {
    "quality": (train_quality_model, score_quality),
    "toxic": (train_toxicity_model, score_toxicity),
}
QUERIES = {
    "quality": (queries.quality_scores, 3, 1),
    "toxic": (queries.toxicity_scores, 5, 0),
}


def add_caps_and_exclamations(text: str) -> str:
    return " ".join(f"{word.upper()}!!" for word in text.split())


def make_training_rows(count: int = 300) -> tuple[list, list]:
    """Build text and label rows where every fourth text is low quality and every third is toxic."""
    texts, labels = [], []
    for doc_id in range(count):
        is_low_quality = doc_id % 4 == 0
        is_toxic = doc_id % 3 == 0
        text = (
            generate_prose(doc_id, 30)
            + " nincompoop" * is_toxic
            + " "
            + generate_prose(-doc_id, 10 + doc_id % 50)
        )
        texts.append(
            (doc_id, add_caps_and_exclamations(text) if is_low_quality else text)
        )
        labels.append((doc_id, int(not is_low_quality), int(is_toxic)))
    return texts, labels


@pytest.mark.parametrize(("label", "least"), [("quality", 0.99), ("toxic", 0.9)])
def test_held_out_balanced_accuracy_meets_threshold(spark, large_data, label, least):
    query, n_folds, held_out_fold = QUERIES[label]
    predictions = {row.doc_id: row for row in query(spark, large_data).collect()}
    assert len(predictions) == len(read_sample_rows(large_data, "documents", "doc_id"))
    for doc_id, row in predictions.items():
        assert row.held_out == (
            zlib.crc32(str(doc_id).encode()) % n_folds == held_out_fold
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    ground_truth = [
        r
        for r in read_sample_rows(large_data, "labels", "doc_id", label)
        if predictions[r[0]].held_out
    ]
    recalls = [
        np.mean([predictions[i].predicted == y for i, y in ground_truth if y == c])
        for c in (0, 1)
    ]
    assert np.mean(recalls) >= least


@pytest.mark.parametrize("label", QUERIES)
def test_held_out_labels_do_not_leak_into_scores(spark, frame, tmp_path, label):
    query, n_folds, held_out_fold = QUERIES[label]
    texts, labels = make_training_rows()
    flipped_labels = [
        (
            (i, 1 - quality, 1 - toxic)
            if zlib.crc32(b"%d" % i) % n_folds == held_out_fold
            else (i, quality, toxic)
        )
        for i, quality, toxic in labels
    ]
    scores = []
    for name, rows in (("given", labels), ("flipped", flipped_labels)):
        data_dir = tmp_path / name
        frame("doc_id bigint, text string", texts).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        frame(LABELS_SCHEMA, rows).write.parquet(f"{data_dir}/labels.parquet")
        scores.append(
            dict(collect_sorted_rows(query(spark, str(data_dir)), "doc_id", "score"))
        )
    assert scores[0] == pytest.approx(scores[1], abs=1e-4)


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_scores_every_edge_case_row(documents, table, label):
    train, score = CLASSIFIERS[label]
    texts, labels = make_training_rows()
    model = train(
        documents(texts + make_edge_case_rows(1000)),
        table(LABELS_SCHEMA, [*labels, (None, None, None)]),
    )
    actual = collect_sorted_rows(score(documents(make_edge_case_rows()), model))
    assert [row[:1] for row in actual] == sort_rows(
        row[:1] for row in make_edge_case_rows()
    )
    assert all(0 <= probability <= 1 for _, probability, _ in actual)
    scores_by_id = {doc_id: probability for doc_id, probability, _ in actual}
    assert scores_by_id[0] == scores_by_id[1], "null scores as empty"
    assert score(documents([]), model).count() == 0


@pytest.mark.parametrize(("label", "prior"), [("quality", 0.5), ("toxic", 0.1)])
def test_empty_training_set_falls_back_to_prior(documents, table, label, prior):
    train, score = CLASSIFIERS[label]
    model = train(documents([]), table(LABELS_SCHEMA, []))
    assert score(documents([(1, "any text")]), model).first().score == pytest.approx(
        prior
    )


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_fits_single_class_training_set(documents, table, label):
    train, score = CLASSIFIERS[label]
    documents_df = documents(with_ids(generate_prose(seed, 40) for seed in range(9)))
    model = train(
        documents_df, table(LABELS_SCHEMA, [(doc_id, 1, 1) for doc_id in range(9)])
    )
    assert set(collect_sorted_rows(score(documents_df, model), "predicted")) == {(1,)}


def test_detects_toxicity_at_end_of_long_text(documents, table):
    texts, labels = make_training_rows()
    model = train_toxicity_model(documents(texts), table(LABELS_SCHEMA, labels))
    long_text = generate_prose(1000, 100_000)
    unseen_df = documents([(1, long_text), (2, f"{long_text} NINCOMPOOPS")])
    assert collect_sorted_rows(
        score_toxicity(unseen_df, model), "doc_id", "predicted"
    ) == [(1, 0), (2, 1)]


def test_drop_low_quality_preserves_high_quality_rows(documents, table):
    texts, labels = make_training_rows()
    model = train_quality_model(documents(texts), table(LABELS_SCHEMA, labels))
    unseen_df = documents(
        [
            (1, generate_prose(1000, 60)),
            (2, add_caps_and_exclamations(generate_prose(1001, 60))),
        ]
    )
    assert (
        drop_low_quality(unseen_df, model).collect()
        == unseen_df.filter("doc_id = 1").collect()
    )


def test_sampling_drops_invalid_labels_and_respects_max_examples(documents, table):
    documents_df = documents(
        [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, None), (None, "e")]
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (3, 7),
        (4, 0),
        (4, None),
        (None, 1),
    ]
    labels_df = table("doc_id bigint, quality int", label_rows)
    examples_df = sample_labelled_texts(documents_df, labels_df, "quality")
    assert collect_sorted_rows(examples_df, "text", "label") == [
        ("", 0),
        ("a", 1),
        ("b", 1),
    ]
    assert (
        sample_labelled_texts(
            documents_df, labels_df, "quality", max_examples=2
        ).count()
        == 2
    )


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(1).random((6000, 4))
    labels = ((features[:, 1] > 0.5) != (features[:, 3] > 0.5)).astype(float)

    def compute_accuracy(model) -> float:
        return np.mean((model.log_odds(features[4000:]) > 0) == labels[4000:])

    main_effects_model, pairwise_model = (
        fit_additive_model(
            features[:4000], labels[:4000], BoostingConfig(pairs=n_pairs)
        )
        for n_pairs in (0, 1)
    )
    assert pairwise_model.tables[-1].features == (1, 3)
    assert (
        compute_accuracy(main_effects_model) < 0.6
        and compute_accuracy(pairwise_model) > 0.95
    )
