"""The corrupted texts in this file are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from leadrank.llm.quality_classifier import (
    FourierMap,
    KernelSettings,
    QualityClassifier,
    score_quality,
)
from leadrank.llm.text_statistics import STATISTIC_NAMES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_concurrently,
    documents,
    generate_text,
)
from tests.support import make_df

RNG = random.Random(6)
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: text[:30] * 20,
]
HIGH_QUALITY_TEXTS = {
    doc_id: generate_text(RNG, RNG.randint(30, 400)) for doc_id in range(300)
}
LOW_QUALITY_TEXTS = {
    300 + n: TEXT_CORRUPTIONS[n % 3](generate_text(RNG, RNG.randint(30, 400)))
    for n in range(120)
}


def make_labels_df(spark, labels_by_id):
    ids, values = (
        pa.array(list(column), pa.int64())
        for column in (labels_by_id, labels_by_id.values())
    )
    return make_df(spark, doc_id=ids, label=values)


@pytest.fixture(scope="module")
def results(spark):
    edge_case_rows = [(1000, text) for text in EDGE_CASE_TEXTS * 2]
    corpus_df = documents(
        spark,
        [*HIGH_QUALITY_TEXTS.items(), *LOW_QUALITY_TEXTS.items(), *edge_case_rows],
        ["label", "statistics", "score"],
    )
    train_labels = {
        doc_id: int(doc_id in HIGH_QUALITY_TEXTS)
        for doc_id in HIGH_QUALITY_TEXTS | LOW_QUALITY_TEXTS
        if doc_id % 2
    }
    return collect_concurrently(
        spark,
        {
            "half": lambda: score_quality(
                corpus_df, make_labels_df(spark, train_labels | {0: None, 2: 7})
            ),
            "one class": lambda: score_quality(
                corpus_df, make_labels_df(spark, {1: 0})
            ),
            "no labels": lambda: score_quality(corpus_df, make_labels_df(spark, {})),
            "no rows": lambda: score_quality(
                documents(spark, []), make_labels_df(spark, train_labels)
            ),
        },
    )


def test_classifies_unlabelled_documents_correctly(results):
    held_out_rows = [
        row for row in results["half"] if row.doc_id < 1000 and row.doc_id % 2 == 0
    ]
    assert (
        np.mean(
            [
                row.predicted == (row.doc_id in HIGH_QUALITY_TEXTS)
                for row in held_out_rows
            ]
        )
        > 0.98
    )
    assert np.mean([row.score for row in held_out_rows]) == pytest.approx(
        300 / 420, abs=0.03
    )


def test_every_row_gets_a_probability(results):
    assert len(results["half"]) == 420 + 2 * len(EDGE_CASE_TEXTS)
    for row in results["half"]:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    assert {row.score for row in results["one class"]} == {0}
    assert {row.score for row in results["no labels"]} == {0.5}
    assert results["no rows"] == []


def test_feature_inner_products_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 4))
    features = FourierMap.draw(np.zeros(4), np.ones(4), KernelSettings(20_000, 2.0))(
        points
    )[:, :-1]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.04
    )


def test_distributed_fit_matches_closed_form_ridge_on_nonlinear_data(spark):
    points = np.zeros((900, len(STATISTIC_NAMES)), np.float32)
    points[:, :2] = np.random.default_rng(1).normal(size=(900, 2))
    points[800:] = points[0]
    in_circle = (points**2).sum(axis=1) < 1.4
    settings = KernelSettings(n_features=64, bandwidth=1.0)
    train_df = make_df(
        spark, statistics=list(points), label=in_circle.astype(int)
    ).repartition(4)
    model = QualityClassifier.fit(train_df, settings)

    features = model.features(points)
    penalty = np.diag([settings.ridge] * 64 + [0])
    expected_weights = np.linalg.solve(
        features.T @ features + penalty, features.T @ in_circle
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-6)
    assert (np.diff(model.probabilities) >= 0).all()
    rows = train_df.select("label", model.probability("statistics")).collect()
    assert np.mean([label == (score >= 0.5) for label, score in rows]) > 0.95
