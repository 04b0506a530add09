from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from liftledger.llm.chain_crf import ChainCrf
from liftledger.llm.line_features import extract_line_features
from liftledger.llm.quality_classifier import QualityClassifier
from tests.llm.support import (
    documents,
    sort_rows,
    make_corpus,
    make_edge_case_rows,
    prose,
)
from tests.support import get_physical_plan, table

LABELS_SCHEMA = "doc_id long, quality int"
LENGTHS = np.array([4, 1, 3])


def spam(seed: int, words: int = 120, lines: int = 1) -> str:
    """Generate deliberately corrupted prose to use as a low-quality test example."""
    text = prose(seed, words, lines)
    return [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        text.replace(" ", "$$$ "),
    ][seed % 3]


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        (spam if seed % 4 == 0 else prose)(seed, 20 + seed, 1 + seed % 19)
        for seed in range(200)
    ]
    return make_corpus(spark, texts), [(seed, int(seed % 4 > 0)) for seed in range(200)]


@pytest.fixture(scope="module")
def classifier(spark, training) -> QualityClassifier:
    return QualityClassifier.fit(training[0], table(spark, LABELS_SCHEMA, training[1]))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8, 3))
    labels = rng.integers(2, size=8)
    parameters = rng.normal(size=7)
    edges = [
        (row, row + 1)
        for start, end in pairwise([0, *LENGTHS.cumsum()])
        for row in range(start, end - 1)
    ]
    labellings = np.array(list(product((0, 1), repeat=8)))

    def reference_probabilities(theta: np.ndarray) -> np.ndarray:
        transition_scores = sum(
            theta[3:][2 * labellings[:, i] + labellings[:, j]] for i, j in edges
        )
        scores = np.exp(labellings @ features @ theta[:3] + transition_scores)
        return scores / scores.sum()

    def reference_loss(theta: np.ndarray) -> float:
        return -np.log(
            reference_probabilities(theta)[(labellings == labels).all(axis=1)][0]
        )

    crf = ChainCrf(parameters[:3], parameters[3:].reshape(2, 2))
    loss, gradient = crf.loss(features, labels, LENGTHS)
    numeric_grad = [
        (reference_loss(parameters + h) - reference_loss(parameters - h)) / 2e-6
        for h in np.eye(7) * 1e-6
    ]
    assert crf.marginals(features, LENGTHS) == pytest.approx(
        reference_probabilities(parameters) @ labellings
    )
    assert loss == pytest.approx(
        reference_loss(parameters)
    ) and gradient == pytest.approx(numeric_grad, abs=1e-6)

    fitted_crf = ChainCrf.fit(features, labels, LENGTHS, penalty=0.5)
    penalty_grad = 0.5 * np.r_[fitted_crf.weights, fitted_crf.transitions.ravel()]
    assert fitted_crf.loss(features, labels, LENGTHS)[1] == pytest.approx(
        -penalty_grad, abs=5e-3
    )


def test_line_features_are_independent_of_batching():
    texts = pa.array(
        [
            text.encode()
            for text in (prose(1), "a a b\n \n a a b\r", "", prose(1), spam(2, 30, 3))
        ]
    )
    batched, line_numbers = extract_line_features(texts[1:])
    unbatched = [
        extract_line_features(pa.array([text]))[0].features
        for text in texts[1:].to_pylist()
    ]
    assert batched.features == pytest.approx(np.vstack(unbatched))
    assert batched.per_text.tolist() == [2, 0, 1, 3] and line_numbers.tolist() == [
        0,
        2,
        0,
        0,
        1,
        2,
    ]


def test_document_score_is_length_weighted_mean_of_line_scores(spark, classifier):
    lines = [
        prose(300, 90),
        prose(301, 60),
        spam(302, 40),
        "",
        spam(303, 30),
        prose(304, 80),
    ]
    (row,) = classifier.score(make_corpus(spark, ["\n".join(lines)])).collect()
    assert [(line.number, round(line.good)) for line in row.lines] == [
        (0, 1),
        (1, 1),
        (2, 0),
        (4, 0),
        (5, 1),
    ]
    byte_lengths = [len(line.encode()) for line in lines if line]
    assert row.score == pytest.approx(
        np.average([line.good for line in row.lines], weights=byte_lengths)
    )


def test_classifies_edge_case_rows_and_unseen_spam(spark, classifier):
    df = documents(
        spark,
        make_edge_case_rows()[:-1]
        + [(seed, spam(seed, 90, 2), "a") for seed in range(400, 409)],
    )
    expected_ids = [
        (doc_id,)
        for doc_id, text, _ in make_edge_case_rows()[:-1]
        if text and text.strip()
    ]
    scored_rows = classifier.score(df).collect()
    assert sort_rows(
        (row.doc_id,) for row in scored_rows if row.predicted
    ) == sort_rows(expected_ids)
    assert [row.score for row in scored_rows if row.doc_id in (3, 4, 5)] == [0, 0, 0]

    filtered_df = classifier.keep_good(df)
    assert filtered_df.dtypes == df.dtypes and "Exchange" not in get_physical_plan(
        filtered_df
    )
    assert sort_rows(filtered_df.select("doc_id")) == sort_rows(expected_ids)
    assert (
        classifier.score(df.limit(0)).isEmpty()
        and classifier.keep_good(df.limit(0)).isEmpty()
    )


def test_fit_is_unaffected_by_invalid_labels_duplicates_and_partitioning(
    spark, training, classifier
):
    df, labels = training
    noisy_df = df.union(
        documents(spark, [(500, prose(500), "a"), (None, prose(501), "a")])
    ).union(df.limit(9))
    noisy_labels = labels * 2 + [
        (1, None),
        (2, 7),
        (None, 0),
        (500, 0),
        (500, 1),
        (999, 1),
    ]
    refitted = QualityClassifier.fit(
        noisy_df.repartition(3), table(spark, LABELS_SCHEMA, noisy_labels)
    )
    assert refitted.field.weights == pytest.approx(classifier.field.weights)


def test_fit_without_labels_gives_neutral_score(spark, training):
    untrained = QualityClassifier.fit(training[0], table(spark, LABELS_SCHEMA, []))
    assert untrained.score(
        make_corpus(spark, [prose(1, 40, 2)])
    ).first().score == pytest.approx(0.5)
