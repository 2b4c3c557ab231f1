"""Tests that CRF inference matches brute-force enumeration and the quality model classifies unseen lines."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import col

from peerscreen.llm.chain import LinearChainCRF
from peerscreen.llm.line_quality import QualityModel
from peerscreen.llm.queries import document_quality
from tests.helpers import assert_rows_equal, read_table, records, collect_sorted_tuples
from tests.llm.corpus import (
    assert_columns_pass_through,
    documents,
    generate_prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def good(seed, n_lines=4):
    return "\n".join(generate_prose(f"{seed} {line}", 30) for line in range(n_lines))


def generate_corrupted_prose(seed, n_lines=4):
    """Generate low-quality prose by inserting symbols (odd seeds) or uppercasing (even seeds)."""
    return (
        good(seed, n_lines).replace(" ", "$$$ ")
        if seed % 2
        else good(seed, n_lines).upper()
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [
            (n, generate_corrupted_prose(n) if n % 5 < 2 else good(n))
            for n in range(150)
        ],
    )
    return QualityModel.fit(
        docs,
        spark.createDataFrame(
            [(n, int(n % 5 >= 2)) for n in range(150)], LABELS_SCHEMA
        ),
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    crf = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    lengths = [1, 7, 2, 1, 5]
    sequences = [rng.normal(size=(length, 3)) for length in lengths]
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0.0
    for features in sequences:
        labellings = np.array(list(itertools.product([0, 1], repeat=len(features))))
        transitions = labellings[:, :-1], labellings[:, 1:]
        weights = np.exp(
            labellings @ features @ crf.weights
            + crf.transitions[transitions].sum(axis=1)
        )
        marginals += list(weights @ labellings / weights.sum())
        np.add.at(transition_counts, transitions, (weights / weights.sum())[:, None])
        log_partition += np.log(weights.sum())
    result = crf.forward_backward(
        np.vstack(sequences),
        np.concatenate([np.arange(length) == 0 for length in lengths]),
    )
    for actual, expected in zip(result, (marginals, transition_counts, log_partition)):
        np.testing.assert_allclose(actual, expected)


def test_fit_recovers_feature_and_transition_weights():
    rng = np.random.default_rng(1)
    labels = np.cumsum(rng.random(6000) < 0.1) % 2
    features = np.column_stack([np.ones(6000), labels + rng.normal(size=6000)])
    start_mask = np.arange(6000) % 100 == 0
    crf = LinearChainCRF.fit(features, start_mask, labels, penalty=0.01)
    assert crf.weights[1] == pytest.approx(1, abs=0.15)
    assert np.trace(crf.transitions) - np.trace(crf.transitions[::-1]) == pytest.approx(
        2 * np.log(9), abs=0.4
    )


def test_classifies_held_out_sample_documents(spark, sample_dir):
    predictions = {
        row["doc_id"]: row for row in records(document_quality(spark, sample_dir))
    }
    held_out_labels = [
        label
        for label in read_table(sample_dir, "labels")
        if predictions[label["doc_id"]]["held_out"]
    ]
    assert (
        len(predictions) == len(read_table(sample_dir, "documents"))
        and len(held_out_labels) > 50
    )
    assert (
        np.mean(
            [
                predictions[label["doc_id"]]["predicted"] == label["quality"]
                for label in held_out_labels
            ]
        )
        >= 0.97
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    text = "\n".join([good(900, 6), generate_corrupted_prose(901, 3), good(902, 3)])
    docs = documents(spark, [(1, text)])
    doc_score, line_scores = docs.select(
        model.score(col("text")), model.line_scores(col("text"))
    ).first()
    assert [score > 0.5 for score in line_scores] == [True] * 6 + [False] * 3 + [
        True
    ] * 3
    assert doc_score == pytest.approx(
        np.average(line_scores, weights=[len(line) for line in text.split("\n")])
    )


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    texts = [
        None,
        "",
        "\n\n",
        good(1, 2) + "\n" + generate_corrupted_prose(3, 1).replace(".", ".\n") * 30_000,
        good(4),
        good(4),
        "\0 é",
    ]
    scores = [
        s
        for _, s in collect_sorted_tuples(
            documents(spark, enumerate(texts)).select(
                "doc_id", model.score(col("text"))
            )
        )
    ]
    assert (
        scores[:3] == [0, 0, 0]
        and scores[3] < 0.1
        and scores[4] == scores[5] > 0.9
        and 0 <= scores[6] <= 1
    )


def test_filter_preserves_high_quality_rows(spark, model):
    rows = [
        (1, good(1)),
        (1, good(1)),
        (None, good(2)),
        (2, generate_corrupted_prose(1)),
        (3, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_columns_pass_through(model.keep_good(docs))
    assert_rows_equal(model.keep_good(docs).select("doc_id"), [(1,), (1,), (None,)])
    assert model.keep_good(docs.limit(0)).collect() == []


def test_fit_ignores_invalid_labels(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, good(1)), (2, good(2)), (3, None), (None, good(3))])
    )
    labels = spark.createDataFrame(
        [(1, 0), (1, 1), (2, None), (2, 7), (3, 1), (None, 1), (9, 0)], LABELS_SCHEMA
    )
    score = QualityModel.fit(docs, labels).score(col("text"))
    assert_rows_equal(
        docs.select("doc_id", score), [(1, 0.5), (2, 0.5), (3, 0.0), (None, 0.5)]
    )
