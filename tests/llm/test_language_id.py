"""Tests that the hashed models match reference Kneser-Ney, classify held-out texts and reject unknown languages."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from peerscreen.llm import kneser_ney
from peerscreen.llm.language_id import LanguageIdentifier
from peerscreen.llm.queries import document_language
from tests.helpers import assert_rows_equal, read_table, records
from tests.llm.corpus import (
    assert_columns_pass_through,
    documents,
    generate_prose,
    with_conflicting_columns,
)

# Syllables for generating synthetic languages.
SYLLABLES = {
    "aa": ["ta", "ri", "mon", "el", "su", "ka"],
    "bb": ["ta", "rü", "ßen", "ol", "sch", "ke"],
    "cc": ["да", "ни", "ко", "ро", "𐐨"],
}
SCHEMA = "lang string, text string"


def reference_cross_entropy(training_texts, text, order):
    def extract_ngrams(raw_text):
        normalized = kneser_ney.normalize_text(raw_text.encode(), order)
        return [normalized[i : i + order] for i in range(len(normalized) - order + 1)]

    counts = {
        order: Counter(
            ngram for sample in training_texts for ngram in extract_ngrams(sample)
        )
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])

    def probability(ngram):
        if not ngram:
            return 1 / kneser_ney.N_CODE_POINTS
        order_counts = counts[len(ngram)]
        successor_counts = [
            count for other, count in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        n1, n2 = (
            list(order_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        return (
            max(order_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return np.mean([-math.log2(probability(ngram)) for ngram in extract_ngrams(text)])


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (lang, generate_prose(n, 40, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(400)
    ]
    rows += [
        (None, generate_prose(0, 40)),
        ("zz", None),
        ("zz", "123"),
        *[rows[0]] * 50,
    ]
    docs = with_conflicting_columns(documents(spark, rows, SCHEMA))
    return LanguageIdentifier.fit(docs, max_characters=90_000, false_rejections=0.05)


def test_cross_entropies_match_reference(spark):
    training_texts = [
        generate_prose(n, 15, SYLLABLES["bb"] + SYLLABLES["cc"]) for n in range(4)
    ]
    texts = [
        training_texts[0],
        generate_prose(9, 12, SYLLABLES["bb"]),
        "",
        "Ünseen 語\n\0 42",
    ]
    ngrams = kneser_ney.compute_smoothed_ngrams(
        documents(spark, [("x", text) for text in training_texts], SCHEMA), 4
    ).toArrow()
    model = kneser_ney.build_hashed_models(ngrams, 4)["x"]
    entropies, _ = kneser_ney.compute_cross_entropies(
        pa.array([text.encode() for text in texts]), [model], 4
    )
    assert entropies[:, 0] == pytest.approx(
        [reference_cross_entropy(training_texts, text, 4) for text in texts], rel=1e-5
    )

    windows = np.tile(
        np.array([ord(c) for c in " ta?"], np.uint32), (kneser_ney.N_CODE_POINTS - 1, 1)
    )
    windows[:, -1] = np.arange(1, kneser_ney.N_CODE_POINTS)
    assert kneser_ney.compute_probabilities(windows, model).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_identifies_language_of_held_out_sample_documents(spark, sample_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_table(sample_dir, "documents")}
    predictions = records(document_language(spark, sample_dir))
    assert len(predictions) == len(labels) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        >= 0.99
    )


def test_rejects_unknown_language_with_calibrated_false_rejection_rate(
    spark, identifier
):
    rows = [
        (lang, generate_prose(-n, 40, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(1000, 1300)
    ]
    rows += [
        ("foreign", generate_prose(n, 40, ["mo", "ris", "tu", "ak", "le"]))
        for n in range(50)
    ]
    predictions = records(identifier.identify(documents(spark, rows, SCHEMA)))
    known_lang_rows = [row for row in predictions if row["lang"] != "foreign"]
    assert identifier.languages == list(SYLLABLES)
    assert all(row["lang_pred"] == row["lang"] for row in known_lang_rows)
    assert 0.01 < np.mean([row["rejected"] for row in known_lang_rows]) < 0.1
    assert all(row["rejected"] for row in predictions if row["lang"] == "foreign")


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, identifier):
    long_text = (
        generate_prose(1, 300, SYLLABLES["aa"]) * 500
        + generate_prose(2, 300, SYLLABLES["cc"]) * 1500
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ... 🙂"),
        (None, "ßenrü"),
        (None, "ßenrü"),
        (4, long_text),
    ]
    result_df = identifier.identify(with_conflicting_columns(documents(spark, rows)))
    assert_columns_pass_through(result_df.drop("text"), but=["score"])
    assert_rows_equal(
        result_df.select("lang_pred"), [("und",)] * 3 + [("bb",), ("bb",), ("cc",)]
    )
    assert_rows_equal(
        result_df.filter("doc_id < 4").select("score", "cross_entropy", "rejected"),
        [(0.0, None, True)] * 3,
    )
    assert identifier.identify(documents(spark, [])).collect() == []


def test_fits_on_one_text_per_language_and_breaks_ties_alphabetically(spark):
    docs = documents(spark, [("b", "same words"), ("a", "same words")], SCHEMA)
    result_df = LanguageIdentifier.fit(docs).identify(docs)
    assert_rows_equal(
        result_df.select("lang_pred", "score", "rejected"), [("a", 0.5, False)] * 2
    )


def test_predicts_undetermined_without_training_data(spark):
    result_df = LanguageIdentifier.fit(documents(spark, [], SCHEMA)).identify(
        documents(spark, [(1, "words")])
    )
    assert_rows_equal(
        result_df.select("lang_pred", "score", "rejected"), [("und", 0.0, True)]
    )
