"""Tests that compare exact models with brute-force references and evaluate predictive models on held-out rows."""

import json
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, lower, when

from peerscreen.models import anomalies, dividend_cuts, fair_value, similarity
from peerscreen.models.industry_classifier import PRIOR_WORDS, predict_industries
from peerscreen.queries import models
from peerscreen.queries.market import MarketDataset
from peerscreen.queries.market_sql import METRICS_BUILD
from tests import plain
from tests.helpers import (
    assert_rows_equal,
    at,
    get_largest_partition_fraction,
    read_table,
    records,
    run_sql,
    get_shuffle_columns,
    collect_sorted_tuples,
    write_market,
)

FEATURE_COLUMNS = ["pe", "market_cap", "price_to_book"]
SCHEMA = "row_ord bigint, ticker string, industry string, pe double, market_cap double, price_to_book double"


def load_complete_companies(data_dir):
    sql = f"FROM ({METRICS_BUILD}) WHERE pe > 0 AND market_cap > 0 AND price_to_book > 0 ORDER BY row_ord"
    return run_sql(sql, data_dir).to_pandas()


def standardize_log_features(companies):
    logs = np.log(companies[FEATURE_COLUMNS].to_numpy())
    return (logs - logs.mean(axis=0)) / logs.std(axis=0)


def test_similar_companies_match_brute_force_nearest_neighbors(spark, data_dir):
    companies = load_complete_companies(data_dir)
    points = standardize_log_features(companies)
    index = {row_ord: i for i, row_ord in enumerate(companies["row_ord"])}
    distances = np.linalg.norm(points[:, None] - points, axis=2) + np.diag(
        [np.inf] * len(points)
    )
    rows = collect_sorted_tuples(models.similar_companies(spark, data_dir))
    assert (
        len({(row_ord, peer) for row_ord, _, peer, _ in rows})
        == len(rows)
        == 5 * len(companies)
    )
    for row_ord, rank, peer, distance in rows:
        assert distance == pytest.approx(
            distances[index[row_ord], index[peer]], abs=1e-9
        )
        assert distance == pytest.approx(
            np.sort(distances[index[row_ord]])[rank - 1], abs=1e-9
        )


def test_clusters_have_low_inertia_and_pe_is_relative_to_cluster_mean(spark, data_dir):
    companies = load_complete_companies(data_dir)
    actual = (
        models.peer_clusters(spark, data_dir).orderBy("row_ord").toArrow().to_pandas()
    )
    points = standardize_log_features(companies)
    clusters = actual["cluster_id"].to_numpy()
    assert list(actual["row_ord"]) == list(companies["row_ord"]) and set(
        clusters
    ) <= set(range(8))
    inertia = sum(
        ((points[clusters == c] - points[clusters == c].mean(axis=0)) ** 2).sum()
        for c in set(clusters)
    )
    assert inertia <= 0.45 * (points**2).sum()
    assert np.allclose(
        actual["pe"] / actual["pe_relative"],
        actual.groupby("cluster_id")["pe"].transform("mean"),
    )


@pytest.mark.parametrize("n", [1, 3])
def test_identical_companies_form_one_cluster(spark, n):
    companies = spark.createDataFrame(
        [(i, "T", "Ore", 0.3, 0.7, 0.1) for i in range(n)], SCHEMA
    )
    assert_rows_equal(
        similarity.cluster_peers(companies).select("cluster_id", "pe_relative"),
        [(0, 1)] * n,
    )
    assert collect_sorted_tuples(
        similarity.find_similar_companies(companies), "distance"
    ) == [(0.0,)] * (n * (n - 1))


def reference_least_squares(companies):
    intercepts = (
        companies["industry"].to_numpy()[:, None] == companies["industry"].unique()
    )
    design = np.column_stack([intercepts, np.log(companies[FEATURE_COLUMNS[1:]])])
    fair_pe = np.exp(design @ np.linalg.lstsq(design, np.log(companies["pe"]))[0])
    observed = companies[["row_ord", "ticker", "industry", "pe"]]
    return list(
        observed.assign(fair=fair_pe, ratio=companies["pe"] / fair_pe).itertuples(
            index=False, name=None
        )
    )


def test_fair_pe_matches_least_squares_reference(spark, data_dir):
    companies = load_complete_companies(data_dir).dropna(subset="industry")
    assert_rows_equal(
        models.fair_pe_model(spark, data_dir), reference_least_squares(companies)
    )


@pytest.mark.parametrize(
    "book", [lambda cap: 0.3, lambda cap: cap**2], ids=["constant", "collinear"]
)
def test_fair_pe_is_unique_for_rank_deficient_design(spark, book):
    rng = random.Random(0)
    caps = [rng.uniform(1, 99) for _ in range(30)]
    rows = [
        (i, "T", str(min(i, 3 + i % 2)), rng.uniform(5, 30), cap, book(cap))
        for i, cap in enumerate(caps)
    ]
    companies = spark.createDataFrame(rows, SCHEMA)
    assert_rows_equal(
        fair_value.fair_pe(companies),
        reference_least_squares(companies.toArrow().to_pandas()),
    )


def test_predictor_constant_within_each_industry_has_no_effect(spark):
    rng = random.Random(0)
    rows = [
        (i, "T", str(i % 40), rng.uniform(5, 30), rng.uniform(1, 99), 0.3 + i % 40 / 7)
        for i in range(1000)
    ]
    companies = spark.createDataFrame(rows, SCHEMA)
    assert_rows_equal(
        fair_value.fair_pe(companies),
        reference_least_squares(companies.toArrow().to_pandas()),
    )


def test_single_training_industry_is_predicted_for_all_rows(spark, awkward_dir):
    market = MarketDataset(spark, awkward_dir)
    companies = market.companies().withColumn(
        "industry", when(col("row_ord") % 2 == 0, "")
    )
    predictions = predict_industries(companies, market.stored(), held_out=lit(False))
    assert set(collect_sorted_tuples(predictions, "predicted_industry")) == {("",)}


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_industry_classifier_beats_majority_baseline_on_held_out_rows(
    spark, request, folder
):
    rows = records(models.industry_classifier(spark, request.getfixturevalue(folder)))
    train_labels = {row["industry"] for row in rows if not row["held_out"]} - {None}
    assert {row["predicted_industry"] for row in rows} <= train_labels
    test_rows = [row for row in rows if row["held_out"] and row["industry"] is not None]
    n_correct = sum(row["industry"] == row["predicted_industry"] for row in test_rows)
    n_majority = max(Counter(row["industry"] for row in test_rows).values())
    assert (n_correct - n_majority) / len(test_rows) >= 0.1


def test_held_out_labels_and_text_case_do_not_affect_predictions(spark, sample_dir):
    market = MarketDataset(spark, sample_dir)
    held_out = col("row_ord") % 5 == 0
    original = market.companies()
    other_industry = when(held_out, "Other").otherwise(col("industry"))
    altered = original.withColumns(
        {"industry": other_industry, "company_name": lower("company_name")}
    )
    original_predictions, altered_predictions, untrained_predictions = (
        collect_sorted_tuples(
            predict_industries(companies, market.stored(), held_out),
            "row_ord",
            "predicted_industry",
        )
        for companies in (original, altered, original.where(held_out))
    )
    assert original_predictions == altered_predictions
    assert {predicted for _, predicted in untrained_predictions} == {None}


def test_word_seen_in_one_training_row_affects_prediction(spark, empty_dir):
    rows = [
        (n, None, "Common Name", "Banks" if n < 400 else "Mines")
        for n in range(700)
        if n % 5
    ]
    rows += [(701, None, "Common Zirconia", "Mines"), (705, None, "Zirconia", None)]
    companies = spark.createDataFrame(
        rows, "row_ord bigint, ticker string, company_name string, industry string"
    )
    predictions = predict_industries(
        companies, MarketDataset(spark, empty_dir).stored(), col("row_ord") % 5 == 0
    )
    assert collect_sorted_tuples(
        predictions.where("held_out"), "predicted_industry"
    ) == [("Mines",)]


def suggest_by_name(spark, empty_dir, rows, **options):
    companies = spark.createDataFrame(
        rows, "row_ord bigint, ticker string, company_name string, industry string"
    )
    return predict_industries(
        companies,
        MarketDataset(spark, empty_dir).stored(),
        col("row_ord") % 5 == 0,
        **options,
    )


def reference_naive_bayes(rows):
    train_rows = [
        (industry, set(name.split()))
        for row_ord, _, name, industry in rows
        if row_ord % 5 and industry
    ]
    n_companies = Counter(industry for industry, _ in train_rows)
    n_words = Counter(industry for industry, words in train_rows for _ in words)
    word_counts = Counter(
        (industry, word) for industry, words in train_rows for word in words
    )
    doc_freq = Counter(word for _, words in train_rows for word in words)

    def score(industry, name):
        known_words = set(name.split()) & doc_freq.keys()
        counts = [
            word_counts[industry, word] + doc_freq[word] * PRIOR_WORDS / n_words.total()
            for word in known_words
        ]
        log_likelihoods = [
            math.log(count / (n_words[industry] + PRIOR_WORDS)) for count in counts
        ]
        return math.log(n_companies[industry]) + math.fsum(log_likelihoods)

    return [
        (row_ord, max(sorted(n_companies), key=lambda industry: score(industry, name)))
        for row_ord, _, name, _ in rows
    ]


def test_shuffle_width_is_independent_of_industry_count(spark, empty_dir):
    def get_max_shuffle_width(n_industries):
        rows = [(i, None, "Common Name", str(i % n_industries)) for i in range(300)]
        return max(
            map(len, get_shuffle_columns(suggest_by_name(spark, empty_dir, rows)))
        )

    assert get_max_shuffle_width(61) == get_max_shuffle_width(2)


def test_scoring_partition_size_stays_bounded_for_large_input(spark, empty_dir):
    n_companies = 500 * spark.sparkContext.defaultParallelism
    rows = [(i, None, "Common Name", str(i % 2)) for i in range(n_companies)]
    predictions = suggest_by_name(spark, empty_dir, rows, batch_words=30)
    assert get_largest_partition_fraction(predictions) * n_companies < 200


@pytest.mark.parametrize(
    "options", [{}, {"batch_words": 10}], ids=["default", "tiny_batches"]
)
def test_predictions_match_naive_bayes_reference(
    spark, empty_dir, no_broadcasts, options
):
    rng, rows = random.Random(0), []
    for i in range(600):
        words = [
            "".join(rng.choices("abcdefghij"[i % 7 :][:4], k=rng.randint(1, 5)))
            for _ in range(i % 9)
        ]
        rows.append((i, None, " ".join(words), f"Industry {i % 7}" if i % 11 else None))
    predictions = suggest_by_name(spark, empty_dir, rows, **options)
    assert collect_sorted_tuples(
        predictions, "row_ord", "predicted_industry"
    ) == reference_naive_bayes(rows)


def test_empty_vocabulary_predicts_most_frequent_industry_with_alphabetical_tie_break(
    spark, empty_dir
):
    rows = [
        (5 * i + 1, None, None, name)
        for i, name in enumerate(["Mines", "Mines", "Farms", "Farms", "Banks"])
    ]
    predictions = suggest_by_name(spark, empty_dir, [*rows, (0, None, "Unseen", None)])
    assert collect_sorted_tuples(predictions, "predicted_industry") == [("Farms",)] * 6


def test_dividend_cut_labels_compare_first_and_last_observation(spark, data_dir):
    observations_by_ticker = defaultdict(set)
    for row in read_table(data_dir, "payload_feed"):
        payload = plain.read(row["info_json"]) or {}
        rate = plain.number(payload.get("dividendRate")) or 0
        if rate > 0 and set(plain.metrics(payload)) != {None}:
            observations_by_ticker[row["ticker"]].add(
                (row["fetched_at"], row["fetch_id"], rate)
            )
    expected = [
        (
            ticker,
            min(history)[1],
            min(history)[1] % 5 == 0,
            max(history)[2] < min(history)[2],
            True,
        )
        for ticker, history in observations_by_ticker.items()
        if len(history) > 1
    ]
    predictions = models.dividend_cut_model(spark, data_dir)
    assert_rows_equal(
        predictions.withColumn("cut_probability", col("cut_probability").between(0, 1)),
        expected,
    )


def test_dividend_cut_model_meets_minimum_auc_on_held_out_rows(spark, large_sample_dir):
    test_df = (
        models.dividend_cut_model(spark, large_sample_dir)
        .where("held_out")
        .toArrow()
        .to_pandas()
    )
    positives, negatives = (
        test_df["cut_probability"][test_df["was_cut"] == label].to_numpy()
        for label in (True, False)
    )
    assert (positives[:, None] > negatives).mean() >= 0.7


def test_held_out_outcomes_do_not_affect_cut_probabilities(spark, sample_dir):
    outcomes = dividend_cuts.build_dividend_outcomes(
        MarketDataset(spark, sample_dir).feed()
    )
    held_out = col("first_fetch_id") % 5 == 0
    flipped = outcomes.withColumn("was_cut", col("was_cut") != held_out)
    expected, actual = (
        dividend_cuts.predict_cuts(df, held_out).drop("was_cut")
        for df in (outcomes, flipped)
    )
    assert_rows_equal(actual, collect_sorted_tuples(expected))


def test_anomaly_scoring_detects_unit_errors_and_identifies_metric(spark, tmp_path):
    rng, feed, faults = random.Random(0), [], {}
    keys = {
        "price": "currentPrice",
        "market_cap": "marketCap",
        "dividend_yield": "dividendYield",
    }
    for fetch_id in range(2000):
        price = rng.lognormvariate(0, 1.5)
        pe = rng.lognormvariate(2.7, 0.6)
        yield_pct = rng.lognormvariate(1, 0.6)
        payload = {
            "currentPrice": price,
            "trailingPE": pe,
            "trailingEps": price / pe,
            "dividendYield": yield_pct,
        }
        payload |= {
            "marketCap": price * rng.lognormvariate(19, 0.7),
            "dividendRate": price * yield_pct / 100,
        }
        if fetch_id % 100 == 0:
            faults[fetch_id] = rng.choice(list(keys))
            payload[keys[faults[fetch_id]]] *= (
                1000 if faults[fetch_id] == "market_cap" else 100
            )
        elif fetch_id == 50:
            factors = {
                "currentPrice": 0.01,
                "trailingPE": 0.01,
                "marketCap": 0.01,
                "dividendYield": 100,
            }
            payload |= {key: payload[key] * factor for key, factor in factors.items()}
        elif fetch_id % 2:
            payload = dict(rng.sample(list(payload.items()), 4))
        feed.append((fetch_id, f"T{fetch_id}", at(0), at(0), None, json.dumps(payload)))
    rows = records(
        anomalies.score_payloads(
            MarketDataset(spark, write_market(tmp_path, payload_feed=feed * 2)).feed()
        )
    )
    flagged = {row["fetch_id"]: row for row in rows if row["is_anomaly"]}
    assert flagged.pop(50)["fault"] == "extreme"
    assert len(rows) == len(feed) and flagged.keys() == faults.keys()
    for fetch_id, metric in faults.items():
        row = flagged[fetch_id]
        assert row["suspect"] == metric
        if metric != "market_cap":
            assert row["fault"] == "wrong_unit" and math.isclose(
                row["observed"] / row["expected"], 100, rel_tol=0.3
            )
