"""Tests that targets follow water-filling and that systematic sampling meets them closely and deterministically."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from peerscreen.llm.mixing import (
    Recipe,
    mix_documents,
    plan_mix,
    with_systematic_sample_counts,
)
from peerscreen.llm.queries import MIX_CONFIG, source_mix
from tests.helpers import assert_rows_equal, read_table, records, collect_sorted_tuples
from tests.llm.corpus import (
    assert_columns_pass_through,
    documents,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "doc_id bigint, text string, source string"


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: i % 3 + 1 for i, source in enumerate(sources)}, {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sources if s not in capped
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s in sources
            if s not in capped and weights[s] * budget_per_weight > 3 * sizes[s]
        }
        if not newly_capped:
            return {
                source: capped.get(source, weights[source] * budget_per_weight)
                for source in sources
            }
        capped |= newly_capped


def assert_meets_targets(plan_df, rows):
    size_by_doc_id = {
        doc_id: len((text or "").encode().split()) for doc_id, text, _ in rows
    }
    rows_by_source = defaultdict(list)
    for row in records(plan_df):
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(size_by_doc_id[row["doc_id"]] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    assert sum(map(len, rows_by_source.values())) == len(rows)
    for source, target in reference_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert abs(
            sum(row["size"] * row["copies"] for row in source_rows) - target
        ) <= max(r["size"] for r in source_rows)
        for row in source_rows:
            rate = target / sizes[source] if row["size"] else 0
            assert (row["size"], row["source_size"]) == (
                size_by_doc_id[row["doc_id"]],
                sizes[source],
            )
            assert row["target"] == pytest.approx(target)
            assert math.floor(rate) <= row["copies"] <= math.ceil(rate)


def test_sample_sources_meet_targets(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"], doc["source"])
        for doc in read_table(sample_dir, "documents")
    ]
    assert_meets_targets(source_mix(spark, sample_dir), rows)


@pytest.mark.usefixtures("either_join")
def test_skewed_empty_and_null_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(2)
    sources = rng.choices(
        ["hot", "Z", "é", "\uffff", "🙂", "", None], [60, 12, 1, 3, 8, 1, 5], k=900
    )
    rows = [
        (n, "w\u00a0w\x0b" * int(rng.lognormvariate(2, 1)), source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (1000, None, "blank"),
        (1001, " \n", "blank"),
        (None, "long " * 5000, "hot"),
    ]
    plan_df = plan_mix(documents(spark, rows, SCHEMA), MIX_CONFIG)
    assert_meets_targets(plan_df, rows)
    assert collect_sorted_tuples(plan_df) == collect_sorted_tuples(
        plan_mix(documents(spark, rows[::-1], SCHEMA).repartition(5), MIX_CONFIG)
    )


def test_systematic_sampling_is_unbiased_across_offsets(spark):
    df = spark.range(6000).selectExpr(
        "id div 3 AS trial", "id % 3 AS place", "0.3 + id % 3 * 0.6 AS expected"
    )
    sampled_df = with_systematic_sample_counts(
        df, "trial", ["place"], col("expected"), seed=4
    )
    means = dict(sampled_df.groupBy("place").agg(avg("copies")).collect())
    assert means == pytest.approx({0: 0.3, 1: 0.9, 2: 1.5}, abs=0.04)
    assert {
        row[1] for row in sampled_df.groupBy("trial").agg(F.sum("copies")).collect()
    } == {2, 3}


@pytest.mark.usefixtures("either_join")
def test_mix_upsamples_whole_rows_and_excludes_unweighted_sources(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (1, "c d", "x"), (None, "e f g", None)]
    rows += [(2, "h " * 50, "y"), (3, None, "x")]
    docs = with_conflicting_columns(documents(spark, rows, SCHEMA))
    mixed_df = mix_documents(docs, Recipe({"x": 1, None: 1}, max_epochs=2))
    assert mixed_df.columns == docs.columns
    assert_columns_pass_through(mixed_df)
    assert Counter(
        collect_sorted_tuples(mixed_df, "doc_id", "text", "source")
    ) == Counter(rows[:4] * 2)


def test_handles_empty_input_and_empty_text(spark):
    assert plan_mix(documents(spark, [], SCHEMA), MIX_CONFIG).collect() == []
    assert_rows_equal(
        plan_mix(documents(spark, [(1, "", None)], SCHEMA), MIX_CONFIG),
        [(1, None, 0, 0, 0.0, 0)],
    )
