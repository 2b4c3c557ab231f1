"""Tests that every query is documented, handles empty tables and has a scalable plan."""

import re
from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from peerscreen.queries.catalog import QUERIES
from peerscreen.runtime import materialize
from tests.helpers import assert_plan_scales, plan, run_checks_concurrently

QUERY_CATALOGUE = (Path(__file__).parents[1] / "docs/queries.md").read_text(
    encoding="utf-8"
)
DOCUMENTED_QUERIES = dict(
    re.findall(r"^\| `(\w+)` \|.*\| (.*) \|$", QUERY_CATALOGUE, re.MULTILINE)
)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    yield from run_checks_concurrently(
        request, lambda name: QUERIES[name](spark, empty_dir)
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - {"screen_run_fresh"}))
def test_empty_tables_produce_typed_result_without_cross_joins(on_empty_tables, name):
    result = on_empty_tables[name].result()
    assert result.columns == DOCUMENTED_QUERIES[name].split(", ")
    assert "void" not in result.schema.simpleString()
    assert_plan_scales(result)
    assert len(result.collect()) == (45 if name == "screen_overlap" else 0)


def test_every_query_is_documented():
    assert DOCUMENTED_QUERIES.keys() == QUERIES.keys()


def test_overall_screen_takes_top_n_per_partition(spark, sample_dir):
    assert "TakeOrderedAndProject(limit=50" in plan(
        QUERIES["high_eps_overall"](spark, sample_dir)
    )


def test_industry_screen_applies_group_limit_before_shuffle(spark, sample_dir):
    query_plan = plan(QUERIES["high_eps_per_industry"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .*, 2, Partial", query_plan)
    assert query_plan.count("Exchange hashpartitioning") == 1


def test_metrics_filter_does_not_reparse_payloads(spark, sample_dir):
    lookups = QUERIES["lookup_metrics"](spark, sample_dir)
    filtered = lookups.filter("outcome = 'good' AND pe < 10")
    assert plan(filtered).count("from_json") == plan(lookups).count("from_json") == 2


def test_snapshot_misses_prunes_payload_column(spark, sample_dir):
    assert "info_json" not in plan(QUERIES["snapshot_misses"](spark, sample_dir))


def test_plan_check_detects_cross_join_before_checkpoint(spark, plans_checked):
    with pytest.raises(AssertionError, match="NestedLoopJoin"):
        materialize(spark.range(3).crossJoin(spark.range(3).toDF("other")))


def test_session_can_fit_ml_models_after_running_query(spark, sample_dir):
    QUERIES["screen_suite"](spark, sample_dir).collect()
    points = spark.createDataFrame(
        [(float(n > 4), Vectors.dense(n)) for n in range(10)], ["label", "features"]
    )
    predictions = LogisticRegression(maxIter=10).fit(points).transform(points).collect()
    assert all(row["prediction"] == row["label"] for row in predictions)
