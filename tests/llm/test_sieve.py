"""Tests that the Bloom prefilter has no false negatives and keeps most non-matching rows out of the join."""

import pytest
from pyspark.sql.functions import col

from peerscreen.llm.sieve import split_by_bloom_filter
from peerscreen.llm.tables import join_annotations
from tests.helpers import assert_rows_equal, get_shuffle_columns


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    ("max_blocks", "most_let_through"), [(2**20, 0.02), (50, 0.35), (1, 1)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positive_rate(
    spark, monkeypatch, max_blocks, most_let_through
):
    monkeypatch.setattr("peerscreen.llm.sieve.MAX_BLOCKS", max_blocks)
    df = spark.range(64_000)
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, df.filter("id % 10 = 0"), 6400
    )
    assert get_shuffle_columns(candidates_df) == get_shuffle_columns(unmatched_df) == []
    n_candidates, n_matches = candidates_df.selectExpr(
        "count(*)", "count_if(id % 10 = 0)"
    ).first()
    assert n_matches == 6400 and n_candidates - n_matches <= most_let_through * 57_600
    assert n_candidates + unmatched_df.count() == 64_000


@pytest.mark.usefixtures("either_join")
def test_joins_null_duplicate_and_narrower_type_keys_with_and_without_prefilter(spark):
    rows = [("a", 1), ("a", 1), ("b", None), ("c", 2), (None, 3), (None, 3)]
    docs = spark.createDataFrame(rows, "block string, doc_id int")
    annotations_df = spark.createDataFrame([(1,), (None,), (9,)], "doc_id bigint")
    join_key = {"doc_id": col("doc_id")}
    assert_rows_equal(
        join_annotations(docs, annotations_df, join_key, "left_anti"), rows[3:]
    )
    assert_rows_equal(
        join_annotations(docs, annotations_df, join_key, "inner"), rows[:3]
    )
    assert_rows_equal(
        join_annotations(docs, annotations_df.limit(0), join_key, "left_anti"), rows
    )
    assert (
        join_annotations(docs.limit(0), annotations_df, join_key, "left_anti").collect()
        == []
    )
