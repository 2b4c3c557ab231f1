"""Tests for payload key profiling: distinct lookup and ticker counts, and shuffle size. All payloads are synthetic."""

import json

import pytest
from pyspark.sql.functions import lit

from peerscreen.operators import quality
from tests.helpers import (
    assert_rows_equal,
    at,
    before_storing,
    plan,
    count_shuffled_rows,
)

FEED_SCHEMA = "fetch_id bigint, ticker string, fetched_at timestamp, info_json string"


def make_cold_ticker_rows(n, make_payload):
    """Build one lookup for each of ``n`` tickers, so only a few can be classified as hot keys."""
    return [(1000 + i, f"T{i}", at(0), make_payload(i)) for i in range(n)]


@pytest.mark.parametrize("shape_bytes", [0, 10_000, quality.COMMON_SHAPE_BYTES])
@pytest.mark.parametrize("hot", [False, True])
def test_nulls_duplicates_and_repeated_ids_count_consistently_across_code_paths(
    spark, monkeypatch, shape_bytes, hot
):
    monkeypatch.setattr(quality, "COMMON_SHAPE_BYTES", shape_bytes)
    monkeypatch.setattr(
        "peerscreen.scaling.joins._may_be_hot", lambda df, keys: lit(hot)
    )
    edge_cases = [
        *[(1, "A", at(1), '{"pe": 1, "a.b": null}')] * 3,
        (1, "A", at(2), '{"pe": 1, "a.b": null}'),
        (1, "B", at(1), '{"pe": 1, "a.b": null}'),
        (2, "A", at(3), '{"pe": "x", "p\\u0065": NaN}'),
        (3, None, at(4), '{"pe": 2, "lone": []}'),
        *[(None, "C", None, '{"pe": "3"}')] * 2,
        *[(4, "D", at(9), text) for text in (None, "", "{}", "[1]", '{"pe": 1')],
    ]
    feed = spark.createDataFrame(
        edge_cases + make_cold_ticker_rows(1000, lambda i: '{"ok": true}'), FEED_SCHEMA
    )
    expected = [
        ("pe", "number", 5, 2, at(1), at(4)),
        ("pe", "string", 1, 1, None, None),
        ("a.b", "null", 3, 2, at(1), at(2)),
        ("lone", "array", 1, 0, at(4), at(4)),
        ("ok", "boolean", 1000, 1000, at(0), at(0)),
    ]
    assert_rows_equal(quality.profile_payload_keys(feed), expected)


def test_each_lookup_is_shuffled_once_regardless_of_key_count(spark):
    keys = [f"key{i}" for i in range(10)]
    feed = spark.createDataFrame(
        make_cold_ticker_rows(20_000, lambda i: json.dumps(dict.fromkeys(keys, i))),
        FEED_SCHEMA,
    )
    assert_rows_equal(
        quality.profile_payload_keys(feed),
        [(key, "number", 20_000, 20_000, at(0), at(0)) for key in keys],
    )
    assert (
        20_000
        <= count_shuffled_rows(lambda: quality.profile_payload_keys(feed))
        < 30_000
    )


def test_shape_table_excludes_rare_shapes(spark, monkeypatch):
    monkeypatch.setattr(quality, "COMMON_SHAPE_BYTES", 1000)
    feed = spark.createDataFrame(
        make_cold_ticker_rows(2000, lambda i: f'{{"key{i % 2 and i}": 1}}'), FEED_SCHEMA
    )
    materialized = []
    with before_storing(materialized.append):
        assert quality.profile_payload_keys(feed).count() == 1001
    (shapes,) = [df for df in materialized if "typed_keys" in df.columns]
    assert_rows_equal(shapes.select("shape"), [('{"key0": 0}',)])


def test_partition_count_scales_with_feed_size(spark, monkeypatch):
    monkeypatch.setattr(quality, "LOOKUPS_PER_TASK", 10)
    feed = spark.createDataFrame(
        make_cold_ticker_rows(995, lambda i: '{"pe": 1}'), FEED_SCHEMA
    )
    assert ", 100), REPARTITION_BY_NUM" in plan(quality.profile_payload_keys(feed))
