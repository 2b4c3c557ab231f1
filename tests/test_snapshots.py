"""Tests for snapshot storage and for queries whose sanitised JSON output cannot be reproduced exactly in SQL."""

import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from peerscreen.operators import snapshot
from peerscreen.plans import snapshot_upkeep
from peerscreen.queries import payloads, snapshots
from peerscreen.queries.market import MarketDataset
from peerscreen.sources.snapshots import SnapshotError, SnapshotStore, read_snapshot
from tests import plain
from tests.helpers import (
    assert_payload_rows_equal,
    assert_rows_equal,
    before_storing,
    read_folder_contents,
    get_largest_partition_fraction,
    read_table,
    get_shuffle_columns,
    collect_sorted_tuples,
    write_market,
)


def test_payload_sanitize_matches_reference(spark, data_dir):
    feed = read_table(data_dir, "payload_feed")
    expected = {
        row["fetch_id"]: (row["ticker"], *plain.sanitize_payload(row["info_json"]))
        for row in feed
    }
    assert_payload_rows_equal(payloads.payload_sanitize(spark, data_dir), expected)


def test_snapshot_write_matches_reference(spark, data_dir):
    expected = {}
    for ticker, row in plain.get_latest_per_ticker(
        read_table(data_dir, "payload_cache"), "row_ord"
    ).items():
        payload, _ = plain.sanitize_payload(row["info_json"])
        expected[ticker] = (payload, len(payload), *plain.metrics(payload))
    assert_payload_rows_equal(snapshots.snapshot_write(spark, data_dir), expected)


def test_snapshot_refresh_matches_reference(spark, data_dir):
    stored = plain.get_latest_per_ticker(
        read_table(data_dir, "payload_cache"), "row_ord"
    )
    fetched = plain.get_latest_per_ticker(
        read_table(data_dir, "payload_feed"), "fetched_at", "fetch_id"
    )
    listed_tickers = {
        plain.ticker(row["asx_code"]) for row in read_table(data_dir, "listings")
    } - {None}
    expected = {}
    for ticker in listed_tickers | stored.keys():
        raw_json = (stored.get(ticker) or fetched.get(ticker, {})).get("info_json")
        origin = (
            "stored"
            if ticker in stored
            else "empty" if plain.read(raw_json) is None else "fetched"
        )
        payload, _ = plain.sanitize_payload(raw_json)
        expected[ticker] = (origin, payload, len(payload), plain.metrics(payload)[0])
    assert_payload_rows_equal(snapshots.snapshot_refresh(spark, data_dir), expected)


def test_snapshot_migrate_matches_reference(spark, data_dir):
    def to_iso_string(value):
        return (
            value.isoformat(timespec="microseconds")
            if isinstance(value, datetime)
            else value.isoformat()
        )

    expected = {}
    for ticker, row in plain.get_latest_per_ticker(
        read_table(data_dir, "legacy_cache"), "row_ord"
    ).items():
        payload, n_nulled = plain.sanitize_payload(
            json.dumps(row["info"], default=to_iso_string)
        )
        pe, _, eps, _, _ = plain.metrics(payload)
        expected[ticker] = (payload, n_nulled, pe, eps)
    assert_payload_rows_equal(snapshots.snapshot_migrate(spark, data_dir), expected)


def assert_flattened(spark, data_dir):
    stored = plain.get_latest_per_ticker(
        read_table(data_dir, "payload_cache"), "row_ord"
    )
    expected = [
        (ticker, *leaf)
        for ticker, row in stored.items()
        for leaf in plain.leaves(plain.sanitize_payload(row["info_json"])[0])
    ]
    assert_rows_equal(snapshots.snapshot_flatten(spark, data_dir), expected)


def test_snapshot_flatten_matches_reference(spark, data_dir):
    assert_flattened(spark, data_dir)


def test_snapshot_flatten_handles_special_keys_and_deep_nesting(spark, tmp_path):
    raw_payloads = [
        ' { "a/b~" : [ [ ] , { } , null , "$x" , "[1]" , " 2.5 " , true , NaN ] } ',
        '{"": {"": ""}, "\\u0061": 1, "a": [2]}',
        '{"deep":' + '[0,{"k":' * 20 + '"end"' + "}]" * 20 + "}",
        '{"deeper":' + "[" * 1010 + '"end", null' + "]" * 1010 + "}",
        "{ }",
    ]
    assert_flattened(
        spark,
        write_market(
            tmp_path,
            payload_cache=[
                (i, f"T{i}", raw_json) for i, raw_json in enumerate(raw_payloads)
            ],
        ),
    )


@pytest.mark.parametrize(
    "query", [snapshots.listing_enrich, snapshots.snapshot_refresh]
)
def test_stored_payloads_are_shuffled_once(spark, no_broadcasts, sample_dir, query):
    # Names of the payload column in the plan. The last one appears while selecting the latest row per ticker.
    payload_shuffles = []
    payload_columns = {"info_json", "_payload", "valueWithExtremumOrdering"}

    def record_shuffles(df):
        if not any("payload_feed" in path for path in df.inputFiles()):
            payload_shuffles.extend(
                columns
                for columns in get_shuffle_columns(df)
                if payload_columns & {*columns}
            )

    with before_storing(record_shuffles):
        record_shuffles(query(spark, sample_dir))
    assert len(payload_shuffles) == 1


def test_enrich_companies_spreads_hot_ticker_across_partitions(
    spark, no_broadcasts, many_partitions
):
    ticker_expr = (
        "CASE id % 4 WHEN 0 THEN string(id) WHEN 1 THEN NULL ELSE '7' END AS ticker"
    )
    companies_df = spark.range(40_000).selectExpr("id AS row_ord", ticker_expr)
    stored_df = spark.range(100).selectExpr(
        "id row_ord", "string(id % 50) ticker", "to_json(struct(id)) info_json"
    )
    enriched_df = snapshot.enrich_companies(companies_df, stored_df).checkpoint()
    assert get_largest_partition_fraction(enriched_df.filter("ticker = '7'")) < 0.3
    counts = dict(enriched_df.groupBy("info_json").count().collect())
    assert (counts['{"id":57}'], counts["{}"], len(counts)) == (20_000, 19_987, 15)


def test_missing_snapshot_reads_as_empty(spark, tmp_path):
    assert snapshot.scan_snapshot(
        read_snapshot(spark, str(tmp_path / "nothing.parquet"))
    ).isEmpty()
    assert SnapshotStore(spark, str(tmp_path / "store")).load().isEmpty()


def test_corrupt_snapshot_raises_and_writes_nothing(spark, tmp_path):
    # Create two invalid seed files: one corrupt and one missing the payload column.
    (tmp_path / "damaged.parquet").write_text("not Parquet")
    pq.write_table(pa.table({"ticker": ["A.AX"]}), tmp_path / "bare.parquet")
    files_before = read_folder_contents(tmp_path)
    for seed_file in ("damaged.parquet", "bare.parquet"):
        with pytest.raises(SnapshotError):
            snapshot_upkeep.compact_snapshot(
                SnapshotStore(spark, str(tmp_path / "store"), str(tmp_path / seed_file))
            )
    assert read_folder_contents(tmp_path) == files_before


def test_corrupt_store_is_not_treated_as_empty(spark, tmp_path, awkward_dir):
    market = MarketDataset(spark, awkward_dir)
    store = SnapshotStore(spark, str(tmp_path), market.path("payload_cache"))
    snapshot_upkeep.compact_snapshot(store)
    # Simulate corruption of one stored data file.
    next(tmp_path.glob("version=*/*.parquet")).write_text("not Parquet")
    files_before = read_folder_contents(tmp_path)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        snapshot_upkeep.refresh_snapshot(store, market.companies(), market.feed())
    assert read_folder_contents(tmp_path) == files_before


def test_deduplication_keeps_last_row_in_file_when_row_ord_is_missing(spark, tmp_path):
    path = str(tmp_path / "plain.parquet")
    pq.write_table(
        pa.table(
            {"ticker": ["A", "B", "A"], "info_json": ['{"v": 1}', '{"v": 2}', "{cut"]}
        ),
        path,
        1,
    )
    assert collect_sorted_tuples(
        snapshot.scan_snapshot(read_snapshot(spark, path)), "ticker", "info_json"
    ) == [("A", "{}"), ("B", '{"v": 2}')]
    with pytest.raises(SnapshotError, match="seed"):
        SnapshotStore(spark, path)


def test_failed_write_leaves_previous_snapshot_readable(spark, tmp_path, awkward_dir):
    store = SnapshotStore(spark, str(tmp_path), f"{awkward_dir}/payload_cache.parquet")
    snapshot_upkeep.compact_snapshot(store)
    rows_before = collect_sorted_tuples(store.read())
    with pytest.raises(PySparkException):
        store.replace(
            store.read().withColumn(
                "info_json", raise_error(col("ticker")).cast("string")
            )
        )
    assert (
        collect_sorted_tuples(
            read_snapshot(spark, str(tmp_path)), "ticker", "info_json"
        )
        == rows_before
    )
    assert pq.read_table(store.current_folder(), partitioning=None).column_names == [
        "ticker",
        "info_json",
    ]
    snapshot_upkeep.compact_snapshot(store)
    assert collect_sorted_tuples(store.read()) == rows_before


def test_incremental_refresh_writes_only_new_tickers(spark, tmp_path, awkward_dir):
    market = MarketDataset(spark, awkward_dir)
    store = SnapshotStore(spark, str(tmp_path))
    snapshot_upkeep.refresh_snapshot(
        store, market.companies().filter("ticker != 'C00.AX'"), market.feed()
    )
    refreshes = [
        snapshot_upkeep.refresh_snapshot(store, market.companies(), market.feed())
        for _ in range(2)
    ]
    assert [refresh.n_misses for refresh in refreshes] == [1, 0]
    assert collect_sorted_tuples(
        spark.read.parquet(store.current_folder()), "ticker"
    ) == [("C00.AX",)]
    assert collect_sorted_tuples(store.read(), "ticker") == collect_sorted_tuples(
        market.companies().select("ticker").dropna().distinct()
    )


@pytest.mark.parametrize(
    "job", [snapshot_upkeep.refresh_snapshot, snapshot_upkeep.upsert_snapshot]
)
def test_refresh_and_upsert_are_idempotent(spark, tmp_path, awkward_dir, job):
    market = MarketDataset(spark, awkward_dir)
    store = SnapshotStore(spark, str(tmp_path), market.path("payload_cache"))
    job(store, market.companies(), market.feed())
    first_run_rows = collect_sorted_tuples(store.read())
    job(store, market.companies(), market.feed())
    assert collect_sorted_tuples(store.read()) == first_run_rows
