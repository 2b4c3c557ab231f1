"""Tests that streaming results are unaffected by batching, late duplicates, restarts and crashes."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from peerscreen.operators import snapshot
from peerscreen.queries import streams, streams_sql
from peerscreen.queries.listings_sql import LISTING_REJECTS
from peerscreen.queries.market import MarketDataset
from peerscreen.queries.market_sql import LOOKUP_METRICS
from peerscreen.sources.folders import HadoopPath
from peerscreen.streaming.job import stream_input, stream_listing_files
from peerscreen.streaming.listings import ListingMaster
from peerscreen.streaming.market import (
    IndustryDaily,
    LatestMetrics,
    LiveScreen,
    PeAlerts,
)
from peerscreen.streaming.payloads import (
    PayloadIngest,
    ProviderHealthMonitor,
    SnapshotFill,
)
from tests import plain
from tests.helpers import (
    assert_matches_sql,
    assert_payload_rows_equal,
    listing_files,
    read_table,
    write_file,
    write_table,
)


@pytest.fixture
def replay(spark, tmp_path, awkward_dir, monkeypatch):
    """Stream four files through a job over three runs, failing the second run just before a table commit."""

    def run(job_factory, *args, failing_table, in_order=False):
        rows = read_table(awkward_dir, "payload_feed")
        random.Random(0).shuffle(rows)
        if in_order:
            rows.sort(key=lambda row: (row["received_at"], row["fetch_id"]))
        files = [rows[:200], rows[200:450] + rows[:200:7], rows[450:], rows[::5]]

        def write_landing_files(*file_indices):
            for file_index in file_indices:
                path = tmp_path / f"landing/{file_index}.parquet"
                write_table(
                    path, "payload_feed", [row.values() for row in files[file_index]]
                )
                os.utime(path, (file_index + 1, file_index + 1))

        def run_job():
            job = job_factory(spark, str(tmp_path / "job"), *args)
            job.catch_up(
                stream_input(
                    spark, "payload_feed", str(tmp_path / "landing"), batch_bytes=1
                )
            )
            return job

        write_landing_files(0)
        run_job()
        write_landing_files(1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(HadoopPath, "rename", make_failing_rename(failing_table))
            run_job()
        write_landing_files(2, 3)
        return run_job()

    return run


def make_failing_rename(table_name):
    original_rename = HadoopPath.rename

    def rename_or_fail(source, target):
        if f"/{table_name}/_commits/" in target.uri():
            raise OSError("power cut")
        original_rename(source, target)

    return rename_or_fail


@pytest.mark.parametrize("dies_at", ["metrics", "quarantine"])
def test_each_lookup_is_stored_exactly_once(replay, awkward_dir, dies_at):
    job = replay(PayloadIngest, failing_table=dies_at)
    valid_sql = f"SELECT fetch_id, fetch_date, pe FROM ({streams_sql.STREAM_PAYLOAD_INGEST}) WHERE outcome = 'good'"
    assert_matches_sql(
        job.metrics.read().select("fetch_id", "fetch_date", "pe"),
        valid_sql,
        awkward_dir,
    )
    quarantine_sql = f"""SELECT DISTINCT fetch_id, outcome, error_type, info_json
        FROM ({LOOKUP_METRICS}) JOIN payload_feed USING (fetch_id) WHERE outcome != 'good'"""
    assert_matches_sql(
        job.quarantine.read().select("fetch_id", "outcome", "error_type", "info_json"),
        quarantine_sql,
        awkward_dir,
    )


def test_latest_metrics_are_not_overwritten_by_out_of_order_rows(replay, awkward_dir):
    job = replay(LatestMetrics, failing_table="latest")
    assert_matches_sql(
        job.latest.read(), streams_sql.STREAM_LATEST_METRICS, awkward_dir
    )


def test_live_screen_is_published_after_every_batch(spark, replay, awkward_dir):
    job = replay(
        LiveScreen,
        MarketDataset(spark, awkward_dir).companies(),
        failing_table="report",
    )
    assert len(job.report.versions()) == 4
    assert_matches_sql(job.report.read(), streams_sql.STREAM_LIVE_SCREEN, awkward_dir)


def test_daily_aggregates_exclude_late_lookups_and_store_them_separately(
    spark, replay, awkward_dir
):
    job = replay(
        IndustryDaily,
        MarketDataset(spark, awkward_dir).companies(),
        failing_table="figures",
        in_order=True,
    )
    assert_matches_sql(job.read(), streams_sql.STREAM_INDUSTRY_DAILY, awkward_dir)
    late_sql = "SELECT DISTINCT * FROM payload_feed WHERE received_at > fetched_at + INTERVAL 24 HOURS"
    assert_matches_sql(job.late.read().drop("fetch_date"), late_sql, awkward_dir)


@pytest.mark.parametrize("dies_at", ["alerts", "accepted"])
def test_each_alert_is_raised_exactly_once(replay, awkward_dir, dies_at):
    job = replay(PeAlerts, failing_table=dies_at, in_order=True)
    assert_matches_sql(job.alerts.read(), streams_sql.STREAM_PE_ALERTS, awkward_dir)


@pytest.mark.parametrize("dies_at", ["hours", "counted"])
def test_hourly_counts_include_each_lookup_once_regardless_of_arrival_order(
    replay, awkward_dir, dies_at
):
    job = replay(ProviderHealthMonitor, failing_table=dies_at)
    assert_matches_sql(
        job.hours.read(), streams_sql.STREAM_PROVIDER_HEALTH, awkward_dir
    )


def reference_filled_snapshot(data_dir):
    rows = plain.get_latest_per_ticker(read_table(data_dir, "payload_cache"), "row_ord")
    for row in sorted(
        read_table(data_dir, "payload_feed"),
        key=lambda row: (row["received_at"], row["fetch_id"]),
    ):
        rows.setdefault(row["ticker"], row)
    payloads = {
        ticker: plain.sanitize_payload(row["info_json"])[0]
        for ticker, row in rows.items()
    }
    return {
        t: (rows[t].get("fetch_id"), p, len(p), plain.metrics(p)[0])
        for t, p in payloads.items()
    }


def test_snapshot_fill_keeps_first_payload_per_ticker(spark, replay, awkward_dir):
    def create_seeded_job(*args):
        job = SnapshotFill(*args)
        job.seed(MarketDataset(spark, awkward_dir).stored())
        return job

    job = replay(create_seeded_job, failing_table="inserts", in_order=True)
    assert_payload_rows_equal(
        snapshot.with_key_count_and_metrics(job.read(), ["pe"]),
        reference_filled_snapshot(awkward_dir),
    )


def test_snapshot_is_filled_from_stored_feed(spark, sample_dir):
    assert_payload_rows_equal(
        streams.stream_snapshot_fill(spark, sample_dir),
        reference_filled_snapshot(sample_dir),
    )


def test_listing_files_are_ingested_regardless_of_arrival_order_or_mtime(
    spark, tmp_path, awkward_dir, monkeypatch
):
    files = list(listing_files(awkward_dir).items())
    random.Random(0).shuffle(files)

    def write_files_and_run_job(new_files, timestamps=None):
        for name, text in new_files:
            os.utime(write_file(tmp_path / "landing" / name, text), timestamps)
        job = ListingMaster(spark, str(tmp_path / "job"))
        job.catch_up(
            stream_listing_files(spark, str(tmp_path / "landing"), batch_bytes=6000)
        )
        return job

    write_files_and_run_job(files[:6])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(HadoopPath, "rename", make_failing_rename("master"))
        write_files_and_run_job(files[6:12])
    job = write_files_and_run_job(files[12:], timestamps=(1, 1))
    assert_matches_sql(job.read(), streams_sql.STREAM_LISTING_MASTER, awkward_dir)
    rejects_sql = f"SELECT * EXCLUDE (line_text) FROM ({LISTING_REJECTS})"
    assert_matches_sql(
        job.quarantine.read().drop("line_text"), rejects_sql, awkward_dir
    )
