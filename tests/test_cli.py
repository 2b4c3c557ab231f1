"""End-to-end tests for the CLI commands, from CSV and feed inputs to reports."""

import json
from pathlib import Path

import pytest

from peerscreen.cli import main
from peerscreen.plans.backfill import BackfillStore
from peerscreen.plans.listing_loads import ListingHistory
from peerscreen.queries.catalog import QUERIES
from peerscreen.streaming.market import LatestMetrics
from tests.helpers import at, read_csv, collect_sorted_tuples, write_file, write_table

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def inputs(tmp_path):
    write_file(
        tmp_path / "lists/2025-01-31/a.csv", "Company name,ASX code\nAy,A\nBee,B\n"
    )
    feed = [
        (i, f"{code}.AX", at(1), at(1), None, f'{{"trailingEps": {i}}}')
        for i, code in enumerate("AB")
    ]
    write_table(tmp_path / "feed/0.parquet", "payload_feed", feed)
    return ["--listing", str(tmp_path / "lists")], ["--feed", str(tmp_path / "feed")]


def test_cli_options_override_config_file(tmp_path, inputs, capsys):
    settings = {
        "max_tickers": 1,
        "screens": [{"strategy": "high_eps", "top_overall": 1}],
    }
    config = write_file(tmp_path / "config.json", json.dumps(settings))
    main(
        [
            "run",
            *inputs[0],
            *inputs[1],
            "--config",
            config,
            "--out",
            str(tmp_path),
            "--max-tickers",
            "2",
            "--cache",
        ]
    )
    last_line = capsys.readouterr().out.splitlines()[-1]
    assert last_line.startswith("1 picks from 2 companies in ")
    assert read_csv(Path(last_line.partition(" in ")[2]) / "tickers") == (
        ["ticker"],
        [["B.AX"]],
    )


def test_profiles_run_on_refreshed_snapshot(tmp_path, inputs):
    store = str(tmp_path / "store")
    specs = [(1, 8, "high_eps", 2, None)]
    main(["snapshot", "refresh", "--store", store, *inputs[0], *inputs[1]])
    specs_path = write_table(tmp_path / "specs.parquet", "screen_specs", specs)
    main(
        [
            "profiles",
            *inputs[0],
            "--specs",
            specs_path,
            "--snapshot",
            store,
            "--out",
            str(tmp_path),
        ]
    )
    (report,) = tmp_path.glob("profiles/*/profile_id=8")
    assert [row[0] for row in read_csv(report)[1]] == ["B.AX", "A.AX"]


def test_loaded_listings_are_backfilled(spark, tmp_path, inputs):
    archive = str(tmp_path / "archive")
    picks = str(tmp_path / "picks")
    main(["load-listings", *inputs[0], "--archive", archive])
    main(["backfill", "--archive", archive, *inputs[1], "--out", picks])
    assert collect_sorted_tuples(
        ListingHistory(spark, f"{archive}/history").read(), "ticker"
    ) == [("A.AX",), ("B.AX",)]
    assert BackfillStore(spark, picks).read().count() == 4


def test_stream_processes_available_data_and_stops(spark, tmp_path, inputs):
    main(
        [
            "stream",
            "live-screen",
            "--source",
            inputs[1][1],
            "--out",
            str(tmp_path / "job"),
            *inputs[0],
        ]
    )
    assert collect_sorted_tuples(
        LatestMetrics(spark, str(tmp_path / "job")).latest.read(), "eps"
    ) == [(0.0,), (1.0,)]


def test_queries_are_listed_and_run(spark, tmp_path, awkward_dir, capsys):
    main(["query"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    main(
        [
            "query",
            "ticker_normalize",
            "--data",
            awkward_dir,
            "--out",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 150


@pytest.mark.parametrize(
    "arguments", [["run"], ["query", "metrics_build"], ["query", "no_such_query"], []]
)
def test_invalid_arguments_exit_with_usage_error(arguments, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
    assert "peerscreen" in capsys.readouterr().err
