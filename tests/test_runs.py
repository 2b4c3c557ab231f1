"""End-to-end tests of the output written by successful, failed and restarted runs."""

import json
import math
import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from peerscreen import (
    DEFAULT_SCREENS,
    ReportFolder,
    ReportNames,
    RunConfig,
    ScreenSpec,
    Strategy,
    run_screening,
)
from peerscreen.operators.listing import ListingError
from peerscreen.operators.reports import (
    LONG_COLUMNS,
    build_long_report,
    build_numbered_long_report,
)
from peerscreen.operators.run_records import parse_records
from peerscreen.operators.strategies import screen_names
from peerscreen.plans.audit import read_run_records
from peerscreen.plans.backfill import BackfillStore
from peerscreen.plans.exports import export_screens
from peerscreen.plans.profiles import (
    iter_profile_groups,
    run_profiles,
    run_saved_profiles,
)
from peerscreen.plans.screening import SNAPSHOT_SAVED
from peerscreen.queries import industries, models, runs, screens
from peerscreen.queries.hindsight_sql import SCREEN_BACKFILL
from peerscreen.queries.market import MarketDataset
from peerscreen.queries.runs_sql import SCREEN_RUN_PROFILES
from peerscreen.runtime import materialize, ship_module_with_tasks
from peerscreen.sources.snapshots import SnapshotStore
from tests import awkward, helpers
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    read_folder_contents,
    read_csv,
    collect_sorted_tuples,
    write_file,
    write_market,
)


def make_table_config(data_dir, out_dir, **settings):
    paths = (
        f"{data_dir}/listings.parquet",
        f"{data_dir}/payload_feed.parquet",
        str(out_dir),
    )
    return RunConfig(*paths, listing_format="table", **settings)


def run_records(out_dir):
    records = [
        json.loads(path.read_text())
        for path in Path(out_dir).glob("runs/*/run_record.json")
    ]
    return sorted(records, key=lambda record: record["start_utc"])


@pytest.mark.parametrize("large", [False, True])
def test_run_writes_sorted_reports_and_run_record(
    spark, many_partitions, tmp_path, awkward_dir, large
):
    config = make_table_config(awkward_dir, tmp_path, cache_seed_path="never read")
    with helpers.settings(spark, helpers.NO_BROADCAST_CONF if large else {}):
        result = run_screening(spark, config)
    run_dir = Path(result.run.folder)
    assert re.fullmatch(r"\d{8}_\d{6}_[0-9a-f]{8}", run_dir.name)
    assert not Path(config.snapshot_path).exists()

    header, long_rows = read_csv(run_dir / "long")
    expected = collect_sorted_tuples(
        build_numbered_long_report(result.picks),
        "report_pos",
        "ticker",
        "strategy",
        "metric_value",
    )
    assert (len(list(run_dir.glob("long/*.csv"))) > 1) == large and header == list(
        LONG_COLUMNS
    )
    assert [
        (position, row[0], row[2], float(row[6]))
        for position, row in enumerate(long_rows, 1)
    ] == expected
    for screen in screen_names(DEFAULT_SCREENS):
        screen_rows = [row for row in long_rows if "_".join(row[2:4]) == screen]
        assert read_csv(run_dir / f"screens/screen={screen}") == (header, screen_rows)
    tickers = sorted({row[0] for row in long_rows})
    assert [
        [row[0] for row in read_csv(run_dir / name)[1]] for name in ("tickers", "wide")
    ] == [tickers, tickers]
    industry_names = [row[0] for row in read_csv(run_dir / "summary")[1]]
    assert industry_names == [*sorted(industry_names[:-1]), ""]

    (record,) = run_records(tmp_path)
    assert (record["run_id"], record["status"]) == (run_dir.name, "success")
    assert record["counts"] == {"tickers_loaded": 150, "selected_rows": len(long_rows)}
    assert record["start_utc"] < record["end_utc"] and record["duration_seconds"] > 0
    assert len(record["output_files"]) == 14 and all(
        Path(path).is_dir() for path in record["output_files"]
    )
    assert RunConfig.from_settings(record["config"]) == config


def test_special_characters_and_extreme_numbers_round_trip_through_csv(spark, tmp_path):
    names = [
        *awkward.COMPANY_NAMES[:-1],
        '"',
        '""',
        'a\\"b',
        "two\nlines",
        "cr\r\nlf",
        "\ttab\t",
        "null",
        "\ufeffmark",
        "\0",
    ]
    market_caps = [0.1 + 0.2, 1e-320, 1.7e308, 1647536569843712.0, *range(len(names))]
    listings = [(i, name, f"#{i} ", name) for i, name in enumerate(names)]
    feed = [
        (i, f"#{i}.AX", at(0), at(0), None, json.dumps({"marketCap": cap}))
        for i, cap in enumerate(market_caps)
    ]
    data_dir = write_market(tmp_path / "data", listings=listings, payload_feed=feed)
    result = run_screening(
        spark,
        make_table_config(
            data_dir, tmp_path, screens=(ScreenSpec("high_market_cap", 99, 1),)
        ),
    )
    expected = collect_sorted_tuples(build_long_report(result.picks))
    assert (
        collect_sorted_tuples(result.reports.long())
        == collect_sorted_tuples(result.reports.screens().drop("screen"))
        == expected
    )
    assert {row[8] for row in read_csv(f"{result.run.folder}/long")[1]} == {
        name or "" for name in names
    }


@pytest.mark.parametrize("settings", [{"max_tickers": 0}, {"screens": ()}])
def test_empty_reports_include_headers(spark, tmp_path, awkward_dir, settings):
    result = run_screening(spark, make_table_config(awkward_dir, tmp_path, **settings))
    for path in result.run.outputs:
        header, rows = read_csv(path)
        assert header[0] == "industry" or (header[0], rows) == ("ticker", [])
    assert result.reports.wide().isEmpty() and result.reports.screens().isEmpty()


def test_run_accepts_custom_strategies_suffix_and_report_names(spark, tmp_path):
    feed = [
        (i, f"{code}.NZ", at(0), at(0), None, f'{{"priceToBook": {i}}}')
        for i, code in enumerate("BA", 1)
    ]
    config = RunConfig(
        write_file(
            tmp_path / "list.csv",
            'As of today\nCompany name,ASX code\nAy,A\nBee,B\n"Cut\n',
        ),
        f"{write_market(tmp_path / 'data', payload_feed=feed)}/payload_feed.parquet",
        str(tmp_path),
        ticker_suffix=".NZ",
        screens=(ScreenSpec("low_book", top_per_industry=1),),
        strategies=(Strategy("low_book", "price_to_book", ascending=True),),
        reports=ReportNames(wide="watch"),
    )
    run_dir = run_screening(spark, config).run.folder
    assert read_csv(f"{run_dir}/watch")[1] == [
        ["B.NZ", "Unknown", "1", "1.0", "low_book_per_industry"]
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{run_dir}/quarantine"), "line_no", "reason"
    ) == [(5, "bad_quoting")]


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        (
            {"screens": (ScreenSpec("high_momentum", 5),)},
            "Unknown strategy: high_momentum",
        ),
        ({"max_tickers": -1}, "max_tickers must not be negative: -1"),
    ],
)
def test_invalid_settings_fail_before_reading_data_and_record_error(
    spark, tmp_path, settings, message
):
    with pytest.raises(ValueError, match=message):
        run_screening(
            spark, make_table_config(tmp_path / "no data", tmp_path, **settings)
        )
    records_df = parse_records(read_run_records(spark, str(tmp_path)))
    assert collect_sorted_tuples(
        records_df, "status", "error_message", "n_outputs"
    ) == [("error", message, 0)]


def test_invalid_listing_file_fails_run_and_records_reason(spark, tmp_path):
    listing_path = write_file(tmp_path / "list.csv", "Company name,Code\nAy,A\n")
    with pytest.raises(ListingError):
        run_screening(spark, RunConfig(listing_path, "never read", str(tmp_path)))
    (record,) = run_records(tmp_path)
    assert record["error"]["type"] == "ListingError"
    assert collect_sorted_tuples(
        spark.read.parquet(*record["output_files"]), "reason"
    ) == [("no_code_column",)]


def test_failed_cached_run_resumes_from_snapshot(spark, tmp_path, awkward_dir):
    seed_path = f"{awkward_dir}/payload_cache.parquet"
    config = make_table_config(
        awkward_dir, tmp_path, cache_enabled=True, cache_seed_path=seed_path
    )
    store = SnapshotStore(spark, config.snapshot_path)

    def fail_after_snapshot(stage):
        assert [record["status"] for record in run_records(tmp_path)] == ["running"]
        if stage == SNAPSHOT_SAVED:
            raise OSError("disk full")

    with pytest.raises(OSError):
        run_screening(spark, config, on_stage=fail_after_snapshot)
    failed_run_files = read_folder_contents(tmp_path / "runs")
    snapshot_rows = collect_sorted_tuples(store.read())

    # Use a deliberately corrupt feed so that any attempt to read it fails.
    offline_config = replace(
        config, feed_path=write_file(tmp_path / "feed.parquet", "not Parquet")
    )
    second_run = run_screening(spark, offline_config)
    third_run = run_screening(spark, offline_config)
    records = run_records(tmp_path)
    assert [record["status"] for record in records] == ["error", "success", "success"]
    assert [record["counts"]["cache_misses"] > 0 for record in records] == [
        True,
        False,
        False,
    ]
    assert records[0]["error"] == {"type": "OSError", "message": "disk full"}
    assert (
        read_folder_contents(tmp_path / "runs" / records[0]["run_id"])
        == failed_run_files
    )
    assert collect_sorted_tuples(store.read()) == snapshot_rows
    for read_report in (
        ReportFolder.summary,
        ReportFolder.long,
        ReportFolder.wide,
        ReportFolder.tickers,
    ):
        assert_rows_equal(
            read_report(third_run.reports),
            collect_sorted_tuples(read_report(second_run.reports)),
        )


def made_up_provider(ticker):
    if ticker == "DOWN.AX":
        raise TimeoutError
    return {
        "trailingPE": math.inf,
        "forwardPE": np.int64(len(ticker)),
        "asOf": date(2025, 1, 2),
        "name": "Été",
    }


def test_run_calls_provider_only_for_cache_misses(spark, tmp_path):
    listing_path = tmp_path / "list.csv"
    feed_path = str(tmp_path / "feed")
    provider = f"{__name__}:made_up_provider"
    config = RunConfig(
        str(listing_path),
        feed_path,
        str(tmp_path),
        provider=provider,
        cache_enabled=True,
    )
    ship_module_with_tasks(__name__)

    write_file(
        listing_path, "Company name,ASX code\nAy,A\nAgain,A\nDown,DOWN\nNo code\n"
    )
    assert run_screening(spark, config).picks.isEmpty()
    write_file(listing_path, "Company name,ASX code\nAy,A\nDown,DOWN\nNew,NEW\n")
    metrics_df = run_screening(spark, config).metrics
    assert collect_sorted_tuples(metrics_df, "ticker", "pe") == [
        ("A.AX", 4),
        ("DOWN.AX", None),
        ("NEW.AX", None),
    ]

    feed_df = spark.read.parquet(feed_path)
    assert collect_sorted_tuples(feed_df, "ticker", "error_type") == [
        ("A.AX", None),
        ("DOWN.AX", "TimeoutError"),
        ("NEW.AX", None),
    ]
    assert feed_df.select("fetch_id").distinct().count() == 3
    cached_payloads = dict(
        collect_sorted_tuples(SnapshotStore(spark, config.snapshot_path).read())
    )
    assert (
        cached_payloads["A.AX"]
        == '{"trailingPE": null, "forwardPE": 4, "asOf": "2025-01-02", "name": "Été"}'
    )
    assert cached_payloads["DOWN.AX"] == "{}"


def test_repeated_export_does_not_duplicate_records(spark, tmp_path, awkward_dir):
    picks_df = materialize(MarketDataset(spark, awkward_dir).picks())
    export_screens(picks_df, str(tmp_path))
    assert export_screens(picks_df, str(tmp_path)).screens().count() == picks_df.count()


def test_run_profiles_writes_record_per_profile_and_report_per_valid_profile(
    spark, tmp_path, awkward_dir
):
    market = MarketDataset(spark, awkward_dir)
    metrics_df, (profiles,) = materialize(market.metrics()), iter_profile_groups(
        market.read("screen_specs")
    )
    batch_result = run_profiles(metrics_df, profiles, str(tmp_path))
    assert (
        batch_result.rejected.keys() == {5, 6}
        and batch_result.rejected[6] == "High_EPS "
    )
    for record in run_records(tmp_path):
        row_counts = [len(read_csv(path)[1]) for path in record["output_files"]]
        assert row_counts == (
            [record["counts"]["selected_rows"]] if record["status"] == "success" else []
        )

    single_result = run_profiles(metrics_df, {2: profiles[2]}, str(tmp_path))
    assert_rows_equal(
        single_result.picks,
        collect_sorted_tuples(batch_result.picks.filter("profile_id = 2")),
    )
    assert (
        len({record["run_id"] for record in run_records(tmp_path)}) == len(profiles) + 1
    )


def test_batching_profiles_does_not_change_picks(spark, tmp_path, awkward_dir):
    market = MarketDataset(spark, awkward_dir)
    specs_df = market.read("screen_specs")
    group_size = specs_df.count() // 3
    assert len(list(iter_profile_groups(specs_df, group_size))) > 1
    result = run_saved_profiles(
        market.metrics(), specs_df, str(tmp_path), group_size=group_size
    )
    assert result.rejected.keys() == {5, 6}
    assert_matches_sql(result.picks, SCREEN_RUN_PROFILES, awkward_dir)


def test_table_strategies_are_ranked_alongside_built_in_strategies(spark, data_dir):
    companies = {
        row["row_ord"]: row
        for row in helpers.records(MarketDataset(spark, data_dir).metrics())
    }
    summary = {
        row["industry"]: row
        for row in helpers.records(industries.industry_summary(spark, data_dir))
    }
    eligible_rows = [
        row for row in companies.values() if row["pe"] and row["industry"] is not None
    ]
    values_by_strategy = {
        "low_pe_to_median": {
            row["row_ord"]: row["pe"] / summary[row["industry"]]["median_pe"]
            for row in eligible_rows
        },
        "low_pe_to_fair": dict(
            collect_sorted_tuples(
                models.fair_pe_model(spark, data_dir), "row_ord", "pe_to_fair"
            )
        ),
        "high_value_income": dict(
            collect_sorted_tuples(
                screens.value_income_screen(spark, data_dir),
                "row_ord",
                "dividend_yield",
            )
        ),
    }
    columns = ("strategy", "mode", "rank", "ticker", "metric_value", "industry_avg")
    expected = collect_sorted_tuples(screens.screen_suite(spark, data_dir), *columns)
    for strategy, values in values_by_strategy.items():
        by_income = strategy == "high_value_income"
        ranked = sorted(
            values,
            key=lambda row_ord: (
                -values[row_ord] if by_income else values[row_ord],
                row_ord,
            ),
        )
        groups = [("overall", ranked[:50], None)]
        for industry in summary.keys() - {None}:
            mean = summary[industry]["avg_dividend_yield"] if by_income else None
            groups.append(
                (
                    "per_industry",
                    [
                        row_ord
                        for row_ord in ranked
                        if companies[row_ord]["industry"] == industry
                    ][:2],
                    mean,
                )
            )
        for mode, picks, mean in groups:
            expected += [
                (
                    strategy,
                    mode,
                    rank,
                    companies[row_ord]["ticker"],
                    values[row_ord],
                    mean,
                )
                for rank, row_ord in enumerate(picks, 1)
            ]
    assert_rows_equal(
        runs.screen_run_table_strategies(spark, data_dir).select(*columns), expected
    )


def test_table_strategy_appears_in_all_reports_and_is_reproducible_from_run_record(
    spark, tmp_path, awkward_dir
):
    overrides = {
        "screens": (ScreenSpec("low_pe_to_median", 3, 1),),
        "strategies": runs.PEER_STRATEGIES[:1],
    }
    first_reports = run_screening(
        spark, make_table_config(awkward_dir, tmp_path, **overrides)
    ).reports
    config = RunConfig.from_settings(run_records(tmp_path)[0]["config"])
    assert config.strategies[0].step == "peerscreen.operators.industries:pe_to_median"
    assert collect_sorted_tuples(
        run_screening(spark, config).reports.long()
    ) == collect_sorted_tuples(first_reports.screens().drop("screen"))
    assert collect_sorted_tuples(
        first_reports.wide().dropna(subset="low_pe_to_median_overall_rank"), "ticker"
    )
    assert (
        collect_sorted_tuples(first_reports.wide(), "ticker")
        == collect_sorted_tuples(first_reports.tickers())
        == collect_sorted_tuples(first_reports.long().select("ticker").distinct())
    )


def test_interrupted_backfill_resumes_with_pending_editions(
    spark, tmp_path, awkward_dir
):
    class FailAfterFirstCommitStore(BackfillStore):
        def replace(self, rows, editions):
            if self.versions():
                raise OSError("stopped")
            super().replace(rows, editions)

    market = MarketDataset(spark, awkward_dir)
    companies_df = materialize(market.past_listings().companies())
    store = BackfillStore(spark, str(tmp_path))
    with pytest.raises(OSError):
        FailAfterFirstCommitStore(spark, str(tmp_path)).backfill(
            companies_df, market.feed(), editions_per_commit=1
        )
    assert store.backfill(companies_df, market.feed()) == awkward.EDITION_DATES[1:]
    assert store.backfill(companies_df, market.feed()) == []

    versions_before = store.editions()
    rerun_date = awkward.EDITION_DATES[2]
    assert store.backfill(companies_df, market.feed(), redo=[rerun_date]) == [
        rerun_date
    ]
    assert [
        day
        for day, version in store.editions().items()
        if version != versions_before[day]
    ] == [rerun_date]
    assert_matches_sql(store.read(), SCREEN_BACKFILL, awkward_dir)
