"""Check metrics, picks and reports against hand-calculated results for ten synthetic companies."""

import math
import re

import pytest
from pyspark.sql.functions import array, col, explode, left, lit, when

from peerscreen import BUILT_IN, ScreenSpec, Strategy, run_screens
from peerscreen.operators import industries, listing, reports
from peerscreen.operators.strategies import UnknownStrategyError, screen_names
from peerscreen.queries.market import MarketDataset
from peerscreen.runtime import materialize
from tests.helpers import (
    assert_rows_equal,
    before_storing,
    plan,
    records,
    collect_sorted_tuples,
    write_market,
)

COMPANIES = [
    (
        "AAA",
        "Banks",
        '{"trailingPE":10,"forwardPE":8,"marketCap":500,"trailingEps":2,"dividendYield":6}',
    ),
    (
        " BBB ",
        "Banks",
        '{"trailingPE":null,"forwardPE":20,"marketCap":900,"forwardEps":1,"dividendYield":0}',
    ),
    (
        "CCC",
        "Banks",
        '{"trailingPE":"Infinity","forwardPE":5,"marketCap":100,"trailingEps":0,"dividendYield":3}',
    ),
    (
        "DDD.NZ",
        "Food",
        '{"trailingPE":"4","marketCap":900,"trailingEps":-1,"priceToBook":3}',
    ),
    ("EEE", "Food", '{"trailingPE":12,"trailingEps":-3,"priceToBook":-1}'),
    ("FFF", "Food", '{"trailingPE":-2,"forwardPE":7,"marketCap":50}'),
    (
        "GGG",
        None,
        '{"trailingPE":2,"marketCap":1000,"trailingEps":5,"dividendYield":9}',
    ),
    ("HHH", "Solo", '{"trailingPE":30,"priceToBook":1}'),
    ("III", "Empty", "{broken"),
    ("JJJ", "Empty", None),
]
SPECS = [ScreenSpec(name, top_overall=3, top_per_industry=2) for name in BUILT_IN]

# Per strategy, in report order: the overall picks, then the per-industry picks with the industry mean.
EXPECTED_PICKS = {
    "low_pe_relative_industry": (
        [("D", 0.5), ("A", 2 / 3), ("H", 1)],
        [
            ("A", 2 / 3, 15),
            ("B", 4 / 3, 15),
            ("D", 0.5, 8),
            ("E", 1.5, 8),
            ("H", 1, 30),
        ],
    ),
    "low_pe_absolute": (
        [("G", 2), ("D", 4), ("A", 10)],
        [("A", 10, 15), ("B", 20, 15), ("D", 4, 8), ("E", 12, 8), ("H", 30, 30)],
    ),
    "high_market_cap": (
        [("G", 1000), ("B", 900), ("D", 900)],
        [("B", 900, 500), ("A", 500, 500), ("D", 900, 475), ("F", 50, 475)],
    ),
    "high_eps": (
        [("G", 5), ("A", 2), ("B", 1)],
        [("A", 2, 1), ("B", 1, 1), ("D", -1, -2), ("E", -3, -2)],
    ),
    "high_dividend_yield": ([("G", 9), ("A", 6), ("C", 3)], [("A", 6, 3), ("C", 3, 3)]),
}


@pytest.fixture(scope="module")
def metrics(spark, tmp_path_factory):
    listings = [
        (i, f"{code} LTD", code, industry)
        for i, (code, industry, _) in enumerate(COMPANIES)
    ]
    tickers = [
        code if "." in code else f"{code.strip()}.AX" for code, _, _ in COMPANIES
    ]
    cache_rows = [
        (i, tickers[i], payload)
        for i, (_, _, payload) in enumerate(COMPANIES)
        if payload
    ]
    data_dir = write_market(
        tmp_path_factory.mktemp("ten"), listings=listings, payload_cache=cache_rows
    )
    return materialize(MarketDataset(spark, data_dir).metrics())


def test_long_report_has_expected_picks_in_order(metrics):
    expected = []
    for strategy, (overall, per_industry) in EXPECTED_PICKS.items():
        expected += [(strategy, "overall", *pick, None) for pick in overall]
        expected += [(strategy, "per_industry", *pick) for pick in per_industry]
    report_df = reports.build_numbered_long_report(run_screens(metrics, SPECS))
    columns = [
        "report_pos",
        "strategy",
        "mode",
        left("ticker", lit(1)),
        "metric_value",
        "industry_avg",
    ]
    assert_rows_equal(
        report_df.select(*columns),
        [(position, *pick) for position, pick in enumerate(expected, 1)],
    )


def test_summary_includes_null_and_empty_industries(metrics):
    expected = [
        ("Banks", 15, 15, 2, 1, 1, 3),
        ("Empty", None, None, 0, None, None, 0),
        ("Food", 8, 8, 2, -2, -2, 2),
        ("Solo", 30, 30, 1, None, None, 0),
        (None, 2, 2, 1, 5, 5, 1),
    ]
    assert_rows_equal(
        industries.summary(metrics.select("industry", "pe", "eps")), expected
    )


def test_wide_report_lists_screens_that_selected_ticker(metrics):
    report_df = reports.build_wide_report(
        run_screens(metrics, SPECS), screen_names(SPECS)
    )
    rows_by_ticker = {row["ticker"]: row for row in records(report_df)}
    assert len(rows_by_ticker) == 8
    assert rows_by_ticker["GGG.AX"]["selected_in"] == (
        "high_dividend_yield_overall, high_eps_overall, high_market_cap_overall, low_pe_absolute_overall"
    )


def test_wide_report_fills_missing_columns_with_null(metrics):
    specs = [ScreenSpec("high_eps", top_overall=1)]
    minimal_picks_df = run_screens(metrics, specs).select(
        "ticker", "strategy", "mode", "rank"
    )
    assert_rows_equal(
        reports.build_wide_report(minimal_picks_df, screen_names(specs)),
        [("GGG.AX", None, 1, None, "high_eps_overall")],
    )


def test_duplicate_ticker_gets_two_ranks_but_one_wide_row(metrics):
    duplicate_df = metrics.filter("ticker = 'GGG.AX'").withColumns(
        {"row_ord": lit(99), "industry": lit("Late")}
    )
    specs = [ScreenSpec("high_eps", top_overall=2)]
    picks_df = run_screens(metrics.unionByName(duplicate_df), specs)
    assert collect_sorted_tuples(picks_df, "rank", "ticker", "industry") == [
        (1, "GGG.AX", None),
        (2, "GGG.AX", "Late"),
    ]
    assert_rows_equal(
        reports.build_wide_report(picks_df, screen_names(specs)),
        [("GGG.AX", "Late", 1, 5, "high_eps_overall")],
    )


@pytest.mark.parametrize("off", [None, 0, -1])
def test_none_or_non_positive_limit_disables_mode(metrics, off):
    picks_df = run_screens(
        metrics,
        [ScreenSpec("high_eps", 1, off), ScreenSpec("low_pe_absolute", off, off)],
    )
    assert collect_sorted_tuples(picks_df, "strategy", "mode", "ticker") == [
        ("high_eps", "overall", "GGG.AX")
    ]
    empty_df = run_screens(metrics, [ScreenSpec("high_eps", off, off)])
    assert empty_df.dtypes == picks_df.dtypes and empty_df.isEmpty()


def test_unknown_strategy_raises_even_with_modes_disabled(metrics):
    with pytest.raises(UnknownStrategyError, match="^Unknown strategy: High_EPS$"):
        run_screens(metrics, [ScreenSpec("high_eps", 1), ScreenSpec("High_EPS")])


def test_non_finite_values_are_excluded_from_ranks_and_means(metrics):
    dirty_eps = (
        when(col("row_ord") == 0, math.nan)
        .when(col("row_ord") == 3, math.inf)
        .otherwise(col("eps"))
    )
    picks_df = run_screens(
        metrics.withColumn("eps", dirty_eps),
        [ScreenSpec("high_eps", top_per_industry=1)],
    )
    assert collect_sorted_tuples(picks_df, "ticker", "industry_avg") == [
        ("BBB.AX", 0.5),
        ("EEE.AX", -3),
    ]


def test_registered_strategy_gets_ranks_and_means_without_mutating_built_ins(metrics):
    book_strategy = Strategy(
        "low_book", "price_to_book", ascending=True, admits="price_to_book > 0"
    )
    size_strategy = Strategy(
        "large_for_industry",
        "size_ratio",
        ascending=False,
        formula="market_cap",
        relative=True,
    )
    specs = [
        ScreenSpec("low_book", top_per_industry=1),
        ScreenSpec("large_for_industry", top_overall=1),
    ]
    picks_df = run_screens(
        metrics, specs, BUILT_IN.register(book_strategy, size_strategy)
    )
    expected = [("price_to_book", "HHH.AX", 1, 1), ("price_to_book", "DDD.NZ", 3, 1)]
    expected += [("size_ratio", "DDD.NZ", 900 / 475, None)]
    assert_rows_equal(
        picks_df.select("metric_name", "ticker", "metric_value", "industry_avg"),
        expected,
    )
    assert len(BUILT_IN) == 5


@pytest.mark.parametrize("name", ["high_eps", "two words", "../up", ""])
def test_register_rejects_duplicate_or_invalid_strategy_name(name):
    with pytest.raises(ValueError):
        BUILT_IN.register(Strategy(name, "eps", ascending=True))


def test_limit_companies_takes_first_rows_in_listing_order(metrics):
    assert collect_sorted_tuples(listing.limit_companies(metrics, 2), "ticker") == [
        ("AAA.AX",),
        ("BBB.AX",),
    ]
    assert [
        listing.limit_companies(metrics, limit).count() for limit in (0, 5000, None)
    ] == [0, 10, 10]
    with pytest.raises(ValueError):
        listing.limit_companies(metrics, -1)


def test_large_limit_does_not_increase_limits_of_other_strategies_or_modes(metrics):
    plans = []
    with before_storing(lambda df: plans.append(plan(df))):
        plans.append(
            plan(
                run_screens(
                    metrics,
                    [
                        ScreenSpec("high_eps", 5000, 1),
                        ScreenSpec("low_pe_absolute", 0, 2),
                    ],
                )
            )
        )
    assert sorted(re.findall(r"(\d+), Partial", "".join(plans))) == ["1", "2"]
    assert "rangepartitioning" not in "".join(plans)


def test_step_with_duplicate_companies_does_not_affect_other_strategies(metrics):
    def explode_pe_estimates(df):
        return df.select(
            "row_ord", explode(array("pe", col("pe") + 100, lit(None))).alias("guess")
        )

    registry = BUILT_IN.register(
        Strategy(
            "guessing",
            "guess",
            ascending=True,
            admits="guess > 2",
            step=explode_pe_estimates,
        )
    )
    picks_df = run_screens(metrics, [*SPECS, ScreenSpec("guessing", 9)], registry)
    assert collect_sorted_tuples(
        picks_df.filter("strategy != 'guessing'")
    ) == collect_sorted_tuples(run_screens(metrics, SPECS))
    assert collect_sorted_tuples(
        picks_df.filter("strategy = 'guessing'"), "metric_value"
    ) == [(4,), (10,), (12,), (20,), (30,), (102,)]
