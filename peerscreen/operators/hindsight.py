"""Point-in-time screening of past editions and backtesting of the resulting picks.

An edition's cutoff is midnight UTC at the end of its date. A lookup is available at a cutoff if it
was both fetched and received before then.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from peerscreen.functions.dates import Editions, to_utc_date
from peerscreen.operators.listing import with_row_order
from peerscreen.operators.lookups import FETCH_ORDER
from peerscreen.operators.metrics import METRICS
from peerscreen.operators.screens import run_screens
from peerscreen.operators.strategies import (
    BUILT_IN,
    DEFAULT_SCREENS,
    ScreenSpec,
    Strategies,
)
from peerscreen.runtime import create_literal_df, materialize
from peerscreen.scaling.joins import join_lookup
from peerscreen.scaling.medians import compute_exact_medians
from peerscreen.scaling.ordering import last_row_per_group

_SCREEN_KEY = ["edition", "strategy", "mode"]


def join_metrics_as_of(
    companies: DataFrame, lookups: DataFrame, editions: Editions
) -> DataFrame:
    """As-of join each company to the latest usable lookup available at its edition's cutoff.

    ``lookups`` is first reduced to one row per ticker and first available edition. This bounds even
    a hot ticker's row count by the number of editions, so an equi-join is sufficient.
    """
    lookup = struct(*FETCH_ORDER, "price", *METRICS)
    updates = (
        lookups.withColumn("known_from", _first_available_edition_index(editions))
        .groupBy("ticker", "known_from")
        .agg(F.max(lookup).alias("lookup"))
    )
    ticker_window = Window.partitionBy("ticker").orderBy("known_from")
    n_editions = lead("known_from", default=len(editions.days)).over(
        ticker_window
    ) - col("known_from")
    validity_ranges = updates.select(
        "ticker",
        F.max("lookup").over(ticker_window).alias("lookup"),
        F.slice(editions.array, col("known_from") + 1, n_editions).alias("editions"),
    )
    available_metrics = validity_ranges.select(
        "ticker", explode("editions").alias("edition"), "lookup.*"
    ).drop("fetched_at")
    return join_lookup(companies, available_metrics, ["edition", "ticker"], "left")


def _first_available_edition_index(editions: Editions) -> Column:
    """Return the index of the first edition at whose cutoff a lookup was available."""
    return editions.count_before(to_utc_date(greatest("fetched_at", "received_at")))


def compute_historical_picks(
    as_of_metrics: DataFrame,
    specs: Sequence[ScreenSpec] = DEFAULT_SCREENS,
    registry: Strategies = BUILT_IN,
) -> DataFrame:
    """Screen each edition in the output of ``join_metrics_as_of`` independently, in a single pass."""
    companies = with_row_order(as_of_metrics).drop("file_name", "line_no", "fetch_id")
    return run_screens(companies, specs, registry, within=["edition"])


def turnover(
    picks: DataFrame, editions: Editions, specs: Sequence[ScreenSpec]
) -> DataFrame:
    """Count the tickers that entered, left and stayed in each screen for every edition after the first."""
    comparison_rows = array(
        struct("edition", lit(True).alias("is_new")),
        struct(
            editions.after(col("edition")).alias("edition"), lit(False).alias("is_new")
        ),
    )
    in_new, in_old = col("in_new"), col("in_old")
    counts = (
        picks.select("strategy", "mode", "ticker", inline(comparison_rows))
        .groupBy(*_SCREEN_KEY, "ticker")
        .agg(bool_or("is_new").alias("in_new"), bool_or(~col("is_new")).alias("in_old"))
        .groupBy(*_SCREEN_KEY)
        .agg(
            count_if(~in_old).alias("n_entered"),
            count_if(~in_new).alias("n_left"),
            count_if(in_old & in_new).alias("n_stayed"),
        )
    )
    strategy_modes = dict.fromkeys(
        (spec.strategy, mode) for spec in specs for mode in spec.limits
    )
    screens = [
        dict(zip(_SCREEN_KEY, (day, *pair)))
        for day in editions.days[1:]
        for pair in strategy_modes
    ]
    return (
        create_literal_df(
            picks.sparkSession, screens, "edition date, strategy string, mode string"
        )
        .join(counts, _SCREEN_KEY, "left")
        .fillna(0)
        .withColumn("turnover", try_divide("n_left", col("n_left") + col("n_stayed")))
    )


def backtest(
    picks: DataFrame, as_of_metrics: DataFrame, lookups: DataFrame, editions: Editions
) -> DataFrame:
    """Compute mean price growth to the next edition for each screen's picks and for the whole market.

    The end price is the latest one fetched after the edition's cutoff and available at the next cutoff.
    """
    has_next = editions.after(col("edition")).isNotNull()
    n_cutoffs_before_fetch = editions.count_before(to_utc_date(col("fetched_at")))
    on_time_prices = lookups.filter(
        col("price").isNotNull()
        & (n_cutoffs_before_fetch == _first_available_edition_index(editions))
    ).select(
        editions.at(n_cutoffs_before_fetch - 1).alias("edition"),
        "ticker",
        *FETCH_ORDER,
        "price",
    )
    join_keys = ["edition", "ticker"]
    end_prices = last_row_per_group(on_time_prices, join_keys, FETCH_ORDER)
    start_prices = (
        as_of_metrics.filter(has_next)
        .groupBy(*join_keys)
        .agg(F.max("price").alias("start"))
    )
    growth = materialize(
        start_prices.join(end_prices, join_keys).select(
            *join_keys, (col("price") / col("start")).alias("growth")
        )
    )

    market_growth = growth.groupBy("edition").agg(avg("growth").alias("market_growth"))
    picks_with_growth = (
        picks.filter(has_next)
        .select(*_SCREEN_KEY, "ticker")
        .distinct()
        .join(growth, join_keys, "left")
    )
    screen_stats = picks_with_growth.groupBy(*_SCREEN_KEY).agg(
        count("*").alias("n_picked"),
        count("growth").alias("n_priced"),
        avg("growth").alias("pick_growth"),
    )
    return screen_stats.join(market_growth, "edition", "left")


def compute_industry_trend(as_of_metrics: DataFrame, editions: Editions) -> DataFrame:
    """Compute industry P/E and size statistics per edition, and the ratio of median P/E to the previous edition's."""
    industry_stats = compute_exact_medians(
        materialize(as_of_metrics.select("edition", "industry", "pe", "market_cap")),
        ["edition", "industry"],
        {"median_pe": "pe"},
        count("*").alias("n_companies"),
        count("pe").alias("n_pe"),
        avg("pe").alias("avg_pe"),
        F.sum("market_cap").alias("total_cap"),
    )
    industry_window = Window.partitionBy("industry").orderBy("edition")
    is_consecutive = editions.after(lag("edition").over(industry_window)) == col(
        "edition"
    )
    ratio = when(
        is_consecutive, col("median_pe") / lag("median_pe").over(industry_window)
    )
    columns = [
        "edition",
        "industry",
        "n_companies",
        "n_pe",
        "avg_pe",
        "median_pe",
        "total_cap",
    ]
    return industry_stats.select(*columns, ratio.alias("median_ratio"))
