"""Point-in-time queries over historical editions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerscreen.functions.dates import Editions
from peerscreen.operators import hindsight
from peerscreen.operators.editions import materialize_with_editions
from peerscreen.operators.lookups import get_usable_lookups
from peerscreen.operators.metrics import METRICS
from peerscreen.operators.strategies import DEFAULT_SCREENS
from peerscreen.plans.backfill import BackfillStore
from peerscreen.queries.market import MarketDataset
from peerscreen.runtime import materialize, new_workspace_path


def metrics_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's metrics as of each edition, without look-ahead bias."""
    market = MarketDataset(spark, data_dir)
    as_of, _ = _build_as_of_metrics(market, get_usable_lookups(market.feed()))
    return as_of.select(
        "edition",
        "file_name",
        "line_no",
        "ticker",
        "industry",
        "fetch_id",
        "price",
        *METRICS,
    )


def screen_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all screens for every historical edition and write the picks partitioned by edition."""
    market = MarketDataset(spark, data_dir)
    table = BackfillStore(spark, new_workspace_path(spark, "backfill"))
    table.backfill(market.past_listings().companies(), market.feed())
    return table.read()


def screen_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the turnover of each screen's picks between consecutive editions."""
    market = MarketDataset(spark, data_dir)
    as_of, editions = _build_as_of_metrics(market, get_usable_lookups(market.feed()))
    return hindsight.turnover(
        hindsight.compute_historical_picks(as_of), editions, DEFAULT_SCREENS
    )


def screen_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price growth of each screen's historical picks with that of all listed companies."""
    market = MarketDataset(spark, data_dir)
    lookups = materialize(get_usable_lookups(market.feed()))
    as_of, editions = _build_as_of_metrics(market, lookups)
    as_of = materialize(as_of)
    return hindsight.backtest(
        hindsight.compute_historical_picks(as_of), as_of, lookups, editions
    )


def industry_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each industry's P/E and total market cap across editions."""
    market = MarketDataset(spark, data_dir)
    return hindsight.compute_industry_trend(
        *_build_as_of_metrics(market, get_usable_lookups(market.feed()))
    )


def _build_as_of_metrics(
    market: MarketDataset, lookups: DataFrame
) -> tuple[DataFrame, Editions]:
    companies, editions = materialize_with_editions(
        market.past_listings().companies().drop("company_name", "asx_code")
    )
    return hindsight.join_metrics_as_of(companies, lookups, editions), editions
