"""Configuration for a screening run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from peerscreen.functions.text import EXCHANGE_SUFFIX
from peerscreen.operators.strategies import (
    BUILT_IN,
    DEFAULT_SCREENS,
    ScreenSpec,
    Strategies,
    Strategy,
)

LISTING_FORMATS = ("csv", "lines", "table")


@dataclass(frozen=True)
class ReportNames:
    """Subdirectory name for each report within a run directory."""

    summary: str = "summary"
    tickers: str = "tickers"
    long: str = "long"
    wide: str = "wide"
    screens: str = "screens"


@dataclass(frozen=True)
class RunConfig:
    """Input, screen and output settings for a run.

    Attributes:
        listing_path: path to the company listing. If it has multiple editions, the latest is used.
        feed_path: path to the Parquet log of provider responses. If ``None``, the run is offline: it
            uses the existing snapshot without fetching or storing any payloads.
        out_dir: output root. Each run creates a new directory under ``<out_dir>/runs``.
        listing_format: ``csv`` for a CSV file or directory, ``lines`` for a Parquet table of raw
            CSV lines, or ``table`` for a Parquet table of companies.
        max_tickers: limit the run to the first N companies in the listing.
        ticker_suffix: suffix appended to an exchange code to form the provider's ticker.
        provider: ``module:function`` of a client that returns a ticker's payload. Its responses are
            appended to the feed. If unset, the run uses the latest responses already in the feed.
        connections: maximum number of concurrent provider requests.
        cache_enabled: reuse cached payloads, and fetch and store only the cache misses.
        cache_path: snapshot directory. Defaults to ``<out_dir>/snapshot``.
        cache_seed_path: plain Parquet snapshot that seeds the cache when ``cache_path`` is empty.
        screens: the strategies to run, each with its limits.
        strategies: custom strategies that ``screens`` can reference in addition to the built-in ones.
        reports: report directory names.
    """

    listing_path: str
    feed_path: str | None
    out_dir: str
    listing_format: str = "csv"
    max_tickers: int | None = None
    ticker_suffix: str = EXCHANGE_SUFFIX
    provider: str | None = None
    connections: int = 8
    cache_enabled: bool = False
    cache_path: str | None = None
    cache_seed_path: str | None = None
    screens: tuple[ScreenSpec, ...] = DEFAULT_SCREENS
    strategies: tuple[Strategy, ...] = ()
    reports: ReportNames = ReportNames()

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> RunConfig:
        """Deserialize ``dataclasses.asdict`` output, so a run can be repeated from its recorded ``config``."""
        parsers = {
            "screens": lambda items: tuple(ScreenSpec(**item) for item in items),
            "strategies": lambda items: tuple(Strategy(**item) for item in items),
            "reports": lambda names: ReportNames(**names),
        }
        try:
            return cls(
                **{
                    key: parsers[key](value) if key in parsers else value
                    for key, value in settings.items()
                }
            )
        except TypeError as exc:
            raise ValueError(f"Missing or unknown settings: {exc}") from exc

    @property
    def registry(self) -> Strategies:
        return BUILT_IN.register(*self.strategies)

    @property
    def snapshot_path(self) -> str:
        return self.cache_path or f"{self.out_dir}/snapshot"

    def validate(self) -> None:
        """Raise ``ValueError`` for invalid settings before any data is read."""
        self.registry.check(self.screens)
        if self.max_tickers is not None and self.max_tickers < 0:
            raise ValueError(f"max_tickers must not be negative: {self.max_tickers}")
        if self.listing_format not in LISTING_FORMATS:
            raise ValueError(f"Unknown listing format: {self.listing_format}")
        if self.provider and self.feed_path is None:
            raise ValueError("A provider needs a feed to log its answers in")
