"""Strategies define how companies are ranked; screen specs define how many are picked."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from pkgutil import resolve_name

from pyspark.sql import DataFrame

OVERALL = "overall"
PER_INDUSTRY = "per_industry"
MODES = (OVERALL, PER_INDUSTRY)


class UnknownStrategyError(ValueError):
    """Raised when a screen spec references an unregistered strategy."""

    def __init__(self, name: str | None):
        super().__init__(f"Unknown strategy: {name or ''}")


@dataclass(frozen=True)
class Strategy:
    """A rule for ranking companies.

    Attributes:
        name: the identifier used in specs, report columns and output folders.
        metric_name: the name of the ranked value in reports.
        ascending: whether lower values rank first.
        formula: a Spark SQL expression over a company's metrics; defaults to ``metric_name``.
        admits: a Spark SQL predicate that a company must satisfy to be eligible.
        relative: whether the formula is divided by its mean in the company's industry.
        step: a function, or its ``module:function`` path, that transforms the full metrics DataFrame into candidates.
            Its output must include ``row_ord`` and the columns referenced by ``formula`` and ``admits``.
    """

    name: str
    metric_name: str
    ascending: bool
    formula: str | None = None
    admits: str = "true"
    relative: bool = False
    step: Callable[[DataFrame], DataFrame] | str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z]\w*", self.name, re.ASCII):
            raise ValueError(
                f"A strategy name must be usable as a column and folder name: {self.name!r}"
            )

    @property
    def expression(self) -> str:
        return self.formula or self.metric_name

    def candidates(self, metrics: DataFrame) -> DataFrame:
        """Apply ``step``, if set, and return the DataFrame on which ``formula`` and ``admits`` are evaluated."""
        step = resolve_name(self.step) if isinstance(self.step, str) else self.step
        return step(metrics) if step else metrics


class Strategies(Mapping[str, Strategy]):
    """An immutable registry of strategies by name."""

    def __init__(self, *strategies: Strategy):
        self._by_name = {strategy.name: strategy for strategy in strategies}
        if len(self._by_name) < len(strategies):
            raise ValueError("Each strategy needs a name of its own")

    def register(self, *strategies: Strategy) -> Strategies:
        """Return a new registry with ``strategies`` added."""
        return Strategies(*self.values(), *strategies)

    def unknown(self, specs: Iterable[ScreenSpec]) -> list[str | None]:
        """Return the unregistered strategy names in ``specs``, including specs with both modes disabled."""
        return [spec.strategy for spec in specs if spec.strategy not in self]

    def check(self, specs: Iterable[ScreenSpec]) -> None:
        """Raise ``UnknownStrategyError`` for the first unregistered strategy name."""
        if names := self.unknown(specs):
            raise UnknownStrategyError(names[0])

    def __getitem__(self, name: str) -> Strategy:
        return self._by_name[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._by_name)

    def __len__(self) -> int:
        return len(self._by_name)


@dataclass(frozen=True)
class ScreenSpec:
    """The number of companies a strategy picks in each mode. ``None``, 0 or less disables the mode."""

    strategy: str
    top_overall: int | None = None
    top_per_industry: int | None = None

    @property
    def limits(self) -> dict[str, int]:
        """The limit for each enabled mode."""
        configured = {OVERALL: self.top_overall, PER_INDUSTRY: self.top_per_industry}
        return {
            mode: limit
            for mode, limit in configured.items()
            if limit is not None and limit > 0
        }


def screen_names(specs: Iterable[ScreenSpec]) -> list[str]:
    """Return the distinct enabled screens as ``<strategy>_<mode>``, sorted by strategy and then mode."""
    return [
        "_".join(screen)
        for screen in sorted({(s.strategy, mode) for s in specs for mode in s.limits})
    ]


# Built-in strategies, in report order.
BUILT_IN = Strategies(
    Strategy(
        "low_pe_relative_industry",
        "pe_relative",
        ascending=True,
        formula="pe",
        relative=True,
    ),
    Strategy("low_pe_absolute", "pe", ascending=True),
    Strategy("high_market_cap", "market_cap", ascending=False),
    Strategy("high_eps", "eps", ascending=False),
    Strategy(
        "high_dividend_yield",
        "dividend_yield",
        ascending=False,
        admits="dividend_yield > 0",
    ),
)

# Default number of companies a screen picks overall and per industry.
TOP_OVERALL = 50
TOP_PER_INDUSTRY = 2

DEFAULT_SCREENS = tuple(
    ScreenSpec(name, TOP_OVERALL, TOP_PER_INDUSTRY) for name in BUILT_IN
)
