"""Rank companies under multiple strategies at once.

``metrics`` has one row per company, with its metrics, its labels and an orderable ``row_ord`` as the
tiebreaker. ``within`` lists extra grouping columns, such as the edition; each group is screened independently.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    get,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from peerscreen.functions.numbers import finite_or_null
from peerscreen.operators.strategies import (
    BUILT_IN,
    DEFAULT_SCREENS,
    MODES,
    OVERALL,
    PER_INDUSTRY,
    ScreenSpec,
    Strategies,
    Strategy,
)
from peerscreen.runtime import run_concurrently, create_literal_df, materialize
from peerscreen.scaling.joins import join_lookup
from peerscreen.scaling.ordering import number_rows, top_k

_LABEL_COLUMNS = ("ticker", "industry", "company_name", "asx_code")
_RANK_ORDER = ("sort_value", "row_ord")
# Up to this overall limit, keeping that many rows per industry is cheaper than a second pass.
_SMALL_TOP_K_LIMIT = 200
_SCREEN_SCHEMA = "spec_no int, strategy_no int, mode string, strategy string, metric_name string, top bigint"
_RANK_SCHEMA = "strategy_no int, mode string, rank bigint, metric_value double, industry_avg double"


def run_screens(
    metrics: DataFrame,
    specs: Sequence[ScreenSpec] = DEFAULT_SCREENS,
    registry: Strategies = BUILT_IN,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one row per spec, mode and picked company; ``spec_no`` is the spec's index in ``specs``.

    Each strategy is ranked once, up to the largest limits among its specs, then filtered to each spec's limits.
    """
    registry.check(specs)
    names = list(dict.fromkeys(spec.strategy for spec in specs if spec.limits))
    screens = [
        {
            "spec_no": spec_no,
            "strategy_no": names.index(spec.strategy),
            "mode": mode,
            "strategy": spec.strategy,
            "metric_name": registry[spec.strategy].metric_name,
            "top": limit,
        }
        for spec_no, spec in enumerate(specs)
        for mode, limit in spec.limits.items()
    ]
    id_cols = [
        *within,
        "row_ord",
        *[label for label in _LABEL_COLUMNS if label in metrics.columns],
    ]
    if screens:
        ids_by_limits: dict[tuple[int, ...], list[int]] = {}
        for idx, name in enumerate(names):
            max_limits = (
                max(spec.limits.get(mode, 0) for spec in specs if spec.strategy == name)
                for mode in MODES
            )
            ids_by_limits.setdefault(tuple(max_limits), []).append(idx)
        show_means = any(per_industry_limit for _, per_industry_limit in ids_by_limits)
        metrics = materialize(metrics) if len(ids_by_limits) > 1 else metrics
        candidates = _build_candidates(
            metrics, [registry[name] for name in names], id_cols, within, show_means
        )

        def rank_strategy_group(
            max_limits: tuple[int, ...], strategy_ids: list[int]
        ) -> DataFrame:
            keys = [*within, "strategy_no"] if len(strategy_ids) > 1 else within
            return _select_top_candidates(
                candidates.filter(col("strategy_no").isin(strategy_ids)),
                keys,
                *max_limits,
            )

        ranked = reduce(
            DataFrame.unionByName, starmap(rank_strategy_group, ids_by_limits.items())
        )
    else:
        empty_df = create_literal_df(metrics.sparkSession, [], _RANK_SCHEMA)
        ranked = (
            metrics.select(*id_cols)
            .limit(0)
            .unionByName(empty_df, allowMissingColumns=True)
        )
    # Safe to broadcast: one row per configured screen, regardless of data size.
    limits = broadcast(create_literal_df(metrics.sparkSession, screens, _SCREEN_SCHEMA))
    picks = ranked.join(limits, ["strategy_no", "mode"]).filter(
        col("rank") <= col("top")
    )
    return picks.select(
        *id_cols,
        "spec_no",
        "strategy",
        "mode",
        "rank",
        "metric_name",
        "metric_value",
        "industry_avg",
    )


def rank_all(
    metrics: DataFrame, mode: str, registry: Strategies = BUILT_IN
) -> DataFrame:
    """Return each eligible company's ``rank`` out of ``n_eligible`` under every strategy, with no limit."""
    per_industry = mode == PER_INDUSTRY
    companies = materialize(metrics.drop("company_name", "asx_code"))
    id_cols = ["row_ord", "ticker", "industry"]
    candidates = _build_candidates(
        companies, list(registry.values()), id_cols, within=(), show_means=per_industry
    )
    if per_industry:
        candidates = candidates.filter(col("industry").isNotNull())
        keys = ["strategy_no", "industry"]
    else:
        candidates = candidates.drop("industry_avg")
        keys = ["strategy_no"]
    ranked = number_rows(candidates, keys, _RANK_ORDER, size="n_eligible")
    strategy = get(lit(list(registry)), "strategy_no").alias("strategy")
    return ranked.select(strategy, "*").drop("strategy_no", "sort_value")


def summarize_eligibility(
    metrics: DataFrame, registry: Strategies = BUILT_IN
) -> DataFrame:
    """Count each screen's eligible companies and tickers, and the ineligible ones by exclusion reason."""
    screens = [(strategy, mode) for strategy in registry.values() for mode in MODES]
    eligibility_structs = [
        struct(
            lit(strategy.name).alias("strategy"),
            lit(mode).alias("mode"),
            when(_value(strategy).isNull(), "no_metric")
            .when(~_is_eligible(strategy).eqNullSafe(True), "not_positive")
            .when(
                col("industry").isNull() & (strategy.relative or mode == PER_INDUSTRY),
                "no_industry",
            )
            .otherwise("eligible")
            .alias("verdict"),
        )
        for strategy, mode in screens
    ]
    return (
        _apply_strategy_steps(metrics, registry.values(), within=())
        .select("ticker", inline(array(*eligibility_structs)))
        .groupBy("strategy", "mode", "verdict")
        .agg(
            count("*").alias("n_companies"), count_distinct("ticker").alias("n_tickers")
        )
    )


def _score_expression(strategy: Strategy) -> Column:
    return finite_or_null(expr(strategy.expression).cast("double"))


def _value(strategy: Strategy) -> Column:
    return (
        col(f"_step_{strategy.name}.value")
        if strategy.step
        else _score_expression(strategy)
    )


def _is_eligible(strategy: Strategy) -> Column:
    return (
        col(f"_step_{strategy.name}.admitted")
        if strategy.step
        else expr(strategy.admits)
    )


def _apply_strategy_steps(
    metrics: DataFrame, strategies: Iterable[Strategy], within: Sequence[str]
) -> DataFrame:
    """Join the result of each strategy's custom step to ``metrics``. All steps receive the same unmodified input.

    If a step returns multiple rows for a company, they are deduplicated to the best value, preferring eligible rows.
    """
    step_strategies = [strategy for strategy in strategies if strategy.step]
    join_keys = [*within, "row_ord"]
    if not step_strategies:
        return metrics
    joined = metrics = materialize(metrics)
    step_dfs = run_concurrently(
        metrics.sparkSession,
        *[partial(strategy.candidates, metrics) for strategy in step_strategies],
    )
    for strategy, step_df in zip(step_strategies, step_dfs):
        is_eligible = expr(strategy.admits).alias("admitted")
        value = _score_expression(strategy)
        best = F.max(
            struct(
                is_eligible,
                -value if strategy.ascending else value,
                value.alias("value"),
            )
        )
        best_per_company = step_df.groupBy(*join_keys).agg(
            best.alias(f"_step_{strategy.name}")
        )
        joined = joined.join(best_per_company, join_keys, "left")
    return joined


def _build_candidates(
    metrics: DataFrame,
    strategies: Sequence[Strategy],
    id_cols: Sequence[str],
    within: Sequence[str],
    show_means: bool,
) -> DataFrame:
    """Return one row per strategy and eligible company, with a ``sort_value`` where lower is better.

    Industry means are computed over all companies, before eligibility filtering. A formula that is
    not a plain column gets a null mean unless the strategy is industry-relative.
    """
    mean_exprs = {
        f"_mean_{idx}": avg(
            _value(strategy) if strategy.relative else _score_expression(strategy)
        )
        for idx, strategy in enumerate(strategies)
        if strategy.relative or (show_means and strategy.expression in metrics.columns)
    }
    metrics = _apply_strategy_steps(metrics, strategies, within)
    if mean_exprs:
        metrics = materialize(metrics)
        industries = metrics.filter(col("industry").isNotNull()).groupBy(
            *within, "industry"
        )
        means = industries.agg(*[mean.alias(name) for name, mean in mean_exprs.items()])
        metrics = join_lookup(metrics, means, [*within, "industry"], "left")

    def build_score_struct(idx: int, strategy: Strategy) -> Column:
        mean = (
            col(f"_mean_{idx}")
            if f"_mean_{idx}" in mean_exprs
            else lit(None).cast("double")
        )
        value = (
            finite_or_null(try_divide(_value(strategy), mean))
            if strategy.relative
            else _value(strategy)
        )
        return struct(
            lit(idx).alias("strategy_no"),
            lit(1.0 if strategy.ascending else -1.0).alias("sign"),
            when(_is_eligible(strategy), value).alias("metric_value"),
            mean.alias("industry_avg"),
        )

    scores = array(
        *[build_score_struct(idx, strategy) for idx, strategy in enumerate(strategies)]
    )
    return (
        metrics.select(*id_cols, inline(scores))
        .filter(col("metric_value").isNotNull())
        .withColumn("sort_value", col("sign") * col("metric_value"))
        .drop("sign")
    )


def _select_top_candidates(
    candidates: DataFrame,
    keys: Sequence[str],
    overall_limit: int,
    per_industry_limit: int,
) -> DataFrame:
    """Return each group's top candidates up to the limit for each mode, with ``mode`` and ``rank``."""
    mode_dfs = []
    if per_industry_limit:
        # The overall top k is a subset of the per-industry top k, so the full candidate set needs only one sort.
        reuse_top_k = 0 < overall_limit <= _SMALL_TOP_K_LIMIT
        ranked = top_k(
            candidates,
            [*keys, "industry"],
            _RANK_ORDER,
            max(per_industry_limit, overall_limit if reuse_top_k else 0),
        )
        if reuse_top_k:
            ranked = candidates = materialize(ranked)
        mode_dfs.append(
            ranked.filter(col("industry").isNotNull()).withColumn(
                "mode", lit(PER_INDUSTRY)
            )
        )
    if overall_limit:
        ranked = top_k(candidates.drop("rank"), keys, _RANK_ORDER, overall_limit)
        mode_dfs.append(
            ranked.withColumns(
                {"mode": lit(OVERALL), "industry_avg": lit(None).cast("double")}
            )
        )
    return reduce(DataFrame.unionByName, mode_dfs)
