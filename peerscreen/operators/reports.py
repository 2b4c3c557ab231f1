"""Long, wide and ticker reports built from the picks returned by ``run_screens``."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from peerscreen.operators.strategies import PER_INDUSTRY
from peerscreen.scaling.ordering import number_rows

LONG_SCHEMA = (
    "ticker string, industry string, strategy string, mode string, rank bigint, metric_name string, "
    "metric_value double, industry_avg double, company_name string, asx_code string"
)
LONG_COLUMNS = tuple(field.split()[0] for field in LONG_SCHEMA.split(","))


def screen_name() -> Column:
    """Return a pick's screen name as ``<strategy>_<mode>``."""
    return concat_ws("_", "strategy", "mode")


def long_report_order() -> list[Column]:
    """Return the long report's sort keys: by spec, overall picks first, then by industry and rank."""
    return [
        col("spec_no"),
        when(col("mode") == PER_INDUSTRY, col("industry")),
        col("rank"),
    ]


def build_long_report(picks: DataFrame) -> DataFrame:
    """Select the long report columns, with one row per pick."""
    return picks.select(*LONG_COLUMNS)


def build_numbered_long_report(picks: DataFrame) -> DataFrame:
    """Build the long report with a ``report_pos`` row number."""
    with_sort_key = picks.select(
        *LONG_COLUMNS, struct(*long_report_order()).alias("place")
    )
    return number_rows(with_sort_key, [], ["place"], "report_pos").drop("place")


def get_picked_tickers(picks: DataFrame) -> DataFrame:
    """Return the distinct tickers picked by any screen."""
    return picks.select("ticker").dropna().distinct()


def build_wide_schema(screens: Sequence[str]) -> str:
    ranks = [f"{screen}_rank bigint" for screen in screens]
    values = [f"{screen}_value double" for screen in screens]
    return ", ".join(
        ["ticker string", "industry string", *ranks, *values, "selected_in string"]
    )


def build_wide_report(picks: DataFrame, screens: Sequence[str]) -> DataFrame:
    """Return one row per picked ticker, with its best rank and first value in each of ``screens``.

    ``industry`` is the ticker's first non-null industry in long report order, and ``selected_in`` lists
    the screens that picked it. Conditional aggregation needs one shuffle, whereas a pivot needs two.
    Columns missing from ``picks`` default to null, so a long report read from storage is also valid input.
    """
    missing_fields = [
        field
        for field in StructType.fromDDL(f"spec_no int, {LONG_SCHEMA}")
        if field.name not in picks.columns
    ]
    with_sort_key = (
        picks.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in missing_fields}
        )
        .filter(col("ticker") != "")
        .withColumns({"screen": screen_name(), "place": struct(*long_report_order())})
    )
    wide = with_sort_key.groupBy("ticker").agg(
        expr("min_by(industry, place) FILTER (WHERE industry IS NOT NULL) AS industry"),
        *[
            expr(f"min(rank) FILTER (WHERE screen = '{s}') AS {s}_rank")
            for s in screens
        ],
        *[
            expr(
                f"min_by(metric_value, place) FILTER (WHERE screen = '{s}') AS {s}_value"
            )
            for s in screens
        ],
    )
    picked_by = [when(col(f"{screen}_rank").isNotNull(), screen) for screen in screens]
    return wide.withColumn("selected_in", concat_ws(", ", *picked_by))


def compute_screen_overlap(picks: DataFrame, screens: Sequence[str]) -> DataFrame:
    """Compute ticker counts, intersection size and Jaccard similarity for each pair of ``screens``.

    Screens are collected into a set per ticker, and all counts are computed in one pass over these sets.
    """
    screen_sets = picks.groupBy("ticker").agg(
        collect_set(screen_name()).alias("screens")
    )

    def build_count_sql(*names: str) -> str:
        return (
            "count_if("
            + " AND ".join(f"array_contains(screens, '{name}')" for name in names)
            + ")"
        )

    pairs = [
        expr(
            f"named_struct('screen_a', '{a}', 'screen_b', '{b}', "
            f"'n_a', {build_count_sql(a)}, 'n_b', {build_count_sql(b)}, 'n_both', {build_count_sql(a, b)})"
        )
        for a, b in combinations(sorted(screens), 2)
    ]
    counts = screen_sets.agg(array(*pairs).alias("pairs")).select(inline("pairs"))
    union_size = col("n_a") + col("n_b") - col("n_both")
    return counts.withColumn("jaccard", try_divide("n_both", union_size))


def diff_picks(first_run: DataFrame, rerun: DataFrame) -> DataFrame:
    """Return the picks that ``entered``, ``dropped`` out or ``moved`` between two runs on the same listing."""
    key_cols = ["strategy", "mode", "row_ord", "ticker", "industry"]
    combined = first_run.select(*key_cols, col("rank").alias("first_rank")).unionByName(
        rerun.select(*key_cols, col("rank").alias("rerun_rank")),
        allowMissingColumns=True,
    )
    ranks = combined.groupBy(*key_cols).agg(
        *[F.min(rank).alias(rank) for rank in ("first_rank", "rerun_rank")]
    )
    before = col("first_rank")
    after = col("rerun_rank")
    change = (
        when(before.isNull(), "entered")
        .when(after.isNull(), "dropped")
        .otherwise("moved")
    )
    return ranks.filter(~before.eqNullSafe(after)).withColumn("change", change)
