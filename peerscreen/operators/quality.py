"""Data quality checks on the completeness and plausibility of provider data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    date_add,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from peerscreen.functions import json_text
from peerscreen.functions.dates import to_utc_date
from peerscreen.functions.numbers import finite_or_null
from peerscreen.operators.lookups import get_usable_lookups
from peerscreen.operators.metrics import (
    METRIC_KEYS,
    METRICS,
    metric_value,
    extract_payload_metrics,
    raw_value,
    source_key,
    unpivot_metrics,
    with_parsed_info,
)
from peerscreen.operators.snapshot import deduplicate_by_ticker
from peerscreen.runtime import materialize, materialize_with_aggregate
from peerscreen.scaling.joins import (
    join_lookup,
    materialize_and_measure,
    reduce_per_key,
)
from peerscreen.scaling.medians import compute_exact_medians

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Maximum text size of the common payload shapes table, regardless of feed size. Does not affect results.
COMMON_SHAPE_BYTES = 4 * 2**20
# Target lookups per key-profiling task. Limits memory use, as a task holds an entry for every key of each ticker.
LOOKUPS_PER_TASK = 100_000


def compute_metric_coverage(companies: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Count companies per industry and metric by the value's source or the reason it is missing."""
    reasons = array(*map(_coverage_reason, METRICS)).alias("reasons")
    per_ticker = deduplicate_by_ticker(
        with_parsed_info(snapshot).select("row_ord", "ticker", reasons)
    ).drop("row_ord")
    no_payload_reason = when(col("ticker").isNull(), "no_ticker").otherwise(
        "not_cached"
    )
    all_reasons = coalesce("reasons", array_repeat(no_payload_reason, len(METRICS)))
    # `row_ord` makes the rows of a skewed ticker distinct, so the join can spread them evenly across partitions.
    counts = (
        join_lookup(
            companies.select("row_ord", "ticker", "industry"),
            per_ticker,
            ["ticker"],
            "left",
        )
        .select("industry", posexplode(all_reasons).alias("metric_no", "reason"))
        .groupBy(
            "industry",
            get(lit(list(METRICS)), "metric_no").alias("metric_name"),
            "reason",
        )
        .agg(count("*").alias("n_companies"))
    )
    industry_total = F.sum("n_companies").over(
        Window.partitionBy("industry", "metric_name")
    )
    return counts.withColumn("share", col("n_companies") / industry_total)


def _coverage_reason(metric: str) -> Column:
    return (
        when(~col("info.readable"), "unreadable")
        .when(raw_value(metric).isNull(), "absent")
        .when(finite_or_null(raw_value(metric)).isNull(), "not_numeric")
        .when(metric_value(metric).isNull(), "not_positive")
        .when(source_key(metric) != METRIC_KEYS[metric][0], "fallback")
        .otherwise("primary")
    )


def find_outliers(metrics: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Return values more than ``threshold`` median absolute deviations (MAD) from their industry median."""
    id_cols = ["row_ord", "ticker", "industry"]
    df = materialize(
        metrics.filter(col("industry").isNotNull()).select(*id_cols, *METRICS)
    )
    df = join_lookup(
        df,
        compute_exact_medians(df, ["industry"], {f"median_{m}": m for m in METRICS}),
        ["industry"],
    )
    df = df.withColumns(
        {f"gap_{m}": F.abs(col(m) - col(f"median_{m}")) for m in METRICS}
    )
    deviations = compute_exact_medians(
        df, ["industry"], {f"mad_{m}": f"gap_{m}" for m in METRICS}
    )
    metric_structs = [
        struct(
            lit(metric).alias("metric_name"),
            col(metric).alias("metric_value"),
            col(f"median_{metric}").alias("industry_median"),
            col(f"mad_{metric}").alias("mad"),
        )
        for metric in METRICS
    ]
    return (
        join_lookup(df, deviations, ["industry"])
        .select(*id_cols, inline(array(*metric_structs)))
        .select(
            "row_ord",
            "metric_name",
            "ticker",
            "industry",
            "metric_value",
            "industry_median",
            "mad",
        )
        .withColumn(
            "score", try_divide(col("metric_value") - col("industry_median"), "mad")
        )
        .filter(F.abs("score") > threshold)
    )


def profile_payload_keys(feed: DataFrame) -> DataFrame:
    """Return lookup and ticker counts and first/last seen times per top-level payload key and JSON type.

    Many payloads share a shape once their strings and numbers are masked. Common shapes are parsed
    once and dictionary-encoded for the shuffle; rare ones are shuffled as text. A single shuffle by
    ticker serves both to deduplicate the lookups and to count distinct tickers per key.
    """
    valid_feed = feed.filter(json_text.is_valid_object(col("info_json")))
    shape = json_text.shape(col("info_json")).alias("shape")
    lookups, n_lookups = materialize_with_aggregate(
        valid_feed.select("fetch_id", "ticker", "fetched_at", shape), count("*")
    )
    shapes = materialize_and_measure(_find_common_shapes(lookups, n_lookups))
    with_shape_ids = join_lookup(lookups, shapes, ["shape"], "left")
    rare_shape = when(col("shape_no").isNull(), col("shape")).alias("rare_shape")
    encoded = with_shape_ids.select(
        "fetch_id", "ticker", "fetched_at", "shape_no", rare_shape
    )
    return (
        reduce_per_key(
            encoded,
            "ticker",
            lambda df: _aggregate_keys_by_ticker(df, shapes),
            1 + n_lookups // LOOKUPS_PER_TASK,
        )
        .groupBy("payload_key", "json_type")
        .agg(
            F.sum("n_lookups").alias("n_lookups"),
            count("ticker").alias("n_tickers"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _find_common_shapes(lookups: DataFrame, n_lookups: int) -> DataFrame:
    """Return ``shape_no`` and ``typed_keys`` for each shape that is frequent relative to its size.

    Each shape's share of ``COMMON_SHAPE_BYTES`` is capped at its share of lookups, so the total stays within budget.
    """
    bytes_per_lookup = COMMON_SHAPE_BYTES / max(n_lookups, 1)
    common = (
        lookups.groupBy("shape")
        .count()
        .filter(octet_length("shape") <= col("count") * bytes_per_lookup)
    )
    typed_keys = json_text.typed_keys(col("shape")).alias("typed_keys")
    return common.select(
        "shape", monotonically_increasing_id().alias("shape_no"), typed_keys
    )


def _aggregate_keys_by_ticker(lookups: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return the distinct lookup count and first/last fetch times per ticker, key and JSON type."""
    typed_keys = coalesce("typed_keys", json_text.typed_keys(col("rare_shape")))
    return (
        join_lookup(lookups.distinct(), shapes, ["shape_no"], "left")
        .select(
            "ticker", "fetched_at", inline(typed_keys).alias("payload_key", "json_type")
        )
        .groupBy("ticker", "payload_key", "json_type")
        .agg(
            count("*").alias("n_lookups"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def compute_monthly_percentiles(
    feed: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 4000
) -> DataFrame:
    """Compute approximate percentiles per metric and UTC month, with rank error at most ``1 / accuracy``."""
    month = trunc(to_utc_date(col("fetched_at")), "month").alias("month_start")
    values = unpivot_metrics(
        extract_payload_metrics(feed, "fetch_id", month).distinct(), "month_start"
    )
    monthly_stats = values.groupBy("month_start", "metric_name").agg(
        count("*").alias("n_values"),
        percentile_approx(
            "metric_value", [pct / 100 for pct in percentiles], accuracy
        ).alias("found"),
    )
    pct = get(lit(list(percentiles)), "pct_no").cast("long").alias("pct")
    exploded = monthly_stats.select(
        "*", posexplode("found").alias("pct_no", "metric_value")
    )
    return exploded.select(
        "month_start", "metric_name", pct, "n_values", "metric_value"
    )


def estimate_active_tickers(feed: DataFrame) -> DataFrame:
    """Count usable lookups per UTC day and estimate distinct tickers for that day and the trailing 30 days.

    Each day is aggregated into a HyperLogLog sketch with a standard error under 1%, and the daily
    sketches are merged over a 30-day window.
    """
    day = to_utc_date(col("fetched_at")).alias("fetch_date")
    lookups = (
        get_usable_lookups(feed)
        .select("fetch_id", day, xxhash64("ticker").alias("ticker"))
        .distinct()
    )
    daily_sketches = lookups.groupBy("fetch_date").agg(
        count("*").alias("n_lookups"), hll_sketch_agg("ticker", 14).alias("sketch")
    )
    is_same_day = col("age") == 0
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(29))))
        .groupBy(date_add("fetch_date", "age").alias("fetch_date"))
        .agg(
            F.max(when(is_same_day, col("n_lookups"))).alias("n_lookups"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "tickers_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("tickers_30d"),
        )
        .filter(col("n_lookups").isNotNull())
    )
