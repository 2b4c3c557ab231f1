"""Mix sources to target weights using systematic sampling.

Each document in a source is assigned a consecutive interval whose length is its expected number of copies, and
all intervals are shifted by one random offset. A document is sampled once per integer in its interval, so its
copy count is the expected value rounded down or up. Documents are ordered by size, which keeps a source's
sampled word count within its longest document's length of the target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from peerscreen.llm.tables import join_annotations, document_key, select_aliased
from peerscreen.llm.text import word_count
from peerscreen.runtime import (
    create_literal_df,
    materialize,
    materialize_with_aggregate,
    temp_column_name,
)
from peerscreen.scaling.joins import join_lookup
from peerscreen.scaling.ordering import number_rows
from peerscreen.scaling.sequences import RunningAggregate, running

# Decimal sums are exact, so they do not depend on how the rows are partitioned.
_COPIES_TYPE = "decimal(17, 12)"


@dataclass(frozen=True)
class Recipe:
    """Source weights and sampling limits for a data mix.

    ``weights`` maps each source to its weight; unlisted sources are excluded. If it is a sequence, weights are
    assigned round-robin to the sources in code point order, nulls last. The total word budget, ``budget`` times
    the corpus word count, is allocated in proportion to weight. Each source is capped at ``max_epochs`` times
    its own word count, and any excess is redistributed among the others.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1.0,)
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative"
            )


def plan_mix(docs: DataFrame, config: Recipe) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, copies`` for each row of ``docs``, with sizes in words.

    Null is treated as a separate source. Text with no words has size 0 and gets no copies. Duplicate rows
    each count towards their source's size and all get the same number of copies. The plan depends only on
    the rows and ``config``, not on row order or partitioning.
    """
    plan = _build_plan(docs, config).withColumn(
        "row", explode(sequence(lit(1), "n_rows"))
    )
    return plan.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_documents(docs: DataFrame, config: Recipe) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, according to its ``copies`` in ``plan_mix``."""
    join_key = _key()
    copies_col = temp_column_name("copies")
    copy_counts = (
        _build_plan(docs, config)
        .filter(col("copies") > 0)
        .select(*join_key, col("copies").alias(copies_col))
    )
    replicated = join_annotations(docs, copy_counts, join_key, "inner").withColumn(
        copies_col, explode(sequence(lit(1), copies_col))
    )
    return replicated.drop(copies_col)


def with_source_targets(source_sizes: DataFrame, config: Recipe) -> DataFrame:
    """Add each source's ``target`` word count to a DataFrame of ``source, source_size``."""
    sources, total_words = materialize_with_aggregate(
        _with_source_weights(source_sizes, config.weights), F.sum("source_size")
    )
    max_words = col("source_size") * float(config.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= col("weight") * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, max_words)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_words_per_weight = (
            (config.budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            target = least(max_words, col("weight") * words_per_weight)
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = next_words_per_weight


def with_systematic_sample_counts(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    expected_copies: Column,
    seed: int,
) -> DataFrame:
    """Add ``copies`` by rounding ``expected_copies`` with systematic sampling per group, ordered by ``order_cols``."""
    intervals = df.withColumn("_length", expected_copies.cast(_COPIES_TYPE))
    intervals = running(
        intervals,
        [group_col],
        order_cols,
        {"_before": RunningAggregate.sum(col("_length"))},
    )
    offset = (pmod(xxhash64(lit(seed), group_col), lit(10**12)) / 10**12).cast(
        _COPIES_TYPE
    )
    # Only the fractional part of the running sum affects how many integers an interval contains.
    start = coalesce((col("_before") % 1).cast(_COPIES_TYPE), lit(0)) + offset
    copies = floor(start + col("_length")) - floor(start)
    return intervals.select(*df.columns, copies.cast("int").alias("copies"))


def _key() -> dict[str, Column]:
    return document_key() | {"source": col("source")}


def _build_plan(docs: DataFrame, config: Recipe) -> DataFrame:
    """Return one row per distinct key, with its ``n_rows``, size, source size and target, and copy count."""
    doc_sizes = select_aliased(docs, _key() | {"size": word_count(col("text"))})
    distinct_docs = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(
            count("*").alias("n_rows"), F.sum("size").alias("words")
        )
    )
    targets = with_source_targets(
        distinct_docs.groupBy("source").agg(F.sum("words").alias("source_size")), config
    )
    distinct_docs = join_lookup(distinct_docs, targets, ["source"]).withColumn(
        "draw", xxhash64(lit(config.seed), "doc_id")
    )
    expected_copies = when(
        col("size") > 0, col("target") / col("source_size")
    ).otherwise(0)
    return with_systematic_sample_counts(
        distinct_docs,
        "source",
        ["words", "draw", "doc_id", "text_hash"],
        expected_copies,
        config.seed,
    )


def _with_source_weights(
    source_sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [
            {"source": source, "weight": weight} for source, weight in weights.items()
        ]
        source_weights = create_literal_df(
            source_sizes.sparkSession, rows, "source string, weight double"
        )
        return join_lookup(source_sizes, source_weights, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    ranked = number_rows(
        source_sizes.withColumn("nameless", col("source").isNull()),
        [],
        ["nameless", "source"],
    )
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        *source_sizes.columns,
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )
