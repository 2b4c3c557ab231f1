"""Benchmark contamination detection in training documents, using a positional index of the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    transform,
)

from peerscreen.llm.phrase_index import PositionalIndex, words
from peerscreen.llm.tables import join_annotations
from peerscreen.runtime import materialize, new_workspace_path
from peerscreen.scaling.joins import join_lookup
from peerscreen.scaling.projection import with_column_once

WINDOW_WORDS = 10


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Measure each document's overlap with the ``benchmark`` (``item_id, text``).

    Searches for every window of ``window_size`` consecutive words in an item, or the whole item if it is shorter,
    allowing up to ``slop`` intervening words. For each row of ``docs``, returns its ``doc_id`` and:

    - ``n_words``, and ``n_hit``, the number of words covered by any matching window;
    - ``n_items`` with a matching window, their ``item_ids`` sorted as strings, and ``contaminated``.

    Null and empty texts have no words and never match. Duplicate items count once, and an item with a null id
    counts towards ``n_hit`` but is not listed. Rows with the same ``doc_id``, including null, share their hits.
    """
    index, hits = _find_benchmark_matches(docs, benchmark, window_size, slop)
    item_ids = coalesce("item_ids", array().cast("array<string>"))
    return join_lookup(index.lengths(), hits, ["doc_id"], "left").select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        item_ids.alias("item_ids"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return the rows of ``docs`` not flagged by ``measure_contamination``, unchanged. An empty benchmark drops nothing."""
    _, hits = _find_benchmark_matches(docs, benchmark, window_size, slop)
    return join_annotations(
        docs, hits.select("doc_id"), {"doc_id": col("doc_id")}, "left_anti"
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_size: int, slop: int
) -> tuple[PositionalIndex, DataFrame]:
    """Return the index of ``docs``, and ``doc_id, n_hit, item_ids`` for documents with at least one match."""
    phrases = _extract_windows(benchmark, window_size)
    path = new_workspace_path(docs.sparkSession, "postings")
    index = PositionalIndex.build(docs, path, phrases.select(explode("words")))
    matches = join_lookup(
        index.match(phrases, slop),
        phrases.select("phrase_id", "item_ids"),
        ["phrase_id"],
    )
    # The collected lists are bounded by document length, since each window length matches at most once per position.
    hits = matches.groupBy("doc_id").agg(
        size(array_distinct(flatten(collect_list("positions"))))
        .cast("long")
        .alias("n_hit"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    return index, hits


def _extract_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return the distinct sliding windows of all benchmark items as ``phrase_id, words, item_ids``."""
    if window_size < 1:
        raise ValueError("A window needs at least one word")
    items = benchmark.select(col("item_id").cast("string"), "text")
    items = with_column_once(items, "all_words", words(col("text"))).filter(
        size("all_words") > 0
    )
    start_positions = sequence(
        lit(1), greatest(size("all_words") - window_size + 1, lit(1))
    )
    slices = transform(
        start_positions, lambda start: F.slice("all_words", start, window_size)
    )
    windows = items.select("item_id", explode(slices).alias("words"))
    distinct_windows = windows.groupBy("words").agg(
        collect_set("item_id").alias("item_ids")
    )
    return materialize(
        distinct_windows.withColumn("phrase_id", monotonically_increasing_id())
    )
