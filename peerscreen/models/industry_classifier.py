"""Industry classification from a company's name and business description."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    flatten,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    size,
    struct,
    transform,
    upper,
    xxhash64,
)

from peerscreen.functions import json_text
from peerscreen.operators.snapshot import deduplicate_by_ticker
from peerscreen.runtime import (
    materialize,
    materialize_with_aggregate,
    ship_module_with_tasks,
)
from peerscreen.scaling.joins import join_lookup

ship_module_with_tasks(__name__)

DESCRIPTION_KEY = "longBusinessSummary"

# Dirichlet smoothing: each industry gets this many pseudo-counts, in proportion to market-wide word frequencies.
PRIOR_WORDS = 500

# Companies are scored in batches of about this many words. Using several batches per task balances the load.
BATCH_WORDS = 200_000
_BATCHES_PER_TASK = 4

# Log probabilities are summed as fixed-point integers, so that predictions do not depend on summation order.
_LOG_SCALE = 2**24


def predict_industries(
    companies: DataFrame,
    payloads: DataFrame,
    held_out: Column,
    batch_words: int = BATCH_WORDS,
) -> DataFrame:
    """Return every company with its ``predicted_industry`` from a bag-of-words naive Bayes model.

    The model is trained on the companies that have an industry and are not ``held_out``. Texts are
    reduced to their distinct words map-side, so long descriptions are not shuffled. The model is a
    table with one row per training word, with no minimum frequency or vocabulary size limit.
    Companies are scored in batches of up to about ``batch_words`` words, each against only the model
    rows for its own words, so a larger market increases the number of tasks rather than their size.
    """
    description = json_text.string_value(
        json_text.extract_raw_values(col("info_json"), [DESCRIPTION_KEY])[0]
    )
    descriptions = deduplicate_by_ticker(
        payloads.select(
            "row_ord", "ticker", _extract_distinct_words(description).alias("described")
        )
    )
    # Prefix name words, since a word in the name is a different signal from the same word in the description.
    name_words = transform(
        _extract_distinct_words(col("company_name")),
        lambda word: concat(lit("name:"), word),
    )
    words = concat(name_words, coalesce("described", array()))
    columns = ["row_ord", "ticker", "industry", "held_out"]

    df = join_lookup(
        companies, descriptions.drop("row_ord"), ["ticker"], "left"
    ).withColumn("held_out", held_out)
    df, total_words = materialize_with_aggregate(
        df.select(*columns, words.alias("words")), F.sum(size("words") + 1)
    )
    training = df.filter(col("industry").isNotNull() & ~col("held_out"))
    sizes = training.groupBy("industry").agg(
        count("*").alias("n_companies"), F.sum(size("words")).alias("n_words")
    )
    industries = sorted(sizes.collect())
    if not industries:
        return df.select(*columns, lit(None).cast("string").alias("predicted_industry"))

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        math.ceil(total_words / (batch_words * _BATCHES_PER_TASK)), parallelism
    )
    batch_id = pmod(xxhash64(*columns), lit(n_tasks * _BATCHES_PER_TASK))
    partitioned = df.withColumn("batch", batch_id).repartition(n_tasks, "batch")
    batches = partitioned.groupBy("batch", *columns).agg(
        flatten(collect_list("words")).alias("words")
    )

    # Shuffle a word's counts once per batch that uses it, rather than once per company.
    industry_names = lit([industry["industry"] for industry in industries])
    batch_vocab = materialize(
        partitioned.select(
            col("batch").alias("for_batch"), explode("words").alias("word")
        ).distinct()
    )
    models = join_lookup(
        batch_vocab, _count_words_by_industry(training, industry_names), ["word"]
    ).repartition(n_tasks, "for_batch")
    cogrouped = batches.groupBy("batch").cogroup(models.groupBy("for_batch"))

    def predict(batch: pa.Table, model: pa.Table) -> pa.Table:
        return batch.select(columns).append_column(
            "best", _predict_batch(batch, model, industries)
        )

    scored = cogrouped.applyInArrow(
        predict, df.select(*columns, lit(None).cast("int").alias("best")).schema
    )
    return scored.select(
        *columns, element_at(industry_names, col("best")).alias("predicted_industry")
    )


def _count_words_by_industry(training: DataFrame, industry_names: Column) -> DataFrame:
    """Return each ``word`` with its per-industry ``counts``. ``place`` is the 1-based index into ``industry_names``."""
    indexed = training.select(
        array_position(industry_names, col("industry")).cast("int").alias("place"),
        "words",
    )
    counts = (
        indexed.select("place", explode("words").alias("word"))
        .groupBy("word", "place")
        .count()
    )
    return counts.groupBy("word").agg(
        collect_list(struct("place", "count")).alias("counts")
    )


def _predict_batch(
    batch: pa.Table, model: pa.Table, industries: Sequence[Row]
) -> pa.Array:
    """Return each company's most likely industry as a 1-based index into ``industries``. Ties go to the lowest index.

    Each word contributes the log of its smoothed frequency in the industry. Out-of-vocabulary words are ignored.
    """
    counts = model["counts"].combine_chunks()
    words = batch["words"].combine_chunks()
    vocab_indices = pc.list_parent_indices(counts).to_numpy()
    industry_indices, word_counts = (
        field.to_numpy() for field in counts.flatten().flatten()
    )
    n_training_words = max(sum(industry["n_words"] for industry in industries), 1)
    pseudo_counts = (
        np.bincount(vocab_indices, word_counts, len(model))
        * PRIOR_WORDS
        / n_training_words
    )

    matches = pc.index_in(words.flatten(), value_set=model["word"].combine_chunks())
    company_indices = (
        pc.list_parent_indices(words).filter(matches.is_valid()).to_numpy()
    )
    matched_word_indices = matches.drop_null().to_numpy()

    best_indices = np.ones(len(batch), np.int32)
    best_scores = np.full(len(batch), np.iinfo(np.int64).min)
    for index, industry in enumerate(industries, 1):
        in_industry = industry_indices == index
        observed_counts = np.bincount(
            vocab_indices[in_industry], word_counts[in_industry], len(model)
        )
        log_probs = (
            np.log(
                (observed_counts + pseudo_counts) / (industry["n_words"] + PRIOR_WORDS)
            )
            * _LOG_SCALE
        ).astype(np.int64)
        scores = np.full(
            len(batch), round(math.log(industry["n_companies"]) * _LOG_SCALE), np.int64
        )
        np.add.at(scores, company_indices, log_probs.take(matched_word_indices))
        best_indices[scores > best_scores] = index
        best_scores = np.maximum(best_scores, scores)
    return pa.array(best_indices)


def _extract_distinct_words(text: Column) -> Column:
    case_folded = lower(upper(coalesce(text, lit(""))))
    return array_distinct(regexp_extract_all(case_folded, lit(r"[\p{L}\p{M}]+"), 0))
