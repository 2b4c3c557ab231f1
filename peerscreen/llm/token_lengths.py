"""Exact distribution of document token lengths, and the effect of truncating to a context limit.

The corpus is tokenized once and aggregated to one row per distinct length. Totals, quantiles and truncated totals
for any limit are then derived from reverse cumulative sums, without another pass over the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from peerscreen.llm.vocabularies import token_count
from peerscreen.runtime import materialize, materialize_with_aggregate
from peerscreen.scaling.sequences import RunningAggregate, running


@dataclass(frozen=True)
class LengthHistogram:
    """Corpus totals and a ``bins`` DataFrame with one row per distinct ``length``.

    Each bin holds its ``n_docs``, the totals ``docs_from`` and ``tokens_from`` over all documents at least that
    long, and ``next_length``, the next observed length (null for the last bin).
    """

    bins: DataFrame
    n_docs: int
    n_tokens: int

    @classmethod
    def of_documents(cls, docs: DataFrame, vocabulary_path: str) -> LengthHistogram:
        """Build a histogram by tokenizing each full ``text``. Null and empty texts have length 0; duplicates each count."""
        return cls.of_lengths(
            docs.select(token_count(docs.sparkSession, col("text"), vocabulary_path))
        )

    @classmethod
    def of_lengths(cls, lengths: DataFrame) -> LengthHistogram:
        """Build a histogram from a single-column DataFrame of lengths. Empty input gives no bins and totals of 0."""
        n_docs = col("n_docs")
        n_tokens = col("n_docs") * col("length")
        counts = (
            lengths.toDF("length").groupBy("length").agg(count("*").alias("n_docs"))
        )
        counts, totals = materialize_with_aggregate(
            counts, struct(F.sum(n_docs), F.sum(n_tokens))
        )
        aggregates = {
            "docs": RunningAggregate.sum(n_docs),
            "tokens": RunningAggregate.sum(n_tokens),
            "next_length": RunningAggregate.min(col("length")),
        }
        bins = running(counts, [], ["length"], aggregates, backwards=True).select(
            "length",
            "n_docs",
            (n_docs + coalesce("docs", lit(0))).alias("docs_from"),
            (n_tokens + coalesce("tokens", lit(0))).alias("tokens_from"),
            "next_length",
        )
        return cls(materialize(bins), totals[0] or 0, totals[1] or 0)

    def report(self) -> DataFrame:
        """Return each bin with its cumulative fraction, ``share_at_most``, and the truncated totals at its length."""
        return self.bins.select(
            "length",
            "n_docs",
            "docs_from",
            "tokens_from",
            ((self._docs_below() + col("n_docs")) / self.n_docs).alias("share_at_most"),
            *self._truncated(col("length")),
            lit(self.n_docs).cast("long").alias("total_docs"),
            lit(self.n_tokens).cast("long").alias("total_tokens"),
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Return ``share, length``: the nearest-rank quantile for each probability. Probability 0 gives the minimum."""
        if not all(0 <= p <= 1 for p in probabilities):
            raise ValueError("Shares must be from 0 to 1")
        exploded = self.bins.withColumn(
            "share", explode(array(*[lit(Decimal(str(p))) for p in probabilities]))
        )
        rank_in_bin = (
            greatest(ceil(col("share") * self.n_docs), lit(1)) - self._docs_below()
        )
        return exploded.filter(rank_in_bin.between(1, col("n_docs"))).select(
            col("share").cast("double"), "length"
        )

    def truncated_totals(self, limits: Sequence[int]) -> DataFrame:
        """Return ``limit, docs_cut, tokens_kept`` as if every document were truncated to each token limit."""
        if min(limits, default=0) < 0:
            raise ValueError("Limits must not be negative")
        limit = col("limit")
        meets_lower_bound = (limit >= col("length")) | (self._docs_below() == 0)
        exploded = self.bins.withColumn(
            "limit", explode(lit(list(limits)).cast("array<bigint>"))
        )
        matching_bins = exploded.filter(
            meets_lower_bound & coalesce(limit < col("next_length"), lit(True))
        )
        return matching_bins.select("limit", *self._truncated(limit))

    def _docs_below(self) -> Column:
        return self.n_docs - col("docs_from")

    def _truncated(self, limit: Column) -> list[Column]:
        """Return ``docs_cut`` and ``tokens_kept``. Valid for previous bin's length <= ``limit`` < next bin's length."""
        n_longer = col("docs_from") - col("n_docs")
        docs_truncated = when(limit < col("length"), col("docs_from")).otherwise(
            n_longer
        )
        tokens_kept = (
            self.n_tokens
            - col("tokens_from")
            + least(limit, "length") * col("n_docs")
            + limit * n_longer
        )
        return [docs_truncated.alias("docs_cut"), tokens_kept.alias("tokens_kept")]
