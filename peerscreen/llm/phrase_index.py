"""A positional inverted index, stored as Parquet, that finds phrases by intersecting posting lists.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The index
is partitioned by document and each file is sorted by term, so building it needs no shuffle and a
frequent term has a short posting list in every file instead of one long one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from peerscreen.llm.sieve import split_by_bloom_filter
from peerscreen.llm.text import ascii_lower, text_or_empty
from peerscreen.runtime import materialize, materialize_with_aggregate
from peerscreen.scaling.joins import (
    join_lookup,
    join_null_safe,
    materialize_and_measure,
    prefilter_by_keys,
)

_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
# Appended after each document's last word to record its length. Words are never empty, so it cannot collide.
_END_SENTINEL = ""
_POSTINGS_SCHEMA = "term string, doc_id bigint, position int"


def words(text: Column) -> Column:
    """Tokenize and lowercase ``text`` the same way as the index. Null yields an empty array."""
    return transform(_tokenize_preserving_case(text), ascii_lower)


def _tokenize_preserving_case(text: Column) -> Column:
    return regexp_extract_all(text_or_empty(text), lit(_WORD_PATTERN), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """An index of ``term, doc_id, position`` postings, with zero-based positions. Rows sharing an id are one document."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, vocabulary: DataFrame | None = None
    ) -> PositionalIndex:
        """Index ``docs`` and write the postings to the new directory ``path``.

        By default every word is indexed, so any phrase can be queried later. If ``vocabulary``, a DataFrame
        of all terms that will be queried, is given, postings for other terms may be omitted.
        """
        tokens = docs.select(
            col("doc_id").cast("long"),
            posexplode(
                array_append(_tokenize_preserving_case(col("text")), _END_SENTINEL)
            ).alias("position", "word"),
        )
        postings = tokens.select(
            ascii_lower(col("word")).alias("term"), "doc_id", "position"
        )
        if vocabulary is not None:
            sentinel = docs.sparkSession.range(1, numPartitions=1).select(
                lit(_END_SENTINEL)
            )
            postings = prefilter_by_keys(
                postings, vocabulary.toDF("term").union(sentinel).distinct()
            )
        postings.sortWithinPartitions("term").write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def lengths(self) -> DataFrame:
        """Return ``doc_id, n_words`` for each indexed row."""
        sentinels = self.postings.filter(col("term") == _END_SENTINEL)
        return sentinels.select("doc_id", col("position").cast("long").alias("n_words"))

    def match(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return all matches of ``phrases`` (a unique ``phrase_id``, and ``words``) as ``phrase_id, doc_id, positions``.

        The words must appear in order with at most ``slop`` intervening words in total; 0 requires an exact
        match. The result has one row per match start, with the earliest possible position of each word.
        Empty phrases never match.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        phrases = materialize_and_measure(phrases.select("phrase_id", "words"))
        candidates = self._intersect_rarest(self._rarest_pairs(phrases), slop)
        return self._intersect_rest(candidates, phrases, slop)

    def _rarest_pairs(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's two rarest terms in the corpus, the ``offset`` of the first and the ``gap`` to the second.

        In a single-word phrase, the term is paired with itself. Phrases with a term absent from the corpus are dropped.
        """
        terms = phrases.select("phrase_id", posexplode("words").alias("offset", "term"))
        term_counts = join_lookup(
            terms, self.postings.groupBy("term").count(), ["term"], "left"
        ).fillna({"count": 0})
        terms_by_frequency = sort_array(collect_list(struct("count", "term", "offset")))
        ranked = term_counts.groupBy("phrase_id").agg(terms_by_frequency.alias("terms"))
        rarest = col("terms")[0]
        second = coalesce(get("terms", 1), col("terms")[0])
        pairs = ranked.filter(rarest["count"] > 0).select(
            "phrase_id",
            rarest["term"].alias("rarest"),
            rarest["offset"].alias("offset"),
            second["term"].alias("second"),
            (second["offset"] - rarest["offset"]).alias("gap"),
        )
        return materialize(pairs)

    def _intersect_rarest(self, pairs: DataFrame, slop: int) -> DataFrame:
        """Return candidate ``phrase_id, doc_id, start`` rows where a phrase's two rarest terms have the required gap.

        Each posting list is shifted once per distinct gap rather than once per phrase, so the size of the
        join input does not multiply with the number of phrases.
        """
        pairs = pairs.withColumn(
            "gap", explode(sequence(col("gap") - slop, col("gap") + slop))
        )
        gaps = pairs.select("rarest", "gap").distinct()
        shifted = join_lookup(
            self.postings.withColumnRenamed("term", "rarest"), gaps, ["rarest"]
        )
        shifted = shifted.withColumn("position", col("position") + col("gap"))
        second_postings = prefilter_by_keys(
            self.postings.withColumnRenamed("term", "second"),
            pairs.select("second").distinct(),
        )
        pair_matches = materialize(
            join_null_safe(shifted, second_postings, ["doc_id", "position"], "inner")
        )
        latest_start = col("position") - col("gap") - col("offset")
        start = explode(sequence(latest_start - slop, latest_start)).alias("start")
        return join_lookup(pair_matches, pairs, ["rarest", "gap", "second"]).select(
            "phrase_id", "doc_id", start
        )

    def _intersect_rest(
        self, candidates: DataFrame, phrases: DataFrame, slop: int
    ) -> DataFrame:
        """Verify ``candidates`` against all terms. A Bloom filter keeps most other documents' postings out of the shuffle."""
        candidates, n_docs = materialize_with_aggregate(
            candidates, approx_count_distinct("doc_id")
        )
        candidate_postings, _ = split_by_bloom_filter(
            self.postings, candidates.select("doc_id"), n_docs
        )
        expected_terms = join_lookup(candidates, phrases, ["phrase_id"]).select(
            *candidates.columns,
            size("words").alias("length"),
            posexplode("words").alias("offset", "term"),
        )
        min_position = col("start") + col("offset")
        max_position = when(col("offset") == 0, min_position).otherwise(
            min_position + slop
        )
        expected_terms = expected_terms.withColumn(
            "position", explode(sequence(min_position, max_position))
        )
        matched_terms = join_null_safe(
            expected_terms, candidate_postings, ["doc_id", "position", "term"], "inner"
        )
        occurrences = sort_array(collect_set(struct("offset", "position")))
        matches = matched_terms.groupBy(*candidates.columns, "length").agg(
            _find_earliest_ordered_match(occurrences).alias("positions")
        )
        return matches.filter(size("positions") == col("length")).select(
            "phrase_id", "doc_id", "positions"
        )


def _find_earliest_ordered_match(occurrences: Column) -> Column:
    """Greedily pick increasing positions from sorted ``(offset, position)`` pairs, stopping at the first unmatched offset."""

    def extend_match(positions: Column, occurrence: Column) -> Column:
        last_position = coalesce(try_element_at(positions, lit(-1)), lit(-1))
        is_next_term = (occurrence["offset"] == size(positions)) & (
            occurrence["position"] > last_position
        )
        return when(
            is_next_term, array_append(positions, occurrence["position"])
        ).otherwise(positions)

    return aggregate(occurrences, array().cast("array<int>"), extend_match)
