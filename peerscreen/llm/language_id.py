"""Language identification: predict the language whose character model gives a text the lowest cross-entropy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    get,
    inline,
    least,
    length,
    lit,
    percentile,
    when,
    xxhash64,
)

from peerscreen.llm.kneser_ney import (
    compute_cross_entropies,
    build_hashed_models,
    compute_smoothed_ngrams,
)
from peerscreen.llm.text import map_texts
from peerscreen.runtime import materialize, materialize_with_aggregate, temp_column_name
from peerscreen.scaling.joins import join_lookup, materialize_and_measure
from peerscreen.scaling.sequences import RunningAggregate, running

UNDETERMINED = "und"

_TRAIN_FRACTION = 0.8
_BEST_FIT_SCHEMA = "struct<language: bigint, cross_entropy: double, score: double>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character ``models`` for the ``languages``, with per-language cross-entropy rejection thresholds in ``limits``."""

    languages: Sequence[str]
    models: Broadcast
    order: int
    limits: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 4,
        max_characters: int = 8_000_000,
        false_rejections: float = 0.01,
    ) -> LanguageIdentifier:
        """Train on the rows that have a non-null ``lang`` and at least one letter in ``text``.

        The models are fitted on a bounded, hash-based sample of whole, distinct texts. Each language is sampled
        until it reaches an equal share of ``max_characters`` or 80% of its own characters. No n-grams are
        pruned, so the sample size is also what bounds the size of the broadcast models.

        The held-out rows calibrate rejection. A language's threshold is the cross-entropy exceeded by a fraction
        ``false_rejections`` of its correctly classified rows; a language with no such rows rejects nothing.
        """
        if order < 2 or max_characters < 1:
            raise ValueError(
                "A model needs an order of at least 2 and some characters to learn from"
            )
        labelled = docs.select("lang", "text").filter(
            col("lang").isNotNull() & _has_letter(col("text"))
        )
        labelled = labelled.withColumn("draw", xxhash64("text"))
        labelled = join_lookup(
            labelled, _compute_sample_cutoffs(labelled, max_characters), ["lang"]
        )
        is_train = col("draw") <= col("last_draw")
        ngrams = compute_smoothed_ngrams(
            labelled.filter(is_train).select("lang", "text").distinct(), order
        )
        models = build_hashed_models(ngrams.toArrow(), order)
        fitted = cls(
            list(models),
            docs.sparkSession.sparkContext.broadcast(list(models.values())),
            order,
        )
        return replace(
            fitted, limits=fitted._limits(labelled.filter(~is_train), false_rejections)
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred, score, cross_entropy, rejected`` to every row, based only on its full ``text``.

        ``lang_pred`` is the best-fitting language, with ties broken alphabetically, and ``score`` is the confidence
        from 0 to 1 relative to the others. ``rejected`` marks texts above that language's threshold. If the text is
        null or has no letters, or no language was trained, the columns are ``und``, 0, null and true.
        """
        prediction_col = temp_column_name("fit")
        prediction = when(_has_letter(col("text")), col(prediction_col))
        language_idx = prediction["language"].cast("int")
        threshold = get(
            lit([self.limits.get(lang, np.inf) for lang in self.languages]).cast(
                "array<double>"
            ),
            language_idx,
        )
        output_columns = {
            "lang_pred": coalesce(self._name(language_idx), lit(UNDETERMINED)),
            "score": coalesce(prediction["score"], lit(0.0)),
            "cross_entropy": prediction["cross_entropy"],
            "rejected": coalesce(prediction["cross_entropy"] > threshold, lit(True)),
        }
        return (
            docs.withColumn(prediction_col, self._best_fit(col("text")))
            .withColumns(output_columns)
            .drop(prediction_col)
        )

    def _name(self, language_idx: Column) -> Column:
        return get(
            lit(list(self.languages)).cast("array<string>"), language_idx.cast("int")
        )

    def _best_fit(self, text: Column) -> Column:
        models, order = self.models, self.order

        def predict_batch(texts: pa.Array) -> pa.Array:
            cross_entropies, lengths = compute_cross_entropies(
                texts, models.value, order
            )
            min_cross_entropy = cross_entropies.min(axis=1)
            # Characters are far from independent, so scale the log-odds by the square root of the length.
            odds = np.exp2(
                (min_cross_entropy[:, None] - cross_entropies)
                * np.sqrt(lengths)[:, None]
            )
            arrays = [
                cross_entropies.argmin(axis=1),
                min_cross_entropy,
                1 / odds.sum(axis=1),
            ]
            return pa.StructArray.from_arrays(
                arrays, ["language", "cross_entropy", "score"]
            )

        return (
            map_texts(text, predict_batch, _BEST_FIT_SCHEMA)
            if self.languages
            else lit(None).cast(_BEST_FIT_SCHEMA)
        )

    def _limits(self, labelled: DataFrame, false_rejections: float) -> dict[str, float]:
        predictions = labelled.select(
            "lang", inline(array(self._best_fit(col("text"))))
        )
        correct_predictions = predictions.filter(
            self._name(col("language")) == col("lang")
        )
        # Rounding up to hundredths of a bit keeps cardinality low, so the exact percentile needs little memory.
        threshold = (
            percentile(ceil(col("cross_entropy") * 100), 1 - false_rejections) / 100
        )
        return dict(correct_predictions.groupBy("lang").agg(threshold).collect())


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _compute_sample_cutoffs(labelled: DataFrame, max_characters: int) -> DataFrame:
    """Return ``last_draw``, the largest text hash in the training sample, for each ``lang``."""
    texts = materialize(
        labelled.select(
            "lang", "draw", length("text").cast("long").alias("size")
        ).distinct()
    )
    totals, n_languages = materialize_with_aggregate(
        texts.groupBy("lang").agg(F.sum("size").alias("total")), count("*")
    )
    character_budget = least(
        col("total") * _TRAIN_FRACTION, lit(max_characters / max(n_languages, 1))
    )
    cumulative_sizes = join_lookup(
        running(
            texts, ["lang"], ["draw"], {"before": RunningAggregate.sum(col("size"))}
        ),
        totals,
        ["lang"],
    )
    sampled = cumulative_sizes.filter(coalesce("before", lit(0)) < character_budget)
    return materialize_and_measure(
        sampled.groupBy("lang").agg(F.max("draw").alias("last_draw"))
    )
