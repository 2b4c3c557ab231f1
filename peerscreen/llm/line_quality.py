"""Document quality scoring based on the fraction of text in good lines.

A conditional random field (CRF) labels each line as good or bad using surface features of the line and its
immediate neighbours. The features are vocabulary-independent, so one model covers all languages. Lines inherit
the label of their document, and training concatenates passages from different documents so that the model
also sees transitions between good and bad text.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    explode,
    lit,
    sequence,
    size,
    xxhash64,
)

from peerscreen.llm.chain import LinearChainCRF
from peerscreen.llm.text import map_texts

THRESHOLD = 0.3

_PASSAGE_LINES = 32
_N_FEATURES = 11

# Byte classes. Lowercase letters and all non-ASCII bytes map to _PLAIN.
_PLAIN, _CAPITAL, _DIGIT, _SYMBOL, _STOP, _SPACE = _KINDS = range(6)
_BYTE_CLASSES = np.full(256, _PLAIN, np.uint8)
_BYTE_CLASSES[[*range(32), 127, *string.punctuation.encode()]] = _SYMBOL
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = _CAPITAL
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
_BYTE_CLASSES[list(b".,;:?")] = _STOP
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE


@dataclass(frozen=True)
class QualityModel:
    """A fitted line quality classifier. Scores depend only on the text, which is split on line feeds."""

    field: LinearChainCRF

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 8000,
        penalty: float = 0.05,
    ) -> QualityModel:
        """Fit the model on ``labels`` (``doc_id``, and ``quality`` of 1 for good or 0 for bad).

        Training uses a bounded, hash-based sample: at most ``max_examples`` labelled documents, and from
        those at most ``max_examples`` passages of up to 32 lines. Other label values, conflicting labels,
        and documents with no id or text are ignored. With no training data, every line has a
        probability of 0.5.
        """
        passages = _sample_passages(docs, labels, max_examples).toArrow()
        lines = passages["lines"].combine_chunks()
        passage_lengths = pc.list_value_length(lines).to_numpy()
        features = lines.flatten().flatten().to_numpy().reshape(-1, _N_FEATURES)
        start_mask = np.zeros(len(features), bool)
        # Concatenate the last two of every three passages into one sequence.
        start_mask[
            (np.cumsum(passage_lengths) - passage_lengths)[
                np.arange(len(passage_lengths)) % 3 != 2
            ]
        ] = True
        line_labels = np.repeat(
            passages["quality"].to_numpy().astype(np.int64), passage_lengths
        )
        return cls(
            LinearChainCRF.fit(
                _with_neighbour_features(features, start_mask),
                start_mask,
                line_labels,
                penalty,
            )
        )

    def score(self, text: Column) -> Column:
        """Return the mean probability that a line is good, weighted by line length in bytes.

        Text that is null, empty or contains only line feeds scores 0.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            lines, marginals = self._marginals(texts)
            text_indices = pc.list_parent_indices(lines)
            lengths = pc.binary_length(lines.flatten()).to_numpy()
            good_bytes = np.bincount(text_indices, marginals * lengths)
            total_bytes = np.bincount(text_indices, lengths)
            # Round off floating-point noise, which varies with the other texts in the batch.
            return pa.array(np.round(good_bytes / np.maximum(total_bytes, 1), 9))

        return map_texts(text, score_batch, "double")

    def line_scores(self, text: Column) -> Column:
        """Return the probability that each line is good, in line order. Null counts as one empty line."""

        def score_lines(texts: pa.Array) -> pa.Array:
            lines, marginals = self._marginals(texts)
            return pa.ListArray.from_arrays(lines.offsets, marginals)

        return map_texts(text, score_lines, "array<double>")

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter ``docs`` to the rows that score at least ``threshold``, leaving them unchanged."""
        return docs.filter(self.score(col("text")) >= threshold)

    def _marginals(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        lines = pc.split_pattern(texts, b"\n")
        start_mask = np.diff(pc.list_parent_indices(lines), prepend=-1) > 0
        features = _with_neighbour_features(
            _extract_line_features(lines.flatten()), start_mask
        )
        return lines, self.field.forward_backward(features, start_mask)[0]


def _sample_passages(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``quality`` and the features (``lines``) of up to ``max_examples`` passages, in deterministic hash order."""
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    valid_labels = valid_labels.filter(col("quality").isin(0, 1)).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    examples = (
        docs.select("doc_id", "text")
        .filter(col("text") != "")
        .join(broadcast(sampled_labels), "doc_id")
    )
    examples = examples.distinct().withColumn(
        "all", map_texts(col("text"), _extract_features_by_text, "array<array<float>>")
    )
    passages = examples.withColumn(
        "first", explode(sequence(lit(1), size("all"), lit(_PASSAGE_LINES)))
    )
    passages = passages.select(
        xxhash64("doc_id", "first").alias("draw"),
        "quality",
        F.slice("all", "first", _PASSAGE_LINES).alias("lines"),
    )
    return passages.orderBy("draw", "lines").limit(max_examples)


def _extract_features_by_text(texts: pa.Array) -> pa.Array:
    lines = pc.split_pattern(texts, b"\n")
    values = _extract_line_features(lines.flatten()).ravel()
    features_by_line = pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, _N_FEATURES), values
    )
    return pa.ListArray.from_arrays(lines.offsets, features_by_line)


def _extract_line_features(lines: pa.Array) -> np.ndarray:
    """Return a feature vector per line, scaled to roughly [0, 1]. Ratios are smoothed because short lines are noisy."""
    lengths = pc.binary_length(lines).to_numpy()
    byte_classes = _BYTE_CLASSES[
        np.frombuffer(b"".join([*lines.to_pylist(), b" "]), np.uint8)
    ]
    bin_indices = (
        np.repeat(np.arange(len(lines)) * len(_KINDS), lengths) + byte_classes[:-1]
    )
    counts = np.bincount(bin_indices, minlength=len(lines) * len(_KINDS)).reshape(
        len(lines), len(_KINDS)
    )
    ratios = counts / (lengths[:, None] + 16)
    n_words, n_distinct, n_consecutive_repeats = _word_counts(lines)
    return np.column_stack(
        [
            np.log1p(lengths) / 8,
            n_words == 0,
            (lengths > 0) & (byte_classes[np.cumsum(lengths) - 1] == _STOP),
            np.minimum(4 * ratios[:, _CAPITAL:], 1),
            np.minimum((lengths - counts[:, _SPACE]) / (n_words + 1) / 16, 1),
            ((n_words - n_distinct) / (n_words + 2)) ** 2,
            n_consecutive_repeats / (n_words + 2),
        ]
    ).astype(np.float32)


def _word_counts(lines: pa.Array) -> list[np.ndarray]:
    """Count the total words, distinct words and consecutive word repeats in each line."""
    words_by_line = pc.ascii_split_whitespace(lines.cast(pa.binary()).view(pa.string()))
    words = words_by_line.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    line_indices = pc.list_parent_indices(words_by_line).to_numpy()[is_nonempty]
    line_word_keys = (
        line_indices << 32 | words.dictionary_encode().indices.to_numpy()[is_nonempty]
    )
    is_first = np.diff(np.sort(line_word_keys), prepend=-1) != 0
    is_repeat = np.diff(line_word_keys, prepend=-1) == 0
    return [
        np.bincount(indices, minlength=len(lines))
        for indices in (line_indices, line_indices[is_first], line_indices[is_repeat])
    ]


def _with_neighbour_features(
    features: np.ndarray, start_mask: np.ndarray
) -> np.ndarray:
    """Concatenate each line's features with those of the previous and next lines, zero-padded at text boundaries."""
    current_features = np.column_stack([np.ones(len(features), np.float32), features])
    previous_features = np.roll(current_features, 1, axis=0) * ~start_mask[:, None]
    next_features = np.roll(current_features * ~start_mask[:, None], -1, axis=0)
    return np.hstack(
        [current_features, previous_features, next_features], dtype=np.float64
    )
