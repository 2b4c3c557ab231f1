"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1999).

Spark counts and smooths the n-grams. For scoring, each language's model is two sorted hash arrays with
parallel value arrays: ``P(c | h) = weight(hc) + backoff(h) * P(c | h without its first character)``.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    left,
    lit,
    regexp_extract_all,
    right,
    substr,
)

from peerscreen.llm.text import map_texts
from peerscreen.runtime import materialize
from peerscreen.scaling.joins import join_lookup

# Sorted hashes and their values; a model has one table for weights and one for backoffs.
HashTable = tuple[np.ndarray, np.ndarray]
CharacterModel = tuple[HashTable, HashTable]

N_CODE_POINTS = 0x110000

_ASCII_NON_LETTERS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters
)
_TO_SPACES = bytes.maketrans(_ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS))
_CHARACTER_BATCH_SIZE = 2**21
# Costs are summed as fixed-point integers, so a text's total does not depend on the other texts in its batch.
_UNITS_PER_BIT = 2**24


def normalize_text(text: bytes, order: int) -> str:
    """Lowercase, collapse runs of ASCII non-letters to one space, and add ``order - 1`` leading spaces and a trailing one."""
    words = (
        b" ".join(text.translate(_TO_SPACES).split()).decode(errors="replace").lower()
    )
    return " " * (order - 1) + words + " "


def compute_smoothed_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return ``lang, ngram, weight, context, backoff`` for every n-gram of up to ``order`` characters in ``lang, text``.

    Highest-order n-grams use raw counts; lower orders use continuation counts (distinct preceding characters).
    Each language and n-gram length has its own discount, estimated from the n-grams with counts of one and two.
    """
    normalized = map_texts(
        col("text"),
        lambda batch: pa.array([normalize_text(t, order) for t in batch.to_pylist()]),
        "string",
    )
    ngrams = regexp_extract_all(normalized, lit(f"(?s)(?=(.{{{order}}}))."), 1)
    highest_order_counts = materialize(
        texts.select("lang", explode(ngrams).alias("ngram"))
        .groupBy("lang", "ngram")
        .count()
    )
    suffixes = array(*[right("ngram", lit(length)) for length in range(2, order + 1)])
    distinct_suffixes = highest_order_counts.select(
        "lang", explode(suffixes).alias("ngram")
    ).distinct()
    continuation_counts = distinct_suffixes.groupBy(
        "lang", substr("ngram", lit(2)).alias("ngram")
    ).count()
    derived_columns = {
        "length": F.length("ngram"),
        "context": left("ngram", F.length("ngram") - 1),
    }
    counts = materialize(
        highest_order_counts.unionByName(continuation_counts).withColumns(
            derived_columns
        )
    )

    n1, n2 = (count_if(col("count") == frequency) + 1 for frequency in (1, 2))
    discounts = counts.groupBy("lang", "length").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    contexts = counts.groupBy("lang", "context").agg(
        F.sum("count").alias("total"), count("*").alias("n_next")
    )
    return join_lookup(
        join_lookup(counts, discounts, ["lang", "length"]),
        contexts,
        ["lang", "context"],
    ).select(
        "lang",
        "ngram",
        ((col("count") - col("discount")) / col("total")).cast("float").alias("weight"),
        "context",
        (col("discount") * col("n_next") / col("total")).cast("float").alias("backoff"),
    )


def build_hashed_models(ngrams: pa.Table, order: int) -> dict[str, CharacterModel]:
    """Convert ``compute_smoothed_ngrams`` output to sorted hash arrays, keyed by language in alphabetical order."""
    models = {}
    for lang in sorted(pc.unique(ngrams["lang"]).to_pylist()):
        lang_ngrams = ngrams.filter(pc.field("lang") == lang)
        models[lang] = _build_hash_table(
            lang_ngrams["ngram"], lang_ngrams["weight"], order
        ), _build_hash_table(lang_ngrams["context"], lang_ngrams["backoff"], order)
    return models


def compute_cross_entropies(
    texts: pa.Array, models: Sequence[CharacterModel], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per character for each full text (rows) under each model (columns), and each text's scored length."""
    normalized = [normalize_text(text, order) for text in texts.to_pylist()]
    padded_lengths = np.array([len(text) for text in normalized])
    offsets = np.cumsum(padded_lengths) - padded_lengths
    lengths = padded_lengths - order + 1
    code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), np.uint32)
    windows = np.lib.stride_tricks.sliding_window_view(code_points, order)
    total_costs = np.zeros((len(texts), len(models)), np.int64)
    for batch_start in range(0, len(windows), _CHARACTER_BATCH_SIZE):
        batch = windows[batch_start : batch_start + _CHARACTER_BATCH_SIZE]
        ngram_ids, unique_hashes = pd.factorize(_hash_windows(batch))
        unique_idx = np.empty(len(unique_hashes), np.int64)
        unique_idx[ngram_ids] = np.arange(len(batch))
        text_starts, text_ends = np.clip(
            [offsets - batch_start, offsets + lengths - batch_start], 0, len(batch)
        )
        for model_idx, model in enumerate(models):
            costs = np.rint(
                -np.log2(compute_probabilities(batch[unique_idx], model))
                * _UNITS_PER_BIT
            ).astype(np.int64)
            cumulative_costs = np.cumulative_sum(costs[ngram_ids], include_initial=True)
            total_costs[:, model_idx] += (
                cumulative_costs[text_ends] - cumulative_costs[text_starts]
            )
    return total_costs / _UNITS_PER_BIT / lengths[:, None], lengths


def compute_probabilities(windows: np.ndarray, model: CharacterModel) -> np.ndarray:
    """Return the probability of each row's last code point, given the preceding ones."""
    weights, backoffs = model
    probabilities = np.full(len(windows), 1 / N_CODE_POINTS)
    for length in range(1, windows.shape[1] + 1):
        ngrams = windows[:, -length:]
        probabilities = (
            _look_up(weights, _hash_windows(ngrams), 0)
            + _look_up(backoffs, _hash_windows(ngrams[:, :-1]), 1) * probabilities
        )
    return probabilities


def _hash_windows(windows: np.ndarray) -> np.ndarray:
    """Compute a multilinear hash of each row of code points. Left-padding with zeros does not change the hash."""
    hashes = np.zeros(len(windows), np.uint64)
    for position, code_points in enumerate(windows.T[::-1]):
        hashes += code_points * np.uint64(
            int.from_bytes(hashlib.sha256(bytes([position])).digest()[:8]) | 1
        )
    return hashes


def _build_hash_table(
    keys: pa.ChunkedArray, values: pa.ChunkedArray, order: int
) -> HashTable:
    padded = "".join(pc.utf8_lpad(keys, order, "\0").to_pylist()).encode("utf-32-le")
    hashes, unique_idx = np.unique(
        _hash_windows(np.frombuffer(padded, np.uint32).reshape(-1, order)),
        return_index=True,
    )
    return hashes, values.to_numpy()[unique_idx]


def _look_up(table: HashTable, query_hashes: np.ndarray, default: float) -> np.ndarray:
    hashes, values = table
    positions = np.minimum(np.searchsorted(hashes, query_hashes), len(hashes) - 1)
    return np.where(hashes[positions] == query_hashes, values[positions], default)
