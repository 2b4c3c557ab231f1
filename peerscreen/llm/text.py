"""Text column expressions and a helper for running NumPy code on size-bounded batches of texts."""

from __future__ import annotations

import itertools
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    translate,
    when,
)

_BATCH_BYTES = 2**20


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, so that results do not depend on the Unicode version."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def text_or_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(text), lit(r"\S+")).cast("long")


def map_texts(
    text: Column, batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply a vectorized function that takes non-null texts as UTF-8 bytes and returns one value per text.

    Each call receives about a megabyte, or one longer text, so its memory use is independent of the Arrow batch size.
    """

    @arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([batch_fn(batch) for batch in _pieces(texts)])

    return apply_in_batches(text_or_empty(text).cast("binary"))


def _pieces(texts: pa.Array) -> Iterator[pa.Array]:
    batch_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _BATCH_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
    return (texts[start:end] for start, end in itertools.pairwise(boundaries))
