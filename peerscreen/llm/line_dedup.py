"""Line-level deduplication: keep lines shared across documents, such as menus and licences, only in the first one.

Texts are scanned twice, once to hash their lines and once to remove duplicates. In between, two Bloom filters
select candidate duplicate digests, so only those are shuffled for exact comparison.
"""

from __future__ import annotations

import hashlib
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
)

from peerscreen.llm import bloom
from peerscreen.llm.tables import join_annotations, document_key, select_aliased
from peerscreen.llm.text import map_texts, text_or_empty
from peerscreen.runtime import materialize, materialize_with_aggregate, temp_column_name
from peerscreen.scaling.joins import join_lookup
from peerscreen.scaling.projection import with_column_once

MIN_LENGTH = 10


def deduplicate_lines(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    bits_per_line: float = bloom.BITS_PER_KEY,
    broadcast_bytes: int = bloom.BROADCAST_BYTES,
) -> DataFrame:
    """Remove duplicate lines from each row's ``text``, and add ``n_lines`` (the original count) and ``n_dropped``.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace trimmed and A-Z
    lowercased, and keys are compared by SHA-256. Lines whose key has at least ``min_length`` code points are all
    kept in the document with the smallest id containing that key, and removed from every other document.

    Null or empty text counts as one empty line and is returned as an empty string. Rows with the same id,
    including null, are treated as one document and are not deduplicated against each other. The Bloom filter
    size affects performance only, never the result.
    """
    dropped_col = temp_column_name("dropped")
    lines_col = temp_column_name("lines")
    duplicates = _find_duplicate_lines(docs, min_length, bits_per_line, broadcast_bytes)
    duplicates_by_doc = duplicates.groupBy(*document_key()).agg(
        collect_set("line_no").alias(dropped_col)
    )
    annotated = with_column_once(
        join_annotations(docs, duplicates_by_doc, document_key()),
        lines_col,
        split(text_or_empty(col("text")), "\n"),
    )
    kept_line_numbers = array_except(sequence(lit(0), size(lines_col) - 1), dropped_col)
    deduplicated_text = array_join(
        transform(kept_line_numbers, lambda line_no: col(lines_col)[line_no]), "\n"
    )
    output_columns = {
        "text": coalesce(deduplicated_text, text_or_empty(col("text"))),
        "n_lines": size(lines_col).cast("long"),
        "n_dropped": coalesce(array_size(dropped_col), lit(0)).cast("long"),
    }
    return annotated.withColumns(output_columns).drop(dropped_col, lines_col)


def _find_duplicate_lines(
    docs: DataFrame, min_length: int, bits_per_line: float, broadcast_bytes: int
) -> DataFrame:
    """Return the document key and zero-based ``line_no`` of every line that first occurs in another document."""
    digests = map_texts(
        col("text"), partial(_line_digests, min_length=min_length), "array<binary>"
    )
    hashed_docs = select_aliased(docs, document_key() | {"digests": digests})
    hashed_docs, n_lines = materialize_with_aggregate(
        hashed_docs, F.sum(size("digests"))
    )
    lines = hashed_docs.select(
        *document_key(), posexplode("digests").alias("line_no", "digest")
    ).dropna(subset="digest")
    candidates = materialize(
        bloom.find_duplicate_candidates(
            lines, "digest", n_lines or 0, bits_per_line, broadcast_bytes
        )
    )
    digest_stats = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("owner"), count("*").alias("n")
    )
    duplicates = join_lookup(
        candidates, digest_stats.filter(col("n") > 1).drop("n"), ["digest"]
    )
    return duplicates.filter(~col("doc_id").eqNullSafe(col("owner")))


def _line_digests(texts: pa.Array, min_length: int) -> pa.Array:
    """For each text, return the SHA-256 digest of each line's key, or null for keys shorter than ``min_length``."""

    def hash_key(key: bytes) -> bytes | None:
        meets_min_length = (
            len(key) >= 4 * min_length
            or len(key.decode(errors="replace")) >= min_length
        )
        return hashlib.sha256(key).digest() if meets_min_length else None

    digests_by_text = [
        [hash_key(line.strip()) for line in text.lower().split(b"\n")]
        for text in texts.to_pylist()
    ]
    return pa.array(digests_by_text, pa.list_(pa.binary()))
