"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

Text is split into words on ASCII whitespace, with A to Z lowercased. Each shingle of ``shingle_words``
consecutive words is hashed, including repeats, and a bit of the 64-bit fingerprint is set if it is set in more
than half of those hashes. Documents are linked if their fingerprints are within Hamming distance ``max_distance``,
and each connected component forms a group. Exact duplicates share a fingerprint, which is searched only once.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, when

from peerscreen.llm.covering import find_spanning_edges
from peerscreen.llm.tables import join_annotations, document_key, select_aliased
from peerscreen.llm.text import map_texts
from peerscreen.runtime import materialize, materialize_with_aggregate
from peerscreen.scaling.components import find_connected_components
from peerscreen.scaling.joins import join_lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_HASH_BATCH_SIZE = 2**15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash as a long. Text shorter than a shingle is hashed as one shingle; text with no words gives 0."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, group_size`` for each row of ``docs``.

    ``component_id`` is the smallest id in the document's group, and is null only if all ids in the group are null.
    Null, empty and blank texts have fingerprint 0, which is matched like any other. Duplicate rows each count
    toward ``group_size``.
    """
    grouped = _with_duplicate_groups(docs, shingle_words, max_distance)
    component_id = when(col("first").isNull(), col("doc_id")).otherwise(
        col("first.doc_id")
    )
    size = coalesce("group_size", lit(1))
    return grouped.select(
        "doc_id",
        "fingerprint",
        component_id.alias("component_id"),
        size.alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per group: the one with the smallest id, even if that row is duplicated."""
    key = document_key()
    members = _with_duplicate_groups(docs, shingle_words, max_distance).filter(
        col("first").isNotNull()
    )
    is_canonical = bool_or(_dedup_sort_key() == col("first")).alias("stays")
    members = members.groupBy(*key).agg(is_canonical, count("*").alias("n"))
    duplicates, has_canonical = materialize_with_aggregate(
        members.filter(~col("stays") | (col("n") > 1)), bool_or("stays")
    )
    deduplicated = join_annotations(docs, duplicates.select(*key), key, "left_anti")
    if not has_canonical:
        return deduplicated
    # Copies of a canonical row share a key, so the anti join removed all of them. Add one copy back.
    canonical_copies = join_annotations(
        docs, duplicates.filter("stays").select(*key), key, "left_semi"
    )
    return deduplicated.union(canonical_copies.dropDuplicates(["doc_id", "text"]))


def _dedup_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")


def _with_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, with its group's ``first`` key and size (null for singletons)."""
    fingerprints = materialize(
        select_aliased(
            docs,
            document_key() | {"fingerprint": fingerprint(col("text"), shingle_words)},
        )
    )
    components = find_connected_components(
        find_spanning_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    labeled = join_lookup(fingerprints, components, ["fingerprint"], "left")
    labeled = materialize(labeled.withColumn("root", coalesce("root", "fingerprint")))
    groups = labeled.groupBy("root").agg(
        F.min(_dedup_sort_key()).alias("first"), count("*").alias("group_size")
    )
    return join_lookup(labeled, groups.filter(col("group_size") > 1), ["root"], "left")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bit_counts = np.zeros((len(texts), 64), np.int64)
    n_shingles = np.zeros((len(texts), 1), np.int64)
    for row, text in enumerate(texts.to_pylist()):
        for hashes in _iter_shingle_hashes(text, shingle_words):
            bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
            bit_counts[row] += bits.sum(axis=0, dtype=np.uint16)
            n_shingles[row] += len(hashes)
    return pa.array(np.packbits(2 * bit_counts > n_shingles).view(np.int64))


def _iter_shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    words = text.lower().split()
    shifted = [
        itertools.islice(words, offset, None)
        for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), itertools.repeat(_SEED)
    )
    while len(
        batch := np.fromiter(itertools.islice(hashes, _HASH_BATCH_SIZE), np.uint64)
    ):
        yield batch
