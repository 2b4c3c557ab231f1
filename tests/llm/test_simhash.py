"""Tests that SimHash fingerprints and groups match a brute-force Python reference, including on dense clusters."""

import itertools
import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col, count, count_if, spark_partition_id, xxhash64

from peerscreen.llm.covering import replicate_to_anchors, find_spanning_edges
from peerscreen.llm.queries import simhash_groups
from peerscreen.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.helpers import assert_rows_equal, read_table, settings, collect_sorted_tuples
from tests.llm.corpus import (
    assert_columns_pass_through,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = itertools.combinations(fingerprints.items(), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]


def create_fingerprint_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "fingerprint bigint")


def test_sample_groups_match_brute_force(spark, sample_dir):
    fingerprints = {
        doc["doc_id"]: reference_fingerprint(doc["text"])
        for doc in read_table(sample_dir, "documents")
    }
    roots = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    group_sizes = Counter(roots.values())
    assert_rows_equal(
        simhash_groups(spark, sample_dir),
        [(d, f"{fingerprints[d]:016x}", r, group_sizes[r]) for d, r in roots.items()],
    )


def test_fingerprint_matches_reference_on_edge_cases_and_long_texts(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one  TWO",
        "a b c d",
        "É é\u00a0x\x1cy\x0bz\0",
        "x " * 80_000 + generate_prose(1, 9000),
    ]
    result_df = documents(spark, enumerate(texts)).select(
        "doc_id", fingerprint(col("text"))
    )
    assert_rows_equal(
        result_df,
        enumerate(to_signed_int64(reference_fingerprint(text)) for text in texts),
    )


@pytest.mark.parametrize(
    ("max_distance", "cell_size"), [(1, 1024), (2, 1024), (3, 1024), (3, 3), (7, 16)]
)
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, max_distance, cell_size
):
    rng, values = random.Random(max_distance), [0, -1]
    for _ in range(700):
        flipped_bits = rng.sample(
            range(64), rng.choice([max_distance, max_distance, max_distance + 1, 32])
        )
        values.append(
            to_signed_int64(
                rng.choice(values[-4:]) ^ sum(1 << bit for bit in flipped_bits)
            )
        )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        edges = collect_sorted_tuples(
            find_spanning_edges(
                create_fingerprint_df(spark, set(values)), max_distance, cell_size
            )
        )
    expected = find_near_duplicate_pairs(
        {value: value for value in values}, max_distance
    )
    assert find_connected_components(values, edges) == find_connected_components(
        values, expected
    )


def test_fingerprints_have_one_home_anchor_per_segment_and_bounded_replication(spark):
    fingerprints_df = spark.range(2000).select(xxhash64("id").alias("fingerprint"))
    replica_counts_df = (
        replicate_to_anchors(fingerprints_df, 3)
        .groupBy("fingerprint")
        .agg(count_if("at_home"), count("*"))
    )
    assert {row[1:] for row in collect_sorted_tuples(replica_counts_df)} <= {
        (2, 2),
        (2, 17),
        (2, 32),
    }


def test_skewed_anchor_is_split_across_partitions_and_yields_few_edges(spark):
    cluster = [n << 40 for n in range(4096)]
    edges_df = find_spanning_edges(
        create_fingerprint_df(spark, cluster), 3, cell_size=256
    ).withColumn("task", spark_partition_id())
    edges = collect_sorted_tuples(edges_df)
    assert set(
        find_connected_components(cluster, [edge[:2] for edge in edges]).values()
    ) == {0}
    assert len(edges) <= 8 * len(cluster) and max(
        Counter(edge[2] for edge in edges).values()
    ) < 0.25 * len(edges)


@pytest.mark.usefixtures("either_join")
def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_prose(1, 3000)
    rows = [
        (7, text),
        (4, text + " more"),
        (4, text + " more"),
        (None, text.upper()),
        (4, generate_prose(2, 50)),
    ]
    rows += [
        (9, None),
        (8, " "),
        (None, generate_prose(3, 50)),
        (None, generate_prose(4, 50)),
        (None, generate_prose(4, 50)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected_groups = [(4, 4)] * 4 + [
        (4, 1),
        (8, 2),
        (8, 2),
        (None, 1),
        (None, 2),
        (None, 2),
    ]
    groups_df = find_near_duplicate_groups(docs).drop("fingerprint")
    assert_rows_equal(
        groups_df, [(row[0], *group) for row, group in zip(rows, expected_groups)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_columns_pass_through(deduplicated_df)
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [rows[n] for n in (1, 4, 6, 7, 8)]
    )


def test_empty_input_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
