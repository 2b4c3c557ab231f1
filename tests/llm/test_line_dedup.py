"""Tests that line deduplication matches an exact in-memory reference regardless of Bloom filter size."""

import random

import pytest

from peerscreen.llm.bloom import find_duplicate_candidates
from peerscreen.llm.line_dedup import deduplicate_lines
from tests.helpers import assert_rows_equal, get_shuffle_columns
from tests.llm.corpus import (
    assert_columns_pass_through,
    documents,
    with_conflicting_columns,
)


def reference_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    first_doc_by_line = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        for line in (text or "").split("\n"):
            first_doc_by_line.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or first_doc_by_line[normalize(line)] == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_bloom_filters_flag_all_duplicates_with_few_false_positives(
    spark, broadcast_bytes
):
    keys = spark.range(60_000, numPartitions=6).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 30 = 1 THEN id % 30000 ELSE id END AS key",
        "id % 3 = 0 OR id % 30 = 1 AS repeated",
    )
    candidates_df = find_duplicate_candidates(
        keys, "key", 40_000, broadcast_bytes=broadcast_bytes
    )
    counts = dict(candidates_df.groupBy("repeated").count().collect())
    assert counts[True] == 22_000 and counts[False] < 0.01 * 38_000


@pytest.mark.usefixtures("no_broadcasts")
def test_bloom_filters_far_above_broadcast_limit_do_not_shuffle_keys(spark):
    keys = spark.range(200_000, numPartitions=6).selectExpr(
        "if(id < 4000, id % 2000, id) key", "id < 4000 repeated"
    )
    filter_bytes = 2 * 200_000
    candidates_df = find_duplicate_candidates(
        keys, "key", 200_000, broadcast_bytes=filter_bytes // 32
    )
    assert get_shuffle_columns(candidates_df) == []
    counts = dict(candidates_df.groupBy("repeated").count().collect())
    assert counts[True] == 4000 and counts[False] < 0.05 * 196_000


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize(("bits_per_line", "broadcast_bytes"), [(16, 10**6), (0.01, 0)])
def test_deduplication_matches_reference_on_edge_cases(
    spark, bits_per_line, broadcast_bytes
):
    rng = random.Random(0)
    lines = [
        "",
        " ",
        "nine char",
        "ten chars!",
        "\tTEN CHARS!\r",
        "\u00a0ten chars!",
        "éééééééééé",
        "ÉÉÉÉÉÉÉÉÉÉ",
        "🙂" * 9,
        "🙂" * 10,
        *(f"line number {n}" for n in range(150)),
    ]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(6)) + lines[n % 10 : n % 12]))
        for n in range(120)
    ]
    rows += [
        (200, None),
        (201, ""),
        (202, "\n"),
        (203, "only in one text\nonly in one text"),
        rows[0],
        rows[77],
    ]
    rows += [
        (None, "ten chars!\nwithout any id"),
        (None, "without any id"),
        (77, "another text\nten chars!"),
    ]
    result_df = deduplicate_lines(
        documents(spark, rows[::-1]), 10, bits_per_line, broadcast_bytes
    )
    assert_rows_equal(result_df, reference_dedup(rows))


def test_handles_documents_with_many_lines(spark):
    rows = [
        (-step, "\n".join(f"line number {n}" for n in range(0, 200_000, step)))
        for step in (1, 2)
    ]
    assert_rows_equal(deduplicate_lines(documents(spark, rows)), reference_dedup(rows))


def test_handles_empty_input_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a shared line"), (2, "a shared line")])
    )
    assert_columns_pass_through(deduplicate_lines(docs), but=["n_lines"])
    assert deduplicate_lines(docs.limit(0)).collect() == []
