"""Tests that the positional index finds the same phrase and proximity matches as a brute-force scan."""

import itertools
import random
import re

import pytest

from peerscreen.llm.decontamination import measure_contamination, drop_contaminated
from peerscreen.llm.phrase_index import PositionalIndex
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    assert_columns_pass_through,
    documents,
    generate_prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(text, items):
    words = reference_tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = reference_tokenize(item_text)
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1) if n
        }
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                item_ids.add(item_id)
    sorted_ids = sorted(map(str, item_ids - {None}))
    return (
        len(words),
        len(matched_positions),
        len(sorted_ids),
        sorted_ids,
        bool(matched_positions),
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_persisted_full_index_supports_phrase_and_proximity_queries(
    spark, tmp_path, slop
):
    rng = random.Random(slop)
    texts = [
        rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randrange(40)) for _ in range(30)
    ]
    phrases = [[], ["z"], ["a", "z"], ["a"] * 4] + [
        rng.choices("abcde", k=rng.randint(1, 4)) for _ in range(25)
    ]
    expected = []
    for (phrase_id, phrase), (doc_id, words) in itertools.product(
        enumerate(phrases), enumerate(texts)
    ):
        for start in range(len(words) if phrase else 0):
            next_positions = range(
                start + 1, min(start + len(phrase) + slop, len(words))
            )
            candidates = [
                [start, *rest]
                for rest in itertools.combinations(next_positions, len(phrase) - 1)
            ]
            expected += [
                (phrase_id, doc_id, c)
                for c in candidates
                if [words[p] for p in c] == phrase
            ][:1]

    PositionalIndex.build(
        documents(spark, enumerate(map(" ".join, texts))), str(tmp_path / "index")
    )
    phrases_df = spark.createDataFrame(
        list(enumerate(phrases)), "phrase_id bigint, words array<string>"
    )
    assert_rows_equal(
        PositionalIndex.open(spark, str(tmp_path / "index")).match(phrases_df, slop),
        expected,
    )


@pytest.mark.usefixtures("either_join")
def test_contamination_matches_reference_on_edge_cases(spark):
    long_item = " ".join(f"w{n}" for n in range(14))
    items = [
        (10, long_item),
        (10, long_item),
        (9, long_item.upper()),
        (2, "Écho, ÉCHO!"),
        (3, "la la la"),
        (4, None),
        (5, " ... "),
        (None, "no id"),
        (6, "🙂"),
    ]
    texts = [
        None,
        "",
        "?!",
        long_item,
        " ".join(long_item.split()[:9]),
        "x " + "_\n".join(long_item.split()[2:13]) + "\0y",
        "écho écho",
        "ÉCHO-Écho",
        "la la la la, no ID",
        "a🙂 🙂",
        "w0\u00a0w1",
        f"{generate_prose(1, 60_000)} {long_item} {generate_prose(2, 60_000)} la la la",
    ]
    rows = [*enumerate(texts), (3, long_item), (None, "La la la")]
    result_df = measure_contamination(
        documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert_rows_equal(
        result_df,
        [(doc_id, *reference_contamination(text, items)) for doc_id, text in rows],
    )


@pytest.mark.usefixtures("either_join")
def test_drop_contaminated_preserves_clean_rows(spark):
    rows = [
        (1, "one two x three"),
        (1, "one two x three"),
        (2, "One two three"),
        (None, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    items = spark.createDataFrame([(1, "one two three")], ITEMS_SCHEMA)
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert_columns_pass_through(clean_df)
    assert_rows_equal(clean_df.select("doc_id"), [(1,), (1,), (None,)])


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, "one two")])
    items = spark.createDataFrame([(1, "one")], ITEMS_SCHEMA)
    assert_rows_equal(
        measure_contamination(docs, items.limit(0)), [(1, 2, 0, 0, [], False)]
    )
    assert measure_contamination(docs.limit(0), items).collect() == []
