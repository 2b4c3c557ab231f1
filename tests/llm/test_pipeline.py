"""End-to-end tests that each pipeline stage is applied to the previous stage's output."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import read_table, collect_sorted_tuples
from tests.llm.corpus import (
    assert_columns_pass_through,
    documents,
    with_conflicting_columns,
)
from tests.llm.test_decontamination import reference_contamination, reference_tokenize
from tests.llm.test_simhash import (
    find_near_duplicate_pairs,
    find_connected_components,
    reference_fingerprint,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def apply_stages(spark, docs, sample_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sample_dir).checkpoint()
    return docs


def test_sample_corpus_end_to_end(spark, sample_dir, tmp_path):
    shards = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    docs_by_id = {doc["doc_id"]: doc for doc in read_table(sample_dir, "documents")}
    stage_outputs = [
        pq.read_table(tmp_path / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        doc == docs_by_id[doc["doc_id"]] for docs in stage_outputs for doc in docs
    )
    high_quality, deduplicated, decontaminated, mixed = (
        Counter(doc["doc_id"] for doc in docs) for docs in stage_outputs
    )

    labels = read_table(sample_dir, "labels")
    assert sum(
        (label["doc_id"] in high_quality) != label["quality"] for label in labels
    ) <= 0.01 * len(labels)

    fingerprints = {
        doc_id: reference_fingerprint(docs_by_id[doc_id]["text"])
        for doc_id in high_quality
    }
    assert (
        deduplicated
        == Counter(
            set(
                find_connected_components(
                    fingerprints, find_near_duplicate_pairs(fingerprints, 3)
                ).values()
            )
        )
        < high_quality
    )

    def extract_ngrams(text):
        words = reference_tokenize(text)
        return {tuple(words[i : i + 10]) for i in range(len(words) - 9)}

    benchmark_ngrams = set().union(
        *[extract_ngrams(item["text"]) for item in read_table(sample_dir, "benchmark")]
    )
    assert (
        decontaminated
        == Counter(
            doc_id
            for doc_id in deduplicated
            if not extract_ngrams(docs_by_id[doc_id]["text"]) & benchmark_ngrams
        )
        < deduplicated
    )

    def count_words(doc_counts):
        return sum(
            n * len(docs_by_id[doc_id]["text"].split())
            for doc_id, n in doc_counts.items()
        )

    assert mixed.keys() < decontaminated.keys() and 1 < max(mixed.values()) <= 3
    assert count_words(mixed) == pytest.approx(count_words(decontaminated), rel=0.05)
    assert (
        Counter(
            doc_id for doc_id, _ in collect_sorted_tuples(shards, "doc_id", "shard")
        )
        == mixed
    )
    assert len(list(tmp_path.glob("sharding/shard=*"))) == 64


def test_all_stages_handle_edge_cases_and_conflicting_columns(spark, sample_dir):
    high_quality_ids = {
        label["doc_id"]
        for label in read_table(sample_dir, "labels")
        if label["quality"]
    }
    texts = sorted(
        {
            doc["text"]
            for doc in read_table(sample_dir, "documents")
            if doc["doc_id"] in high_quality_ids
        },
        key=len,
    )
    items = [tuple(item.values()) for item in read_table(sample_dir, "benchmark")]
    a, b, c, *_ = (
        text for text in texts[100:120] if not reference_contamination(text, items)[-1]
    )
    contaminated_text = f"{c}\n{items[0][1]}"
    rows = [
        (2, a),
        (2, a),
        (3, a),
        (None, "\n".join([b] * 2000)),
        (4, contaminated_text),
        (5, None),
        (6, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(*row, None, None, None) for row in rows], SCHEMA)
    )
    shards = apply_stages(spark, docs, sample_dir)
    assert_columns_pass_through(shards, but=["shard"])
    assert collect_sorted_tuples(shards, "doc_id") == [(2,), (None,)]


def test_all_stages_handle_empty_input(spark, sample_dir):
    docs = documents(spark, [], SCHEMA)
    shards = apply_stages(spark, docs, sample_dir)
    assert shards.columns == [*docs.columns, "shard"] and shards.collect() == []
