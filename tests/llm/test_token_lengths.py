"""Tests that histogram statistics match those of the raw lengths and token counts match the reference tokenizers."""

import base64
import math
import os
import random
from collections import Counter
from fractions import Fraction
from pathlib import Path

import pytest
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql.functions import col

from peerscreen.llm.queries import token_length_histogram
from peerscreen.llm.token_lengths import LengthHistogram
from peerscreen.llm.vocabularies import (
    DEFAULT_VOCABULARY,
    get_default_vocabulary_path,
    token_count,
)
from tests.helpers import assert_rows_equal, read_table
from tests.llm.corpus import documents, generate_prose, with_conflicting_columns

# The published pre-tokenization regex for byte-level BPE rank files.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def get_vocabulary_path(name):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def load_reference_encoder(path):
    if path.suffix == ".model":
        return sentencepiece.SentencePieceProcessor(model_file=str(path)).encode
    if path.suffix == ".json":
        tokenizer = tokenizers.Tokenizer.from_file(str(path))
        tokenizer.encode_special_tokens = True
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "plain", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_sample_histogram_matches_brute_force(spark, sample_dir):
    encode = load_reference_encoder(get_vocabulary_path(DEFAULT_VOCABULARY))
    lengths = [len(encode(doc["text"])) for doc in read_table(sample_dir, "documents")]
    expected = [
        (
            length,
            n_docs,
            sum(n >= length for n in lengths),
            sum(n for n in lengths if n >= length),
            sum(n <= length for n in lengths) / len(lengths),
            sum(n > length for n in lengths),
            sum(min(n, length) for n in lengths),
            len(lengths),
            sum(lengths),
        )
        for length, n_docs in Counter(lengths).items()
    ]
    assert_rows_equal(token_length_histogram(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "name", [DEFAULT_VOCABULARY, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_count_matches_reference_on_edge_cases_and_long_texts(spark, name):
    rng = random.Random(0)
    random_text = "".join(
        rng.choices(
            ["a", "é", "'s", " ", " ", "\n", "\x1c", "\u3000", "7", "?"], k=300_000
        )
    )
    texts = [
        None,
        "",
        " ",
        "<|endoftext|> <s>",
        "日本語 🙂",
        "same",
        "same",
        random_text,
    ]
    encode = load_reference_encoder(get_vocabulary_path(name))
    n_tokens = token_count(spark, col("text"), str(get_vocabulary_path(name)))
    result_df = documents(spark, enumerate(texts)).select("doc_id", n_tokens)
    assert_rows_equal(
        result_df,
        [(doc_id, len(encode(text or ""))) for doc_id, text in enumerate(texts)],
    )


def test_counts_tokens_in_very_long_whitespace_run(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, generate_prose(0, 1) + " " * 2_000_000 + "a")])
    )
    expected = (
        len(
            load_reference_encoder(get_vocabulary_path(DEFAULT_VOCABULARY))(
                generate_prose(0, 1) + " a"
            )
        )
        + 1_999_999
    )
    assert (
        LengthHistogram.of_documents(docs, get_default_vocabulary_path()).n_tokens
        == expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_quantiles_and_truncated_totals_match_brute_force(spark):
    rng = random.Random(1)
    lengths = sorted(
        [17] * 100 + [3 + int(rng.lognormvariate(3, 1.5)) for _ in range(200)]
    )
    histogram = LengthHistogram.of_lengths(
        spark.createDataFrame([(n,) for n in lengths], "n bigint")
    )
    probabilities = [0, 0.07, 0.25, 0.5, 0.55, 0.999, 1]
    limits = [*range(60), lengths[-1], 10**6]
    ranks = [max(math.ceil(Fraction(str(p)) * len(lengths)), 1) for p in probabilities]
    assert (histogram.n_docs, histogram.n_tokens) == (len(lengths), sum(lengths))
    assert_rows_equal(
        histogram.quantiles(probabilities),
        [(p, lengths[rank - 1]) for p, rank in zip(probabilities, ranks)],
    )
    expected = [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]
    assert_rows_equal(histogram.truncated_totals(limits), expected)


def test_empty_input_has_no_bins(spark):
    histogram = LengthHistogram.of_documents(
        documents(spark, []), get_default_vocabulary_path()
    )
    assert (histogram.n_docs, histogram.n_tokens) == (0, 0)
    assert histogram.report().collect() == histogram.quantiles([0.5]).collect() == []
