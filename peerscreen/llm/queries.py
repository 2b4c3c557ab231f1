"""Predefined corpus queries. Each takes a SparkSession and a directory of tables stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
)

from peerscreen.llm.block_search import BlockIndex, quantize
from peerscreen.llm.decontamination import measure_contamination
from peerscreen.llm.language_id import LanguageIdentifier
from peerscreen.llm.line_dedup import deduplicate_lines
from peerscreen.llm.line_quality import THRESHOLD, QualityModel
from peerscreen.llm.mixing import Recipe, plan_mix
from peerscreen.llm.reputation import HostReputation, is_mostly_prose
from peerscreen.llm.sharding import ShardLayout, write_shards
from peerscreen.llm.simhash import find_near_duplicate_groups
from peerscreen.llm.tables import read_table
from peerscreen.llm.text import text_or_empty
from peerscreen.llm.token_lengths import LengthHistogram
from peerscreen.llm.urls import ALLOW, BLOCK, UrlRule
from peerscreen.llm.vocabularies import get_default_vocabulary_path
from peerscreen.runtime import new_workspace_path

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
MIX_CONFIG = Recipe(weights=(1, 2, 3), budget=1.0, max_epochs=3)
SHARD_LAYOUT = ShardLayout(range(64))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the estimated fraction of prose pages on its host."""
    pages = read_table(spark, data_dir, "pages")
    reputation = HostReputation.fit(
        pages.select("url", is_mostly_prose(col("html")).alias("good"))
    )
    verdicts = reputation.judge(pages.select("page_id", "url"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "good_share", "good_share_bound"
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each observed token length, return the document count, quantile and coverage at that context length."""
    return LengthHistogram.of_documents(
        read_table(spark, data_dir, "documents"), get_default_vocabulary_path()
    ).report()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every twentieth embedding, by inner product after quantizing to 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return BlockIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's number of words covered by benchmark 10-grams, and a digest of the matching item ids."""
    contamination = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", "n_items", digest, "contaminated"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 1, 2, 3 in name order."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the line quality model on the labelled documents, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return QualityModel.fit(read_table(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score in [0, 1] and predicted label. One fifth of the labels are held out."""
    score = fit_quality_model(spark, data_dir).score(col("text")).alias("score")
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), score
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate connected component."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag outliers for that language. One third is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    identifier = LanguageIdentifier.fit(docs.filter(~held_out))
    return identifier.identify(
        docs.select("doc_id", held_out.alias("held_out"), "text")
    ).drop("text")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's number of lines duplicated from earlier documents, and a digest of the remaining text."""
    deduplicated = deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 64 shards, then read them back and return each document's shard, size and checksum."""
    sharded = write_shards(
        read_table(spark, data_dir, "documents"),
        SHARD_LAYOUT,
        new_workspace_path(spark, "shards"),
    )
    text = text_or_empty(col("text"))
    n_bytes = octet_length(text).cast("long")
    return sharded.select(
        "doc_id",
        "shard",
        n_bytes.alias("n_bytes"),
        crc32(text.cast("binary")).alias("text_crc32"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


QUERIES = {
    query.__name__: query
    for query in (
        url_verdicts,
        token_length_histogram,
        nearest_embeddings,
        benchmark_contamination,
        source_mix,
        document_quality,
        simhash_groups,
        document_language,
        repeated_lines,
        document_shards,
    )
}
