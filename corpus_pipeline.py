"""From raw documents to training shards: keep good text, drop near duplicates and benchmark leaks, mix, shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents``, ``labels`` and ``benchmark`` as
``<name>.parquet``. All stages pass every column of ``docs`` through unchanged, and the last adds ``shard``.
Empty input produces empty output. See the underlying operators for null and duplicate row handling.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from peerscreen.llm.decontamination import drop_contaminated
from peerscreen.llm.mixing import mix_documents
from peerscreen.llm.queries import SHARD_LAYOUT, MIX_CONFIG, fit_quality_model
from peerscreen.llm.sharding import repartition_by_shard
from peerscreen.llm.simhash import drop_near_duplicates
from peerscreen.llm.tables import read_table
from peerscreen.runtime import build_session, new_workspace_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or empty text."""
    return fit_quality_model(spark, sf_dir).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to 3x) to match each source's target share of words."""
    return mix_documents(docs, MIX_CONFIG)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``shard`` column and repartition by it."""
    return repartition_by_shard(docs, SHARD_LAYOUT)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the sharded output, read back from storage.

    Each stage is materialized to ``<out_dir>/<stage>`` and read by the next, so losing an executor recomputes
    at most part of one stage. The final output is partitioned by shard. ``out_dir`` must be a new directory and
    defaults to a path in the shared workspace.
    """
    out_dir = out_dir or new_workspace_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = f"{out_dir}/{name}"
        result.write.parquet(path, partitionBy="shard" if stage is shard else None)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="a folder with documents, labels and benchmark as <name>.parquet",
    )
    parser.add_argument("out_dir", help="a new folder for the result of each stage")
    args = parser.parse_args()
    shards = run(build_session(), args.data_dir, args.out_dir)
    print(f"{shards.count()} documents in {args.out_dir}/{STAGES[-1][0]}")


if __name__ == "__main__":
    main()
