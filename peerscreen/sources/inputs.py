"""The input tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "listings": "row_ord bigint, company_name string, asx_code string, industry string",
    "listing_lines": "edition date, file_name string, line_no bigint, line_text string",
    "payload_feed": (
        "fetch_id bigint, ticker string, fetched_at timestamp, received_at timestamp, "
        "error_type string, info_json string"
    ),
    "payload_cache": "row_ord bigint, ticker string, info_json string",
    "screen_specs": (
        "spec_id bigint, profile_id bigint, strategy string, top_overall int, top_per_industry int"
    ),
    "run_records": "run_id string, record_json string",
}


def read_input(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Read a Parquet file or directory using the table's schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


@dataclass(frozen=True)
class DataFolder:
    """A directory that holds each input table as ``<table_name>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, table_name: str) -> str:
        return f"{self.root}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        return read_input(self.spark, table_name, self.path(table_name))
