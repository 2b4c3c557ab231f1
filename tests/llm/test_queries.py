"""Tests that the exact corpus queries match their reference SQL and that the CLI exposes every query."""

import re

import duckdb
import pyarrow as pa
import pytest

from peerscreen.llm import __main__ as command_line
from peerscreen.llm import queries, queries_sql
from tests.helpers import assert_rows_equal, before_storing, plan, read_table

SQL_BY_QUERY = {
    name.lower(): sql
    for name, sql in vars(queries_sql).items()
    if name.isupper() and not name.startswith("_")
}


@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(SQL_BY_QUERY[name]))
    result_df = getattr(queries, name)(spark, sample_dir)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, [tuple(row.values()) for row in expected.to_pylist()])


@pytest.mark.parametrize(
    "name", ["url_verdicts", "benchmark_contamination", "source_mix", "document_shards"]
)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_dir, tmp_path, monkeypatch, name
):
    plans = []
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    with before_storing(lambda df: plans.append(plan(df))):
        command_line.main(
            [name, "--data", sample_dir, "--out", str(tmp_path / "result.parquet")]
        )
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin", "".join(plans)
    )
    assert read_table(tmp_path, "result")


def test_cli_lists_all_queries(capsys):
    command_line.main([])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        queries.QUERIES
    )
