"""Helpers for building small test inputs and comparing results."""

import csv
import math
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.classic.dataframe import DataFrame

from peerscreen.scaling.joins import BROADCAST_THRESHOLD_KEY
from tests import plain

TEXT = pa.string()
LONG = pa.int64()
DOUBLE = pa.float64()
INSTANT = pa.timestamp("us", "UTC")

_INFO_STRUCT = pa.struct(
    {
        "longName": TEXT,
        **dict.fromkeys(
            ["trailingPE", "forwardPE", "trailingEps", "forwardEps", "priceToBook"],
            DOUBLE,
        ),
        "dividendYield": DOUBLE,
        "marketCap": LONG,
        "exDividendDate": pa.date32(),
        "lastTradeTime": INSTANT,
        "recentCloses": pa.list_(DOUBLE),
        "companyOfficers": pa.list_(pa.struct({"title": TEXT, "totalPay": DOUBLE})),
    }
)
TABLE_SCHEMAS = {
    "listings": dict(row_ord=LONG, company_name=TEXT, asx_code=TEXT, industry=TEXT),
    "listing_lines": dict(
        edition=pa.date32(), file_name=TEXT, line_no=LONG, line_text=TEXT
    ),
    "payload_feed": dict(
        fetch_id=LONG,
        ticker=TEXT,
        fetched_at=INSTANT,
        received_at=INSTANT,
        error_type=TEXT,
        info_json=TEXT,
    ),
    "payload_cache": dict(row_ord=LONG, ticker=TEXT, info_json=TEXT),
    "legacy_cache": dict(row_ord=LONG, ticker=TEXT, info=_INFO_STRUCT),
    "screen_specs": dict(
        spec_id=LONG,
        profile_id=LONG,
        strategy=TEXT,
        top_overall=pa.int32(),
        top_per_industry=pa.int32(),
    ),
    "run_records": dict(run_id=TEXT, record_json=TEXT),
}

# Spark configs that force small tables through the code paths used for large ones.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST_CONF = {
    BROADCAST_THRESHOLD_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def at(hours):
    """Return the timestamp ``hours`` hours after 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def write_table(path, table_name, rows):
    columns = TABLE_SCHEMAS[table_name]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        ),
        path,
    )
    return str(path)


def write_market(folder, **tables):
    """Write all input tables to ``folder`` and return its path. Tables not provided are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            Path(folder) / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(folder)


def read_table(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def listing_files(data_dir):
    """Reconstruct each file's text from the ``listing_lines`` table, keyed by ``<edition>/<file name>``."""
    files = {}
    for line in sorted(
        read_table(data_dir, "listing_lines"), key=lambda line: line["line_no"]
    ):
        name = f"{line['edition']}/{line['file_name']}"
        files[name] = files.get(name, "") + line["line_text"] + "\n"
    return files


def read_csv(folder):
    """Return a report's header and records, parsed with Python's ``csv`` module."""
    parts = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            parts.append(list(csv.reader(file, strict=True)))
    assert all(part[0] == parts[0][0] for part in parts)
    return parts[0][0], [record for part in parts for record in part[1:]]


def read_folder_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def records(frame):
    return frame.toArrow().to_pylist()


def collect_sorted_tuples(frame, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return _sort_rows(
        tuple(row.values()) for row in records(frame.select(*columns or "*"))
    )


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_rows_equal(frame, expected):
    """Assert that the rows match the expected tuples in any order, with a 1e-9 relative tolerance for doubles."""
    actual = collect_sorted_tuples(frame)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_payload_rows_equal(frame, expected):
    """Assert that the rows match a dict keyed by the first column, parsing ``info_json`` as strict JSON."""
    rows = [
        tuple((row | {"info_json": plain.parse_strict_json(row["info_json"])}).values())
        for row in records(frame)
    ]
    assert len(rows) == len(expected)
    for key, *values in rows:
        assert tuple(values) == expected[key], f"{key}: {values} != {expected[key]}"


def assert_matches_sql(frame, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert (
        frame.columns == expected.column_names
    ), f"{frame.columns} != {expected.column_names}"
    assert_rows_equal(frame, [tuple(row.values()) for row in expected.to_pylist()])


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_session_with_conf(spark, values):
    session = spark.newSession()
    for key, value in values.items():
        session.conf.set(key, value)
    return session


def plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def assert_plan_scales(frame):
    """Assert that the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF. Return ``frame``."""
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan := plan(frame)
    ), physical_plan
    return frame


@contextmanager
def before_storing(look_at):
    """Call ``look_at`` on every DataFrame that is checkpointed or written, since the final plan omits their lineage."""
    checkpoint = DataFrame.checkpoint
    write = DataFrame.write.fget

    def wrap_with_hook(method):
        def wrapper(frame):
            look_at(frame)
            return method(frame)

        return wrapper

    with patch.multiple(
        DataFrame,
        checkpoint=wrap_with_hook(checkpoint),
        write=property(wrap_with_hook(write)),
    ):
        yield


def get_shuffle_columns(frame):
    """Return the columns shuffled by each exchange in a plan that has not been executed yet."""

    def collect_exchange_columns(node):
        node_columns = (
            [list(node.schema().fieldNames())] if node.nodeName() == "Exchange" else []
        )
        children = [node.children().apply(n) for n in range(node.children().size())]
        return node_columns + [
            columns for child in children for columns in collect_exchange_columns(child)
        ]

    root = frame._jdf.queryExecution().executedPlan()
    return collect_exchange_columns(
        root.executedPlan() if root.nodeName() == "AdaptiveSparkPlan" else root
    )


def count_shuffled_rows(build_df):
    """Count the rows shuffled to compute ``build_df()``, including its intermediate checkpoints."""

    def sum_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(n))
            for n in range(node.children().size())
        )

    intermediate_dfs = []
    with before_storing(intermediate_dfs.append):
        result_df = build_df()
    result_df.collect()
    return sum(
        sum_shuffle_records(frame._jdf.queryExecution().executedPlan())
        for frame in [*intermediate_dfs, result_df]
    )


def get_largest_partition_fraction(frame):
    sizes = [
        row["count"]
        for row in frame.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def run_checks_concurrently(request, check):
    """Submit ``check(name)`` to a four-thread pool for each selected test that uses the calling fixture.

    Query planning dominates small Spark jobs, so this is several times faster than running them sequentially.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(check, name)
        for name in (test.callspec.params["name"] for test in tests)
    }
    pool.shutdown(cancel_futures=True)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sort_rows(rows):
    def sort_key(row):
        values = [
            float(f"{value:.7g}") if isinstance(value, float) else value
            for value in row
        ]
        return [(value is None, value) for value in values]

    return sorted(rows, key=sort_key)
