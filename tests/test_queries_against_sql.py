"""Check that SQL-expressible queries match DuckDB and use scalable plans on sample and edge-case data."""

import importlib
import pkgutil

import pytest

from peerscreen import queries
from peerscreen.queries.catalog import QUERIES
from tests.helpers import (
    NO_COALESCE_CONF,
    NO_BROADCAST_CONF,
    assert_matches_sql,
    assert_plan_scales,
    create_session_with_conf,
    run_checks_concurrently,
)

SQL_BY_QUERY = {
    name.lower(): statement
    for module in pkgutil.iter_modules(queries.__path__)
    if module.name.endswith("_sql")
    for name, statement in vars(
        importlib.import_module(f"{queries.__name__}.{module.name}")
    ).items()
    if name.isupper() and name.lower() in QUERIES
}


def make_sql_parity_check(spark, data_dir):
    return lambda name: assert_matches_sql(
        assert_plan_scales(QUERIES[name](spark, data_dir)), SQL_BY_QUERY[name], data_dir
    )


@pytest.fixture(scope="module")
def on_sample_data(request, spark, sample_dir, plans_checked):
    yield from run_checks_concurrently(
        request, make_sql_parity_check(spark, sample_dir)
    )


@pytest.fixture(scope="module")
def on_awkward_data(request, spark, awkward_dir, plans_checked):
    yield from run_checks_concurrently(
        request,
        make_sql_parity_check(
            create_session_with_conf(spark, NO_COALESCE_CONF), awkward_dir
        ),
    )


@pytest.fixture(scope="module")
def unbroadcast(request, spark, awkward_dir, plans_checked):
    session = create_session_with_conf(spark, NO_BROADCAST_CONF)

    def check_query(name):
        if name in SQL_BY_QUERY:
            make_sql_parity_check(session, awkward_dir)(name)
        else:
            shuffled_df, broadcast_df = (
                assert_plan_scales(QUERIES[name](s, awkward_dir))
                for s in (session, spark)
            )
            assert len(shuffled_df.collect()) == broadcast_df.count() > 0

    yield from run_checks_concurrently(request, check_query)


@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
def test_query_matches_sql_on_sample_data(on_sample_data, name):
    on_sample_data[name].result()


@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
def test_query_matches_sql_on_edge_case_data_with_many_partitions(
    on_awkward_data, name
):
    on_awkward_data[name].result()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_with_broadcast_joins_disabled(unbroadcast, name):
    unbroadcast[name].result()
