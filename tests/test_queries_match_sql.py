"""Tests that each query with a reference SQL statement returns the same rows as that statement."""

import importlib
import pkgutil

import pytest

from loadloom import plans
from tests.support import (
    TINY_LIMITS,
    assert_same_rows,
    run_selected,
    run_sql,
    with_limits,
)


def _discover_queries_with_sql():
    """Yield ``(query, sql)`` for each ``plans.<topic>.<query>`` with a matching ``plans.<topic>_sql.<QUERY>``."""
    topics = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    for topic in sorted(name for name in topics if f"{name}_sql" in topics):
        queries = importlib.import_module(f"loadloom.plans.{topic}")
        for name, sql in vars(
            importlib.import_module(f"loadloom.plans.{topic}_sql")
        ).items():
            query = getattr(queries, name.lower(), None)
            if (
                name.isupper()
                and not name.startswith("_")
                and getattr(query, "__module__", None) == queries.__name__
            ):
                yield query, sql


STATEMENTS = dict(_discover_queries_with_sql())
parametrize_queries = pytest.mark.parametrize("query", STATEMENTS)


@pytest.fixture(scope="module")
def sample_results(request, spark, medium_data):
    return run_selected(request, spark, medium_data)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_data):
    with with_limits(spark, TINY_LIMITS):
        return run_selected(request, spark, awkward_data)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_data):
    return run_selected(request, spark, empty_data)


@parametrize_queries
def test_matches_sql_on_sample_data(sample_results, medium_data, query):
    expected = run_sql(STATEMENTS[query], medium_data)
    assert expected.num_rows > 0
    assert_same_rows(sample_results[query].result(), expected)


@parametrize_queries
def test_matches_sql_on_edge_cases_with_large_groups_split(
    awkward_results, awkward_data, query
):
    expected = run_sql(STATEMENTS[query], awkward_data)
    assert expected.num_rows > 0
    assert_same_rows(awkward_results[query].result(), expected)


@parametrize_queries
def test_matches_sql_on_empty_tables(empty_results, empty_data, query):
    assert_same_rows(
        empty_results[query].result(), run_sql(STATEMENTS[query], empty_data)
    )
