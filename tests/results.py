"""SQL assertions for query results that cannot be reproduced in SQL."""

from functools import partial

import pytest

from loadloom.plans.evaluation_sql import PAIRS_CTE
from loadloom.plans.shared_sql import CLEAN_CTE, ROW_FOLDS_CTE
from tests.support import assert_same_rows, run_sql


def of(query):
    """Parametrize a test so that its ``result`` fixture holds the output of ``query``."""
    return pytest.mark.parametrize("query", [query])


class QueryResult:
    """Query output, registered as the SQL table ``result`` alongside the input tables."""

    def __init__(self, table, data_dir):
        self.table = table
        self._run = partial(run_sql, data_dir=data_dir, result=table)

    def sql(self, statement):
        return self._run(
            f"WITH {CLEAN_CTE}, {PAIRS_CTE}, {ROW_FOLDS_CTE} FROM ({statement})"
        )

    def value(self, statement):
        (value,) = self.sql(statement).column(0).to_pylist()
        return value

    def assert_same(self, actual_sql, expected_sql):
        assert_same_rows(self.sql(actual_sql), self.sql(expected_sql))

    def assert_all(self, condition, source="result"):
        assert self.value(f"SELECT bool_and(({condition}) IS TRUE) FROM {source}")

    def assert_ranked_by(self, order_by):
        self.assert_all(
            "rank_no = place",
            f"(SELECT *, row_number() OVER (ORDER BY {order_by}) AS place FROM result)",
        )
