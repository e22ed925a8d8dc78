"""Helpers for building input tables and comparing results."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from loadloom import limits

_TIMESTAMP_TYPE = pa.timestamp("us")
_NODE_TYPE = pa.struct(
    {
        "feature": pa.string(),
        "threshold": pa.float64(),
        "left_child": pa.int32(),
        "right_child": pa.int32(),
        "missing_left": pa.bool_(),
        "gain": pa.float64(),
        "leaf_value": pa.float64(),
    }
)
_TYPES = {
    "ts": _TIMESTAMP_TYPE,
    "received_at": _TIMESTAMP_TYPE,
    "issued_at": _TIMESTAMP_TYPE,
    "mw": pa.float64(),
    "predicted_mw": pa.float64(),
    "withdrawn": pa.bool_(),
    "nodes": pa.list_(_NODE_TYPE),
    "age": pa.int64(),
    "salary": pa.int64(),
}
_COLUMNS = {
    "load_readings": "reading_id zone_id ts mw received_at",
    "load_files": "file_id zone_id file_name content",
    "load_revisions": "revision_id zone_id ts mw withdrawn",
    "outside_forecasts": "forecast_id provider zone_id ts issued_at predicted_mw",
    "range_requests": "request_id zone_id start_text end_text step",
    "saved_trees": "tree_id zone_id nodes",
    "staff": "staff_id name age salary job",
}

# Limits low enough that a few hundred rows trigger every query plan for oversized groups.
TINY_LIMITS = {
    limits.GROUP_ROWS: 30,
    limits.BROADCAST_ROWS: 2,
    limits.SPARSE_DAY_ROWS: 3,
    limits.PAIRED_FORECASTS: 1,
    limits.SHARD_ROWS: 700,
}


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in _COLUMNS.items():
        schema = pa.schema(
            (
                column,
                _TYPES.get(
                    column, pa.int64() if column.endswith("_id") else pa.string()
                ),
            )
            for column in columns.split()
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(sql, data_dir, **more_tables):
    """Run DuckDB SQL against the tables in ``data_dir`` and any additional Arrow tables."""
    with duckdb.connect() as connection:
        for name in _COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        for name, table in more_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def run_queries(spark, data_dir, queries):
    """Run queries concurrently, since each uses only one core on small data.

    Returns a completed future of an Arrow table per query, so that a failure is raised in that query's test.
    """
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }


def run_selected(request, spark, data_dir):
    """Call :func:`run_queries` on the ``query`` parameters of the selected tests that use the calling fixture."""
    items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    return run_queries(
        spark,
        data_dir,
        reversed(dict.fromkeys(item.callspec.params["query"] for item in items)),
    )


def _sort_rows(table):
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in sort_fields
            if not pa.types.is_nested(field.type)
        ]
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that columns, types and rows match, ignoring row order. Null, NaN and 0 must match exactly."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                tolerance,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), f"values differ in {name}"


@contextmanager
def with_limits(spark, values):
    """Override size limits for the duration of the ``with`` block."""
    try:
        for limit, value in values.items():
            spark.conf.set(limit.setting, value)
        yield
    finally:
        for limit in values:
            spark.conf.unset(limit.setting)


def make_readings_df(spark, rows):
    """Create a DataFrame from ``(reading_id, zone_id, ts, mw)`` rows."""
    schema = pa.schema(
        {
            "reading_id": pa.int64(),
            "zone_id": pa.int64(),
            "ts": _TIMESTAMP_TYPE,
            "mw": pa.float64(),
        }
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
    return spark.createDataFrame(
        table, "reading_id bigint, zone_id bigint, ts timestamp_ntz, mw double"
    )


def collect_column(df, column, order_by="reading_id"):
    """Collect one column into a list, sorted by ``order_by``."""
    return [row[column] for row in df.orderBy(order_by).collect()]


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
