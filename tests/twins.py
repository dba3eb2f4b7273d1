"""Helpers for comparing Spark query results with reference SQL run on DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pytest

# Floating-point sums depend on summation order. All other columns must match exactly.
INEXACT_COLUMNS = ("allocated_cost", "cost_per_positive")


def run_sql(folder, statement):
    with duckdb.connect() as connection:
        for path in folder.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


@contextmanager
def running(spark, folder, queries):
    """Submit the queries to a thread pool and yield their futures, keyed by name.

    The queries spend most of their time in planning, so several run concurrently.
    """

    def run_query(query):
        return query(spark, str(folder)).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, query) for name, query in queries.items()}
        pool.shutdown(cancel_futures=True)


def assert_same_rows(actual, expected):
    assert actual.column_names == expected.column_names
    schema = pa.schema([(field.name, field.type) for field in actual.schema])
    sort_keys = [(name, "ascending") for name in schema.names]
    actual, expected = (
        table.cast(schema).sort_by(sort_keys) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(
        actual.to_pylist(), expected.to_pylist(), strict=False
    ):
        inexact = {
            name: expected_row[name]
            for name in INEXACT_COLUMNS
            if expected_row.get(name) is not None
        }
        approx_values = {
            name: pytest.approx(value, rel=1e-9) for name, value in inexact.items()
        }
        assert actual_row == {**expected_row, **approx_values}
    assert actual.num_rows == expected.num_rows
