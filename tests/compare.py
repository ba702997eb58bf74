"""Helpers for comparing results against DuckDB and plain Python, and for checking query plans."""

import contextlib
import io
import math
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ratebook.catalog import prepend_shared_views
from ratebook.sources.tables import SCHEMAS

MAX_JIT_METHOD_BYTES = 8_000


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def query(data_dir: str, select_sql: str):
    """Run a SELECT against the tables and shared views in DuckDB and return a pandas DataFrame."""
    return run_sql(data_dir, prepend_shared_views(select_sql)).to_pandas()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, including duplicates, in any order. Floats may differ by the relative ``tolerance``."""

    def sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), floats

    def sort_rows(rows) -> list[tuple]:
        return sorted(rows if isinstance(rows, list) else to_tuples(rows), key=sort_key)

    def values_match(left, right) -> bool:
        are_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=tolerance)
            if are_floats
            else left == right
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row == expected_row
            or len(actual_row) == len(expected_row)
            and all(map(values_match, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def physical_plan(rows: DataFrame) -> str:
    """Return the current physical plan. After an action, this is the final adaptive (AQE) plan."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_no_slow_operator(rows: DataFrame) -> None:
    """Assert that the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(rows)
    )


def assert_scalable_plan(rows: DataFrame) -> None:
    """Assert that the executed plan has no slow operator and no generated method too large to JIT-compile."""
    assert_no_slow_operator(rows)
    with contextlib.redirect_stdout(io.StringIO()) as codegen_output:
        rows.explain("codegen")
    method_sizes = map(
        int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output.getvalue())
    )
    assert max(method_sizes, default=0) <= MAX_JIT_METHOD_BYTES
