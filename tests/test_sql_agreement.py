"""Check that each job with a reference SQL statement matches its columns, types and rows."""

import pyarrow as pa
import pytest

from ratebook.catalog import discover_jobs, load_sql_statements
from tests.compare import (
    assert_no_slow_operator,
    assert_same_rows,
    assert_scalable_plan,
    run_sql,
)

JOBS = discover_jobs()
STATEMENTS = load_sql_statements()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, data_dir, written, name):
    result_df = JOBS[name](spark, data_dir)
    actual = result_df.toArrow()
    expected = run_sql(data_dir, STATEMENTS[name])

    assert _column_types(actual) == _column_types(expected)
    assert expected.num_rows > 0
    assert_same_rows(
        actual,
        expected,
        tolerance=2e-7 if pa.float32() in expected.schema.types else 1e-9,
    )
    assert_scalable_plan(result_df)
    for written_df in written:
        assert_no_slow_operator(written_df)
