"""Expression builders for wide tables.

They take SQL strings, because jobs build dozens of expressions at a time and each Column costs several JVM calls.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit


def literal_sql(value: str | int | None) -> str:
    """Format a value as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "NULL" if value is None else str(value)


def alias_columns(terms: Mapping[str, str]) -> list[Column]:
    """Build aliased columns from a mapping of column name to SQL expression."""
    return [expr(f"{term} AS {name}") for name, term in terms.items()]


def add_up(terms: Iterable[str]) -> Column:
    """Return the row-wise sum of the expressions, or null if any is null."""
    return expr(" + ".join(f"({term})" for term in terms))


def all_of(conditions: Iterable[str]) -> Column:
    """Combine the conditions with AND."""
    return expr(" AND ".join(f"({condition})" for condition in conditions))


def array_of(terms: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return expr(f"ARRAY({', '.join(terms)})")


def constant_array(values: Iterable[str | int]) -> Column:
    """Build an array column from literal values."""
    return array_of(map(literal_sql, values))


def sum_non_null_sql(terms: Iterable[str]) -> str:
    """Return SQL for a row-wise sum that ignores nulls. Like the SUM aggregate, it is null if all inputs are null."""
    terms = list(terms)
    if len(terms) == 1:
        return terms[0]
    total = " + ".join(f"COALESCE({term}, 0)" for term in terms)
    return f"IF(COALESCE({', '.join(terms)}) IS NULL, NULL, {total})"


def sum_non_null(terms: Iterable[str]) -> Column:
    """Return :func:`sum_non_null_sql` as a Column."""
    return expr(sum_non_null_sql(terms))


def sums(columns: Iterable[str]) -> list[Column]:
    """Return a SUM aggregate for each column, aliased to the column's name."""
    return alias_columns({column: f"SUM({column})" for column in columns})


def sum_or_zero(value: Column | str) -> Column:
    """Return a SUM aggregate that defaults to 0 when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def fingerprint(columns: Iterable[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns. Spark's hash skips nulls, so each column's null flag is hashed too."""
    return expr(
        f"XXHASH64({seed}, {', '.join(f'{name}, {name} IS NULL' for name in columns)})"
    )
