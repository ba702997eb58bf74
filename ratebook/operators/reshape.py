"""Helpers for unioning DataFrames and unpivoting from wide to long format."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ratebook.errors import MissingColumnError
from ratebook.functions.wide import literal_sql


def require_columns(df: DataFrame, required: Sequence[str], source: str) -> DataFrame:
    """Select the ``required`` columns case-insensitively, raising an error that lists any missing from ``source``."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{source} lacks the columns {', '.join(missing)}")
    return df.selectExpr(*(f"`{name}` AS `{name}`" for name in required))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_by_position(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by position and keeping the first DataFrame's column names."""
    return reduce(lambda acc, df: acc.union(df), dfs)


def to_long(
    df: DataFrame,
    id_columns: Sequence[str],
    label_column: str,
    labels: Iterable[str | int | None],
    values: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Unpivot to one row per input row and label, keeping null values.

    ``values`` maps each output column to its source columns (or SQL expressions), in the
    order of ``labels``. Unlike ``DataFrame.unpivot``, this unpivots several measures at once,
    so jobs can join and aggregate in wide format and expand the row count only in the final step.
    """
    stack_rows = [
        ", ".join(fields)
        for fields in zip(map(literal_sql, labels), *values.values(), strict=True)
    ]
    return df.select(
        *id_columns,
        expr(f"STACK({len(stack_rows)}, {', '.join(stack_rows)})").alias(
            label_column, *values
        ),
    )
