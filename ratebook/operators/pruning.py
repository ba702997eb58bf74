"""Pushdown filters that prune files and row groups, for any number of filter values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from ratebook.functions.wide import literal_sql

MAX_RANGES = 16


def build_range_filter(
    df: DataFrame, column: str, max_ranges: int = MAX_RANGES
) -> Column:
    """Build a predicate of at most ``max_ranges`` ranges that covers every string value of ``column`` in ``df``.

    With few distinct values, each gets its own range. With many, adjacent values share one, which keeps the
    predicate small enough to push down to a scan. Nulls never match.
    """
    values = (
        df.select(column).dropna().distinct().repartitionByRange(max_ranges, column)
    )
    bounds = (
        values.groupBy(spark_partition_id()).agg(F.min(column), F.max(column)).collect()
    )
    predicates = [
        f"{column} >= {literal_sql(low)} AND {column} <= {literal_sql(high)}"
        for _, low, high in sorted(bounds)
    ]
    # One null check avoids one per comparison, keeping a wide scan's generated code small enough to be JIT-compiled.
    return col(column).isNotNull() & expr(" OR ".join(predicates) or "FALSE")
