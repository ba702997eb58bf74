"""Iterative proportional fitting of many sparse two-way tables, of any size."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from ratebook.operators.joins import Lookup, null_safe_join
from ratebook.workspace import checkpoint, materialize, get_partition_count

CELLS_PER_TASK = 500_000


def _fit_small_tables(
    cells: DataFrame,
    table_key: list[str],
    row_key: list[str],
    column_key: list[str],
    iterations: int,
    num_buckets: int,
) -> DataFrame:
    """Hash small tables into buckets and fit all tables in a bucket together in one task."""

    def fit_bucket(bucket: pd.DataFrame) -> pd.DataFrame:
        table_ids, row_ids, column_ids = (
            bucket.groupby(key, dropna=False).ngroup().to_numpy()
            for key in (table_key, row_key, column_key)
        )

        def sum_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.bincount(group_ids, values)[group_ids]

        fitted = bucket["value"].to_numpy(float)
        column_target = bucket["column_target"].to_numpy(float)
        table_target = sum_by_group(
            table_ids, column_target / np.bincount(column_ids)[column_ids]
        )
        row_target = (
            sum_by_group(row_ids, fitted)
            / sum_by_group(table_ids, fitted)
            * table_target
        )
        for _ in range(iterations):
            fitted = fitted * row_target / sum_by_group(row_ids, fitted)
            fitted = fitted * column_target / sum_by_group(column_ids, fitted)
        return bucket.drop(columns="bucket").assign(fitted=fitted)

    schema = cells.withColumn("fitted", lit(0.0)).schema
    bucketed = cells.withColumn("bucket", pmod(xxhash64(*table_key), lit(num_buckets)))
    return bucketed.groupBy("bucket").applyInPandas(fit_bucket, schema)


def _fit_large_tables(
    cells: DataFrame, row_key: list[str], column_key: list[str], iterations: int
) -> DataFrame:
    """Fit large tables by repartitioning once on ``row_key``, so that each iteration shuffles only column sums.

    The original row sums serve as row targets, because the next column step cancels any table-wide scale factor.
    """
    row_window = Window.partitionBy(*row_key)
    row_factor = F.sum("value").over(row_window) / F.sum(
        expr("value * column_factor")
    ).over(row_window)

    def compute_column_factors(scaled: DataFrame) -> Lookup:
        column_factor = expr(
            "MAX(column_target) / SUM(value * row_factor) AS column_factor"
        )
        return Lookup(
            checkpoint(scaled.groupBy(*column_key).agg(column_factor)), column_key
        )

    partitioned = (
        cells.repartition(get_partition_count(cells.sparkSession), *row_key)
        .sortWithinPartitions(*row_key)
        .persist()
    )
    try:
        scaled = partitioned.withColumn("row_factor", lit(1.0))
        for _ in range(iterations - 1):
            scaled = (
                compute_column_factors(scaled)
                .join(partitioned)
                .select(*cells.columns, row_factor.alias("row_factor"))
            )
        fitted = compute_column_factors(scaled).join(scaled)
        return materialize(
            fitted.select(
                *cells.columns, expr("value * row_factor * column_factor AS fitted")
            ),
            "fitted",
        )
    finally:
        partitioned.unpersist()


def fit_margins(
    cells: DataFrame,
    table_key: Sequence[str],
    row: str,
    column: str,
    iterations: int,
    cells_per_task: int = CELLS_PER_TASK,
) -> DataFrame:
    """Add a ``fitted`` column to ``cells``, which must have a positive ``value`` and ``column_target``.

    Each iteration scales every row to its original share of the table's target, then every column to its
    ``column_target``. Tables with more than ``cells_per_task`` cells are distributed across multiple tasks.
    """
    table_columns = list(table_key)
    row_key = [*table_key, row]
    column_key = [*table_key, column]
    cells = materialize(cells, "cells")
    table_sizes = cells.groupBy(*table_columns).count()
    total_cells, max_table_cells = table_sizes.selectExpr(
        "COALESCE(SUM(count), 0)", "COALESCE(MAX(count), 0)"
    ).first()
    num_buckets = max(
        get_partition_count(cells.sparkSession), math.ceil(total_cells / cells_per_task)
    )
    if max_table_cells <= cells_per_task:
        return _fit_small_tables(
            cells, table_columns, row_key, column_key, iterations, num_buckets
        )

    large_tables = materialize(
        table_sizes.where(col("count") > cells_per_task).select(*table_columns),
        "large-tables",
    )
    small_cells = null_safe_join(cells, large_tables, table_columns, "left_anti")
    large_cells = null_safe_join(cells, large_tables, table_columns, "left_semi")
    return _fit_small_tables(
        small_cells, table_columns, row_key, column_key, iterations, num_buckets
    ).unionByName(_fit_large_tables(large_cells, row_key, column_key, iterations))
