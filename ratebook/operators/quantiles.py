"""Histogram-based weighted quantiles whose results do not depend on how the input is partitioned."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from ratebook.functions.wide import constant_array
from ratebook.operators.joins import Lookup
from ratebook.workspace import checkpoint

_INITIAL_BINS_PER_DOUBLING = 8
_BINS_PER_REFINEMENT = 4_096


def _build_histogram(df: DataFrame, keys: Sequence[str], bin_sql: str) -> DataFrame:
    bins = df.groupBy(*keys, expr(f"FLOOR({bin_sql}) AS bin"))
    return bins.agg(
        F.sum("weight").alias("inside"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _find_quantile_bins(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each group and percentile, return the bin in which the cumulative weight reaches that percentile."""
    cumulative_weight = F.sum("inside").over(
        Window.partitionBy(*keys, "percentile").orderBy("bin")
    )
    cumulative_bins = bins.withColumn(
        "below", col("below") + cumulative_weight - col("inside")
    )
    target_sql = "DOUBLE(percentile) * total"
    return checkpoint(
        cumulative_bins.filter(
            f"100D * below < {target_sql} AND {target_sql} <= 100D * (below + inside)"
        ).drop("bin")
    )


def weighted_quantiles(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[int], rank_error: float
) -> DataFrame:
    """Return the ``total`` of ``weight`` and a quantile ``estimate`` of ``value`` per group and ``percentile``.

    The estimate is an observed value between the exact quantile and the one ``rank_error`` above it. Values must be
    positive. The bin containing each quantile is refined until its weight is within the error bound or it has a single
    value, which rarely takes more than one extra pass over ``df``. Rows are never sampled or sorted, and only bins
    are shuffled.
    """
    bins = _build_histogram(df, keys, f"LOG2(value) * {_INITIAL_BINS_PER_DOUBLING}")
    bins = bins.withColumns(
        {"total": F.sum("inside").over(Window.partitionBy(*keys)), "below": lit(0)}
    )
    quantile_bins = _find_quantile_bins(
        bins.withColumn("percentile", explode(constant_array(percentiles))), keys
    )
    is_converged = expr(f"low = high OR inside <= {rank_error}D * total")
    converged = quantile_bins.filter(is_converged)
    while not (unconverged := quantile_bins.filter(~is_converged)).isEmpty():
        rows_in_bins = (
            Lookup(unconverged, keys).join(df).filter("value BETWEEN low AND high")
        )
        refined_bin_sql = f"(value - low) / (high - low) * {_BINS_PER_REFINEMENT}"
        quantile_bins = _find_quantile_bins(
            _build_histogram(
                rows_in_bins, [*keys, "percentile", "total", "below"], refined_bin_sql
            ),
            keys,
        )
        converged = converged.unionByName(quantile_bins.filter(is_converged))
    return converged.selectExpr(*keys, "percentile", "total", "high AS estimate")
