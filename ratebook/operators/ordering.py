"""Ordered window functions for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lead,
    rank,
    spark_partition_id,
    xxhash64,
)

from ratebook.operators.joins import null_safe_join
from ratebook.workspace import checkpoint, get_partition_count

ROWS_PER_TASK = 50_000
# Any group outside the largest 1,000 holds less than 1/1,000 of the rows and needs no splitting.
MAX_SPLIT_GROUPS = 1_000


def _scan_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    weight: str,
    lead_sql: str,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {
            "rank": rank().over(window).cast("long"),
            "running_total": F.sum(expr(weight)).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "following": lead(expr(lead_sql)).over(window),
        }
    )


def _merge_segments(
    scanned: DataFrame, keys: Sequence[str], weight: str, lead_sql: str
) -> DataFrame:
    """Convert per-segment window results to per-group results by adding offsets and filling boundary lead values."""
    segment_key = [*keys, "segment"]
    segment_window = Window.partitionBy(*keys).orderBy("segment")
    preceding_window = segment_window.rowsBetween(Window.unboundedPreceding, -1)
    segment_offsets = (
        scanned.groupBy(*segment_key)
        .agg(
            expr("COUNT(*) AS size"),
            expr(f"SUM({weight}) AS total"),
            expr(f"MIN_BY({lead_sql}, rank) AS head"),
        )
        .select(
            *segment_key,
            F.sum("size").over(preceding_window).alias("rows_before"),
            F.sum("total").over(preceding_window).alias("total_before"),
            lead("head").over(segment_window).alias("next_head"),
        )
    )
    adjusted_columns = {
        "rank": expr("rank + COALESCE(rows_before, 0)"),
        "running_total": expr("running_total + COALESCE(total_before, 0)"),
        "following": coalesce("following", "next_head"),
    }
    merged = null_safe_join(scanned, segment_offsets, segment_key).withColumns(
        adjusted_columns
    )
    return merged.drop("segment", "rows_before", "total_before", "next_head")


def add_rank_and_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    weight: str = "1",
    lead_columns: Sequence[str] = (),
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add three window columns, partitioned by ``keys`` and sorted by ``order``.

    ``rank`` is the SQL rank, ``running_total`` sums the non-null SQL expression ``weight`` up to and including
    the current row, and ``following`` is a struct of the next row's ``lead_columns``, or null for the last row.

    Small groups use a regular window. Groups of more than ``rows_per_task`` rows are range-partitioned into
    segments that are processed in parallel and then merged, giving the same result.
    ``df`` is read more than once, so checkpoint it if it is expensive to compute.
    """
    lead_sql = f"STRUCT({', '.join(lead_columns) or 'TRUE'})"
    group_hash = xxhash64(*keys)
    large_group_sizes = (
        df.groupBy(group_hash).count().filter(col("count") > rows_per_task)
    )
    large_groups = [
        row[0]
        for row in large_group_sizes.orderBy(desc("count")).take(MAX_SPLIT_GROUPS)
    ]
    if not large_groups:
        return _scan_window(df, keys, order, weight, lead_sql)

    is_large = group_hash.isin(large_groups)
    partitioned = df.filter(is_large).repartitionByRange(
        get_partition_count(df.sparkSession), *keys, *order
    )
    # Range bounds are sampled, so checkpoint to keep the segments consistent across both reads.
    segments = checkpoint(partitioned.withColumn("segment", spark_partition_id()))
    merged = _merge_segments(
        _scan_window(segments, [*keys, "segment"], order, weight, lead_sql),
        keys,
        weight,
        lead_sql,
    )
    return _scan_window(
        df.filter(~is_large), keys, order, weight, lead_sql
    ).unionByName(merged)
