"""k-nearest-neighbour search by cosine similarity, without an all-pairs comparison.

Vectors are partitioned into Voronoi cells around sampled pivots. Each query vector derives a search radius from
the neighbours in its own cell, then probes only the cells whose boundary is close relative to that radius.
Cells are split into blocks to handle skew, and each block emits only the top matches per query.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    pandas_udf,
    pmod,
    row_number,
    xxhash64,
)

from ratebook.workspace import checkpoint, get_partition_count

BLOCK_ROWS = 2_048
# Limits the size of the pivot array and the per-cell block counts, both of which are broadcast.
MAX_PIVOTS = 65_536
_MAX_MATRIX_ELEMENTS = 2**23
_TOLERANCE = 1e-9


def _row_chunks(num_rows: int, num_columns: int) -> list[slice]:
    """Return row slices that keep a matrix with ``num_columns`` columns within ``_MAX_MATRIX_ELEMENTS``."""
    step = max(1, _MAX_MATRIX_ELEMENTS // num_columns)
    return [slice(start, start + step) for start in range(0, num_rows, step)]


def _sample_pivots(points: DataFrame, num_points: int, block_rows: int) -> np.ndarray:
    """Sample random points as pivots, so that dense regions get smaller cells.

    Targets one pivot per block, but stays near ``sqrt(num_points)`` because every point is compared with every pivot.
    """
    num_pivots = min(
        math.ceil(
            np.clip(
                num_points / block_rows,
                math.sqrt(num_points) / 4,
                math.sqrt(num_points) * 4,
            )
        ),
        MAX_PIVOTS,
    )
    sample_key = pmod(xxhash64("id", lit("pivot")), lit(num_points))
    sampled = (
        points.where(sample_key < 2 * num_pivots + 100)
        .orderBy(sample_key, "id")
        .select("unit")
        .take(num_pivots)
    )
    return np.unique([row.unit for row in sampled], axis=0)


def _count_blocks_per_cell(
    df: DataFrame, output_column: str, block_rows: int
) -> DataFrame:
    return broadcast(
        df.groupBy("cell").agg(
            expr(f"INT(CEIL(COUNT(*) / {block_rows})) AS {output_column}")
        )
    )


def _plan_cell_probes(
    assigned: DataFrame, pivots, k: int, radius_factor: float, block_rows: int
) -> DataFrame:
    """Return the cells each point must probe, with ``floor``, a lower bound on the similarity of its neighbours."""

    def plan_block_probes(block: pd.DataFrame) -> pd.DataFrame:
        unit_vectors = np.stack(block["unit"])
        home_cell = block["cell"].iloc[0]
        lower_bounds = np.full(len(unit_vectors), -np.inf)
        if len(unit_vectors) > k:
            lower_bounds = np.partition(unit_vectors @ unit_vectors.T, -k - 1, axis=1)[
                :, -k - 1
            ]
        search_radii = (
            radius_factor * np.sqrt(np.maximum(2 - 2 * lower_bounds, 0)) + _TOLERANCE
        )
        normals = pivots.value[home_cell] - pivots.value
        normals /= np.maximum(
            np.linalg.norm(normals, axis=1, keepdims=True), _TOLERANCE
        )
        probes = []
        for chunk in _row_chunks(len(unit_vectors), len(normals)):
            rows, cells = np.nonzero(
                unit_vectors[chunk] @ normals.T <= search_radii[chunk, None]
            )
            probes.append(
                block.iloc[chunk]
                .iloc[rows][["id", "unit"]]
                .assign(cell=cells, floor=lower_bounds[chunk][rows])
            )
        return pd.concat(probes)

    return (
        assigned.join(_count_blocks_per_cell(assigned, "blocks", block_rows), "cell")
        .withColumn("block", expr("PMOD(HASH(id), blocks)"))
        .repartition(get_partition_count(assigned.sparkSession), "cell", "block")
        .groupBy("cell", "block")
        .applyInPandas(
            plan_block_probes, "id string, unit array<double>, cell int, floor double"
        )
    )


def _search_cells(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """For each query, return the top ``k`` candidates from every block of the cells it probes."""

    def find_top_matches(
        query_block: pd.DataFrame, candidate_block: pd.DataFrame
    ) -> pd.DataFrame:
        if query_block.empty or candidate_block.empty:
            return pd.DataFrame()
        similarity = np.stack(query_block["unit"]) @ np.stack(candidate_block["unit"]).T
        # Take one extra match because a query may match itself.
        num_matches = min(k + 1, len(candidate_block))
        rows = np.repeat(np.arange(len(query_block)), num_matches)
        columns = np.argpartition(similarity, -num_matches, axis=1)[
            :, -num_matches:
        ].ravel()
        matches = query_block[["id", "floor"]].iloc[rows]
        matches = matches.assign(
            peer=candidate_block["id"].values[columns],
            similarity=similarity[rows, columns],
        )
        is_valid = (matches["id"] != matches["peer"]) & (
            matches["similarity"] >= matches["floor"] - _TOLERANCE
        )
        return matches[is_valid.values].drop(columns="floor")

    block_keys = ["cell", "guest_block", "host_block"]
    query_block_counts = _count_blocks_per_cell(queries, "guest_blocks", block_rows)
    block_counts = checkpoint(
        query_block_counts.join(
            _count_blocks_per_cell(candidates, "host_blocks", block_rows), "cell"
        )
    )

    def group_by_block(df: DataFrame, side: str, other_side: str):
        blocks = df.join(broadcast(block_counts), "cell").withColumns(
            {
                f"{side}_block": expr(f"PMOD(HASH(id), {side}_blocks)"),
                f"{other_side}_block": expr(
                    f"EXPLODE(SEQUENCE(0, {other_side}_blocks - 1))"
                ),
            }
        )
        return blocks.repartition(
            get_partition_count(df.sparkSession), *block_keys
        ).groupBy(*block_keys)

    cogrouped = group_by_block(queries, "guest", "host").cogroup(
        group_by_block(candidates, "host", "guest")
    )
    return cogrouped.applyInPandas(
        find_top_matches, "id string, peer string, similarity double"
    )


def nearest_neighbours(
    vectors: DataFrame, k: int, radius_factor: float = 1.0, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each ``id`` as ``peer``, with their rank and cosine similarity.

    ``vectors`` must have a string ``id`` and a non-zero ``vector``.
    A cell is probed if its boundary lies within ``radius_factor`` times the search radius. At 1 the search is exact.
    A smaller positive value skips most probes with little loss of recall, because in high dimensions a
    neighbour rarely lies directly across a boundary. The returned similarities are exact either way.
    """
    spark = vectors.sparkSession
    points = checkpoint(
        vectors.selectExpr(
            "id",
            "vector",
            "SQRT(AGGREGATE(vector, 0D, (total, x) -> total + POWER(x, 2))) AS length",
        ).selectExpr("id", "TRANSFORM(vector, x -> x / length) AS unit")
    )
    num_points = points.count()
    if num_points == 0:
        return points.selectExpr(
            "id", "id AS peer", "1 AS peer_rank", "1D AS similarity"
        )
    pivots = spark.sparkContext.broadcast(
        _sample_pivots(points, num_points, block_rows)
    )

    @pandas_udf("int")
    def nearest_pivot(column: pd.Series) -> pd.Series:
        unit_vectors = np.stack(column)
        chunks = _row_chunks(len(unit_vectors), len(pivots.value))
        return pd.Series(
            np.concatenate(
                [
                    (unit_vectors[chunk] @ pivots.value.T).argmax(axis=1)
                    for chunk in chunks
                ]
            )
        )

    assigned = checkpoint(points.withColumn("cell", nearest_pivot("unit")))
    queries = checkpoint(
        _plan_cell_probes(assigned, pivots, k, radius_factor, block_rows)
    )
    # Duplicate vectors are interchangeable as neighbours, so keep at most k + 1 of each.
    duplicate_rank = row_number().over(Window.partitionBy("unit").orderBy("id"))
    candidates = assigned.withColumn("copy_no", duplicate_rank).where(
        col("copy_no") <= k + 1
    )
    similarity_window = Window.partitionBy("id").orderBy(desc("similarity"), "peer")
    return (
        _search_cells(queries, candidates, k, block_rows)
        .select(
            "id",
            "peer",
            row_number().over(similarity_window).alias("peer_rank"),
            "similarity",
        )
        .where(col("peer_rank") <= k)
    )
