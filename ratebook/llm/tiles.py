"""Partition the pairwise comparisons within arbitrarily large groups into tiles of bounded size.

Each group is hash-partitioned into slices. A tile holds either two slices or one slice that is compared with itself.
``is_guest`` marks probe-only rows ("guests"), which are never compared with each other. The remaining rows ("hosts")
are compared with every other row in the group.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, greatest, least

from ratebook.operators.joins import Lookup
from ratebook.workspace import checkpoint, get_partition_count

TILE_COLUMNS = ["low_slice", "high_slice"]


def with_slice_counts(
    df: DataFrame, keys: Sequence[str], slice_weight: int
) -> DataFrame:
    """Add each group's ``host_slices`` and ``guest_slices`` counts, null if its total ``weight`` fits in one slice."""
    group_weights = df.groupBy(*keys).agg(
        expr("SUM(IF(is_guest, 0, weight)) AS hosts"),
        expr("SUM(IF(is_guest, weight, 0)) AS guests"),
    )
    large_groups = group_weights.filter(f"hosts + guests > {slice_weight}").selectExpr(
        *keys,
        f"CEIL(hosts / {slice_weight}) AS host_slices",
        f"CEIL(guests / {slice_weight}) AS guest_slices",
    )
    return Lookup(checkpoint(large_groups), keys).join(df, "left")


def assign_tiles(
    df: DataFrame, keys: Sequence[str], id_column: str, slice_weight: int
) -> DataFrame:
    """Replicate rows across tiles so each pair in a group, except guest-guest pairs, is compared in exactly one."""
    with_counts = with_slice_counts(df, keys, slice_weight).filter(
        "host_slices IS DISTINCT FROM 0"
    )
    replicated = with_counts.selectExpr(
        *df.columns,
        f"""CASE WHEN host_slices IS NULL THEN 0
                 WHEN is_guest THEN host_slices + PMOD(XXHASH64({id_column}), guest_slices)
                 ELSE PMOD(XXHASH64({id_column}), host_slices) END AS slice""",
        "EXPLODE(SEQUENCE(0, COALESCE(host_slices + IF(is_guest, 0, guest_slices), 1) - 1)) AS partner",
    )
    tile_columns = {
        "low_slice": least("slice", "partner"),
        "high_slice": greatest("slice", "partner"),
    }
    return replicated.withColumns(tile_columns).drop("partner")


def by_tile(tiled: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group rows by tile, repartitioning explicitly because AQE would underestimate a tile's cost from its size."""
    return tiled.repartition(
        get_partition_count(tiled.sparkSession), *keys, *TILE_COLUMNS
    ).groupBy(*keys, *TILE_COLUMNS)


def split_tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left and right sides, and a mask of the pairs to compare in this tile."""
    slices = tile["slice"].to_numpy()
    is_guest = tile["is_guest"].to_numpy()
    low, high = (tile[name][0].as_py() for name in TILE_COLUMNS)
    left = np.flatnonzero((slices == low) & ~is_guest)
    right = np.flatnonzero(slices == high)
    return left, right, (left[:, None] < right) | is_guest[right] | (low != high)
