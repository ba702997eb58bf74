"""Find near-duplicate embeddings using inverted multi-index candidates verified by exact cosine similarity.

Each vector is assigned to its nearest cell (its home cell) and also probes nearby cells, where it is compared with the
vectors assigned to them. It probes only cells with a higher id than its own, so each pair is compared at most once and
edges can be counted without being materialized. In an oversized cell, the vectors close to the centre (the core) are
linked by the triangle inequality, so a large cluster of near duplicates is never compared pairwise.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    posexplode,
)
from pyspark.sql.types import StructType

from ratebook.functions.wide import alias_columns
from ratebook.llm.batches import lengths_to_offsets
from ratebook.llm.multi_index import MultiIndex, fit_multi_index, normalise
from ratebook.llm.tiles import by_tile, assign_tiles, split_tile_sides
from ratebook.operators.graphs import connected_components
from ratebook.operators.joins import Lookup, null_safe_join
from ratebook.workspace import checkpoint, materialize

_CELL_KEYS = ["label", "width", "cell"]
_CENTROID_RANGE = (4, 1024)
_SAMPLE_ROWS_PER_CENTROID = 256
_ROWS_PER_CHUNK = 1024
_ROUNDING_MARGIN = 1e-9
_IS_COMPARABLE = """vec_id IS NOT NULL AND label IS NOT NULL AND EXISTS(embedding, x -> x <> 0)
    AND FORALL(embedding, x -> x IS NOT NULL AND ABS(x) < DOUBLE('inf'))"""
_FINGERPRINT = "ARRAY(XXHASH64(label, embedding), XXHASH64(1, embedding, label))"


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return normalise(pc.list_flatten(embeddings).to_numpy().reshape(-1, width))


def _fit_indexes(
    points: DataFrame,
    threshold: float,
    target_recall: float,
    cell_rows: int,
    sample_rows: int,
) -> dict[int, MultiIndex]:
    """Fit one index per embedding dimension. A rare dimension is skipped if each of its labels fits in one cell."""
    label_counts = points.groupBy("label", "width").count()
    width_stats = label_counts.groupBy("width").agg(
        F.max("count").alias("largest"), F.sum("count").alias("rows")
    )
    indexes = {}
    for width, max_label_rows, num_rows in sorted(
        width_stats.collect(), key=lambda row: (-row.largest, row.width)
    ):
        if indexes and max_label_rows <= cell_rows:
            break
        num_centroids = int(
            np.clip(math.ceil(math.sqrt(max_label_rows / cell_rows)), *_CENTROID_RANGE)
        )
        sample_size = min(sample_rows, num_centroids * _SAMPLE_ROWS_PER_CENTROID)
        population = points.filter(f"width = {width}").selectExpr(
            "embedding", "ABS(fingerprint[0] / POW(2, 63)) AS draw"
        )
        sample = (
            population.filter(col("draw") * num_rows < 2 * sample_size)
            .orderBy("draw")
            .limit(sample_size)
            .toArrow()
        )
        indexes[width] = fit_multi_index(
            _to_unit_vectors(sample["embedding"], width),
            num_centroids,
            threshold,
            target_recall,
        )
    return indexes


def _assign_cells(
    indexes: dict[int, MultiIndex], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for width in batch["width"].unique().to_pylist():
            index = indexes.get(width) or MultiIndex.single_cell(width)
            same_width_rows = batch.filter(batch["width"].to_numpy() == width)
            for start in range(0, len(same_width_rows), _ROWS_PER_CHUNK):
                chunk = same_width_rows.slice(start, _ROWS_PER_CHUNK)
                cells = index.nearest_cells(_to_unit_vectors(chunk["embedding"], width))
                is_probed = cells >= cells[:, :1]
                probed_cells = pa.ListArray.from_arrays(
                    lengths_to_offsets(is_probed.sum(1)), cells[is_probed]
                )
                yield chunk.append_column("cells", probed_cells)


def _label_components(size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Label each of ``size`` nodes with the smallest index in its component, given edges from ``one`` to ``other``."""
    roots = np.arange(size)
    while len(one):
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[one] != roots[other]
        one = roots[one[is_unmerged]]
        other = roots[other[is_unmerged]]
    return roots


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched point's neighbour count (including exact duplicates) and smallest connected id in a tile."""
    tile = tile.sort_by("node")
    vectors = _to_unit_vectors(tile["embedding"], tile["width"][0].as_py())
    copy_counts = tile["copies"].to_numpy()
    left, right, pair_mask = split_tile_sides(tile)
    is_home_cell = tile["is_at_home"].to_numpy()
    pair_mask &= is_home_cell[left, None] | is_home_cell[right]
    left_matches, right_matches = np.nonzero(
        pair_mask & (vectors[left] @ vectors[right].T >= threshold)
    )
    src = left[left_matches]
    dst = right[right_matches]
    degrees = (
        np.bincount(src, copy_counts[dst], len(tile))
        + np.bincount(dst, copy_counts[src], len(tile))
    ).astype(np.int64)
    component_ids = tile["node"].take(_label_components(len(tile), src, dst))
    return pa.table(
        {
            "point": tile["point"],
            "one": tile["node"],
            "other": component_ids,
            "links": degrees,
        }
    ).filter(degrees > 0)


def _dot_product_sql(one: str, other: str) -> str:
    return f"AGGREGATE(ZIP_WITH({one}, {other}, (x, y) -> DOUBLE(x) * y), 0D, (total, product) -> total + product)"


def _flag_core_members(
    probes: DataFrame, threshold: float, max_cell_size: int
) -> DataFrame:
    """Add ``in_core``: whether a vector is within half the threshold angle of its cell's centre.

    The flag is null unless the cell has more than ``max_cell_size`` vectors assigned to it. Any centre gives correct
    results. The member with the smallest hash is used, as it most likely belongs to the largest cluster.
    """
    home_rows = probes.filter("is_at_home")
    cell_stats = home_rows.groupBy(_CELL_KEYS).agg(
        count("*").alias("size"), expr("MIN_BY(point, fingerprint[0]) AS point")
    )
    centre_ids = cell_stats.filter(col("size") > max_cell_size).select("point")
    centres = checkpoint(
        home_rows.join(centre_ids, "point", "left_semi").selectExpr(
            *_CELL_KEYS, "embedding AS centre"
        )
    )
    min_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    norm_product = f"SQRT({_dot_product_sql('embedding', 'embedding')}) * SQRT({_dot_product_sql('centre', 'centre')})"
    norms_in_range = " AND ".join(
        f"{_dot_product_sql(name, name)} BETWEEN 1e-100 AND 1e100"
        for name in ("embedding", "centre")
    )
    in_core = f"{norms_in_range} AND {_dot_product_sql('embedding', 'centre')} >= {min_cosine}D * {norm_product}"
    with_centres = Lookup(centres, _CELL_KEYS).join(probes, "left")
    return with_centres.withColumn(
        "in_core", expr(f"IF(centre IS NULL, NULL, {in_core})")
    ).drop("centre", "fingerprint")


def _compute_core_edges(core_members: DataFrame) -> DataFrame:
    """Compute the :func:`_verify_tile` result for each core from aggregates, since all pairs within a core match."""
    aggregations = {
        "in_all": "SUM(copies)",
        "at_home": "SUM(IF(is_at_home, copies, 0))",
        "other": "MIN(node)",
    }
    cell_totals = core_members.groupBy(_CELL_KEYS).agg(*alias_columns(aggregations))
    degree_sql = "IF(is_at_home, in_all - copies, at_home) AS links"
    return null_safe_join(core_members, cell_totals, _CELL_KEYS).selectExpr(
        "point", "node AS one", "other", degree_sql
    )


def _find_edges(
    indexed_points: DataFrame, threshold: float, slice_rows: int
) -> DataFrame:
    """Return rows of a ``point``, its partial neighbour count ``links``, and an edge from ``one`` to ``other``."""
    probes = indexed_points.select(
        "*", posexplode("cells").alias("probe", "cell")
    ).selectExpr(
        *_CELL_KEYS,
        "point",
        "node",
        "copies",
        "fingerprint",
        "embedding",
        "probe = 0 AS is_at_home",
        "1 AS weight",
    )
    probes = _flag_core_members(probes, threshold, slice_rows)
    members = probes.withColumn("is_guest", expr("COALESCE(in_core, NOT is_at_home)"))
    tiles = by_tile(assign_tiles(members, _CELL_KEYS, "point", slice_rows), _CELL_KEYS)
    verified_edges = tiles.applyInArrow(
        lambda tile: _verify_tile(tile, threshold),
        "point long, one long, other long, links long",
    )
    return materialize(
        verified_edges.union(_compute_core_edges(probes.filter("in_core"))),
        "vector-links",
    )


def near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    target_recall: float = 0.99,
    cell_rows: int = 128,
    sample_rows: int = 32_768,
    slice_rows: int = 512,
) -> DataFrame:
    """Cluster rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (its number of matches), ``component_id`` (the smallest
    id in its connected component) and ``kept`` (whether it has that id). There are no false positives. Codebooks with
    about ``cell_rows`` vectors per cell are fitted on at most ``sample_rows`` vectors, and every vector is indexed.
    Enough cells are probed to reach ``target_recall`` for pairs exactly at the threshold; recall is higher for more
    similar pairs. A target of 1 compares all pairs. Exact duplicates are compared once, and oversized cells are
    compared in tiles of two slices of about ``slice_rows`` rows each.

    A row has no matches if its id, label or vector is null, or if the vector is empty, all zeros, or has a null or
    non-finite element. Vectors of different dimensions never match and use separate codebooks. A duplicate row is
    treated like any other exact duplicate. Empty input returns no rows.
    """
    fingerprinted = embeddings.selectExpr(
        "BIGINT(vec_id) AS vec_id",
        "label",
        "embedding",
        f"IF({_IS_COMPARABLE}, {_FINGERPRINT}, NULL) AS fingerprint",
    )
    by_vector = fingerprinted.filter("fingerprint IS NOT NULL").groupBy(
        "fingerprint", "label", "embedding"
    )
    points = by_vector.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    with_ids = points.withColumns(
        {"point": monotonically_increasing_id(), "width": F.size("embedding")}
    )
    points = materialize(with_ids, "distinct-vectors")

    indexes = (
        _fit_indexes(points, threshold, target_recall, cell_rows, sample_rows)
        if target_recall < 1
        else {}
    )
    schema = StructType([*points.schema, *StructType.fromDDL("cells array<long>")])
    indexed_points = materialize(
        points.mapInArrow(partial(_assign_cells, indexes), schema), "indexed-vectors"
    )
    edges = _find_edges(indexed_points, threshold, slice_rows)

    with_degrees = points.join(
        edges.groupBy("point").agg(F.sum("links").alias("links")), "point", "left"
    )
    nodes = with_degrees.selectExpr(
        "fingerprint", "node", "COALESCE(links, 0) + copies - 1 AS n_links"
    )
    nodes = materialize(
        connected_components(nodes.filter("n_links > 0"), edges).drop("node"),
        "linked-vectors",
    )
    return (
        Lookup(nodes, ["fingerprint"])
        .join(fingerprinted.select("vec_id", "fingerprint"), "left")
        .selectExpr(
            "vec_id",
            "COALESCE(n_links, 0) AS n_links",
            "COALESCE(component, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def measure_recall(embeddings: DataFrame, threshold: float = 0.93, **settings) -> float:
    """Return the recall of :func:`near_duplicates` against a tiled all-pairs comparison, or 1 if no pairs match."""
    num_found, num_expected = (
        near_duplicates(embeddings, threshold, **run_settings)
        .agg(F.sum("n_links"))
        .first()[0]
        for run_settings in (settings, {"target_recall": 1})
    )
    return num_found / num_expected if num_expected else 1.0
