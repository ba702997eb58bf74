"""Reachability algorithms for graphs of unknown depth, using a logarithmic number of joins."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from ratebook.operators.joins import null_safe_join
from ratebook.workspace import checkpoint


def find_paths_to_root(nodes: DataFrame) -> DataFrame:
    """Return each node's ``path``: the node followed by its ancestors, nearest first.

    ``nodes`` must have unique rows of ``node`` and ``parent``. A path ends at a parent that is null, missing from
    ``nodes``, or already on the path (a cycle). Uses pointer jumping: each self-join doubles the path length.
    """
    paths = nodes.selectExpr("node", "ARRAY(node) AS path", "parent AS next")
    while True:
        ancestor_paths = paths.selectExpr(
            "node AS next", "path AS onward", "next AS beyond"
        )
        paths = checkpoint(
            paths.join(ancestor_paths, "next", "left").selectExpr(
                "node",
                "COALESCE(ARRAY_UNION(path, onward), path) AS path",
                "IF(ARRAYS_OVERLAP(path, onward), NULL, beyond) AS next",
            )
        )
        if paths.filter("next IS NOT NULL").isEmpty():
            return paths.drop("next")


def _find_local_components(edges: list[tuple]) -> dict:
    """Map each node of a small edge list to the smallest node in its component, using union-find."""
    parent = {node: node for edge in edges for node in edge}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract each batch's edges into stars, shortening chains before any shuffle while preserving connectivity."""
    for batch in batches:
        endpoints = [
            [
                tuple(n.values()) if isinstance(n, dict) else n
                for n in column.to_pylist()
            ]
            for column in batch.columns
        ]
        star_edges = [
            {"high": node, "low": root}
            for node, root in _find_local_components(list(zip(*endpoints))).items()
            if node != root
        ]
        yield pa.RecordBatch.from_pylist(star_edges, batch.schema)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return null_safe_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "COALESCE(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = null_safe_join(edges, min_neighbours, ["high"])
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("STACK(2, high, TRUE, low, FALSE) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg(expr("ANY(is_leaf) AND COUNT(*) > 1 AS is_open"))
        .filter("is_open")
        .isEmpty()
    )


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``: the smallest node reachable through ``links`` (``one``, ``other``).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The number of edges never grows, and adjacency lists are never collected.
    """
    edges = links.selectExpr(
        "GREATEST(one, other) AS high", "LEAST(one, other) AS low"
    ).filter("high <> low")
    edges = checkpoint(edges.mapInArrow(_contract_local_edges, edges.schema))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    labels = edges.selectExpr("high AS node", "low AS component")
    return null_safe_join(nodes, labels, ["node"], "left").withColumn(
        "component", coalesce("component", "node")
    )
