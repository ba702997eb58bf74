"""Test multi-index traversal against a sorted grid, and deduplication and recall against brute force."""

import numpy as np
import pytest

from ratebook.llm import embedding_dedup
from ratebook.llm.embedding_dedup import measure_recall, near_duplicates
from ratebook.llm.multi_index import fit_multi_index, normalise
from ratebook.llm.tiles import by_tile
from tests.compare import assert_same_rows
from tests.llm.corpora import connected_components, with_conflicting_columns


def _make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    )


def _rotate_vectors(vectors: np.ndarray, cosines: np.ndarray, rng) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalise(noise - vectors * (noise * vectors).sum(1, keepdims=True))
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def _brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (normalise(vectors) @ normalise(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()) - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]


def test_traversal_visits_each_cell_once_in_distance_order():
    sample = normalise(np.random.default_rng(7).normal(size=(500, 9)))
    index = fit_multi_index(sample, centroids=6, cosine=0.93, target_recall=0.95)
    grid = np.array(
        [
            np.concatenate([first, second])
            for first in index.first
            for second in index.second
        ]
    )

    visited = np.column_stack(list(index.traverse(sample, 99)))

    assert np.array_equal(
        visited, np.argsort(np.linalg.norm(sample[:, None] - grid, axis=2))
    )
    assert 1 < index.probes < len(grid) / 2


@pytest.mark.parametrize(
    "settings", [{"target_recall": 1, "slice_rows": 60}, {"slice_rows": 25}]
)
def test_dense_clusters_and_duplicates_match_brute_force_for_any_tiling(
    spark, settings
):
    rng = np.random.default_rng(8)
    base_vectors = normalise(rng.normal(size=(120, 32)))
    cluster = _rotate_vectors(base_vectors[[0] * 150], rng.uniform(0.995, 1, 150), rng)
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                cluster,
                cluster[:20],
                base_vectors[[1] * 40],
                3 * base_vectors[2:30],
            ]
        )
    )
    labels = rng.choice(2, len(vectors), p=[0.8, 0.2])
    rows = list(zip(range(len(vectors)), labels.tolist(), vectors.tolist()))

    assert_same_rows(
        near_duplicates(_make_embeddings_df(spark, rows), **settings),
        _brute_force_dedup(vectors, labels),
    )


def test_cluster_core_and_border_points_match_brute_force(spark):
    rng = np.random.default_rng(20)
    centre = normalise(rng.normal(size=(1, 8)))
    cosines = np.concatenate([rng.uniform(0.999, 1, 150), rng.uniform(0.85, 1, 100)])
    vectors = _rotate_vectors(centre[[0] * 250], cosines, rng) * 10.0 ** rng.choice(
        [-170, 0, 0, 0, 0, 3, 170], (250, 1)
    )
    embeddings_df = _make_embeddings_df(
        spark, [(n, 0, vector) for n, vector in enumerate(vectors.tolist())]
    )

    assert_same_rows(
        near_duplicates(embeddings_df, target_recall=1, slice_rows=40),
        _brute_force_dedup(vectors, np.zeros(250)),
    )


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    embedding_expr = "TRANSFORM(SEQUENCE(1, 32), axis -> IF(id % 3 = 0, 1, 0) + HASH(id, axis) / 1e11) AS embedding"
    captured_dfs = []
    monkeypatch.setattr(
        embedding_dedup,
        "by_tile",
        lambda df, keys: captured_dfs.append(df) or by_tile(df, keys),
    )

    result_df = near_duplicates(
        spark.range(15_000).selectExpr("id AS vec_id", "0 AS label", embedding_expr)
    )

    assert_same_rows(
        result_df.filter("n_links > 0").groupBy("n_links", "component_id").count(),
        [(4_999, 0, 5_000)],
    )
    assert captured_dfs[0].filter("node % 3 = 0 AND NOT is_guest").isEmpty()


def test_each_embedding_dimension_is_partitioned_into_its_own_cells(spark, monkeypatch):
    rng, captured_dfs = np.random.default_rng(21), []
    monkeypatch.setattr(
        embedding_dedup,
        "by_tile",
        lambda df, keys: captured_dfs.append(df) or by_tile(df, keys),
    )
    base_vectors = [
        vector
        for count, dim in ((400, 48), (300, 32))
        for vector in rng.normal(size=(count, dim))
    ]
    rows = [(n, 0, (base_vectors[n // 2] * (1 + n % 2)).tolist()) for n in range(1_400)]

    result_df = near_duplicates(_make_embeddings_df(spark, rows))

    assert_same_rows(result_df, [(n, 1, n - n % 2, n % 2 == 0) for n in range(1_400)])
    cell_counts = dict(
        captured_dfs[0]
        .select("width", "cell")
        .distinct()
        .groupBy("width")
        .count()
        .collect()
    )
    assert cell_counts[48] > 10 and cell_counts[32] > 10


def test_pairs_near_threshold_have_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(9)
    base_vectors = normalise(rng.normal(size=(2_000, 64)))
    cosines = rng.uniform(0.92, 0.94, 2_000)
    vectors = np.vstack([base_vectors, _rotate_vectors(base_vectors, cosines, rng)])
    embeddings_df = _make_embeddings_df(
        spark, [(n, 0, vector) for n, vector in enumerate(vectors.tolist())]
    )

    matched_ids = [
        row.component_id
        for row in near_duplicates(embeddings_df, cell_rows=16)
        .filter("NOT kept")
        .collect()
    ]

    recall = len(matched_ids) / np.count_nonzero(cosines >= 0.93)
    assert cosines[matched_ids].min() >= 0.93 and recall > 0.97
    assert measure_recall(embeddings_df, cell_rows=16) == pytest.approx(recall)


def test_transitive_matches_form_one_component_and_edge_case_vectors_stay_unmatched(
    spark,
):
    chain_rows = [
        (n, 1, [np.cos(0.3 * n).item(), np.sin(0.3 * n).item()]) for n in range(6)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    unmatched_rows = [
        (10 + n, 1, vector) for n, vector in enumerate(invalid_vectors * 2)
    ]
    unmatched_rows += [
        (30, None, [1.0, 0.0]),
        (31, None, [1.0, 0.0]),
        (32, 2, [1.0, 0.0]),
        (None, 1, [1.0, 0.0]),
    ]
    other_dim_rows = [
        (40, 1, [1e200, 0.0, 0.0]),
        (41, 1, [1e-200, 0.0, 0.0]),
        (41, 1, [1e-200, 0.0, 0.0]),
    ]

    result_df = near_duplicates(
        _make_embeddings_df(spark, chain_rows + unmatched_rows + other_dim_rows)
    )

    expected = [(n, 1 if n in (0, 5) else 2, 0, n == 0) for n in range(6)]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _, _ in unmatched_rows]
    assert_same_rows(
        result_df,
        [*expected, (40, 2, 40, True), (41, 2, 40, False), (41, 2, 40, False)],
    )
