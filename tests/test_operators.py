"""Check that skew-tolerant operators match their naive equivalents and distribute work across tasks."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, lit, rank, spark_partition_id

from ratebook.errors import ConvergenceError
from ratebook.operators import joins
from ratebook.operators.clustering import k_means
from ratebook.operators.graphs import connected_components, find_paths_to_root
from ratebook.operators.joins import (
    Lookup,
    balanced_join,
    count_join_rows,
    null_safe_join,
    count_rows_per_key,
    adaptive_inner_join,
)
from ratebook.operators.neighbours import nearest_neighbours
from ratebook.operators.ordering import add_rank_and_running_total
from ratebook.operators.proportional_fitting import fit_margins
from ratebook.operators.pruning import build_range_filter
from ratebook.operators.quantiles import weighted_quantiles
from ratebook.operators.reshape import to_long
from ratebook.workspace import repartition_small_scan
from tests.compare import assert_same_rows, physical_plan, to_tuples

KEYS = ["a", "b"]


@pytest.fixture(scope="module")
def sides(spark):
    keys = [("x", "y"), ("x", None), (None, "x"), (None, None), ("", "x"), ("z", "z")]
    left = [
        (*key, n % 7)
        for key, size in zip(keys, [90, 40, 3, 2, 60, 0])
        for n in range(size)
    ]
    right = [
        (*key, n % 5)
        for key, size in zip(keys, [30, 1, 80, 2, 0, 50])
        for n in range(size)
    ]
    return (
        spark.createDataFrame(left, "a string, b string, l int"),
        spark.createDataFrame(right, "a string, b string, r int"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_and_lookup_joins_match_null_safe_join(sides, how):
    left, right = sides
    expected = to_tuples(null_safe_join(left, right, KEYS, how))
    small_lookup = Lookup(right, KEYS)
    large_lookup = Lookup(right, KEYS, broadcast_bytes=100)

    assert small_lookup.is_small and not large_lookup.is_small
    assert_same_rows(
        balanced_join(left, right, KEYS, how, pairs_per_slice=20), expected
    )
    assert_same_rows(small_lookup.join(left, how), expected)
    assert_same_rows(large_lookup.join(left, how), expected)


def test_adaptive_join_broadcasts_only_small_side_without_hot_keys(sides):
    left, skewed = sides
    unskewed = skewed.where("a = 'x'")

    for right, threshold, is_shuffled in (
        (unskewed, 10**6, False),
        (unskewed, 100, True),
        (skewed, 10**6, True),
    ):
        joined = adaptive_inner_join(left, right, KEYS, threshold)
        assert ("Exchange hashpartitioning" in physical_plan(joined)) == is_shuffled
        assert_same_rows(joined, null_safe_join(left, right, KEYS))
        assert adaptive_inner_join(left.where("a = ''"), right, KEYS, threshold) is None


def test_gather_by_colocates_each_value_in_few_partitions_without_extra_shuffle(
    spark, sides
):
    left = spark.range(4_000).selectExpr(
        "id AS a", "NULLIF(GREATEST(id % 20, 9), 9) AS b"
    )

    joined = adaptive_inner_join(
        left, left.withColumn("r", col("a")), KEYS, 0, gather_by=["b"]
    )

    above_join, below_join = physical_plan(joined).split("Join", 1)
    assert "Exchange" not in above_join and below_join.count("- Exchange") == 2
    assignments = joined.withColumn("task", spark_partition_id()).toPandas()
    assert (
        len(assignments) == 4_000 and assignments["task"].value_counts().max() < 1_200
    )
    assert len(assignments[["b", "task"]].drop_duplicates()) < 11 + 4
    assert_same_rows(
        balanced_join(*sides, KEYS, pairs_per_slice=20, gather_by=["b"]),
        null_safe_join(*sides, KEYS),
    )


def test_partition_count_scales_with_join_size(sides):
    # 2,984 matched pairs, plus 110 unmatched rows that tasks still have to read.
    assert balanced_join(*sides, KEYS, pairs_per_task=100).rdd.getNumPartitions() == 31


def test_balanced_join_uses_more_partitions_for_wide_rows(spark):
    narrow = spark.range(1_000_000)
    wide = narrow.selectExpr("id", *(f"0 AS cell{i}" for i in range(100)))

    counts = [
        balanced_join(df, spark.range(1), ["id"]).select("id").rdd.getNumPartitions()
        for df in (narrow, wide)
    ]

    assert counts == [4, 9]


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_large_lookup_shuffles_few_unmatched_rows(spark, shuffled, how):
    df = spark.range(20_000)
    lookup_df = spark.range(0, 20_000, 20).selectExpr("INT(id) AS id")

    assert_same_rows(
        Lookup(lookup_df, ["id"], broadcast_bytes=0).join(df, how),
        df.join(lookup_df, "id", how),
    )
    assert 1_000 <= sum(side.count() for side in shuffled) < 1_400


def test_saturated_bloom_filter_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_SIEVE_WORDS", 16)

    odd_ids = Lookup(spark.range(0, 1_000, 2), ["id"], broadcast_bytes=0).join(
        spark.range(1_000), "left_anti"
    )

    assert_same_rows(odd_ids, spark.range(1, 1_000, 2))


def test_weighted_quantiles_are_within_rank_error_and_independent_of_partitioning(
    spark,
):
    rng = np.random.default_rng(12)
    values = np.concatenate([1 + rng.random(3_000) * 1e-9, [1e-7, 1e9]])
    weights = rng.integers(1, 9, 3_002)
    df = spark.createDataFrame(
        list(zip(values.tolist(), weights.tolist())), "value double, weight long"
    )

    def estimate_quantiles(num_partitions: int) -> dict:
        result = weighted_quantiles(
            df.repartition(num_partitions).withColumn("a", lit(1)),
            ["a"],
            [1, 50, 99],
            0.001,
        )
        return dict(to_tuples(result.select("percentile", "estimate")))

    estimates = estimate_quantiles(1)
    assert estimates == estimate_quantiles(5) and len(estimates) == 3
    for percentile, estimate in estimates.items():
        levels = [percentile / 100, percentile / 100 + 0.001]
        low, high = np.quantile(values, levels, weights=weights, method="inverted_cdf")
        assert low <= estimate <= high


def test_range_filter_covers_all_values_and_is_exact_for_small_sets(spark):
    df = spark.range(1_000).selectExpr(r"FORMAT_STRING('it\'s\\%03d', id) AS a", "id")
    small_df = df.where("id IN (3, 500, 998)")
    large_df = df.where("id BETWEEN 100 AND 700 AND id % 2 = 0")

    assert_same_rows(df.where(build_range_filter(small_df, "a")), small_df)
    assert_same_rows(
        df.where(build_range_filter(large_df, "a")).where("id % 2 = 0"), large_df
    )
    assert df.where(build_range_filter(df.limit(0), "a")).isEmpty()


def test_join_keys_match_across_integer_types(spark):
    left = spark.range(5).selectExpr("INT(id) AS a")
    right = spark.range(3).selectExpr("id AS a")

    assert_same_rows(balanced_join(left, right, ["a"]), [(0,), (1,), (2,)])


def test_join_size_is_computed_from_per_key_counts(sides):
    assert (
        count_join_rows(count_rows_per_key(*sides, KEYS))
        == 90 * 30 + 40 * 1 + 3 * 80 + 2 * 2
    )


@pytest.mark.parametrize(
    ("left_rows", "right_rows"), [(30_000, 1), (1, 30_000), (200, 150)]
)
def test_hot_key_with_identical_rows_is_spread_across_partitions(
    spark, left_rows, right_rows
):
    left, right = (
        spark.range(size).selectExpr("id - id AS a") for size in (left_rows, right_rows)
    )

    joined = balanced_join(left, right, ["a"], pairs_per_slice=500)

    per_task = [
        row[1]
        for row in joined.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(per_task) == 30_000 and max(per_task) < 15_000


def test_salting_is_deterministic_when_task_retry_reorders_rows(spark):
    rows = [("hot", *values) for i in range(100) for values in ((i, None), (None, i))]
    right = spark.range(1).selectExpr("'hot' AS a")

    def get_partition_assignments(input_rows: list[tuple]):
        left = spark.createDataFrame(input_rows, "a string, x int, y int").coalesce(1)
        return balanced_join(left, right, ["a"], pairs_per_slice=10).select(
            "x", "y", spark_partition_id()
        )

    assert_same_rows(
        get_partition_assignments(rows), get_partition_assignments(rows[::-1])
    )


def test_aqe_splits_skewed_join_with_grouped_aggregate(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(100_000).selectExpr("IF(id % 3 = 0, -1, id % 500) AS a", "id")
    joined = null_safe_join(df, df.groupBy("a").count(), ["a"])

    joined.toArrow()

    assert "skew=true" in physical_plan(joined)


def test_segmented_rank_and_running_total_match_window_functions(spark):
    df = spark.range(3_000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 'hot' ELSE STRING(id % 100) END AS a",
        "HASH(id) % 9 AS tied",
    )
    rank_spec = Window.partitionBy("a").orderBy(desc("tied"))
    sum_spec = Window.partitionBy("a").orderBy("tied", "id")

    ranked = add_rank_and_running_total(df, ["a"], [desc("tied")], rows_per_task=50)
    with_totals = add_rank_and_running_total(
        df, ["a"], ["tied", "id"], "id % 2", ["id"], rows_per_task=50
    )

    assert "segment" in physical_plan(with_totals)
    assert_same_rows(
        ranked.select("id", "rank"), df.select("id", rank().over(rank_spec))
    )
    expected = df.select(
        "id", F.sum(col("id") % 2).over(sum_spec), lead("id").over(sum_spec)
    )
    assert_same_rows(
        with_totals.selectExpr("id", "running_total", "following.id AS next_id"),
        expected,
    )


def test_scan_is_repartitioned_only_with_fewer_splits_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    small_scan, large_scan = (
        spark.range(100, numPartitions=splits) for splits in (1, cores)
    )

    assert repartition_small_scan(large_scan) is large_scan
    assert (
        repartition_small_scan(small_scan)
        .select(spark_partition_id())
        .distinct()
        .count()
        == cores
    )


def test_to_long_preserves_nulls_and_accepts_arbitrary_labels(spark):
    wide_df = spark.createDataFrame([(1, "a", None)], "id int, x string, y string")

    long_df = to_long(
        wide_df, ["id"], "label", ["it's \\", None], {"value": ["x", "y"]}
    )

    assert_same_rows(long_df, [(1, "it's \\", "a"), (1, None, None)])


def test_paths_to_root_handle_deep_hierarchies_missing_parents_and_cycles(spark):
    rng = random.Random(2)
    parents = {node: node + 1 for node in range(70)}
    parents |= {
        node: rng.choice([None, 999, *range(100, 160)]) for node in range(100, 160)
    }
    parents |= {
        200: 200,
        201: 202,
        202: 201,
        **{node: 300 + (node + 1) % 4 for node in range(300, 304)},
    }

    def walk_to_root(node):
        path = []
        while node in parents and node not in path:
            path.append(node)
            node = parents[node]
        return path

    paths = find_paths_to_root(
        spark.createDataFrame(list(parents.items()), "node int, parent int")
    )

    assert_same_rows(paths, [(node, walk_to_root(node)) for node in parents])


def test_connected_components_handle_long_chains_hubs_and_isolated_nodes(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(400), 400)
    chain = nodes[:200]
    star = nodes[200:350]
    ring = nodes[350:390]
    isolated = nodes[390:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *itertools.pairwise(ring * 2),
    ]
    rng.shuffle(edges)

    components = connected_components(
        spark.createDataFrame([(node,) for node in nodes], "node int"),
        spark.createDataFrame(edges, "one int, other int"),
    )

    groups = [chain, star, ring, *([node] for node in isolated)]
    assert_same_rows(
        components, [(node, min(group)) for group in groups for node in group]
    )


def test_distributed_margin_fit_matches_single_task_fit(spark):
    rng = random.Random(4)
    cells = [
        (table, row, column, rng.randrange(1, 50), 100 + 17 * column)
        for table, num_rows in (("large", 30), ("small", 3), (None, 25))
        for row, column in itertools.product(range(num_rows), range(6))
        if rng.random() < 0.7
    ]
    df = spark.createDataFrame(
        cells, "t string, r int, c int, value bigint, column_target bigint"
    )

    distributed_fit = fit_margins(df, ["t"], "r", "c", iterations=3, cells_per_task=40)

    assert_same_rows(distributed_fit, fit_margins(df, ["t"], "r", "c", iterations=3))


def _make_vectors_df(spark, vectors: np.ndarray):
    rows = [(str(index), vector) for index, vector in enumerate(vectors.tolist())]
    return spark.createDataFrame(rows, "id string, vector array<double>")


@pytest.mark.parametrize(
    ("size", "reach", "least_recall"),
    [(1, 1, 1), (4, 0.5, 1), (1_500, 1, 1), (1_500, 0.5, 0.97)],
)
def test_nearest_neighbours_match_brute_force_with_duplicate_vectors(
    spark, size, reach, least_recall
):
    vectors = np.random.default_rng(5).lognormal(size=(size, 20))
    vectors[: size // 3] = vectors[0]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    k = min(5, size - 1)
    top_k_cutoff = np.sort(similarities, axis=1)[:, -k - 1]

    result = (
        nearest_neighbours(_make_vectors_df(spark, vectors), 5, reach, block_rows=100)
        .toArrow()
        .to_pandas()
    )

    query_ids = result["id"].astype(int)
    peer_ids = result["peer"].astype(int)
    assert (
        len(result) == len(set(zip(query_ids, peer_ids))) == size * k
        and (query_ids != peer_ids).all()
    )
    assert np.allclose(result["similarity"], similarities[query_ids, peer_ids])
    assert (
        result["similarity"] >= top_k_cutoff[query_ids] - 1e-9
    ).sum() >= least_recall * len(result)


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_k_means_has_no_empty_clusters_given_enough_distinct_points(spark, distinct):
    vectors = np.vstack(
        [np.full((400, 6), 0.1), 0.1 + 1e-7 * np.eye(6)[: distinct - 1]]
    )

    clusters = {
        row.cluster
        for row in k_means(_make_vectors_df(spark, vectors), "vector", 5).collect()
    }

    assert len(clusters) == min(distinct, 5) and clusters <= set(range(5))


def test_k_means_raises_when_not_converged(spark):
    points = spark.createDataFrame(
        [(row,) for row in np.random.default_rng(13).random((300, 2)).tolist()],
        ["point"],
    )

    with pytest.raises(ConvergenceError):
        k_means(points, "point", 7, max_steps=1)
