"""Test that the Jaccard similarity join finds exactly the same pairs as a brute-force comparison."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratebook.llm.batches import mix_hash64
from ratebook.llm.jaccard import (
    SLICE_SHINGLES,
    count_neighbours,
    find_jaccard_components,
    find_jaccard_pairs,
)
from ratebook.llm.shingles import (
    bitmap,
    compute_overlap_upper_bounds,
    overlaps,
    stack_bitmaps,
)
from ratebook.llm.tiles import TILE_COLUMNS, assign_tiles
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, connected_components, edge_case_rows, words


def _shingles(text: str | None, width: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def _find_similar_pairs(shingle_sets: dict, threshold_percent: int) -> list[tuple]:
    pairs = itertools.combinations(
        sorted(
            doc_id
            for doc_id, shingles in shingle_sets.items()
            if shingles and doc_id is not None
        ),
        2,
    )
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]


def _reference_components(
    rows: list[tuple], width: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = {doc_id: _shingles(text, width) for doc_id, text in rows}
    component_ids = connected_components(
        shingle_sets, _find_similar_pairs(shingle_sets, threshold_percent)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id]) for doc_id, _ in rows
    ]


def _make_near_duplicate_rows() -> list[tuple]:
    """Generate chains of incremental edits, a dense cluster around one text, and texts that share only a long prefix."""
    rng, texts = random.Random(17), []
    for size in (3, 9, 12, 20, 45, 100, 250, 600):
        texts.append(words(rng, size))
        for _ in range(14):
            edited = list(texts[-1])
            position = rng.randrange(len(edited) + 1)
            edited[position : position + rng.randint(0, 1 + size // 12)] = words(
                rng, rng.randint(0, 2)
            )
            texts.append(edited)
    base_words = words(rng, 90)
    shared_prefix = words(rng, 120)
    texts += [
        base_words[:position] + words(rng, 1) + base_words[position + 1 :]
        for position in range(70)
    ]
    texts += [shared_prefix + words(rng, rng.randint(1, 30)) for _ in range(70)]
    texts += [[word.upper() for word in text] for text in texts[::9]]
    return [
        (doc_id, " ".join(text))
        for doc_id, text in zip(rng.sample(range(-500, 500), len(texts)), texts)
    ]


@pytest.mark.parametrize(
    ("width", "percent", "slice_shingles"),
    [(3, 90, SLICE_SHINGLES), (3, 90, 800), (5, 80, 800), (1, 50, 6_000)],
)
def test_components_match_brute_force_for_any_slice_size(
    spark, width, percent, slice_shingles
):
    components_df = find_jaccard_components(
        documents(spark, _make_near_duplicate_rows()),
        width,
        percent / 100,
        slice_shingles,
    )

    assert_same_rows(
        components_df,
        _reference_components(_make_near_duplicate_rows(), width, percent),
    )


def test_large_near_duplicate_cluster_forms_one_component_excluding_texts_below_threshold(
    spark,
):
    base_words = [f"word{n}" for n in range(35)]
    rows = [
        (n, " ".join(base_words + [f"tail{n}"] * (1 if n % 3 else 4)))
        for n in range(3_000)
    ]

    components_df = find_jaccard_components(documents(spark, rows), 3, 0.9)

    assert_same_rows(
        components_df.drop("n_shingles"), [(n, 1 if n % 3 else n) for n in range(3_000)]
    )


def test_canonical_pairs_and_exact_duplicates_cover_all_similar_pairs(spark):
    shingle_sets = {
        doc_id: _shingles(text, 3) for doc_id, text in _make_near_duplicate_rows()
    }
    canonical_ids = {
        doc_id: (
            min(n for n in shingle_sets if shingle_sets[n] == shingles)
            if shingles
            else doc_id
        )
        for doc_id, shingles in shingle_sets.items()
    }

    pairs_df, members_df = find_jaccard_pairs(
        documents(spark, _make_near_duplicate_rows()), 3, 0.9, slice_shingles=1_500
    )

    assert_same_rows(members_df, list(canonical_ids.items()))
    assert_same_rows(
        pairs_df,
        _find_similar_pairs(
            {doc_id: shingle_sets[doc_id] for doc_id in canonical_ids.values()}, 90
        ),
    )
    endpoints = [
        doc_id for pair in _find_similar_pairs(shingle_sets, 90) for doc_id in pair
    ]
    assert_same_rows(
        count_neighbours(pairs_df, members_df),
        [(doc_id, endpoints.count(doc_id)) for doc_id in shingle_sets],
    )


def test_count_neighbours_counts_duplicate_rows_once_and_returns_zero_for_null_ids(
    spark,
):
    pairs_df = spark.createDataFrame([(1, 3)], "one long, other long")
    rows = [(1, 1), (2, 1), (2, 1), (3, 3), (4, 4), (4, 4), (None, None), (None, None)]
    members_df = spark.createDataFrame(rows, "doc_id long, original long")

    assert_same_rows(
        count_neighbours(pairs_df, members_df),
        [(doc_id, 2 if doc_id in (1, 2, 3) else 0) for doc_id, _ in rows],
    )
    assert count_neighbours(pairs_df.limit(0), members_df.limit(0)).isEmpty()


def test_edge_cases_and_pairs_at_exact_threshold_match_brute_force(spark):
    rows = edge_case_rows()
    rows += [(100 + index, text) for index, (_, text) in enumerate(rows)]
    rows += [
        (200, "ONE\ttwo"),
        (201, "ÉTÉ"),
        (202, "éTé"),
        (203, "one two one two"),
        (204, f"{rows[16][1]} and more"),
    ]
    for size in range(10, 400, 10):
        shingle_counts = {1_000: size, 2_000: size * 9 // 10, 3_000: size * 8 // 10}
        rows += [
            (id_offset + size, " ".join(f"{size}-{n}" for n in range(count + 2)))
            for id_offset, count in shingle_counts.items()
        ]

    assert_same_rows(
        find_jaccard_components(documents(spark, rows), 3, 0.9),
        _reference_components(rows, 3, 90),
    )


@settings(database=None, deadline=None)
@given(st.lists(st.sets(st.integers(0, 150), min_size=1), min_size=2, max_size=5))
def test_bitmap_upper_bound_never_underestimates_overlap(sets):
    hash_arrays = [
        np.sort(mix_hash64(np.array(list(values), np.uint64))) for values in sets
    ]
    bitmaps = stack_bitmaps([bitmap(hashes) for hashes in hash_arrays])
    sizes = np.array([len(values) for values in sets])

    exact_overlaps = overlaps(hash_arrays[0], hash_arrays)

    assert exact_overlaps.tolist() == [len(sets[0] & values) for values in sets]
    assert (
        compute_overlap_upper_bounds(
            bitmaps, sizes, np.array([0]), np.arange(len(sets))
        )
        >= exact_overlaps
    ).all()


@pytest.mark.parametrize("size", [30, 3_000, 300_000])
def test_bitmap_upper_bound_prunes_half_overlapping_sets_of_any_size(size):
    hash_arrays = [
        mix_hash64(np.arange(start, start + size, dtype=np.uint64))
        for start in (0, size // 2)
    ]

    bounds = compute_overlap_upper_bounds(
        stack_bitmaps([bitmap(hashes) for hashes in hash_arrays]),
        np.array([size, size]),
        [0],
        [1],
    )

    assert bounds.item() < 0.75 * size


def test_skewed_key_is_split_into_bounded_tiles(spark):
    tiling_exprs = "id % 2 = 0 AS is_guest", "1 AS weight"
    members_df = spark.range(9_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id) AS key", *tiling_exprs
    )

    tile_sizes = (
        assign_tiles(members_df, ["key"], "id", 500)
        .groupBy("key", *TILE_COLUMNS)
        .count()
        .filter("key = -1")
        .collect()
    )

    assert (
        len(tile_sizes) == 6 + 3 * 3 and max(row["count"] for row in tile_sizes) < 1_200
    )
