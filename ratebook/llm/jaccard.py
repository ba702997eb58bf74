"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Compute a signature for each text: its set size, a bitmap and a few blocking keys. Identical sets are deduplicated
   to one canonical document (``original``).
2. Each key combines a size band with one of the set's rarest shingles. There are enough keys that similar sets always
   share one (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006), which avoids comparing all pairs in a band.
3. Documents that share a key go into the bucket of their smallest id (``leader``). Similar sets share many keys but
   few leaders.
4. Split the buckets into tiles, where bitmap popcounts prune most pairs before any set is fetched or shuffled.
5. Verify the remaining candidates by intersecting their sets as sorted arrays.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    explode,
    expr,
    greatest,
    lit,
)

from ratebook.llm.batches import slice_batches, lengths_to_offsets, tally
from ratebook.llm.copies import add_canonical_id
from ratebook.llm.corpus import sanitize_text
from ratebook.llm.shingles import (
    bitmap,
    compute_overlap_upper_bounds,
    overlaps,
    hash_shingles,
    iter_shingle_sets,
    stack_bitmaps,
)
from ratebook.llm.tiles import (
    TILE_COLUMNS,
    by_tile,
    assign_tiles,
    split_tile_sides,
    with_slice_counts,
)
from ratebook.operators.graphs import connected_components
from ratebook.operators.joins import Lookup, null_safe_join
from ratebook.workspace import materialize

SLICE_SHINGLES = 2**20
# Approximate cap on members per slice, even for tiny sets, so a tile is bounded in pair count as well as in bytes.
_MEMBERS_PER_SLICE = 100
_FREQUENCY_SLOTS = 2**22
_SAMPLING_INTERVAL = 32
# Keys ranked below this limit have too small a share of the postings to cause a straggler task.
_MAX_HOT_KEYS = 200_000
_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, bitmap binary, rarest array<long>"
_TILE_ASSIGNMENT_COLUMNS = ["leader", *TILE_COLUMNS, "slice", "is_guest", "doc_id"]


@dataclass(frozen=True)
class _Rule:
    """Match rule: sets of ``width``-word shingles match if their Jaccard similarity is at least ``shared / out_of``."""

    width: int
    shared: int
    out_of: int

    @classmethod
    def of(cls, width: int, threshold: float) -> "_Rule":
        if width < 1 or not 0.01 <= threshold <= 1:
            raise ValueError("width must be positive, and threshold from 0.01 to 1")
        return cls(
            width, *Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )

    def links(self, overlap: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        return overlap * self.out_of >= (summed_sizes - overlap) * self.shared

    def prefix_length(self, size: int) -> int:
        """Return the prefix filter length: one more than the number of shingles a matching set can be missing."""
        return size * (self.out_of - self.shared) // self.out_of + 1

    def bands(self) -> str:
        """Return SQL for the size bands from a set's smallest possible match to itself (usually one, at most two)."""
        band_ratio = max((self.out_of / self.shared) ** 3, 1.1)
        min_match_size = (
            f"(n_shingles * {self.shared} + {self.out_of - 1}) DIV {self.out_of}"
        )
        return f"SEQUENCE(INT(LOG({band_ratio}D, {min_match_size})), INT(LOG({band_ratio}D, n_shingles)))"


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (_FREQUENCY_SLOTS - 1)).view(np.int64)


def _count_frequent_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        hashes, counts = tally(hash_shingles(batch["text"], width)[0])
        yield pa.record_batch(
            {"slot": _hash_to_slots(hashes[counts > 2]), "uses": counts[counts > 2]}
        )


def _estimate_shingle_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """Estimate the corpus-wide log2 frequency of repeated shingles, hashed into a fixed number of slots.

    This keeps boilerplate out of the blocking keys. Any shingle ordering gives the same matches, so the estimate
    does not need to be exact.
    """
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_frequent_shingles, width), "slot long, uses long"
    )
    slot_stats = (
        partial_counts.groupBy(expr("INT(slot) AS slot"))
        .agg(expr("TINYINT(LOG2(SUM(uses))) AS level"))
        .toArrow()
    )
    log_freqs = np.zeros(_FREQUENCY_SLOTS, np.int8)
    log_freqs[slot_stats["slot"].to_numpy()] = slot_stats["level"].to_numpy()
    return log_freqs


def _compute_signature_batches(
    rule: _Rule, commonness: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_sets, log_freqs = (
            list(iter_shingle_sets(batch["text"], rule.width)),
            commonness.value,
        )
        prefixes = [
            shingles[
                np.argsort(log_freqs[_hash_to_slots(shingles)], kind="stable")[
                    : rule.prefix_length(len(shingles))
                ]
            ]
            for shingles in shingle_sets
        ]
        offsets = lengths_to_offsets([len(prefix) for prefix in prefixes])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "bitmap": [bitmap(shingles) for shingles in shingle_sets],
                "rarest": pa.ListArray.from_arrays(
                    offsets, np.concatenate(prefixes).view(np.int64)
                ),
            }
        )


def _compute_signatures(texts: DataFrame, rule: _Rule) -> DataFrame:
    """Compute each text's signature and canonical id (``original``). Unmatchable rows get a null ``fingerprint``."""
    log_freqs = texts.sparkSession.sparkContext.broadcast(
        _estimate_shingle_frequencies(texts, rule.width)
    )
    signatures = texts.mapInArrow(
        partial(_compute_signature_batches, rule, log_freqs), _SIGNATURE_SCHEMA
    )
    fingerprint_or_null = expr(
        "IF(n_shingles > 0 AND doc_id IS NOT NULL, fingerprint, NULL)"
    )
    return add_canonical_id(
        materialize(
            signatures.withColumn("fingerprint", fingerprint_or_null), "signatures"
        ),
        "doc_id",
    )


def _build_postings(canonical_docs: DataFrame, rule: _Rule) -> DataFrame:
    with_bands = canonical_docs.select(
        "doc_id", "rarest", explode(expr(rule.bands())).alias("band")
    )
    return with_bands.withColumn("code", explode("rarest")).selectExpr(
        "doc_id", "XXHASH64(code, band) AS key"
    )


def _find_hot_key_leaders(canonical_docs: DataFrame, rule: _Rule) -> DataFrame:
    """Detect a bounded number of hot keys by sampling and return each one's exact minimum id as ``hot_leader``."""
    sample = _build_postings(
        canonical_docs.filter(f"XXHASH64(doc_id) % {_SAMPLING_INTERVAL} = 0"), rule
    )
    min_count = max(3, sample.count() / _MAX_HOT_KEYS)
    hot_keys = (
        sample.groupBy("key").count().filter(col("count") >= min_count).select("key")
    )
    hot_postings = _build_postings(canonical_docs, rule).join(
        broadcast(hot_keys), "key"
    )
    return hot_postings.groupBy("key").agg(F.min("doc_id").alias("hot_leader"))


def _build_buckets(
    signatures: DataFrame, rule: _Rule, slice_shingles: int
) -> DataFrame:
    """Return the members of each ``leader``'s bucket, including the leader.

    Any two similar canonical documents share at least one bucket. Keys are shuffled once. Hot keys get their leader
    from a broadcast join beforehand, so their postings can be salted to avoid skew.
    """
    canonical_docs = signatures.filter("fingerprint IS NOT NULL AND doc_id = original")
    postings = _build_postings(canonical_docs, rule).join(
        broadcast(_find_hot_key_leaders(canonical_docs, rule)), "key", "left"
    )
    key_window = "OVER (PARTITION BY meeting)"
    with_leaders = postings.withColumn(
        "meeting", expr("IF(hot_leader IS NULL, key, XXHASH64(key, doc_id))")
    ).selectExpr(
        "doc_id",
        f"COALESCE(hot_leader, IF(COUNT(*) {key_window} > 1, MIN(doc_id) {key_window}, NULL)) AS leader",
    )
    members = with_leaders.filter("leader IS NOT NULL").distinct()
    with_bitmaps = members.join(
        canonical_docs.select("doc_id", "n_shingles", "bitmap").distinct(), "doc_id"
    )
    weight = greatest("n_shingles", lit(slice_shingles // _MEMBERS_PER_SLICE))
    return materialize(
        with_bitmaps.withColumns({"weight": weight, "is_guest": lit(False)}), "buckets"
    )


def _find_candidate_pairs(
    tile: pa.Table, rule: _Rule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return :func:`split_tile_sides` for a tile, with the pair mask limited to pairs that pass the bitmap filter."""
    left, right, pair_mask = split_tile_sides(tile)
    sizes = tile["n_shingles"].to_numpy()
    max_overlaps = compute_overlap_upper_bounds(
        stack_bitmaps(tile["bitmap"].to_pylist()), sizes, left, right
    )
    return (
        left,
        right,
        pair_mask & rule.links(max_overlaps, sizes[left, None] + sizes[right]),
    )


def _prefilter_tile(tile: pa.Table, rule: _Rule) -> pa.Table:
    """Return the members of a tile that appear in at least one candidate pair."""
    left, right, is_candidate = _find_candidate_pairs(tile, rule)
    return tile.select(_TILE_ASSIGNMENT_COLUMNS).take(
        np.union1d(left[is_candidate.any(1)], right[is_candidate.any(0)])
    )


class _LoadedTile:
    """A tile with its members' shingle sets, sorted by id, and the ``candidates`` to verify for each member."""

    def __init__(self, rows: pa.Table, rule: _Rule):
        rows = rows.sort_by("doc_id")
        self.rule = rule
        self.ids = rows["doc_id"].to_numpy()
        self.sizes = rows["n_shingles"].to_numpy()
        self.sets = [
            np.frombuffer(serialized, np.uint64)
            for serialized in rows["shingles"].to_pylist()
        ]
        left, right, is_candidate = _find_candidate_pairs(rows, rule)
        self.candidates = [
            (src, right[mask]) for src, mask in zip(left, is_candidate) if mask.any()
        ]

    def linked(self, src: int, candidates: np.ndarray) -> np.ndarray:
        if not len(candidates):
            return candidates
        overlap_sizes = overlaps(self.sets[src], [self.sets[dst] for dst in candidates])
        return candidates[
            self.rule.links(overlap_sizes, self.sizes[src] + self.sizes[candidates])
        ]


def _find_spanning_edges(tile: _LoadedTile) -> pa.Table:
    """Pair each tile member with the smallest id in its component, skipping checks of already connected pairs."""
    roots = np.arange(len(tile.ids))
    for src, candidates in tile.candidates:
        matches = tile.linked(src, candidates[roots[candidates] != roots[src]])
        if len(matches):
            roots_to_merge = roots[np.append(matches, src)]
            roots[np.isin(roots, roots_to_merge, kind="table")] = roots_to_merge.min()
    return pa.table({"one": tile.ids[roots], "other": tile.ids}).filter(
        tile.ids[roots] != tile.ids
    )


def _find_all_edges(tile: _LoadedTile) -> pa.Table:
    pairs = [
        (src, dst)
        for src, candidates in tile.candidates
        for dst in tile.linked(src, candidates)
    ]
    src_ids, dst_ids = np.sort(tile.ids[np.array(pairs, np.int64).reshape(-1, 2)]).T
    return pa.table({"one": src_ids, "other": dst_ids}).filter(src_ids != dst_ids)


def _serialize_shingle_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        rows = [
            (len(shingles), bitmap(shingles), shingles.tobytes())
            for shingles in iter_shingle_sets(batch["text"], width)
        ]
        columns = [batch["doc_id"], *map(pa.array, zip(*rows))]
        yield pa.record_batch(columns, ["doc_id", "n_shingles", "bitmap", "shingles"])


def _find_edges_in_tiles(
    tiles: DataFrame, texts: DataFrame, rule: _Rule, verify=_find_spanning_edges
) -> DataFrame:
    """Prefilter ``tiles`` by bitmap, load the remaining members' shingle sets, and run ``verify`` on each tile."""
    assignment_schema = tiles.select(_TILE_ASSIGNMENT_COLUMNS).schema
    candidates = materialize(
        by_tile(tiles, ["leader"]).applyInArrow(
            lambda rows: _prefilter_tile(rows, rule), assignment_schema
        ),
        "suspects",
    )
    candidate_texts = Lookup(candidates.select("doc_id").distinct(), ["doc_id"]).join(
        texts, "left_semi"
    )
    shingle_schema = "doc_id long, n_shingles long, bitmap binary, shingles binary"
    shingle_sets = (
        candidate_texts.distinct()
        .mapInArrow(partial(_serialize_shingle_sets, rule.width), shingle_schema)
        .filter("n_shingles > 0")
    )
    loaded_tiles = by_tile(candidates.join(shingle_sets, "doc_id"), ["leader"])
    return materialize(
        loaded_tiles.applyInArrow(
            lambda rows: verify(_LoadedTile(rows, rule)), "one long, other long"
        ),
        "links",
    )


def _find_connecting_edges(
    buckets: DataFrame, texts: DataFrame, rule: _Rule, slice_shingles: int
) -> DataFrame:
    """Return a reduced edge set with the same connected components as the full similarity graph.

    The first pass compares the members of each bucket slice with each other and with the leader. Members that end up
    connected to the leader need no further comparison with each other, so the cost of a near-duplicate cluster is
    linear in its size. In buckets with multiple slices, a second pass compares all other members with the whole bucket.
    """
    sized_buckets = with_slice_counts(buckets, ["leader"], slice_shingles)
    slice_ids_sql = """IF(doc_id = leader, SEQUENCE(0, COALESCE(host_slices, 1) - 1),
        ARRAY(PMOD(XXHASH64(doc_id), COALESCE(host_slices, 1))))"""
    slices = sized_buckets.withColumn("slice", explode(expr(slice_ids_sql)))
    edges = _find_edges_in_tiles(
        slices.withColumns(dict.fromkeys(TILE_COLUMNS, col("slice"))), texts, rule
    )
    oversized_buckets = sized_buckets.filter("host_slices IS NOT NULL").drop(
        "host_slices", "guest_slices", "is_guest"
    )
    if oversized_buckets.isEmpty():
        return edges
    connected_members = edges.selectExpr(
        "one AS leader", "other AS doc_id", "TRUE AS is_guest"
    ).distinct()
    members = (
        oversized_buckets.join(connected_members, ["leader", "doc_id"], "left")
        .filter("doc_id <> leader")
        .fillna({"is_guest": False})
    )
    tiles = assign_tiles(
        materialize(members, "crowded-buckets"), ["leader"], "doc_id", slice_shingles
    )
    return edges.union(_find_edges_in_tiles(tiles, texts, rule))


def find_jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component) for each row.

    Two texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``. Words
    are split on ASCII whitespace, only A to Z are lowercased, and shingles are compared by 64-bit hash. There are no
    false negatives, and no task holds more than two slices of about ``slice_shingles`` shingles each.

    A text with fewer than ``width`` words is a single shingle. A text that is null or has no words has no shingles and
    no matches; a row with a null ``doc_id`` has no matches either. A duplicate row is treated like any other exact
    duplicate, and different texts with the same id connect each other's matches. Empty input returns no rows.
    """
    rule = _Rule.of(width, threshold)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    signatures = _compute_signatures(texts, rule)
    edges = _find_connecting_edges(
        _build_buckets(signatures, rule, slice_shingles), texts, rule, slice_shingles
    )
    nodes = signatures.selectExpr("doc_id", "n_shingles", "original AS node")
    return connected_components(nodes, edges).selectExpr(
        "doc_id", "n_shingles", "component AS component_id"
    )


def find_jaccard_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    slice_shingles: int = SLICE_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Find every matching pair behind :func:`find_jaccard_components`, for callers that need more than the components.

    Returns the pairs of canonical ids, with ``one`` less than ``other``, and a mapping from each ``doc_id`` to its
    canonical id ``original`` (the smallest id with the same shingle set). Exact duplicates are not expanded into
    pairs, but the pair count of a near-duplicate cluster is quadratic in its size.
    """
    rule = _Rule.of(width, threshold)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    signatures = _compute_signatures(texts, rule)
    tiles = assign_tiles(
        _build_buckets(signatures, rule, slice_shingles),
        ["leader"],
        "doc_id",
        slice_shingles,
    )
    return _find_edges_in_tiles(
        tiles, texts, rule, _find_all_edges
    ).distinct(), signatures.select("doc_id", "original")


def count_neighbours(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``doc_id`` and its direct match count ``n_links`` for the ``members`` from :func:`find_jaccard_pairs`.

    Exact duplicates count as matches. They are aggregated per canonical id, so their pairs are never materialized.
    Duplicate rows count once, and a row with no matches gets 0.
    """
    copy_counts = materialize(
        members.groupBy("original").agg(count_distinct("doc_id").alias("n_links")),
        "copy-counts",
    )
    directed_edges = pairs.selectExpr(
        "STACK(2, one, other, other, one) AS (partner, original)"
    )
    near_dup_counts = null_safe_join(
        directed_edges, copy_counts, ["original"]
    ).selectExpr("partner AS original", "n_links")
    exact_dup_counts = copy_counts.filter("n_links > 1").selectExpr(
        "original", "n_links - 1"
    )
    totals = materialize(
        near_dup_counts.union(exact_dup_counts)
        .groupBy("original")
        .agg(F.sum("n_links").alias("n_links")),
        "link-counts",
    )
    return (
        Lookup(totals, ["original"])
        .join(members, "left")
        .selectExpr("doc_id", "COALESCE(n_links, 0) AS n_links")
    )
