"""Compute corpus-wide key counts for every block without loading the full count table into any one task.

Each block pre-aggregates its keys, so even the most frequent key costs one entry per block. The partial counts are
then summed by tree aggregation, and the totals are propagated back down the tree. Each node receives one hash
partition of the keys from a bounded number of children, so it holds about as much data as one block regardless of
corpus size.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from ratebook.llm.batches import mix_hash64, find_run_boundaries, sort_with_indices

FAN_IN = 512
# An owner is a block or a tree node; a shard is the partition of the key space that it is responsible for.
_ARROW_SCHEMA = pa.schema(
    {
        "owner": pa.int64(),
        "shard": pa.int64(),
        "part": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
PARTIAL_COUNTS_SCHEMA = from_arrow_schema(_ARROW_SCHEMA)


def compress_ints(values: np.ndarray) -> bytes:
    """Compress integers with zstd, byte-shuffling them first so that small values compress well."""
    return zstandard.compress(
        values.astype("<i8").reshape(-1, 1).view(np.uint8).T.ravel(), 1
    )


def decompress_ints(compressed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<i8")
        .ravel()
    )


def limbs_to_keys(limbs: np.ndarray) -> np.ndarray:
    """Encode each row of non-negative 64-bit ``limbs`` as an order-preserving key.

    A single limb is used as is; multiple limbs are concatenated as big-endian bytes.
    """
    if limbs.shape[1] == 1:
        return limbs.flatten()
    return limbs.astype(">i8", order="C").view(f"S{8 * limbs.shape[1]}").ravel()


def _keys_to_limbs(keys: np.ndarray) -> np.ndarray:
    return (
        keys.view(">i8").astype(np.int64) if keys.dtype.kind == "S" else keys
    ).reshape(len(keys), -1)


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort ``keys`` of any width in ascending order and return them with their original indices."""
    if keys.dtype.kind != "S":
        return sort_with_indices(keys)
    sort_indices = np.argsort(keys, kind="stable")
    return keys[sort_indices], sort_indices


class Tally(NamedTuple):
    """A non-empty count table: distinct ``keys`` in ascending order, with one row of ``counts`` per key."""

    keys: np.ndarray
    counts: np.ndarray

    def as_row(self, owner: int, shard: int = 0, part: int = 0) -> tuple:
        deltas = np.diff(_keys_to_limbs(self.keys), axis=0, prepend=0)
        return (
            owner,
            shard,
            part,
            bytes([deltas.shape[1]]) + compress_ints(deltas),
            compress_ints(self.counts),
        )

    def of(self, keys: np.ndarray) -> "Tally":
        """Return the entries for ``keys``, all of which must be present in this table."""
        return Tally(keys, self.counts[np.searchsorted(self.keys, keys)])


def to_record_batch(rows: Iterable[tuple]) -> pa.RecordBatch:
    """Convert rows from :meth:`Tally.as_row` to a record batch matching :data:`PARTIAL_COUNTS_SCHEMA`."""
    return pa.record_batch(list(zip(*rows)), _ARROW_SCHEMA)


def _deserialize_counts(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, int, Tally]]:
    for row in rows.to_pylist():
        num_limbs = row["keys"][0]
        deltas = decompress_ints(row["keys"][1:])
        keys = limbs_to_keys(np.cumsum(deltas.reshape(-1, num_limbs), axis=0))
        yield row["owner"], row["shard"], Tally(
            keys, decompress_ints(row["counts"]).reshape(len(keys), -1)
        )


def merge_counts(rows: pa.Table) -> Tally:
    """Sum the serialized partial counts in ``rows`` by key."""
    keys, counts = map(
        np.concatenate, zip(*(tally for _, _, tally in _deserialize_counts(rows)))
    )
    keys, sort_indices = sort_keys(keys)
    run_starts = find_run_boundaries(keys)[:-1]
    return Tally(keys[run_starts], np.add.reduceat(counts[sort_indices], run_starts))


def _shard_counts(
    ways: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for owner, shard, (keys, counts) in _deserialize_counts(batch):
            hashes = reduce(
                lambda acc, limb: mix_hash64(acc + limb),
                _keys_to_limbs(keys).view(np.uint64).T,
                0,
            )
            part_ids = (mix_hash64(hashes + np.uint64(shard)) % ways).astype(np.uint16)
            sort_indices = np.argsort(part_ids, kind="stable")
            part_indices = (
                sort_indices[start:end]
                for start, end in pairwise(find_run_boundaries(part_ids[sort_indices]))
            )
            yield to_record_batch(
                Tally(keys[idx], counts[idx]).as_row(
                    owner, shard, int(part_ids[idx[0]])
                )
                for idx in part_indices
            )


def _aggregate_to_parent(parts: pa.Table) -> pa.Table:
    return pa.table(
        to_record_batch(
            [
                merge_counts(parts).as_row(
                    parts["parent"][0].as_py(), parts["parent_shard"][0].as_py()
                )
            ]
        )
    )


def _distribute_totals(parts: pa.Table, totals: pa.Table) -> pa.Table:
    merged = merge_counts(totals)
    return pa.table(
        to_record_batch(
            merged.of(tally.keys).as_row(owner, shard)
            for owner, shard, tally in _deserialize_counts(parts)
        )
    )


def compute_global_counts(
    partial_counts: DataFrame, num_owners: int, fan_in: int = FAN_IN
) -> DataFrame:
    """Return the counts of each owner's keys, summed over all ``num_owners`` owners in ``partial_counts``.

    An owner's result can span several rows; combine them with :func:`merge_counts`.
    """
    if not 2 <= fan_in <= 2**16:
        raise ValueError("fan_in must be from 2 to 65,536")
    num_parents = max(math.ceil(num_owners / fan_in), 1)
    parts = partial_counts.mapInArrow(
        partial(_shard_counts, max(math.ceil(num_owners / num_parents), 1)),
        PARTIAL_COUNTS_SCHEMA,
    ).withColumns(
        {
            "parent": expr(f"PMOD(XXHASH64(owner), {num_parents})"),
            "parent_shard": expr(f"shard * {fan_in} + part + 1"),
        }
    )
    by_parent = parts.groupBy("parent", "parent_shard")
    if num_parents == 1:
        return by_parent.applyInArrow(
            lambda group: _distribute_totals(group, group), PARTIAL_COUNTS_SCHEMA
        )
    parent_totals = compute_global_counts(
        by_parent.applyInArrow(_aggregate_to_parent, PARTIAL_COUNTS_SCHEMA),
        num_parents,
        fan_in,
    )
    return by_parent.cogroup(parent_totals.groupBy("owner", "shard")).applyInArrow(
        _distribute_totals, PARTIAL_COUNTS_SCHEMA
    )
