"""Sequence packing of training documents with the minimum bin slack heuristic.

Based on Gupta and Ho, "A New Heuristic Algorithm for the One-Dimensional Bin-Packing Problem" (1999), seeding each
window with the longest remaining piece as in Fleszar and Hindi (2002). A few thousand pieces are enough to fill
windows almost exactly, so each partition is packed independently and no tokens are shuffled.
"""

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from ratebook.llm.batches import slice_batches
from ratebook.llm.corpus import sanitize_text
from ratebook.llm.word_encoding import TextEncoder

_POSITION_COLUMNS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
_PIECE_SCHEMA = pa.schema(
    {**dict.fromkeys(_POSITION_COLUMNS, pa.int64()), "ids": pa.binary()}
)
_TOKENS_PER_BATCH = 2**20


class Piece(NamedTuple):
    """A contiguous slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> "Piece":
        return Piece(
            self.doc_id, self.doc_tokens, self.start + start, self.ids[start:end]
        )


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> dict[int, int]:
    """Return how many of each length to take from ``length_counts`` for the largest sum not exceeding ``capacity``.

    Uses bitset dynamic programming, where bit s is set if the sum s is reachable. Ties favor earlier lengths.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts:
        history.append((length, reachable))
        for _ in range(min(count, capacity // length)):
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    total, counts = reachable.bit_length() - 1, {}
    for length, prev_reachable in reversed(history):
        while not (prev_reachable >> total) & 1:
            total -= length
            counts[length] = counts.get(length, 0) + 1
    return counts


class _PendingPiecePool:
    """Buffer of pieces not yet assigned to a window, bucketed by length."""

    def __init__(self):
        self.pieces: dict[int, list[Piece]] = {}
        self.lengths: list[int] = []
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        length = len(piece.ids)
        if length not in self.pieces:
            insort(self.lengths, length)
        self.pieces.setdefault(length, []).append(piece)
        self.tokens += length

    def take(self, length: int) -> Piece:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            del (
                self.pieces[length],
                self.lengths[bisect_right(self.lengths, length) - 1],
            )
        self.tokens -= length
        return piece

    def take_window(self, capacity: int, max_slack: int) -> list[Piece]:
        window = [self.take(self.lengths[-1])]
        slack = capacity - len(window[0].ids)
        # Try long pieces first, saving the short ones for gaps that nothing else can fill.
        candidate_lengths = (
            self.lengths[i] for i in reversed(range(bisect_right(self.lengths, slack)))
        )
        for length, count in solve_subset_sum(
            ((length, len(self.pieces[length])) for length in candidate_lengths), slack
        ).items():
            window += [self.take(length) for _ in range(count)]
            slack -= length * count
        if slack > max_slack and self.tokens:
            longest = self.take(self.lengths[-1])
            window.append(longest.part(0, slack))
            self.add(longest.part(slack))
        return window


def pack_windows(
    documents: Iterable[Piece], capacity: int, max_slack: int, pool_tokens: int
) -> Iterator[list[Piece]]:
    """Pack ``documents`` into windows of pieces, buffering up to roughly ``pool_tokens`` tokens."""
    pool = _PendingPiecePool()
    for document in documents:
        for start in range(0, len(document.ids), capacity):
            pool.add(document.part(start, start + capacity))
        if pool.tokens >= pool_tokens:
            while pool.tokens >= capacity:
                yield pool.take_window(capacity, max_slack)
    while pool.tokens:
        yield pool.take_window(capacity, max_slack)


def _tokenize(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[Piece]:
    """Tokenize each document into a single piece terminated by ``end_id``."""
    for batch in slice_batches(batches):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            yield Piece(
                doc_id,
                len(ids) + 1,
                0,
                np.append(ids.values.to_numpy(), np.uint32(end_id)),
            )


def _windows_to_batch(windows: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows = []
    for sequence_id, window in windows:
        offset = 0
        for doc_id, doc_tokens, start, ids in window:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.astype("<u4").tobytes(),
                )
            )
            offset += len(ids)
    return pa.record_batch(list(zip(*rows)), _PIECE_SCHEMA)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_slack: int = 8,
    pool_tokens: int = 2**22,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the ids into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``length`` tokens from position ``start`` of ``doc_id`` (``doc_tokens`` long), placed
    at ``offset`` in ``sequence_id``. ``ids`` stores the tokens as little-endian uint32. Documents are split every
    ``capacity`` tokens, and otherwise only to fill a window where the best combination of whole pieces leaves more
    than ``max_slack`` tokens unused. Only the last sequence of each partition can have more padding than that.

    Null or empty texts encode to just ``end_id``. Rows with a null or duplicate ``doc_id`` are packed normally, and
    empty input returns no rows. Sequence ids are unique and stable across task retries, but not consecutive.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError(
            "capacity must be positive, and max_slack must not be negative"
        )
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast(
        TextEncoder(Path(tokenizer_path).read_bytes())
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        documents = _tokenize(
            chain([first_batch], batches), encoder_broadcast.value, end_id
        )
        first_sequence_id = first_batch["partition"][0].as_py() << 32
        windows = enumerate(
            pack_windows(documents, capacity, max_slack, pool_tokens), first_sequence_id
        )
        while window_batch := list(
            islice(windows, max(_TOKENS_PER_BATCH // capacity, 1))
        ):
            yield _windows_to_batch(window_batch)

    texts_df = docs.select(col("doc_id").cast("long"), sanitize_text())
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text").withColumn(
        "partition", spark_partition_id()
    )
    return sorted_df.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))
