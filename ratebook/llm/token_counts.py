"""Count tokens for a SentencePiece BPE model by applying its merges, without looking up token ids."""

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from ratebook.llm.batches import (
    to_string_list,
    slice_batches,
    lengths_to_offsets,
    get_or_compute,
)
from ratebook.llm.corpus import sanitize_text
from ratebook.llm.piece_model import (
    SPACE_MARKER,
    load_model,
    split_marked_chunks,
    read_model,
)

_BPE_PROBE_TEXT = "Uncharacteristically overthinking 2048 Zwetschgenknödel, antidisestablishmentarians \U00010348"


def count_bpe_tokens(chunk: str, ranks: dict[str, float]) -> int:
    """Count a chunk's tokens as characters minus merges. Out-of-vocabulary characters count one token per byte.

    Symbols form a doubly linked list indexed by start position. A min-heap yields the adjacent pair with the lowest
    rank, breaking ties by leftmost position. Entries invalidated by an earlier merge are skipped when popped.
    """
    n_chars = len(chunk)
    next_pos = list(range(1, n_chars + 2))
    prev_pos = list(range(-1, n_chars))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(n_chars - 1)
        if (rank := ranks.get(chunk[i : i + 2])) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, start, middle, end = heappop(heap)
        if next_pos[start] != middle or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, -1, start
        n_merges += 1
        if start > 0 and (rank := ranks.get(chunk[prev_pos[start] : end])) is not None:
            heappush(heap, (rank, prev_pos[start], start, end))
        if (
            end < n_chars
            and (rank := ranks.get(chunk[start : next_pos[end]])) is not None
        ):
            heappush(heap, (rank, start, end, next_pos[end]))
    oov_chars = [
        symbol
        for i, symbol in enumerate(chunk)
        if symbol not in ranks and next_pos[i] == i + 1
    ]
    return n_chars - n_merges + len("".join(oov_chars).encode()) - len(oov_chars)


def load_merge_ranks(model_path: str) -> dict[str, float]:
    """Load the merge rank of each regular piece in a BPE model with byte fallback, replacing markers with spaces."""
    model = load_model(read_model(model_path))
    reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
    regular_ids = (
        i
        for i in range(model.vocab_size())
        if not any(check(i) for check in reserved_checks)
    )
    ranks = {
        model.id_to_piece(i).replace(SPACE_MARKER, " "): -model.get_score(i)
        for i in regular_ids
    }
    if any(
        count_bpe_tokens(f" {word}", ranks) != len(model.encode(word))
        for word in _BPE_PROBE_TEXT.split()
    ):
        raise ValueError(f"{model_path} is not a byte-pair model with byte fallback")
    return ranks


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return each row's ``doc_id`` with the UTF-8 size (``n_bytes``) and token count (``n_tokens``) of its ``text``.

    Counts match SentencePiece without BOS or EOS tokens; special token strings are treated as plain text. Each
    worker caches the count for every distinct word. No shuffle is required.

    Both counts are 0 for null or empty text. Rows with a null or duplicate ``doc_id`` are processed normally. Empty
    input returns no rows.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_ranks = sc.broadcast(load_merge_ranks(model_path))
    cache = sc.broadcast({})

    def count_chunks(chunks: list[str]) -> list[int]:
        ranks = broadcast_ranks.value
        return [count_bpe_tokens(chunk, ranks) for chunk in chunks]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            chunks, offsets = split_marked_chunks(batch["text"])
            counts = np.array(
                get_or_compute(
                    cache.value, to_string_list(chunks.dictionary), count_chunks
                ),
                np.int64,
            )
            n_tokens = np.diff(lengths_to_offsets(counts[chunks.indices])[offsets])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": batch["n_bytes"],
                    "n_tokens": n_tokens,
                }
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    with_byte_counts = texts.withColumn("n_bytes", octet_length("text").cast("long"))
    return with_byte_counts.mapInArrow(
        count_partition, "doc_id long, n_bytes long, n_tokens long"
    )
