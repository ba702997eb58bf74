"""Arrow and NumPy helpers for processing record batches within a task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 * 2**20
# Fixed per-row overhead added to the text size, which also caps the number of rows in a slice.
ROW_BYTES = 512
_MEMO_ENTRIES = 500_000
_MAX_CACHE_KEY_LENGTH = 48


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert consecutive run ``lengths`` to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``values``, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``values`` in ascending order, and their counts."""
    sorted_values = np.sort(values)
    boundaries = find_run_boundaries(sorted_values)
    return sorted_values[boundaries[:-1]], boundaries[1:] - boundaries[:-1]


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative 64-bit ``values`` in ascending order and return them with their original indices."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        indices = np.argsort(values, kind="stable")
        return values[indices], indices
    # When value and index fit in one integer, sorting the bit-packed pairs is three times as fast.
    packed = np.sort((values << index_bits) | np.arange(len(values)))
    return packed >> index_bits, packed & (2**index_bits - 1)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers, using the SplitMix64 constants."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of whole rows, each with about ``target_bytes`` of ``text``."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        )
        for start, end in pairwise(
            find_run_boundaries(np.cumsum(row_sizes) // target_bytes)
        ):
            yield batch.slice(start, end - start)
            # Workers are reused, and Arrow's allocator would otherwise retain its peak memory allocation.
            pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split ``texts`` on ASCII whitespace and return the dictionary-encoded words and each text's offset into them."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_word).dictionary_encode(),
        lengths_to_offsets(is_word)[word_lists.offsets],
    )


def to_string_list(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to a list. Equivalent to ``to_pylist``, but ten times as fast for short strings."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def gather_and_concat(
    lists: pa.ListArray, positions: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Gather ``lists`` at ``positions`` and concatenate them within each range delimited by ``offsets``."""
    gathered = lists.take(positions)
    return pa.ListArray.from_arrays(gathered.offsets.take(offsets), gathered.values)


def get_or_compute(
    cache: dict, keys: list[str], compute: Callable[[list[str]], Iterable]
) -> list:
    """Return the values for distinct ``keys``, computing only cache misses and keeping ``cache`` bounded in size.

    A broadcast dictionary works as a cache that persists across tasks, since each Python worker loads it once.
    """
    values = list(map(cache.get, keys))
    missing_indices = [index for index, value in enumerate(values) if value is None]
    for index, value in zip(
        missing_indices, compute([keys[index] for index in missing_indices])
    ):
        values[index] = value
        if len(keys[index]) <= _MAX_CACHE_KEY_LENGTH:
            cache[keys[index]] = value
    if len(cache) > _MEMO_ENTRIES:
        # Evict the newest entries: common words are cached early, so later ones are the least likely to be reused.
        while len(cache) > _MEMO_ENTRIES * 3 // 4:
            cache.popitem()
    return values
