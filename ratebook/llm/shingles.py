"""Word shingle sets as sorted arrays of 64-bit hashes, with bitmap signatures for filtering candidate pairs."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ratebook.llm.batches import (
    mix_hash64,
    lengths_to_offsets,
    find_run_boundaries,
    split_words,
)

_LENGTH_BITS = 6
_BITS_PER_SHINGLE = 2


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every ``width``-word shingle in ``texts``, and return the hashes and each text's offset into them.

    ASCII letters are lowercased. A non-empty text with fewer than ``width`` words is padded to a single shingle, unless
    it has no words. The high bits of each hash make longer shingles sort first, because they tend to be rarer.
    """
    words, word_offsets = split_words(pc.ascii_lower(texts))
    vocab = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    n_words = np.diff(word_offsets)
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    word_hashes, word_lengths = (
        np.insert(vocab_values[words.indices], np.repeat(word_offsets[1:], padding), 0)
        for vocab_values in (
            np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)),
            pc.binary_length(words.dictionary).to_numpy(),
        )
    )
    n_shingles = np.maximum(n_words + padding - width + 1, 0)
    offsets = lengths_to_offsets(n_shingles)
    starts = np.arange(offsets[-1]) + np.repeat(
        lengths_to_offsets(n_words + padding)[:-1] - offsets[:-1], n_shingles
    )
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(width):
        hashes = mix_hash64(hashes ^ word_hashes[starts + position])
    byte_offsets = lengths_to_offsets(word_lengths)
    inverted_lengths = np.maximum(
        2**_LENGTH_BITS - 1 - (byte_offsets[starts + width] - byte_offsets[starts]), 0
    )
    return (inverted_lengths.astype(np.uint64) << (64 - _LENGTH_BITS)) | (
        hashes >> _LENGTH_BITS
    ), offsets


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct hashes from :func:`hash_shingles` in ascending order."""
    hashes, offsets = hash_shingles(texts, width)
    for start, end in pairwise(offsets):
        sorted_hashes = np.sort(hashes[start:end])
        yield sorted_hashes[find_run_boundaries(sorted_hashes)[:-1]]


def bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap signature in which each shingle flips one bit. It grows with the set to avoid saturation."""
    n_bits = max(64, 1 << (_BITS_PER_SHINGLE * len(shingles)).bit_length())
    flip_counts = np.bincount(
        (shingles & (n_bits - 1)).view(np.int64), minlength=n_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def stack_bitmaps(bitmaps: list[bytes]) -> np.ndarray:
    """Stack ``bitmaps`` as rows of 64-bit words, XOR-folding each to the width of the narrowest."""
    n_words = min(map(len, bitmaps)) // 8
    return np.stack(
        [
            np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, n_words))
            for bits in bitmaps
        ]
    )


def compute_overlap_upper_bounds(
    bitmaps: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the intersection size of every pair of a ``left`` set and a ``right`` set.

    Each bit in which two bitmaps differ implies a shingle that is in only one of the sets. See Sandes, Teodoro
    and Melo, "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations" (2020).
    """
    right_bitmaps = bitmaps[right]
    hamming_distances = np.empty((len(left), len(right)), np.int64)
    for row, left_bitmap in enumerate(bitmaps[left]):
        np.bitwise_count(right_bitmaps ^ left_bitmap).sum(1, out=hamming_distances[row])
    left_sizes = sizes[left, None]
    return np.minimum(
        (left_sizes + sizes[right] - hamming_distances) // 2,
        np.minimum(left_sizes, sizes[right]),
    )


def overlaps(query: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size of the sorted set ``query`` with each candidate. All sets must be non-empty."""
    candidate_hashes = np.concatenate(candidates)
    is_shared = (
        query.take(np.searchsorted(query, candidate_hashes), mode="clip")
        == candidate_hashes
    )
    return np.add.reduceat(
        is_shared,
        lengths_to_offsets([len(hashes) for hashes in candidates])[:-1],
        dtype=np.int64,
    )
