"""Vectorized byte-pair encoding (BPE) merges for batches of short words."""

import numpy as np
import pandas as pd
import pyarrow as pa

from ratebook.llm.batches import lengths_to_offsets

# Each cell packs a symbol id into its low bits and the merge rank of the pair starting there into its high bits.
_SYMBOL_BITS = 31
_SYMBOL_MASK = _NO_RANK = 2**_SYMBOL_BITS - 1


class PairMerges:
    """BPE merge table built from a ``vocabulary`` and its ``merges``, ordered lowest rank first."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        self._edge = max(vocabulary.values()) + 1
        merge_ids = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        left, right, self._merged = np.array(merge_ids, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(self._pair_keys(left, right))

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return token ids for each word in ``symbols``, delimited by ``offsets``. Requires one or more words, none empty.

        Words of equal length are processed as one matrix. Each word merges its leftmost lowest-rank pair and moves to
        the next shorter group, so a single pass from longest to shortest completes all words.
        """
        lengths = np.diff(offsets)
        starts = offsets[:-1] + np.arange(len(offsets) - 1)
        symbols = np.insert(symbols.astype(np.int64), offsets[1:], self._edge)
        initial_cells = self._cells(symbols, np.roll(symbols, -1))
        cells = np.empty(0, np.int64)
        word_indices = np.empty(0, np.int64)
        results = []
        for length in range(lengths.max(), 0, -1):
            new_indices = np.flatnonzero(lengths == length)
            width = length + 1
            word_indices = np.append(word_indices, new_indices)
            rows = np.append(
                cells, initial_cells[starts[new_indices, None] + np.arange(width)]
            ).reshape(-1, width)
            merge_columns = rows.argmin(1)
            ranks = rows[np.arange(len(rows)), merge_columns] >> _SYMBOL_BITS
            done = np.flatnonzero(ranks == _NO_RANK)
            active = np.flatnonzero(ranks != _NO_RANK)
            results.append(
                (
                    word_indices[done],
                    np.full(len(done), length),
                    rows.take(done, 0)[:, :-1].ravel() & _SYMBOL_MASK,
                )
            )

            word_indices = word_indices[active]
            cells = rows.take(active, 0).ravel()
            merged_ids = self._merged[ranks[active]]
            merge_positions = merge_columns[active] + width * np.arange(len(active))
            cells[merge_positions - 1] = self._cells(
                cells[merge_positions - 1] & _SYMBOL_MASK, merged_ids
            )
            cells[merge_positions] = self._cells(
                merged_ids, cells[merge_positions + 2] & _SYMBOL_MASK
            )
            cells = np.delete(cells, merge_positions + 1)
        word_indices, token_counts, ids = map(np.concatenate, zip(*results))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(token_counts), ids.astype(np.uint32)
        ).take(np.argsort(word_indices))

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * (self._edge + 1) + right

    def _cells(self, symbols: np.ndarray, next_symbols: np.ndarray) -> np.ndarray:
        ranks = (
            self._pairs.get_indexer(self._pair_keys(symbols, next_symbols)) & _NO_RANK
        )
        return (ranks << _SYMBOL_BITS) | symbols
