"""Test that sequence packing emits every token exactly once and fills windows as well as an exhaustive subset search."""

import itertools
import random
import string
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from ratebook.llm.batches import lengths_to_offsets
from ratebook.llm.corpus import get_tokenizer_path
from ratebook.llm.packing import Piece, solve_subset_sum, pack_windows, pack_documents
from ratebook.llm.pair_merges import PairMerges
from ratebook.llm.word_encoding import TextEncoder
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, prose


def _pack_lengths(
    lengths: list[int], capacity: int, max_slack: int, pool_tokens: int = 10**9
) -> list[list[int]]:
    pieces = (
        Piece(doc_id, length, 0, np.zeros(length))
        for doc_id, length in enumerate(lengths)
    )
    return [
        [len(piece.ids) for piece in window]
        for window in pack_windows(pieces, capacity, max_slack, pool_tokens)
    ]


@settings(database=None, deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 3), max_size=5),
    st.integers(0, 90),
)
def test_subset_sum_matches_brute_force_optimum(available_counts, capacity):
    candidates = itertools.product(
        *(
            range(0, length * count + 1, length)
            for length, count in available_counts.items()
        )
    )

    selected_counts = solve_subset_sum(available_counts.items(), capacity)

    assert all(
        count <= available_counts[length] for length, count in selected_counts.items()
    )
    assert sum(length * n for length, n in selected_counts.items()) == max(
        s for s in map(sum, candidates) if s <= capacity
    )


def test_uses_fewer_windows_than_first_fit_decreasing():
    assert sorted(map(sorted, _pack_lengths([5, 4, 4, 3, 2, 2], 10, max_slack=10))) == [
        [2, 3, 5],
        [2, 4, 4],
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 70), min_size=1), st.integers(0, 5), st.integers(1, 300))
def test_only_last_window_may_exceed_max_slack(lengths, max_slack, pool_tokens):
    window_sizes = [
        sum(window) for window in _pack_lengths(lengths, 32, max_slack, pool_tokens)
    ]

    assert sum(window_sizes) == sum(lengths) and max(window_sizes) <= 32
    assert all(size >= 32 - max_slack for size in window_sizes[:-1])


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=20), min_size=1),
    st.randoms(use_true_random=False),
)
def test_vectorised_merges_match_reference_bpe_model(words, rng):
    vocabulary, merges = {"a": 0, "b": 1}, {}
    for _ in range(rng.randint(0, 12)):
        pair = tuple(rng.choices(list(vocabulary), k=2))
        merges[pair] = vocabulary.setdefault("".join(pair), len(vocabulary))
    symbols = np.array([vocabulary[letter] for letter in "".join(words)])

    token_ids = PairMerges(vocabulary, list(merges)).apply(
        symbols, lengths_to_offsets([len(word) for word in words])
    )

    model = BPE(vocabulary, list(merges))
    assert token_ids.to_pylist() == [
        [token.id for token in model.tokenize(word)] for word in words
    ]


def test_per_word_and_vectorised_encoding_match_reference_tokenizer():
    rng = random.Random(19)
    path = Path(get_tokenizer_path("word_bpe_49k.json"))
    fragments = [
        *map(chr, range(0x320)),
        *string.punctuation * 4,
        *[" ", ".", "'s", "J\u030c", "<|endoftext|>"] * 40,
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    encoder = TextEncoder(path.read_bytes())
    tokenizer = Tokenizer.from_file(str(path))

    for texts in (
        random_texts,
        ["", " "],
        ["12 3.4"],
        ["only plain words"],
        ["a" * size + "?!" for size in range(70)],
    ):
        expected = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            encoding.ids for encoding in expected
        ]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_pieces_match_reference_token_ids_and_form_contiguous_sequences(
    spark, vocabulary
):
    rng = random.Random(4)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    rows = edge_case_rows() + [
        (100 + n, prose(rng, rng.randint(1, 150))) for n in range(200)
    ]
    expected = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }

    pieces = pack_documents(
        documents(spark, rows),
        get_tokenizer_path(vocabulary),
        1,
        256,
        pool_tokens=9_000,
    ).collect()

    covered_positions = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = expected[piece.doc_id]
        assert (
            np.frombuffer(piece.ids, "<u4").tolist()
            == ids[piece.start : piece.start + piece.length]
        )
        assert (piece.doc_tokens, piece.offset) == (
            len(ids),
            sequence_lengths[piece.sequence_id],
        )
        covered_positions[piece.doc_id] += range(
            piece.start, piece.start + piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
    for doc_id, ids in expected.items():
        assert sorted(covered_positions[doc_id]) == sorted(
            [*range(len(ids))] * [row[0] for row in rows].count(doc_id)
        )
    assert max(sequence_lengths.values()) == 256 and sum(
        sequence_lengths.values()
    ) > 0.99 * 256 * len(sequence_lengths)


def test_packing_is_deterministic_when_task_retry_reorders_rows(spark):
    rng = random.Random(5)
    rows = [(n, prose(rng, rng.randint(1, 9))) for n in range(80)]

    def pack_rows(input_rows):
        return pack_documents(
            documents(spark, input_rows, 1),
            get_tokenizer_path("word_bpe_49k.json"),
            1,
            64,
        )

    assert_same_rows(pack_rows(rows), pack_rows(rows[::-1]))
