"""Test that encoding, decoding and token counts match the SentencePiece library on full texts."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ratebook.llm import batches
from ratebook.llm.corpus import get_tokenizer_path
from ratebook.llm.piece_encoding import build_chunk_lookup, decode_pieces, encode_pieces
from ratebook.llm.piece_model import read_model
from ratebook.llm.token_counts import count_bpe_tokens, count_tokens, load_merge_ranks
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows

MODEL_PATH = get_tokenizer_path("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
MERGE_RANKS = load_merge_ranks(MODEL_PATH)


def _rows() -> list[tuple]:
    rng = random.Random(6)
    fragments = [" ", " ", "▁", "\n", "\r", "a", "aa", "the", "é", "=", "\U00010348"]
    return edge_case_rows() + [
        (100 + n, "".join(rng.choices(fragments, k=n % 40))) for n in range(400)
    ]


@pytest.mark.parametrize("table_bytes", [0, 3_000, 10**7])
def test_encode_and_decode_match_sentencepiece_for_any_lookup_table_size(
    spark, table_bytes
):
    encoded_df = encode_pieces(
        documents(spark, _rows()), MODEL_PATH, table_bytes, round_trip=True
    )

    decoded_df = decode_pieces(
        encoded_df, MODEL_PATH, carry=["doc_id", "ids", "decoded"]
    )

    expected = [
        (doc_id, REFERENCE_TOKENIZER.encode(text or "")) for doc_id, text in _rows()
    ]
    assert_same_rows(
        decoded_df,
        [
            (doc_id, ids, *[REFERENCE_TOKENIZER.decode(ids) or ""] * 2)
            for doc_id, ids in expected
        ],
    )


def test_chunk_lookup_deduplicates_repeated_chunks_and_prioritises_most_frequent(spark):
    docs_df = documents(spark, [(1, "to be or not to  be"), (2, "to be"), (3, "to")])

    assert_same_rows(
        build_chunk_lookup(docs_df, MODEL_PATH),
        [(f" {word}", REFERENCE_TOKENIZER.encode(word)) for word in ("to", "be")],
    )
    assert_same_rows(
        build_chunk_lookup(docs_df, MODEL_PATH, table_bytes=40).select("chunk"),
        [(" to",)],
    )


def test_decode_handles_nulls_control_ids_and_invalid_utf8(spark):
    malformed_ids = [
        1,
        REFERENCE_TOKENIZER.piece_to_id("<0xC3>"),
        *REFERENCE_TOKENIZER.encode("x"),
        2,
    ]
    encoded_df = spark.createDataFrame(
        [(1, None), (2, []), (3, [None, *malformed_ids])], "doc_id long, ids array<int>"
    )

    assert_same_rows(
        decode_pieces(encoded_df, MODEL_PATH),
        [(1, None), (2, ""), (3, REFERENCE_TOKENIZER.decode(malformed_ids))],
    )


def test_token_counts_match_sentencepiece(spark):
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(REFERENCE_TOKENIZER.encode(text or "")),
        )
        for doc_id, text in _rows()
    ]

    assert_same_rows(count_tokens(documents(spark, _rows()), MODEL_PATH), expected)


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.text(
        st.sampled_from("aaeinrst  -=\n")
        | st.characters(codec="utf-8", exclude_characters="▁"),
        min_size=1,
    )
)
def test_bpe_token_count_matches_sentencepiece_for_any_text(text):
    assert count_bpe_tokens(f" {text}", MERGE_RANKS) == len(
        REFERENCE_TOKENIZER.encode(text)
    )


def test_invalid_utf8_counts_as_replacement_characters(spark):
    # The hex literal is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, STRING(X'61FF62') AS text")

    assert count_tokens(docs_df, MODEL_PATH).first().n_tokens == len(
        REFERENCE_TOKENIZER.encode("a�b")
    )


def test_rejects_model_with_pieces_spanning_word_boundaries(tmp_path):
    # Deliberately rewrite one piece in a copy of the model so that it spans a word boundary.
    invalid_model = read_model(MODEL_PATH).replace(
        "▁because".encode(), "be▁cause".encode()
    )
    (tmp_path / "crossing.model").write_bytes(invalid_model)

    with pytest.raises(ValueError, match="reach across white space"):
        read_model(str(tmp_path / "crossing.model"))


def test_full_cache_stays_bounded_and_returns_correct_results(monkeypatch):
    monkeypatch.setattr(batches, "_MEMO_ENTRIES", 8)
    cache = {}
    keys = ["x" * length for length in range(60)]

    for batch_keys in (keys[:20], keys[::-1]):
        assert batches.get_or_compute(
            cache, batch_keys, lambda missing: map(len, missing)
        ) == list(map(len, batch_keys))
        assert list(cache) == keys[:6]
