"""Fast text encoding that matches the tokenizers library, using word-level encoding where the tokenizer allows it."""

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ratebook.llm.batches import (
    to_string_list,
    gather_and_concat,
    lengths_to_offsets,
    get_or_compute,
    split_words,
)
from ratebook.llm.pair_merges import PairMerges

_TEXTS_PER_CALL = 1024
_LATIN_END = 0x250
# Letters in the Latin Unicode blocks that remain alphabetic when lowercased. No normalisation form composes two of them.
_LETTERS = "".join(
    letter for letter in map(chr, range(_LATIN_END)) if letter.lower().isalpha()
)
# Vectorised merging is quadratic in word length, so longer words fall back to the tokenizers library.
_MAX_PLAIN_WORD_BYTES = 64
_PLAIN_PROBES = [
    _LETTERS,
    *_LETTERS,
    "Word",
    f"camelCase{punctuation}",
    *(f"ÉLAN{mark}" for mark in punctuation),
]
_SPACING_PROBE = " One,  two\tthree\r\nfour's\x0b5\x0c6 "


def _encode_with_tokenizer(tokenizer: Tokenizer, texts: list[str]) -> Iterator[bytes]:
    # Disable tokenizer parallelism because Spark allocates the remaining cores to other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    # Encoding objects are large, so encode in batches to limit memory use.
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        encodings = tokenizer.encode_batch_fast(
            texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
        )
        yield from (array("I", encoding.ids).tobytes() for encoding in encodings)


def _to_list_array(encoded: Iterable[bytes]) -> pa.ListArray:
    encoded = list(encoded)
    offsets = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64)) // 4
    return pa.ListArray.from_arrays(
        offsets, np.frombuffer(b"".join(encoded), np.uint32)
    )


def _normalise_and_pretokenize(tokenizer: Tokenizer, letter: str) -> str:
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    normalised = normalizer.normalize_str(letter) if normalizer else letter
    return (
        "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalised))
        if pre_tokenizer
        else normalised
    )


class _PlainWords:
    """Vectorised BPE encoder for plain words: Latin letters followed by optional ASCII punctuation."""

    def __init__(
        self, tokenizer: Tokenizer, char_token_ids: list[list[int]], merges: PairMerges
    ):
        self._tokenizer = tokenizer
        self._spellings = pa.array(char_token_ids)
        self._merges = merges

    @classmethod
    def if_exact(cls, tokenizer: Tokenizer) -> "_PlainWords | None":
        """Return an encoder if the model is standard BPE and the probe strings match the library's IDs, else None."""
        model = json.loads(tokenizer.to_str())["model"]
        if model["type"] != "BPE" or any(
            map(model.get, ["dropout", "continuing_subword_prefix", "ignore_merges"])
        ):
            return None
        mid_word_symbols = [
            _normalise_and_pretokenize(tokenizer, char) if char in _LETTERS else ""
            for char in map(chr, range(_LATIN_END))
        ]
        suffix = model["end_of_word_suffix"] or ""
        word_end_symbols = [
            symbols and [*symbols[:-1], symbols[-1] + suffix]
            for symbols in mid_word_symbols
        ]
        char_token_ids = [
            list(map(model["vocab"].get, symbols))
            for symbols in mid_word_symbols + word_end_symbols
        ]
        covers_all_letters = all(None not in ids for ids in char_token_ids) and all(
            char_token_ids[ord(letter)] for letter in _LETTERS
        )
        has_unique_merges = len(set(map(tuple, model["merges"]))) == len(
            model["merges"]
        )
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        if not (
            covers_all_letters
            and has_unique_merges
            and all(
                token.lstrip(_LETTERS).lstrip(punctuation) for token in added_tokens
            )
        ):
            return None
        encoder = cls(
            tokenizer, char_token_ids, PairMerges(model["vocab"], model["merges"])
        )
        matches_tokenizer = encoder.encode(pa.array(_PLAIN_PROBES)) == _to_list_array(
            _encode_with_tokenizer(tokenizer, _PLAIN_PROBES)
        )
        return encoder if matches_tokenizer else None

    @staticmethod
    def takes(words: pa.Array) -> np.ndarray:
        stems = pc.ascii_rtrim(words, punctuation)
        stem_bytes, unsupported_bytes = (
            pc.binary_length(part).to_numpy()
            for part in (stems, pc.utf8_ltrim(stems, _LETTERS))
        )
        return (
            (unsupported_bytes == 0)
            & (stem_bytes > 0)
            & (stem_bytes <= _MAX_PLAIN_WORD_BYTES)
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        stems = pc.ascii_rtrim(words, punctuation).dictionary_encode()
        suffixes = pc.utf8_ltrim(words, _LETTERS).dictionary_encode()
        suffix_ids = _to_list_array(
            _encode_with_tokenizer(self._tokenizer, to_string_list(suffixes.dictionary))
        )
        token_ids = pa.concat_arrays([self._merge(stems.dictionary), suffix_ids])
        indices = np.column_stack(
            [stems.indices, suffixes.indices.to_numpy() + len(stems.dictionary)]
        )
        return gather_and_concat(
            token_ids, indices.ravel(), 2 * np.arange(len(words) + 1)
        )

    def _merge(self, stems: pa.Array) -> pa.ListArray:
        [joined] = pc.binary_join(
            pa.ListArray.from_arrays([0, len(stems)], stems), pa.scalar("", stems.type)
        )
        code_points = np.frombuffer(joined.as_py().encode("utf-32-le"), "<u4").copy()
        offsets = lengths_to_offsets(pc.utf8_length(stems).to_numpy())
        code_points[offsets[1:] - 1] += _LATIN_END
        symbols = gather_and_concat(self._spellings, code_points, offsets)
        return self._merges.apply(symbols.values.to_numpy(), symbols.offsets.to_numpy())


class TextEncoder:
    """Encode text without special tokens, truncation or padding, using two fast paths validated on probe strings.

    If the tokenizer discards whitespace, each distinct word is encoded once. Plain words then use vectorised BPE,
    while the rest are encoded by the library and cached. When broadcast, the encoder is loaded once per worker.
    """

    def __init__(self, serialised: bytes):
        self._tokenizer = Tokenizer.from_buffer(serialised)
        self._memo = {}
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, *word_ids = _encode_with_tokenizer(
            self._tokenizer, [_SPACING_PROBE, *_SPACING_PROBE.split()]
        )
        self._drops_white_space = text_ids == b"".join(word_ids)
        self._plain_words = (
            _PlainWords.if_exact(self._tokenizer) if self._drops_white_space else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text as unsigned 32-bit integers."""
        if self._drops_white_space:
            words, offsets = split_words(texts)
            return gather_and_concat(
                self._encode_words(words.dictionary), words.indices, offsets
            )
        distinct = texts.dictionary_encode()
        return _to_list_array(
            _encode_with_tokenizer(self._tokenizer, to_string_list(distinct.dictionary))
        ).take(distinct.indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = (
            self._plain_words.takes(words)
            if self._plain_words
            else np.zeros(len(words), bool)
        )
        fallback_words = to_string_list(words.filter(~is_plain))
        parts = [
            _to_list_array(
                get_or_compute(
                    self._memo,
                    fallback_words,
                    lambda missing: _encode_with_tokenizer(self._tokenizer, missing),
                )
            )
        ]
        if is_plain.any():
            parts.append(self._plain_words.encode(words.filter(is_plain)))
        indices = (
            np.where(
                is_plain,
                len(fallback_words) + np.cumsum(is_plain),
                np.cumsum(~is_plain),
            )
            - 1
        )
        return pa.concat_arrays(parts).take(indices)
