"""Language identification with hyperdimensional computing (HDC).

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter maps to a random
bipolar (+1/-1) vector. A trigram vector is the element-wise product of its letter vectors, each permuted by position.
A text profile is the sum of its trigram vectors, and a language prototype is the sum of its text profiles.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode, struct, when
from pyspark.sql.types import StructType

from ratebook.llm.batches import (
    slice_batches,
    mix_hash64,
    lengths_to_offsets,
    find_run_boundaries,
    tally,
)
from ratebook.llm.corpus import sanitize_text

UNDETERMINED = "und"
MAX_LANGUAGES = 4096
_SLICE_BYTES = 2 * 2**20
_TRIGRAMS_PER_CHUNK = 512
# Code points above 16 bits reuse other letters' vectors so that a trigram and a row index fit in one integer.
_LETTER_VECTORS = 2**16 - 1


class Prototypes(NamedTuple):
    """Alphabetically sorted ``languages`` and their prototype ``vectors``, one row per language."""

    languages: list[str]
    vectors: np.ndarray


def hash_letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a bit-packed bipolar vector for each code point. Hashing keeps the vectors identical across tasks."""
    hash_inputs = (code_points.astype(np.uint64)[:, None] << 32) | np.arange(
        dimensions // 64, dtype=np.uint64
    )
    return mix_hash64(hash_inputs).astype("<u8").view(np.uint8)


def _encode_symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode the lowercased ``texts``, returning the alphabet, symbol indices and each symbol's row index.

    Letters and combining marks are symbols. Text boundaries and runs of other characters collapse to separator 0.
    """
    padded = [f" {text.lower()} " for text in texts]
    lengths = [len(text) for text in padded]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    distinct_points = np.flatnonzero(np.bincount(code_points))
    is_letter = np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in distinct_points
        ]
    )
    symbol_lookup = np.zeros(distinct_points[-1] + 1, np.uint16)
    letter_ids = np.where(is_letter, (distinct_points - 1) % _LETTER_VECTORS + 1, 0)
    alphabet, symbol_lookup[distinct_points] = np.unique(
        letter_ids, return_inverse=True
    )
    symbols = symbol_lookup[code_points]
    keep_mask = (symbols | np.roll(symbols, 1)) > 0
    keep_mask[lengths_to_offsets(lengths)[:-1]] = True
    return (
        alphabet,
        symbols[keep_mask],
        np.repeat(np.arange(len(texts), dtype=np.uint16), lengths)[keep_mask],
    )


def bundle(texts: list[str], group_ids: np.ndarray, dimensions: int) -> np.ndarray:
    """Sum the profiles of up to 65,535 ``texts`` by ``group_ids``, returning one vector per group.

    Each trigram is weighted by the bit length of its count, so a heavily repeated word cannot dominate a text.
    All sums are integer-valued, so the result does not depend on summation order.
    """
    alphabet, symbols, rows = _encode_symbols(texts)
    radix = len(alphabet)
    symbols = symbols.astype(np.uint32 if radix**3 * len(texts) < 2**32 else np.uint64)
    packed_keys = ((symbols[:-2] * radix + symbols[1:-1]) * radix + symbols[2:]) * len(
        texts
    ) + rows[2:]
    unique_keys, counts = tally(packed_keys[rows[:-2] == rows[2:]])
    trigrams, rows = np.divmod(unique_keys, len(texts))
    weights = np.frexp(counts)[1]
    run_bounds = find_run_boundaries(trigrams)

    permuted = [
        np.roll(hash_letter_vectors(alphabet, dimensions), shift, 1)
        for shift in (2, 1, 0)
    ]
    sums = np.zeros((group_ids.max() + 1, dimensions), np.float32)
    for start in range(0, len(run_bounds) - 1, _TRIGRAMS_PER_CHUNK):
        chunk_bounds = run_bounds[start : start + _TRIGRAMS_PER_CHUNK + 1]
        letters = np.unravel_index(
            trigrams[chunk_bounds[:-1]].astype(np.int64), [radix] * 3
        )
        trigram_bits = (
            permuted[0][letters[0]] ^ permuted[1][letters[1]] ^ permuted[2][letters[2]]
        )
        signs = (1 - 2 * np.unpackbits(trigram_bits, 1).view(np.int8)).astype(
            np.float32
        )
        chunk = slice(chunk_bounds[0], chunk_bounds[-1])
        columns = np.repeat(np.arange(len(signs)), np.diff(chunk_bounds))
        group_weights = np.bincount(
            group_ids[rows[chunk]] * len(signs) + columns,
            weights[chunk],
            len(sums) * len(signs),
        )
        group_weights = group_weights.reshape(len(sums), -1).astype(np.float32)
        active_groups = np.flatnonzero(group_weights.any(1))
        sums[active_groups] += group_weights[active_groups] @ signs
    return sums


def has_letter() -> Column:
    """Return a boolean column that is true when ``text`` contains at least one Unicode letter."""
    return sanitize_text().rlike(r"\p{L}")


def _text_with_letters_or_empty() -> Column:
    return when(has_letter(), sanitize_text()).otherwise("").alias("text")


def fit_prototypes(docs: DataFrame, dimensions: int = 2048) -> Prototypes:
    """Fit one prototype per ``lang`` from the full ``text`` of each row, ignoring rows with no label or no letters.

    Each task pre-aggregates its texts into one vector per language. Duplicate rows are all counted. More than
    :data:`MAX_LANGUAGES` languages raise ``ValueError``, which bounds the data that is collected and broadcast.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")
    labelled_df = docs.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), _text_with_letters_or_empty()
    )
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")

    def sum_profiles_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in slice_batches(batches, _SLICE_BYTES):
            languages = batch["lang"].dictionary_encode()
            vectors = bundle(
                batch["text"].to_pylist(), languages.indices.to_numpy(), dimensions
            )
            for language, vector in zip(languages.dictionary.to_pylist(), vectors):
                sums[language] = sums.get(language, 0) + vector.astype(np.int64)
        if sums:
            yield pa.record_batch({"lang": list(sums), "vector": list(sums.values())})

    partial_sums_df = labelled_df.mapInArrow(
        sum_profiles_by_language, "lang string, vector array<long>"
    )
    totals_df = (
        partial_sums_df.select("lang", posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
    )
    vector_agg = expr("SORT_ARRAY(COLLECT_LIST(STRUCT(pos, total))).total AS vector")
    prototype_table = (
        totals_df.groupBy("lang")
        .agg(vector_agg)
        .filter("EXISTS(vector, x -> x <> 0)")
        .toArrow()
        .sort_by("lang")
    )
    vectors = (
        prototype_table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, dimensions)
    )
    return Prototypes(prototype_table["lang"].to_pylist(), vectors)


def identify_languages(
    docs: DataFrame, prototypes: Prototypes, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict the language of each full ``text``, returning the ``carry`` columns, ``lang_pred`` and ``score``.

    The prediction is the nearest prototype, with ties broken alphabetically. The score is the cosine similarity to
    that prototype, clipped at 0. Only the text is used for prediction, and no shuffle is needed.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if there are no prototypes.
    Duplicate rows get identical results, and empty input returns no rows.
    """
    vectors_broadcast = docs.sparkSession.sparkContext.broadcast(
        prototypes.vectors.astype(np.float64)
    )
    labels = pa.array([*prototypes.languages, UNDETERMINED])

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = vectors_broadcast.value
        for batch in slice_batches(batches, _SLICE_BYTES):
            profiles = bundle(
                batch["text"].to_pylist(), np.arange(len(batch)), vectors.shape[1]
            ).astype(np.float64)
            norms = np.outer(
                np.linalg.norm(profiles, axis=1), np.linalg.norm(vectors, axis=1)
            )
            # The last column is the "und" fallback. At -2, it is selected only when no cosine similarity is defined.
            similarities = np.column_stack(
                [np.full(norms.shape, -np.inf), np.full(len(batch), -2)]
            )
            np.divide(
                profiles @ vectors.T, norms, out=similarities[:, :-1], where=norms > 0
            )
            predictions = labels.take(similarities.argmax(1))
            scores = similarities.max(1).clip(0, 1)
            yield pa.record_batch(
                {"carried": batch["carried"], "lang_pred": predictions, "score": scores}
            )

    input_df = docs.select(
        struct(*carry).alias("carried"), _text_with_letters_or_empty()
    )
    schema = StructType(
        [
            input_df.schema["carried"],
            *StructType.fromDDL("lang_pred string, score double"),
        ]
    )
    return input_df.mapInArrow(predict_batches, schema).select(
        "carried.*", "lang_pred", "score"
    )
