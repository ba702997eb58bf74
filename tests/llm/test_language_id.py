"""Test trigram profiles against a bind-and-bundle reference implementation, and predictions on held-out texts."""

import random
import unicodedata
from collections import Counter

import numpy as np
import pytest

from ratebook.llm import language_id
from ratebook.llm.language_id import (
    bundle,
    identify_languages,
    fit_prototypes,
    hash_letter_vectors,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    edge_case_rows,
    prose,
)


def _reference_profile(text: str, dimensions: int) -> np.ndarray:
    def encode_letter(letter: str) -> np.ndarray:
        code = 0 if letter == " " else (ord(letter) - 1) % 65_535 + 1
        return 1 - 2 * np.unpackbits(
            hash_letter_vectors(np.array([code]), dimensions)
        ).astype(int)

    letters = "".join(
        char if unicodedata.category(char)[0] in "LM" else " " for char in text.lower()
    )
    normalised = f" {' '.join(letters.split())} "
    profile = np.zeros(dimensions)
    for (first, second, third), count in Counter(
        zip(normalised, normalised[1:], normalised[2:])
    ).items():
        profile += (
            count.bit_length()
            * np.roll(encode_letter(first), 16)
            * np.roll(encode_letter(second), 8)
            * encode_letter(third)
        )
    return profile


def test_profiles_match_reference():
    large_alphabet_text = "".join(map(chr, range(0x4E00, 0x5600)))
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        prose(random.Random(12), 500, "bb"),
        large_alphabet_text,
    ]

    profiles = bundle(texts, np.arange(len(texts)), 128)

    assert np.array_equal(profiles, [_reference_profile(text, 128) for text in texts])
    assert np.array_equal(
        bundle(texts, np.zeros(len(texts), int), 128), [profiles.sum(0)]
    )


def test_classifies_held_out_texts_despite_label_noise_and_class_imbalance(spark):
    rng = random.Random(13)
    languages = rng.choices(list(SYLLABLES), [20, 2, 2], k=300)
    labels = [
        rng.choice([None, *SYLLABLES]) if n % 20 == 0 else lang
        for n, lang in enumerate(languages)
    ]
    train_rows = [
        (n, prose(rng, 40, lang), labels[n]) for n, lang in enumerate(languages)
    ]
    test_rows = [
        (n, prose(rng, 8, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 50)
    ]

    prototypes = fit_prototypes(documents(spark, train_rows))
    predictions = identify_languages(
        documents(spark, test_rows), prototypes, carry=["lang"]
    ).collect()

    assert len(predictions) == 150 and all(
        row.lang_pred == row.lang and 0.2 < row.score <= 1 for row in predictions
    )
    assert np.array_equal(
        prototypes.vectors,
        fit_prototypes(documents(spark, train_rows[::-1], 1)).vectors,
    )


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(spark):
    train_rows = [
        (1, "the same words", "yy"),
        (2, "the same words", "xx"),
        (3, "123", "no letters"),
        (4, None, "no text"),
    ]
    test_rows = [*edge_case_rows(), (98, "\U00020000"), (99, "\u0301")]

    prototypes = fit_prototypes(documents(spark, train_rows))
    predictions_df = identify_languages(documents(spark, test_rows), prototypes)

    assert prototypes.languages == ["xx", "yy"]
    expected = [
        (doc_id, "xx" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text in test_rows
    ]
    assert_same_rows(predictions_df.select("doc_id", "lang_pred"), expected)
    assert predictions_df.filter(
        "score NOT BETWEEN 0 AND 1 OR lang_pred = 'und' AND score <> 0"
    ).isEmpty()


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = documents(spark, [(1, "some words")])

    assert_same_rows(
        identify_languages(docs_df, fit_prototypes(docs_df)), [(1, "und", 0.0)]
    )


def test_rejects_high_cardinality_label_column(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)

    with pytest.raises(ValueError, match="more than 2"):
        fit_prototypes(documents(spark, [(n, "words", str(n)) for n in range(3)]))
