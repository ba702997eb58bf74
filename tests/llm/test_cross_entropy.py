"""Test that cross-entropy scores match pure-Python n-gram models and identify in-domain texts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit, repeat

from ratebook.llm import cross_entropy
from ratebook.llm.cross_entropy import score_cross_entropy_difference, shared_vocabulary
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, prose


def _reference_scores(
    rows: list[tuple], order: int, prior: float, min_word_share: float
) -> list[tuple]:
    texts = [(text or "").lower().split() for _, text, _ in rows]
    word_counts = Counter(
        word
        for text, (_, _, is_target) in zip(texts, rows)
        if is_target
        for word in text
    )
    vocabulary = {
        word
        for word, count in word_counts.items()
        if count >= max(2, min_word_share * word_counts.total())
    }
    tokenized_docs = [
        [word if word in vocabulary else "<unknown>" for word in text] + ["<end>"]
        for text in texts
    ]

    def get_ngrams_by_position(tokens: list[str]) -> list[list[tuple]]:
        padded = ["<end>"] * order + tokens
        return [
            [tuple(padded[end - n : end + 1]) for n in range(order)]
            for end in range(order, len(padded))
        ]

    def compute_loss(
        tokens: list[str], training_docs: list[list[str]], scale: float
    ) -> float:
        ngrams = [
            ngram
            for doc in training_docs
            for position_ngrams in get_ngrams_by_position(doc)
            for ngram in position_ngrams
        ]
        ngram_counts = Counter(ngrams)
        context_counts = Counter(ngram[:-1] for ngram in ngrams)
        total_bits = 0
        for position_ngrams in get_ngrams_by_position(tokens):
            probability = 1 / (len(vocabulary) + 2)
            for ngram in position_ngrams:
                weight = prior if len(ngram) > 1 else len(vocabulary) + 2
                probability = (scale * ngram_counts[ngram] + weight * probability) / (
                    scale * context_counts[ngram[:-1]] + weight
                )
            total_bits -= math.log2(probability)
        return total_bits / len(tokens)

    target_fraction = sum(
        len(tokens) for tokens, row in zip(tokenized_docs, rows) if row[2]
    ) / sum(map(len, tokenized_docs))
    scored_rows = []
    for index, (doc_id, _, is_target) in enumerate(rows):
        training_indices = [n for n in range(len(rows)) if n != index]
        target_loss = compute_loss(
            tokenized_docs[index],
            [tokenized_docs[n] for n in training_indices if rows[n][2]],
            1,
        )
        background_loss = compute_loss(
            tokenized_docs[index],
            [tokenized_docs[n] for n in training_indices],
            target_fraction,
        )
        losses = (
            (target_loss, background_loss, target_loss - background_loss)
            if texts[index]
            else (None, None, None)
        )
        scored_rows.append((doc_id, bool(is_target), len(texts[index]), *losses))
    return scored_rows


@pytest.mark.parametrize(("order", "fan_in"), [(1, 512), (2, 512), (3, 2)])
def test_scores_match_reference_at_any_tree_depth(spark, order, fan_in):
    rng = random.Random(10)
    rows = [
        (n, prose(rng, rng.randint(0, 60)), rng.choice([True, False, None]))
        for n in range(40)
    ]
    rows += [
        (None, "Ka ka KA", True),
        (50, None, True),
        (51, " \n", False),
        *[(52, "ri to", True)] * 2,
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, is_target boolean"
    ).repartition(7)

    scores_df = score_cross_entropy_difference(
        docs_df, order, prior=5, min_word_share=0.006, fan_in=fan_in
    )

    assert_same_rows(
        scores_df, _reference_scores(rows, order, 5, 0.006), tolerance=1e-8
    )


@pytest.mark.parametrize(
    ("order", "broadcast_share", "token_bits"),
    [(2, 0.006, 31), (3, 0.006, 22), (3, 1, 40)],
)
def test_scores_match_reference_with_vocabulary_join_and_wide_token_ids(
    spark, monkeypatch, order, broadcast_share, token_bits
):
    rng = random.Random(12)
    rows = [(n, prose(rng, rng.randint(0, 60)), n % 3 > 0) for n in range(40)] + [
        (None, None, True)
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, is_target boolean"
    ).repartition(4)

    def build_wide_token_vocabulary(*args):
        vocabulary = shared_vocabulary(*args)
        assert vocabulary.size > len(vocabulary.head)
        return vocabulary._replace(token_bits=token_bits)

    monkeypatch.setattr(cross_entropy, "shared_vocabulary", build_wide_token_vocabulary)
    scores_df = score_cross_entropy_difference(
        docs_df, order, prior=5, fan_in=2, broadcast_share=broadcast_share
    )

    assert_same_rows(scores_df, _reference_scores(rows, order, 5, 0), tolerance=1e-8)


def test_vocabulary_includes_word_seen_twice_in_large_target_corpus(spark):
    rows = [
        (0, "twice", False),
        (1, "once", False),
        (2, "never", False),
        (3, "twice once twice", True),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, is_target boolean")
    filler_df = spark.range(4, 46).select("id", repeat(lit("a "), 100_000), lit(True))

    losses = {
        row.doc_id: row.target_loss
        for row in score_cross_entropy_difference(
            docs_df.union(filler_df), order=1
        ).collect()
    }

    # Target word count, plus 43 end tokens, plus add-one smoothing for "a", "twice", the unknown token and the end token.
    total = 4_200_003 + 43 + 4
    expected = [-math.log2((count + 1) / total * 44 / total) / 2 for count in (2, 1, 1)]
    assert [losses[n] for n in range(3)] == pytest.approx(expected, rel=1e-12)


def test_unlabelled_in_domain_texts_score_below_out_of_domain_texts(spark):
    rng = random.Random(11)
    docs_df = documents(
        spark, [(n, prose(rng, 200, "aa" if n < 100 else "bb")) for n in range(300)]
    )

    scores = score_cross_entropy_difference(
        docs_df.withColumn("is_target", expr("doc_id < 50"))
    ).collect()

    in_domain, out_of_domain = (
        [row.score for row in scores if row.doc_id in ids]
        for ids in (range(50, 100), range(100, 300))
    )
    assert max(in_domain) < 0 < min(out_of_domain)


def test_edge_case_rows_with_words_score_zero_without_target_documents(spark):
    scores_df = score_cross_entropy_difference(
        documents(spark, edge_case_rows()).withColumn("is_target", lit(False))
    )

    word_counts = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(
        scores_df.select("doc_id", "n_words", "score"),
        [(*row, 0.0 if row[1] else None) for row in word_counts],
    )
