"""Test that each pipeline stage applies its filter, retains clean documents and handles edge cases."""

import random

import pytest

import corpus_pipeline
from ratebook.llm.corpus import DOCUMENT_COLUMNS
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    edge_case_rows,
    prose,
    words,
    write_documents,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_drops_expected_rows_and_clean_rows_are_packed(spark, tmp_path):
    rng = random.Random(18)
    clean_rows = [
        (n, prose(rng, rng.randint(80, 400), lang), lang, "web")
        for n, lang in enumerate(["aa", "bb"] * 60)
    ]
    dropped_by_stage = {
        "quality_rules": [
            (200, None),
            (201, "too short"),
            (202, "$$$ ".join(words(rng, 99)), "aa", "web"),
        ],
        "language_id": [(203, prose(rng, 200, "cc"), None, "web")],
        "near_duplicates": [
            (204, *clean_rows[0][1:]),
            (205, f"{clean_rows[1][1]} Und.", "bb", "mirror"),
        ],
    }
    rows = clean_rows + [
        row for dropped_rows in dropped_by_stage.values() for row in dropped_rows
    ]

    docs_df = documents(spark, rows)
    for stage_name, dropped_rows in dropped_by_stage.items():
        filtered_df = spark.createDataFrame(
            STAGES[stage_name](spark, docs_df, "").toArrow()
        )
        assert filtered_df.columns == DOCUMENT_COLUMNS
        assert_same_rows(
            docs_df.select(DOCUMENT_COLUMNS).exceptAll(filtered_df).select("doc_id"),
            [row[:1] for row in dropped_rows],
        )
        docs_df = filtered_df

    packed_df = corpus_pipeline.run(spark, write_documents(tmp_path, rows))
    assert_same_rows(
        packed_df.select("doc_id").distinct(), [row[:1] for row in clean_rows]
    )


def test_language_filter_drops_unknown_language_in_same_script_but_keeps_short_and_mixed_texts(
    spark, monkeypatch
):
    # Add a synthetic language that shares three syllables with "aa".
    monkeypatch.setitem(
        SYLLABLES, "dd", ["ka", "ri", "to", "lu", "vi", "qe", "zo", "dy"]
    )
    rng = random.Random(19)
    labelled_rows = [
        (n, prose(rng, 200, lang), lang) for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    short_rows = [
        (100 + n, prose(rng, 50, lang)) for n, lang in enumerate(["aa", "bb"] * 5)
    ]
    mixed_rows = [
        (200 + n, f"{prose(rng, n, 'aa')} {prose(rng, n, 'bb')}") for n in (25, 50, 200)
    ]
    unknown_lang_rows = [(500 + n, prose(rng, 200, "dd")) for n in range(10)]

    filtered_df = STAGES["language_id"](
        spark,
        documents(spark, labelled_rows + short_rows + mixed_rows + unknown_lang_rows),
        "",
    )

    assert_same_rows(
        filtered_df.select("doc_id"),
        [row[:1] for row in labelled_rows + short_rows + mixed_rows],
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [16]),
        ("language_id", [*range(4, 13), 14, 15, 16, None, -7, -7]),
        ("near_duplicates", [*range(17), None, -7]),
        ("packing", [*range(17), None, -7, -7]),
    ],
)
def test_stage_handles_edge_cases_and_conflicting_columns(spark, name, kept):
    result_df = STAGES[name](spark, documents(spark, edge_case_rows()), "")

    per_doc_df = result_df.filter("start = 0") if name == "packing" else result_df
    assert_same_rows(per_doc_df.select("doc_id"), [(doc_id,) for doc_id in kept])


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
