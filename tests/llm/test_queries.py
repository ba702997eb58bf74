"""Tests for the LLM queries on sample and empty tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ratebook.llm import queries, statements
from ratebook.llm.__main__ import QUERIES, main
from ratebook.llm.corpus import get_tokenizer_path
from ratebook.operators.joins import Lookup
from tests.compare import assert_same_rows, assert_scalable_plan
from tests.tables import read_rows

TABLES = ("documents", "embeddings", "pages", "labels")


def _run_sql(data_dir: str, statement: str):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(statement).to_arrow_table()


def _join_with_table(result_df, data_dir: str, table: str) -> pd.DataFrame:
    return (
        result_df.toArrow()
        .to_pandas()
        .merge(pd.read_parquet(f"{data_dir}/{table}.parquet"), validate="one_to_one")
    )


@pytest.fixture(scope="module")
def copies_dir(sample_dir, tmp_path_factory) -> str:
    """Write a subset of each sample table, with every row duplicated under a different ID."""
    folder = tmp_path_factory.mktemp("copies")
    for table in TABLES:
        rows = pq.read_table(f"{sample_dir}/{table}.parquet").slice(0, 150)
        duplicates = rows.set_column(0, rows.field(0), pc.add(rows[0], 10**6))
        pq.write_table(
            pa.concat_tables([rows, duplicates]), folder / f"{table}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_no_rows(spark, sample_dir, tmp_path, name):
    for table in TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )

    main([name, "--tables", str(tmp_path), "--output", str(tmp_path)])

    assert spark.read.parquet(str(tmp_path / "result")).isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        "quality_outliers",
        "warc_round_trip",
        "embedding_duplicates",
        "cross_entropy_scores",
        "jaccard_groups",
    ],
)
def test_results_are_unchanged_without_broadcast_joins(
    spark, copies_dir, monkeypatch, name
):
    expected = QUERIES[name](spark, copies_dir).toArrow()
    monkeypatch.setattr(Lookup.__init__, "__defaults__", (-1,))

    assert_same_rows(QUERIES[name](spark, copies_dir), expected)


def test_quality_outliers_match_reference_sql_and_unseen_labels(spark, sample_dir):
    quality_df = queries.run_quality_outliers(spark, sample_dir)

    assert_same_rows(
        quality_df.drop("kept", "distance"),
        _run_sql(sample_dir, statements.TEXT_STATISTICS),
    )
    labelled = _join_with_table(
        quality_df.where("NOT base_failed"), sample_dir, "labels"
    )
    assert labelled.groupby("quality")["kept"].mean().round(2).to_dict() == {0: 0, 1: 1}


def test_jaccard_groups_match_reference_sql(spark, sample_dir):
    groups_df = queries.run_jaccard_groups(spark, sample_dir)

    assert_same_rows(groups_df, _run_sql(sample_dir, statements.JACCARD_GROUPS))
    assert_scalable_plan(groups_df)


def test_checksums_and_token_counts_match_sentencepiece(spark, sample_dir):
    model = SentencePieceProcessor(model_file=get_tokenizer_path(queries.PIECE_MODEL))
    encoded = [
        (row["doc_id"], row["text"], model.encode(row["text"]))
        for row in read_rows(sample_dir, "documents")
    ]

    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert_same_rows(
        queries.run_piece_round_trip(spark, sample_dir),
        [
            (
                doc_id,
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(model.decode(ids)),
            )
            for doc_id, _, ids in encoded
        ],
    )
    assert_same_rows(
        queries.run_token_counts(spark, sample_dir),
        [
            (doc_id, len(text.encode()), len(ids), len(ids) > 4096)
            for doc_id, text, ids in encoded
        ],
    )


def test_packed_segment_checksums_match_token_ids(spark, sample_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.PACKING_TOKENIZER))
    token_ids = {
        row["doc_id"]: np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        for row in read_rows(sample_dir, "documents")
    }

    segments = queries.run_packed_sequences(spark, sample_dir).collect()

    assert all(
        zlib.crc32(token_ids[s.doc_id][s.start : s.start + s.length]) == s.ids_crc32
        for s in segments
    )
    token_count = sum(segment.length for segment in segments)
    assert (
        token_count
        == sum(map(len, token_ids.values()))
        > 0.99 * 2048 * len({segment.sequence_id for segment in segments})
    )


def test_language_detection_is_accurate_on_held_out_split(spark, sample_dir):
    predictions = _join_with_table(
        queries.run_language_profiles(spark, sample_dir), sample_dir, "documents"
    )

    assert list(predictions["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in predictions["doc_id"]
    ]
    assert predictions.query("held_out").eval("lang == lang_pred").mean() > 0.98


def test_low_quality_documents_have_higher_cross_entropy(spark, sample_dir):
    scores = _join_with_table(
        queries.run_cross_entropy_scores(spark, sample_dir), sample_dir, "labels"
    )

    low_quality, high_quality = (
        scores.loc[scores["quality"] == quality, "score"].to_numpy()
        for quality in (0, 1)
    )
    assert np.greater.outer(low_quality, high_quality).mean() > 0.75


def test_license_scan_matches_only_documents_with_license_text(spark, sample_dir):
    results = _join_with_table(
        queries.run_license_scan(spark, sample_dir), sample_dir, "documents"
    )

    assert list(results["n_matches"] > 0) == list(
        results["text"].str.contains("License|rights reserved")
    )
    mit_rows = results.query("license_id == 'MIT'").itertuples()
    assert {row.text[int(row.span_start) : int(row.span_end)] for row in mit_rows} == {
        "Released under the MIT License"
    }


def test_output_has_one_row_per_page_and_embedding(spark, sample_dir):
    pages = _join_with_table(
        queries.run_warc_round_trip(spark, sample_dir), sample_dir, "pages"
    )
    embeddings = _join_with_table(
        queries.run_embedding_duplicates(spark, sample_dir), sample_dir, "embeddings"
    )

    assert list(pages["payload_bytes"]) == [
        len(html.encode()) for html in pages["html"]
    ]
    assert [len(pages), len(embeddings)] == [
        len(read_rows(sample_dir, table)) for table in ("pages", "embeddings")
    ]
