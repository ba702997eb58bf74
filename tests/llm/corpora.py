"""Helpers for building small test corpora. All words, texts and vectors are synthetic."""

import itertools
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": ["ka", "ri", "to", "mu", "sa", "ne", "ho", "ya"],
    "bb": ["stro", "pfl", "en", "und", "sch", "ig", "wäl", "ber"],
    "cc": ["жи", "во", "пра", "ст", "ель", "но", "да", "ки"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  two",
    "  padded   on all    sides ",
    "line\r\nline\r\n\n \nline\nline",
    "a▁ ▁▁b ▁",
    "<s> </s> <unk> <0x41> <|endoftext|>x <|startoftext|>",
    "nul\x00 separators\x1c\x1f\x85\xa0\u2028\u3000 between",
    "e\u0301 \u0301 İSTANBUL ΟΔΟΣ straße it's ﬁn",
    "漢字かな 🙂👩\u200d👩\u200d👧 \U00010348 �",
    "12 345 ... #*$%&|<>",
    " " * 70 + "x" * 5_000,
    "again and " * 400,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """carried peers point words lines starts kept score distance n_words ids partition lowered matches
    fingerprint original payload node component width cell weight leader key stays rows n_tokens lang_pred""".split()
DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def prose(rng: random.Random, word_count: int, lang: str = "aa") -> str:
    return "\n".join(
        " ".join(line).capitalize() + "."
        for line in itertools.batched(words(rng, word_count, lang), 15)
    )


def edge_case_rows() -> list[tuple]:
    """Rows of id and text: the odd texts, a very long one, a row without id, and one row twice."""
    long_text = prose(random.Random(0), 60_000)
    return [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (None, "a row without id"),
        (-7, "the same row"),
        (-7, "the same row"),
    ]


def document_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text) tuples, optionally followed by lang and source."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("in the way")))


def documents(spark, rows: list[tuple], num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame with extra columns to check that operators tolerate name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(document_table(rows)).repartition(num_partitions)
    )


def write_documents(output_dir, rows: list[tuple]) -> str:
    pq.write_table(document_table(rows), output_dir / "documents.parquet")
    return str(output_dir)


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
