"""Pipeline from raw documents to packed training sequences: quality and language filters, deduplication, packing.

Each stage takes the session, the previous stage's output and the corpus directory. All stages except the last
return exactly the document columns. Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from ratebook.llm.corpus import DOCUMENT_COLUMNS, read_table
from ratebook.llm.jaccard import find_jaccard_components
from ratebook.llm.language_id import has_letter, identify_languages, fit_prototypes
from ratebook.llm.quality import evaluate_quality
from ratebook.llm.queries import build_packing_manifest
from ratebook.operators.joins import Lookup
from ratebook.workspace import materialize

# Languages with the same script share trigrams, so cosine similarity to the nearest wrong language is about 0.3.
# A 50-word text scores at least 0.5 for its own language, and just over 0.4 at worst for an even mix of two known ones.
MIN_LANGUAGE_SCORE = 0.4


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short or repetitive texts, and outliers within each language and source."""
    return (
        evaluate_quality(docs, carry=DOCUMENT_COLUMNS)
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain no letters or match none of the languages labelled in the corpus.

    A null or wrong label does not drop a document and is not corrected. If no document is labelled, every text that
    contains a letter is kept.
    """
    prototypes = fit_prototypes(docs)
    if not prototypes.languages:
        return docs.filter(has_letter()).select(DOCUMENT_COLUMNS)
    scored_df = identify_languages(docs, prototypes, carry=DOCUMENT_COLUMNS)
    return scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest ``doc_id`` in each connected component.

    Documents are linked at a Jaccard similarity threshold of 0.8 on five-word shingles. If several rows share the
    retained id, the one that sorts first is kept. Rows with a null id or no words are in no component and are kept.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    grouped_by_id = (
        find_jaccard_components(docs, width=5, threshold=0.8)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    dedup_flags_df = grouped_by_id.agg(
        expr("MIN(component_id) = doc_id AS stays"), count("*").alias("rows")
    )
    dedup_flags_df = materialize(
        dedup_flags_df.filter("NOT stays OR rows > 1").drop("rows"), "duplicates"
    )
    unique_df = Lookup(dedup_flags_df, ["doc_id"]).join(docs, "left_anti")
    if dedup_flags_df.filter("stays").isEmpty():
        return unique_df
    duplicate_id_df = Lookup(dedup_flags_df.filter("stays"), ["doc_id"]).join(
        docs, "left_semi"
    )
    deduplicated_df = duplicate_id_df.groupBy("doc_id").agg(
        F.min(struct(*DOCUMENT_COLUMNS)).alias("document")
    )
    return unique_df.union(deduplicated_df.select("document.*"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the packing manifest."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result for the caller to save.

    Each stage's output is materialized as Parquet under the shared directory and kept until the application ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
