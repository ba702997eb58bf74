"""Queries that run each operator with its production settings on a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ratebook.llm.corpus import read_table, get_tokenizer_path
from ratebook.llm.cross_entropy import score_cross_entropy_difference
from ratebook.llm.embedding_dedup import near_duplicates
from ratebook.llm.jaccard import find_jaccard_components
from ratebook.llm.language_id import identify_languages, fit_prototypes
from ratebook.llm.licenses import scan_licenses
from ratebook.llm.packing import pack_documents
from ratebook.llm.piece_encoding import encode_pieces
from ratebook.llm.quality import evaluate_quality
from ratebook.llm.token_counts import count_tokens
from ratebook.llm.warc import read_records, write_archive
from ratebook.operators.joins import Lookup
from ratebook.workspace import new_temp_path

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
CONTEXT_LIMIT = 4096


def run_quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics and flag documents that are short, repetitive, or outliers for their language/source."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = evaluate_quality(read_table(spark, data_dir, "documents"))
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences and return each segment's position and a checksum of its token ids."""
    return pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), EOS_TOKEN_ID
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "CRC32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def run_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the packing manifest."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def run_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with SentencePiece, and return checksums of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_pieces(
        docs, get_tokenizer_path(PIECE_MODEL), round_trip=True
    ).selectExpr(
        "doc_id",
        "BIGINT(SIZE(ids)) AS n_tokens",
        "SHA2(ARRAY_JOIN(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "SHA2(decoded, 256) AS decoded_sha256",
    )


def run_warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page as a WARC record, deduplicating identical payloads, and read the records back."""
    archive_dir = new_temp_path(spark, "warc")
    records = read_records(
        write_archive(read_table(spark, data_dir, "pages"), archive_dir), archive_dir
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def run_embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings within each label at a cosine similarity of at least 0.93, and keep one per cluster."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def run_cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by its similarity to the documents labelled high-quality and non-toxic."""
    target_labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        "quality = 1 AND toxic = 0"
    )
    targets = Lookup(
        target_labels.selectExpr("doc_id", "TRUE AS is_target").distinct(), ["doc_id"]
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_cross_entropy_difference(targets.join(docs, "left"))


def run_language_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language prototypes on an 80% training split, and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", "CRC32(STRING(doc_id)) % 5 <=> 0 AS held_out"
    )
    return identify_languages(
        docs, fit_prototypes(docs.filter("NOT held_out")), carry=["doc_id", "held_out"]
    )


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those that exceed 4,096 tokens."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(PIECE_MODEL)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_LIMIT)


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in every document, and report the coverage and span of the best match."""
    best_match_sql = "GET(matches, INT(ARRAY_POSITION(matches.coverage, ARRAY_MAX(matches.coverage))) - 1)"
    scanned = scan_licenses(read_table(spark, data_dir, "documents")).withColumn(
        "best", expr(best_match_sql)
    )
    return scanned.selectExpr(
        "doc_id",
        "best.license_id",
        "best.coverage",
        "best.start AS span_start",
        "best.end AS span_end",
        "BIGINT(SIZE(matches)) AS n_matches",
        "ARRAY_JOIN(ARRAY_SORT(ARRAY_DISTINCT(matches.license_id)), ' ') AS all_licenses",
    )


def run_jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return find_jaccard_components(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )
