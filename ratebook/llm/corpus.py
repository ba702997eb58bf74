"""Corpus table loading and column expressions shared by all operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from ratebook import storage

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SMALL_TABLE_BYTES_PER_CORE = 16 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet``, repartitioning across all cores if the table is small and has fewer files than cores."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    needs_repartition = (
        len(df.inputFiles()) < num_cores
        and storage.size(spark, path) < num_cores * _SMALL_TABLE_BYTES_PER_CORE
    )
    return df.repartition(num_cores) if needs_repartition else df


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters, keeping the column name."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)
