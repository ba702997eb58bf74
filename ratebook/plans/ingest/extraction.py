"""Extract archives into the extracted area and route their data files to the processing area.

Both areas are block tables (see :mod:`ratebook.sources.archives`) partitioned by month. Within a partition, a release
is identified by its ``site_id``: one file per entry or one partition per site would create millions of small files.
To write plain files instead, see :mod:`ratebook.plans.ingest.export`.
"""

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, lower, struct, when

from ratebook.layout import RELEASE_KEY
from ratebook.sinks import LARGE_VALUE_OPTIONS, overwrite_parquet
from ratebook.sources.archives import BLOCK_KEY, unpack_archives
from ratebook.sources.csv_blocks import may_contain_sql
from ratebook.sources.tables import TableFolder
from ratebook.workspace import new_temp_path, materialize

logger = logging.getLogger(__name__)

PROCESSING_PREFIX = "file_for_process/"
# Extensions of the documentation files published alongside the data.
DOCUMENT_EXTENSIONS = ("xlsx", "pdf")

_ARCHIVE_COLUMNS = ["object_id", *RELEASE_KEY, "path"]


def find_unreadable_archives(blocks: DataFrame) -> DataFrame:
    """Return the archives that could not be fully extracted, with their errors."""
    return blocks.filter("error IS NOT NULL").select(*_ARCHIVE_COLUMNS, "error")


def run_unreadable_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify every stored archive and list those that must be downloaded again."""
    objects = TableFolder(spark, data_dir).read("raw_archives")
    return find_unreadable_archives(
        unpack_archives(objects, file_names=(), with_digest=False)
    )


def _write_by_run_date(blocks: DataFrame, table_dir: str) -> DataFrame:
    return overwrite_parquet(
        blocks.sortWithinPartitions("run_date", "site_id"),
        table_dir,
        ["run_date"],
        LARGE_VALUE_OPTIONS,
    )


def extract_archives(objects: DataFrame, extracted_dir: str) -> DataFrame:
    """Extract all archives into the extracted area and return it. Unreadable archives are logged and do not fail the job."""
    extracted = _write_by_run_date(
        unpack_archives(objects.select(*_ARCHIVE_COLUMNS, "content")), extracted_dir
    )
    if unreadable_count := find_unreadable_archives(extracted).count():
        logger.warning(
            "%d unreadable archives; see the rows with an error in %s",
            unreadable_count,
            extracted_dir,
        )
    return extracted


def run_extract_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the raw archives into the extracted area, and list the stored entries."""
    output_dir = output_dir or new_temp_path(spark, "extraction")
    extracted = extract_archives(
        TableFolder(spark, data_dir).read("raw_archives"), f"{output_dir}/extracted"
    )
    return extracted.filter("block_no = 0").select(
        "object_id",
        "entry_no",
        *RELEASE_KEY,
        "entry_name",
        "file_name",
        "conversion",
        "size_bytes",
        "sha256",
    )


def stage_files(
    objects: DataFrame, file_names: Collection[str], wanted_value: str | None = None
) -> DataFrame:
    """Extract only the named files to shared storage, for jobs that inspect headers before parsing records.

    If ``wanted_value`` is given, blocks that cannot contain it are stored with null content.
    """
    blocks = unpack_archives(
        objects.select(*_ARCHIVE_COLUMNS, "content"), file_names, with_digest=False
    )
    if wanted_value is not None:
        may_contain_value = expr(may_contain_sql("STRING(content)", wanted_value))
        blocks = blocks.withColumn("content", when(may_contain_value, col("content")))
    return materialize(blocks, "unpacked", LARGE_VALUE_OPTIONS)


def is_document() -> Column:
    """Return whether ``file_name`` is a documentation file, which is excluded from processing."""
    return lower("file_name").rlike(rf"\.({'|'.join(DOCUMENT_EXTENSIONS)})\z")


def route_files(blocks: DataFrame) -> DataFrame:
    """Select the files to process: one row per release and file name, excluding documents.

    Duplicate names resolve to the last entry in extraction order (archive path, then entry position), and
    ``overwritten`` counts the discarded entries. File content is not read or shuffled.
    """
    last_block = F.max(
        struct(
            "path",
            "entry_no",
            "object_id",
            "block_no",
            "size_bytes",
            "sha256",
            "header",
        )
    )
    return (
        blocks.filter(~is_document())
        .groupBy(*RELEASE_KEY, "file_name")
        .agg(
            last_block.alias("winner"),
            expr("COUNT_IF(block_no = 0) - 1 AS overwritten"),
        )
        .select(*RELEASE_KEY, "file_name", "winner.*", "overwritten")
        .withColumn("target_path", concat(lit(PROCESSING_PREFIX), "file_name"))
        .withColumnsRenamed({"path": "source_path", "block_no": "last_block_no"})
    )


def join_file_blocks(files: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join routed ``files`` to their content blocks.

    Joining on the block key avoids skew: even a single huge file is distributed evenly across the parsing tasks.
    """
    file_block_keys = files.withColumn(
        "block_no", expr("EXPLODE(SEQUENCE(0, last_block_no))")
    ).drop("last_block_no")
    return blocks.select(*BLOCK_KEY, "records_before", "content").join(
        file_block_keys.hint("shuffle_hash"), BLOCK_KEY
    )


def route_extracted_files(extracted: DataFrame, processing_dir: str) -> DataFrame:
    """Overwrite the processing area with the routed files and return it."""
    return _write_by_run_date(
        join_file_blocks(route_files(extracted), extracted), processing_dir
    )


def run_route_extracted_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the raw archives, copy their data files to the processing area, and list the copied files."""
    output_dir = output_dir or new_temp_path(spark, "extraction")
    extracted = extract_archives(
        TableFolder(spark, data_dir).read("raw_archives"), f"{output_dir}/extracted"
    )
    routed = route_extracted_files(extracted, f"{output_dir}/{PROCESSING_PREFIX}")
    return routed.filter("block_no = 0").select(
        *RELEASE_KEY,
        "file_name",
        "target_path",
        "source_path",
        "size_bytes",
        "sha256",
        "overwritten",
    )
