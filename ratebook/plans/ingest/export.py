"""Export releases as directories of plain files, for manual inspection and CSV readers."""

import hashlib
import io
import logging
import shutil
import zipfile
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from ratebook.layout import RELEASE_KEY
from ratebook.operators.joins import Lookup
from ratebook.plans.ingest.extraction import (
    PROCESSING_PREFIX,
    is_document,
    find_unreadable_archives,
)
from ratebook.sinks import overwrite_parquet
from ratebook.sources.archives import BLOCK_BYTES, unpack_archives
from ratebook.sources.tables import TableFolder
from ratebook.storage import qualify_path
from ratebook.task_files import create_file, open_file
from ratebook.workspace import new_temp_path, repartition_small_scan, materialize

logger = logging.getLogger(__name__)

EXTRACTED_PREFIX = "extracted/"
_IS_VALID_FILE_NAME = (
    "file_name NOT IN ('', '.', '..') AND OCTET_LENGTH(file_name) <= 255"
)
_MANIFEST_SCHEMA = pa.schema(
    {
        "site_id": pa.int64(),
        "run_date": pa.date32(),
        "path": pa.string(),
        "object_id": pa.int64(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)


def release_folder(site_id: int, run_date) -> str:
    """Return a release's directory, relative to the export root."""
    return f"releases/site-{site_id}/{run_date}"


def _read_size_and_checksum(export_dir: str, relative_path: str) -> dict:
    digest = hashlib.sha256()
    with open_file(export_dir, relative_path) as file:
        while chunk := file.read(BLOCK_BYTES):
            digest.update(chunk)
        return {"size_bytes": file.size(), "sha256": digest.hexdigest()}


def _write_entries(
    export_dir: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"]
        ):
            archive = zipfile.ZipFile(io.BytesIO(content.as_py()))
            manifest_rows = []
            for target in source["targets"]:
                relative_path = f"{release_folder(source['site_id'], source['run_date'])}/{target['path']}"
                entry = archive.infolist()[target["entry_no"] - 1]
                with archive.open(entry) as entry_stream, create_file(
                    export_dir, relative_path
                ) as file:
                    shutil.copyfileobj(entry_stream, file, BLOCK_BYTES)
                manifest_rows.append(
                    source | target | _read_size_and_checksum(export_dir, relative_path)
                )
            yield pa.RecordBatch.from_pylist(manifest_rows, _MANIFEST_SCHEMA)


def _log_skipped_entries(entries: DataFrame, omissions_dir: str) -> None:
    skipped = entries.where(f"NOT ({_IS_VALID_FILE_NAME})").withColumn(
        "error", expr("'Unusable name: ' || entry_name")
    )
    omissions = overwrite_parquet(
        find_unreadable_archives(entries.unionByName(skipped)), omissions_dir
    )
    if count := omissions.count():
        logger.warning(
            "%d archives or entries were left out; see %s", count, omissions_dir
        )


def export_release_files(objects: DataFrame, export_dir: str) -> DataFrame:
    """Write each release's files to its :func:`release_folder` and return a manifest of the sizes and checksums read back.

    All files go to ``extracted/``. All except documents also go to ``file_for_process/``, which the preparation step
    can read as a CSV directory. For duplicate names, the last entry in extraction order wins. Executors stream each
    selected entry directly to its file, so decompressed data is never shuffled or fully held in memory. Unreadable
    archives and invalid file names are listed in ``omissions``. A rerun overwrites these files and no others.
    """
    archives = objects.select("object_id", *RELEASE_KEY, "path", "content")
    entries = materialize(
        unpack_archives(archives, with_content=False, with_digest=False), "entries"
    )
    _log_skipped_entries(entries, f"{export_dir}/omissions")

    entries_by_name = entries.where(_IS_VALID_FILE_NAME).groupBy(
        *RELEASE_KEY, "file_name"
    )
    target_prefixes = when(is_document(), lit([EXTRACTED_PREFIX])).otherwise(
        lit([EXTRACTED_PREFIX, PROCESSING_PREFIX])
    )
    targets = (
        entries_by_name.agg(
            F.max(struct("path", "object_id", "entry_no")).alias("winner")
        )
        .withColumn("area", explode(target_prefixes))
        .groupBy("winner.object_id")
        .agg(
            expr(
                "COLLECT_LIST(STRUCT(winner.entry_no, area || file_name AS path)) AS targets"
            )
        )
    )
    archives_to_export = Lookup(materialize(targets, "targets"), ["object_id"]).join(
        archives.drop("path")
    )
    write_batches = partial(
        _write_entries, qualify_path(objects.sparkSession, export_dir)
    )
    return overwrite_parquet(
        archives_to_export.mapInArrow(
            write_batches, from_arrow_schema(_MANIFEST_SCHEMA)
        ),
        f"{export_dir}/manifest",
    )


def run_export_release_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every release's extracted and routed files as plain files, and return the manifest."""
    objects = repartition_small_scan(TableFolder(spark, data_dir).read("raw_archives"))
    return export_release_files(objects, output_dir or new_temp_path(spark, "export"))
