"""Extract ZIP archives into a DataFrame of blocks.

Archives are extracted on the executors. Each entry produces one row per size-bounded block, so an
extracted file never has to fit in memory and a very large one can be processed by many tasks.
"""

import codecs
import datetime
import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ratebook import storage
from ratebook.layout import DATA_FILES
from ratebook.sources.csv_blocks import Block, split_into_blocks

RAW_PREFIX = "raw/"
ARCHIVE_SUFFIX = ".zip"
BLOCK_BYTES = 256 * 2**10
BLOCK_KEY = ["object_id", "entry_no", "block_no"]

# Metadata folder added by macOS archivers, and the suffix correction for mislabelled data files.
_MACOS_METADATA_FOLDER = "__MACOSX"
_WRONG_SUFFIX, _RIGHT_SUFFIX = ".file", ".csv"

_BATCH_BYTES = 16 * 2**20
_ROW_OVERHEAD_BYTES = 512
# Maximum bytes buffered per archive during verification. Entries that don't fit are decompressed again.
_MAX_BUFFERED_BYTES = 64 * 2**20
# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    *(zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error),
    *(EOFError, OSError, OverflowError, RuntimeError, ValueError),
)
_BLOCK_SCHEMA = pa.schema(
    {
        "entry_no": pa.int32(),
        "entry_name": pa.string(),
        "file_name": pa.string(),
        "conversion": pa.string(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
        "block_no": pa.int32(),
        "header": pa.string(),
        "records_before": pa.int64(),
        "content": pa.binary(),
        "error": pa.string(),
    }
)


def read_archive_folder(
    spark: SparkSession, folder: str, site_id: int, run_date: datetime.date
) -> DataFrame:
    """Read the ZIP files under ``folder`` as a single release, using the ``raw_archives`` schema.

    Spark's file sources skip zero-byte files. These indicate failed downloads, so they are listed separately.
    """
    files_df = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter=f"*{ARCHIVE_SUFFIX}",
        recursiveFileLookup=True,
    )
    empty_files = [
        file
        for file in storage.list_empty_files(spark, folder).items()
        if file[0].endswith(ARCHIVE_SUFFIX)
    ]
    if empty_files:
        empty_files_df = spark.createDataFrame(
            empty_files, "path string, millis bigint"
        )
        files_df = files_df.union(
            empty_files_df.selectExpr("path", "TIMESTAMP_MILLIS(millis)", "0", "X''")
        )
    return files_df.select(
        xxhash64("path").alias("object_id"),
        lit(site_id).cast("long").alias("site_id"),
        lit(run_date).alias("run_date"),
        concat(lit(RAW_PREFIX), substring_index("path", "/", -1)).alias("path"),
        col("modificationTime").alias("stored_at"),
        "content",
    )


def _get_entry_names(entry: zipfile.ZipInfo) -> dict:
    base_name = entry.filename.rpartition("/")[2]
    file_name = (
        base_name.replace(_WRONG_SUFFIX, _RIGHT_SUFFIX)
        if base_name.endswith(_WRONG_SUFFIX)
        else base_name
    )
    return {"entry_name": entry.filename, "file_name": file_name}


@dataclass(frozen=True)
class _Unpacker:
    file_names: Collection[str] | None
    with_content: bool
    with_digest: bool
    block_bytes: int

    def is_wanted(self, entry: zipfile.ZipInfo) -> bool:
        is_file = (
            not entry.filename.endswith("/")
            and _MACOS_METADATA_FOLDER not in entry.filename
        )
        return is_file and (
            self.file_names is None
            or _get_entry_names(entry)["file_name"] in self.file_names
        )

    def describe(
        self, file: BinaryIO, entry: zipfile.ZipInfo, buffer: BinaryIO | None
    ) -> dict:
        """Read an entry to EOF, which verifies its checksum, and return its metadata."""
        conversion = "text" if entry.filename.endswith(_WRONG_SUFFIX) else "copy"
        digest = hashlib.sha256()
        size = 0
        decoder = codecs.getincrementaldecoder("utf-8")()
        while True:
            chunk = file.read(BLOCK_BYTES)
            size += len(chunk)
            if self.with_digest:
                digest.update(chunk)
            if buffer:
                buffer.write(chunk)
            if conversion == "text":
                try:
                    decoder.decode(chunk, final=not chunk)
                except UnicodeDecodeError:
                    conversion = "binary"
            if not chunk:
                sha256 = digest.hexdigest() if self.with_digest else None
                return {
                    **_get_entry_names(entry),
                    "conversion": conversion,
                    "size_bytes": size,
                    "sha256": sha256,
                }

    def verify(
        self, archive: zipfile.ZipFile
    ) -> Iterator[tuple[zipfile.ZipInfo, dict, bytes | None]]:
        """Verify all entries and yield the selected ones with their metadata and, if it fits the buffer, content."""
        remaining_bytes = _MAX_BUFFERED_BYTES
        for entry_no, entry in enumerate(archive.infolist(), 1):
            buffer = (
                io.BytesIO()
                if self.is_wanted(entry) and entry.file_size <= remaining_bytes
                else None
            )
            with archive.open(entry) as file:
                metadata = self.describe(file, entry, buffer)
            remaining_bytes -= entry.file_size if buffer else 0
            if self.is_wanted(entry):
                yield entry, {
                    "entry_no": entry_no,
                    **metadata,
                }, buffer and buffer.getvalue()

    def blocks(self, file: BinaryIO, file_name: str) -> Iterator[Block]:
        with file:
            if file_name in DATA_FILES:
                yield from split_into_blocks(file, self.block_bytes)
            else:
                yield Block(file.read(self.block_bytes))
                yield from map(Block, iter(lambda: file.read(self.block_bytes), b""))

    def rows(self, content: bytes) -> Iterator[dict]:
        # Verify the whole archive up front, because a corrupt archive must not emit any blocks.
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            entries = list(self.verify(archive))
        except _CORRUPT_ARCHIVE_ERRORS as exc:
            yield {"error": f"{type(exc).__name__}: {exc}"}
            return
        yield {"error": None}
        for entry, metadata, cached in entries:
            blocks = self.blocks(
                archive.open(entry) if cached is None else io.BytesIO(cached),
                metadata["file_name"],
            )
            if not self.with_content:
                blocks = [next(blocks)._replace(content=None)]
            for block_no, block in enumerate(blocks):
                yield {**metadata, "block_no": block_no, **block._asdict()}

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, rows, output_bytes = [], [], 0
            for source_index, content in enumerate(batch["content"]):
                for row in self.rows(content.as_py()):
                    source_indices.append(source_index)
                    rows.append(row)
                    output_bytes += _ROW_OVERHEAD_BYTES + len(row.get("content") or b"")
                    if output_bytes >= _BATCH_BYTES:
                        yield _build_output_batch(batch, source_indices, rows)
                        source_indices, rows, output_bytes = [], [], 0
            if rows:
                yield _build_output_batch(batch, source_indices, rows)


def _build_output_batch(
    batch: pa.RecordBatch, source_indices: list[int], rows: list[dict]
) -> pa.RecordBatch:
    source = batch.drop_columns(["content"]).take(source_indices)
    blocks = pa.RecordBatch.from_pylist(rows, _BLOCK_SCHEMA)
    return pa.RecordBatch.from_arrays(
        source.columns + blocks.columns, source.schema.names + blocks.schema.names
    )


def unpack_archives(
    objects_df: DataFrame,
    file_names: Collection[str] | None = None,
    with_content: bool = True,
    with_digest: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Extract the ``raw/*.zip`` objects in a batch or streaming DataFrame, passing their other columns through.

    Each archive produces one status row with a null ``entry_no``, and ``error`` set if the archive is unreadable.
    A readable archive also produces each file's blocks, numbered from 0. Folders and system entries are skipped.
    ``file_name`` is the entry's base name, with a ``.file`` suffix corrected to ``.csv``. For renamed entries,
    ``conversion`` is 'text' if the content is valid UTF-8 and 'binary' otherwise; for all others it is 'copy'.

    ``file_names`` restricts the output to those files. With ``with_content=False`` each file produces a single
    row with null ``content``, and with ``with_digest=False`` its ``sha256`` is null.
    """
    archives_df = objects_df.where(
        col("path").startswith(RAW_PREFIX) & col("path").endswith(ARCHIVE_SUFFIX)
    )
    schema = StructType(
        [*archives_df.drop("content").schema, *from_arrow_schema(_BLOCK_SCHEMA)]
    )
    return archives_df.mapInArrow(
        _Unpacker(file_names, with_content, with_digest, block_bytes), schema
    )
