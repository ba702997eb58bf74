"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, with an index for random access.

An archive is a directory containing ``bundles/*.warc.zst`` and the Parquet table ``index``. Executors read and write
the bundles directly, so the directory must be on shared storage that ``pyarrow.fs`` can open.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2, spark_partition_id, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from ratebook.llm.batches import ROW_BYTES, SLICE_BYTES
from ratebook.llm.copies import add_canonical_id
from ratebook.llm.corpus import sanitize_text
from ratebook.llm.seekable import SeekableReader, SeekableWriter
from ratebook.storage import qualify_path
from ratebook.task_files import create_file, open_file
from ratebook.workspace import get_partition_count

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
# The WARC 1.1 profile for a revisit record whose payload is stored in another record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"


def _encode_digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _make_record_id(page_id: int | None, fingerprint: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{fingerprint.hex()}').urn}>"


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_block.decode().split("\r\n")[1:]),
        body,
    )


def _format_record(page: dict, record_id: str, date: str) -> bytes:
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (page["payload"] or b"")
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{_encode_digest(page['sha1'])}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["payload"] is None:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(page["original"], page["fingerprint"]),
            "Refers-To-Page-ID": page["original"],
        }
    return _format_headers("WARC/1.1", headers) + block + _BLANK_LINE


def _parse_record(record: bytes) -> dict:
    headers, body = _split_headers_and_body(record)
    http_headers, payload = _split_headers_and_body(
        body[: int(headers["Content-Length"])]
    )
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and _encode_digest(hashlib.sha1(payload).digest()) != digest:
        raise ValueError(
            f"The payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "page_id": page_id,
        "url": headers["WARC-Target-URI"],
        "refers_to": refers_to,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += ROW_BYTES + len(row.get("payload") or b"")
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 2**20,
    bundle_bytes: int = 2**30,
    level: int = 3,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new archive, and return its index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` gets the response
    record and the others get revisit records. Records never span frames, so an oversized record gets its own frame.
    A bundle appears under its final name only once it is complete, and task retries are idempotent.

    A null ``html`` becomes an empty payload. A null ``url`` becomes ``about:blank``, and characters that are invalid
    in a URI are percent-encoded. A null ``page_id`` sorts last during deduplication. Duplicate rows produce identical
    records, and empty input produces an empty index.
    """
    spark = pages.sparkSession
    bundles_dir = qualify_path(spark, f"{archive_dir}/bundles")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_bundles(rows: Iterator[dict]) -> Iterator[dict]:
        for bundle_index, first_row in enumerate(rows):
            bundle_name = (
                f"pages-{first_row['partition']:05}-{bundle_index:03}.warc.zst"
            )
            with create_file(bundles_dir, bundle_name) as sink:
                writer = SeekableWriter(sink, frame_bytes, level)
                for page in chain([first_row], rows):
                    record_id = _make_record_id(page["page_id"], page["fingerprint"])
                    record = _format_record(page, record_id, date)
                    entry = (
                        record_id,
                        page["page_id"],
                        bundle_name,
                        *writer.append(record),
                        len(record),
                    )
                    yield dict(zip(_INDEX_SCHEMA.names, entry))
                    if sink.tell() >= bundle_bytes:
                        break
                writer.finish()

    payloads = pages.select(
        col("page_id").cast("long"),
        sanitize_text("url"),
        expr("BINARY(COALESCE(STRING(html), '')) AS payload"),
    )
    deduped = add_canonical_id(
        payloads.withColumn("fingerprint", unhex(sha2("payload", 256))), "page_id"
    ).selectExpr(
        "page_id",
        "url",
        "fingerprint",
        "original",
        "UNHEX(SHA1(payload)) AS sha1",
        "LENGTH(payload) AS payload_bytes",
        f"IF(page_id <=> original OR LENGTH(payload) < {min_revisit_bytes}, payload, NULL) AS payload",
    )
    sorted_pages = deduped.sortWithinPartitions("page_id", "fingerprint", "url")
    index = sorted_pages.withColumn("partition", spark_partition_id()).mapInArrow(
        lambda batches: _to_record_batches(
            write_bundles(_rows(batches)), _INDEX_SCHEMA
        ),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    index.write.parquet(f"{archive_dir}/index")
    return read_index(spark, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the index mapping ``record_id`` and ``page_id`` to ``bundle``, ``frame``, ``offset`` and ``length``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{archive_dir}/index"
    )


def read_records(index: DataFrame, archive_dir: str) -> DataFrame:
    """Read the records referenced by the given ``index`` rows. Only the required frames are read, each once.

    A response record includes its ``payload``, verified against ``payload_digest``. A revisit record has a null
    ``payload``, and ``refers_to`` identifies the page that stores it; ``payload_bytes`` and ``payload_digest`` still
    describe the full payload.
    """
    spark = index.sparkSession
    bundles_dir = qualify_path(spark, f"{archive_dir}/bundles")

    def read_bundles(entries: Iterator[dict]) -> Iterator[dict]:
        for bundle_name, bundle_entries in groupby(entries, itemgetter("bundle")):
            with open_file(bundles_dir, bundle_name) as source:
                reader = SeekableReader(source)
                for frame_index, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_index)
                    for entry in frame_entries:
                        yield _parse_record(
                            frame[entry["offset"] : entry["offset"] + entry["length"]]
                        )

    locations = index.select("bundle", "frame", "offset", "length")
    by_frame_range = locations.repartition(
        get_partition_count(spark), "bundle", expr("frame DIV 8")
    )
    return by_frame_range.sortWithinPartitions("bundle", "frame", "offset").mapInArrow(
        lambda batches: _to_record_batches(
            read_bundles(_rows(batches)), _RECORD_SCHEMA
        ),
        from_arrow_schema(_RECORD_SCHEMA),
    )
