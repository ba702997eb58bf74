"""Tests that WARC archives round-trip exactly, are valid for an independent reader, and are seekable by frame."""

import base64
import hashlib
import random
import re
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from ratebook.llm.warc import read_records, write_archive
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, with_conflicting_columns

# Synthetic pages. One payload mimics a WARC record, and one URL attempts header injection.
PAGES = [
    *((i, f"https://site.example/{i}", html) for i, html in enumerate(EDGE_CASE_TEXTS)),
    *((100 + i, None, prose(random.Random(i % 20), 100)) for i in range(60)),
    (
        200,
        "https://site.example/é x\r\nWARC-Type: other",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (201, "", prose(random.Random(99), 60_000)),
    (None, "https://site.example/no-id", "one"),
    *[(202, "https://site.example/twice", "twice")] * 2,
]


def _write_warc(spark, folder, rows=PAGES, **options):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    captured_at = datetime(2024, 1, 1, tzinfo=UTC)
    return write_archive(
        pages_df.coalesce(1), str(folder), captured_at, frame_bytes=4_000, **options
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_pages_round_trip_and_payloads_are_deduplicated(
    spark, tmp_path, min_revisit_bytes
):
    folder = tmp_path / "an archive é"
    index_df = _write_warc(
        spark, folder, min_revisit_bytes=min_revisit_bytes, bundle_bytes=6_000
    )

    records_df = read_records(index_df, str(folder))

    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first_id = min(
            other_id
            for other_id, _, body in PAGES
            if (body or "") == (html or "") and other_id is not None
        )
        is_response = page_id == first_id or len(payload) < min_revisit_bytes
        metadata = (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        expected.append(
            (*metadata, "response", None, payload)
            if is_response
            else (*metadata, "revisit", first_id, None)
        )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert_same_rows(records_df.select(columns), expected)
    assert (
        records_df.filter("page_id = 200").first().url
        == "https://site.example/%C3%A9%20x%0D%0AWARC-Type:%20other"
    )
    assert (
        len(list((folder / "bundles").iterdir()))
        == index_df.select("bundle").distinct().count()
        > 2
    )


def test_bundle_decompresses_to_standard_warc_and_seek_table_lists_frames(
    spark, tmp_path
):
    index_rows = _write_warc(spark, tmp_path).collect()
    [bundle] = (path.read_bytes() for path in (tmp_path / "bundles").iterdir())

    frame_count, flags, magic = struct.unpack("<IBI", bundle[-9:])
    assert (flags, magic) == (0, 0x8F92EAB1)
    frames, offset = [], 0
    for compressed_size, decompressed_size in struct.iter_unpack(
        "<II", bundle[-9 - 8 * frame_count : -9]
    ):
        frames.append(zstandard.decompress(bundle[offset : offset + compressed_size]))
        offset += compressed_size
        assert len(frames[-1]) == decompressed_size
    assert struct.unpack_from("<II", bundle, offset) == (
        0x184D2A5E,
        8 * frame_count + 9,
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(bundle, read_across_frames=True)
        .read()
    )
    assert decompressed == b"".join(frames) and len(decompressed) == sum(
        entry.length for entry in index_rows
    )

    for entry in index_rows:
        header, _, body = frames[entry.frame][
            entry.offset : entry.offset + entry.length
        ].partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and f"WARC-Record-ID: {entry.record_id}".encode() in header
        )
        assert (
            body[int(re.search(rb"Content-Length: (\d+)", header)[1]) :] == b"\r\n\r\n"
        )
    referenced_ids = set(re.findall(r"WARC-Refers-To: (\S+)", decompressed.decode()))
    assert referenced_ids and referenced_ids <= {
        entry.record_id for entry in index_rows
    }


def test_read_skips_unrelated_frames_and_detects_corruption(spark, tmp_path):
    index_df = _write_warc(spark, tmp_path)
    [path] = (tmp_path / "bundles").iterdir()
    # Deliberately corrupt the first frame, and later the footer.
    path.write_bytes(path.read_bytes()[:100] + b"damage" + path.read_bytes()[106:])

    assert (
        read_records(index_df.filter("page_id = 202"), str(tmp_path)).first().payload
        == b"twice"
    )
    with pytest.raises(PythonException, match="ZstdError"):
        read_records(index_df.filter("frame = 0"), str(tmp_path)).collect()
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(PythonException, match="seek table"):
        read_records(index_df, str(tmp_path)).collect()


def test_write_is_deterministic_and_never_overwrites_an_archive(spark, tmp_path):
    def read_bundles(name: str) -> dict:
        return {
            path.name: path.read_bytes()
            for path in (tmp_path / name / "bundles").iterdir()
        }

    _write_warc(spark, tmp_path / "first")
    _write_warc(spark, tmp_path / "second", PAGES[::-1])
    with pytest.raises(AnalysisException, match="already exists"):
        _write_warc(spark, tmp_path / "first", PAGES[:1])

    assert read_bundles("first") == read_bundles("second")
