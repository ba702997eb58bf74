"""Tests for archive extraction, file routing and CSV parsing."""

import codecs
import csv
import datetime
import io
import random
import zipfile
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from ratebook.catalog import discover_jobs
from ratebook.plans.ingest.extraction import (
    join_file_blocks,
    route_files,
    run_route_extracted_files,
    run_unreadable_archives,
    stage_files,
)
from ratebook.sources.archives import read_archive_folder, unpack_archives
from ratebook.sources.csv_blocks import split_into_blocks, parse_records_by_name
from ratebook.sources.tables import TableFolder
from tests import brute_force
from tests.compare import assert_same_rows, to_tuples
from tests.tables import arrow_table, raw_archive_rows, zip_file

BRUTE_FORCE_JOBS = sorted(discover_jobs().keys() & vars(brute_force).keys())


def _reassemble_blocks(blocks_df, key_columns: list[str]) -> dict[tuple, bytes]:
    contents = defaultdict(bytes)
    for *file_key, _, content in sorted(
        to_tuples(
            blocks_df.filter("block_no >= 0").select(
                *key_columns, "block_no", "content"
            )
        )
    ):
        contents[tuple(file_key)] += content
    return contents


@pytest.mark.parametrize("name", BRUTE_FORCE_JOBS)
def test_job_matches_brute_force(spark, data_dir, name):
    expected = list(getattr(brute_force, name)(data_dir))

    assert expected
    assert_same_rows(discover_jobs()[name](spark, data_dir), expected, tolerance=2e-7)


def test_edge_case_releases_cover_every_status(awkward_dir):
    statuses = {row[-1] for row in brute_force.release_gate_report(awkward_dir)}

    assert statuses == {
        "ok",
        "bad_archive",
        "no_icd10_file",
        "missing_file",
        "missing_column",
        "empty_selection",
    }


def test_unreadable_archives_are_reported_with_errors(spark, awkward_dir):
    errors = {
        row.path: row.error
        for row in run_unreadable_archives(spark, awkward_dir).collect()
    }

    assert errors.keys() == {"raw/cut.zip", "raw/empty.zip", "raw/flipped.zip"}
    assert "CRC" in errors["raw/flipped.zip"]


def test_small_blocks_reassemble_to_original_bytes(spark, awkward_dir):
    blocks_df = unpack_archives(
        TableFolder(spark, awkward_dir).read("raw_archives"), block_bytes=1
    )
    expected = {
        (entry.source["object_id"], entry.number): entry.data
        for entry in brute_force.entries(awkward_dir)
    }

    assert _reassemble_blocks(blocks_df, ["object_id", "entry_no"]) == expected


def test_routing_is_idempotent_and_preserves_extracted_files(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        run_route_extracted_files(spark, awkward_dir, str(tmp_path))

    routed = brute_force.get_routed_entries(awkward_dir)
    expected = {
        (*release, name): entry.data
        for release, files in routed.items()
        for name, entry in files.items()
    }
    processing_df = spark.read.parquet(str(tmp_path / "file_for_process"))
    assert (
        _reassemble_blocks(processing_df, ["site_id", "run_date", "file_name"])
        == expected
    )
    extracted_df = spark.read.parquet(str(tmp_path / "extracted"))
    assert extracted_df.filter("block_no = 0").count() == len(
        brute_force.entries(awkward_dir)
    )


@hypothesis_settings(database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([b"a", b",", b'"', b"\n", b"\r", b"\xff", codecs.BOM_UTF8])
    ),
    st.integers(1, 9),
)
def test_split_into_blocks_is_lossless(tokens, block_bytes):
    data = b"".join(tokens)

    assert (
        b"".join(
            block.content for block in split_into_blocks(io.BytesIO(data), block_bytes)
        )
        == data
    )


@pytest.mark.parametrize("block_bytes", [1, 16, 10_000])
def test_records_match_csv_module_for_any_block_size(spark, block_bytes):
    # Fuzz the parser with adversarial random sequences of quotes, delimiters and line endings.
    rng = random.Random(1)
    tokens = ["a", "é", " ", "\\", ",", ",", '"', '""', "\n", "\r\n"]
    texts = [
        '"A",b,c\n' + "".join(rng.choices(tokens, k=rng.randrange(80)))
        for _ in range(300)
    ]
    archives = [
        zip_file({"pop": text.encode(rng.choice(["utf-8", "utf-8-sig"]))})
        for text in texts
    ]
    objects = raw_archive_rows(
        *(
            (site_id, 1, "raw/a.zip", content)
            for site_id, content in enumerate(archives)
        )
    )
    blocks_df = unpack_archives(
        spark.createDataFrame(arrow_table("raw_archives", objects)),
        block_bytes=block_bytes,
    )

    records_df = parse_records_by_name(
        join_file_blocks(route_files(blocks_df), blocks_df),
        ["site_id"],
        ["a", "b", "c"],
    )

    expected = [
        (
            site_id,
            record_no,
            *(field or None for field in [*fields, "", ""][:3]),
            len(fields) != 3,
        )
        for site_id, text in enumerate(texts)
        for record_no, fields in enumerate(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        )
        if record_no > 0
    ]
    assert_same_rows(records_df, expected)


def test_prefilter_skips_only_records_that_cannot_match(spark):
    data = b'a,b\n1000,1\n5020,2\n"50"20,3\n4000,4\n"5020",5\n'
    objects = arrow_table(
        "raw_archives", raw_archive_rows((1, 1, "raw/a.zip", zip_file({"pop": data})))
    )

    records_df = parse_records_by_name(
        unpack_archives(spark.createDataFrame(objects)),
        [],
        ["a", "b"],
        wanted_value="5020",
    )

    assert_same_rows(
        records_df.drop("ragged"),
        [(2, "5020", "2"), (3, "5020", "3"), (5, "5020", "5")],
    )


def test_prefilter_keeps_header_and_drops_content_of_non_matching_blocks(spark):
    # The invalid UTF-8 byte before the quotes is deliberate.
    files = {"pop": b"a,b\n1000,1\n", "country_codes": b'a,b\n\xf0,"50"20\n'}
    objects = arrow_table(
        "raw_archives", raw_archive_rows((1, 1, "raw/a.zip", zip_file(files)))
    )

    blocks_df = stage_files(
        spark.createDataFrame(objects), files, wanted_value="5020"
    ).filter("block_no = 0")

    expected = [("pop", "a,b", None), ("country_codes", "a,b", files["country_codes"])]
    assert_same_rows(blocks_df.select("file_name", "header", "content"), expected)


def test_parses_large_quoted_field_and_invalid_utf8(spark):
    large_field = 'a "long",\nnote ' * 50_000
    data = (
        b"a,b\n"
        + ('"' + large_field.replace('"', '""') + '",1\n').encode()
        + b"\xff,2\n"
    )
    objects = arrow_table(
        "raw_archives", raw_archive_rows((1, 1, "raw/a.zip", zip_file({"pop": data})))
    )

    records_df = parse_records_by_name(
        unpack_archives(spark.createDataFrame(objects)), [], ["a", "b"]
    )

    assert_same_rows(records_df, [(1, large_field, "1", False), (2, "�", "2", False)])


def test_corrupt_archives_do_not_fail_job_or_emit_partial_entries(spark):
    # Deliberately corrupt each archive, one byte at a time.
    compression_methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    valid_archives = [
        zip_file({"pop": b"a,b\n1,2\n" * 9, "dir/é": b"text"}, method)
        for method in compression_methods
    ]
    corrupt_archives = [
        content[:offset] + bytes([content[offset] ^ mask]) + content[offset + 1 :]
        for content in valid_archives
        for offset in range(len(content))
        for mask in (1, 0x40, 0xFF)
    ]
    objects = arrow_table(
        "raw_archives",
        raw_archive_rows(
            *((1, 1, "raw/a.zip", content) for content in corrupt_archives)
        ),
    )

    blocks = (
        unpack_archives(spark.createDataFrame(objects))
        .select("object_id", "entry_no", "error")
        .collect()
    )

    unreadable_ids = {row.object_id for row in blocks if row.error}
    assert sum(row.entry_no is None for row in blocks) == len(corrupt_archives)
    assert unreadable_ids and not any(
        row.object_id in unreadable_ids for row in blocks if row.entry_no
    )


def test_reads_zip_folder_as_single_release(spark, tmp_path):
    entries = {
        "x/m10.file": b"a,b\n",
        "__MACOSX/x/._m10.file": b"\x00",
        "doc.pdf": b"\xff\xfe",
        "dir/": b"",
    }
    (tmp_path / "one.zip").write_bytes(zip_file(entries))
    (tmp_path / "skip.txt").write_bytes(zip_file({"other": b""}))

    blocks_df = unpack_archives(
        read_archive_folder(spark, str(tmp_path), 7, datetime.date(2024, 1, 1))
    )

    assert_same_rows(
        blocks_df.filter("block_no = 0").select("file_name"),
        [("m10.csv",), ("doc.pdf",)],
    )
    assert_same_rows(
        route_files(blocks_df).select("site_id", "source_path", "file_name"),
        [(7, "raw/one.zip", "m10.csv")],
    )
