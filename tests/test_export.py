"""Tests for exporting releases as plain files."""

import datetime

import pytest

from ratebook.catalog import discover_jobs
from ratebook.cli import main
from ratebook.plans.ingest.export import export_release_files, release_folder
from ratebook.task_files import create_file
from tests import brute_force
from tests.compare import assert_same_rows
from tests.tables import arrow_table, raw_archive_rows, zip_file


def _read_files(folder) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_exported_files_match_archive_entries_and_prepare_to_same_rows(
    spark, data_dir, tmp_path
):
    discover_jobs()["export_release_files"](spark, data_dir, str(tmp_path))

    prepared_rows = brute_force.prepare_from_archives(data_dir)
    for release, routed_entries in brute_force.get_routed_entries(data_dir).items():
        folder = tmp_path / release_folder(*release) / "file_for_process"
        assert _read_files(folder) == {
            name: entry.data for name, entry in routed_entries.items()
        }
        if expected := [row[2:] for row in prepared_rows if row[:2] == release]:
            assert (
                main(
                    [
                        "prepare",
                        "--csv-folder",
                        str(folder),
                        "--output",
                        str(tmp_path / "cleaned"),
                    ]
                )
                == 0
            )
            assert_same_rows(spark.read.parquet(str(tmp_path / "cleaned")), expected)


def test_export_prevents_path_traversal_and_rerun_preserves_other_releases(
    spark, tmp_path
):
    # Synthetic malicious entry names and a truncated archive.
    names = [
        "../../escape",
        "/rooted",
        "a/..",
        "b/.",
        "é" * 128,
        "é" * 127,
        ".hidden",
        "_x y%20?.PDF",
        "data.gz",
    ]
    archive = zip_file({name: name.encode() for name in names})
    site1_objects = raw_archive_rows(
        (1, 1, "raw/a.zip", archive), (1, 1, "raw/cut.zip", archive[:50])
    )

    for objects in (
        raw_archive_rows((2, 1, "raw/a.zip", zip_file({"pop": b""}))),
        site1_objects,
        site1_objects,
    ):
        export_release_files(
            spark.createDataFrame(arrow_table("raw_archives", objects)),
            str(tmp_path / "an export"),
        )

    site1_dir, site2_dir = (
        release_folder(site_id, datetime.date(2024, 1, 1)).removeprefix("releases/")
        for site_id in (1, 2)
    )
    subdirs = ("extracted", "file_for_process")
    exported_names = [*names[:2], *names[5:]]
    expected = {
        f"{site1_dir}/{subdir}/{name.rpartition('/')[2]}": name.encode()
        for subdir in subdirs
        for name in exported_names
    }
    del expected[f"{site1_dir}/file_for_process/_x y%20?.PDF"]
    assert _read_files(tmp_path / "an export" / "releases") == expected | {
        f"{site2_dir}/{subdir}/pop": b"" for subdir in subdirs
    }
    assert spark.read.parquet(str(tmp_path / "an export" / "omissions")).count() == 4


def test_export_command_exports_single_release(spark, awkward_dir, tmp_path):
    command = [
        "export",
        "--tables",
        awkward_dir,
        "--output",
        str(tmp_path),
        "--site-id",
        "3",
        "--run-date",
    ]

    assert main([*command, "2024-02-01"]) == 0 and main([*command, "1999-01-01"]) == 1

    assert [path.parts[-2:] for path in tmp_path.glob("releases/*/*")] == [
        ("site-3", "2024-02-01")
    ]


def test_partial_write_does_not_overwrite_existing_file(tmp_path):
    (tmp_path / "pop").write_bytes(b"whole")

    with pytest.raises(OSError, match="lost"), create_file(
        tmp_path.as_uri(), "pop"
    ) as file:
        file.write(b"half")
        raise OSError("the source was lost")

    assert _read_files(tmp_path) == {"pop": b"whole"}
