"""Tests for downloads and the end-to-end batch pipeline. All sites are fake and no network connections are opened."""

import datetime
import io
import time
import urllib.error
import urllib.request

import pytest

from ratebook.catalog import discover_jobs
from ratebook.cli import main
from ratebook.errors import DownloadError
from ratebook.plans.ingest.download import (
    download_archives,
    fetch_pages,
    overwrite_release_partitions,
)
from ratebook.plans.pipeline.releases import release_gate_report
from ratebook.sources.tables import TableFolder
from ratebook.sources.web import HttpTransport, http_get
from tests.compare import assert_same_rows, to_tuples
from tests.tables import (
    START_TIME,
    arrow_table,
    deaths_row,
    release_files,
    write_tables,
    zip_file,
)


def _make_pages_df(spark, *bodies: str):
    page = {
        "site_id": 1,
        "run_date": START_TIME.date(),
        "url": "https://site.example/data/",
    }
    rows = [
        {**page, "page_id": page_id, "html": html}
        for page_id, html in enumerate(bodies)
    ]
    return spark.createDataFrame(arrow_table("download_pages", rows))


def _make_flaky_fetch(folder, content: bytes):
    def fetch(url: str) -> bytes:
        marker = folder / url.encode().hex()
        if not marker.exists():
            marker.touch()
            raise ConnectionResetError
        return content

    return fetch


def test_downloads_are_retried_once_and_pass_release_validation(spark, tmp_path):
    content = zip_file(release_files())
    pages_df = _make_pages_df(
        spark,
        "<a href=all.zip?v=1><a href=all.zip?v=2>",
        "<a href=old/all.zip><a href=new/all.zip>",
    )
    transport = HttpTransport(_make_flaky_fetch(tmp_path, content), retry_delay=0)

    releases_df, objects_df = download_archives(
        pages_df, str(tmp_path / "raw"), transport
    )

    assert_same_rows(releases_df.select("tries", "error"), [(2, None)])
    saved_df = objects_df.select("path", "file_url", "content")
    assert_same_rows(
        saved_df, [("raw/all.zip", "https://site.example/data/new/all.zip", content)]
    )
    assert release_gate_report(objects_df).first().status == "ok"


def test_failed_downloads_share_one_retry_delay(spark, tmp_path):
    pages_df = _make_pages_df(spark, "".join(f"<a href={i}.zip>" for i in range(400)))
    start_time = time.monotonic()

    downloads = download_archives(
        pages_df,
        str(tmp_path / "raw"),
        HttpTransport(_make_flaky_fetch(tmp_path, b"bytes"), 1),
    )

    assert (downloads.releases.first().tries, downloads.fetched.count()) == (2, 400)
    assert time.monotonic() - start_time < 60


def test_http_error_fails_release_and_preserves_previous_downloads(spark, tmp_path):
    def fake_fetch(url: str) -> bytes:
        if url.endswith("gone.zip"):
            raise urllib.error.HTTPError(url, 404, "Not Found", None, None)
        return b"bytes"

    def download(html: str) -> None:
        download_archives(
            _make_pages_df(spark, html), str(tmp_path), HttpTransport(fake_fetch, 0)
        ).raise_on_failure()

    download("<a href=first.zip>")
    with pytest.raises(DownloadError, match="gone.zip.*404"):
        download("<a href=second.zip><a href=gone.zip>")

    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select("path"), [("raw/first.zip",)]
    )


def test_download_preserves_other_sites_and_ids_are_unique_and_stable(spark, tmp_path):
    responses = {
        "https://site.example/": b"\xff<a href=data/all.zip#top>",
        "https://site.example/data/all.zip": b"bytes",
    }
    tables = TableFolder(spark, str(tmp_path))
    transport = HttpTransport(responses.__getitem__)
    object_ids = []

    for site_id in (7, 8, 7):
        sites_df = spark.createDataFrame(
            [(site_id, "https://site.example/")], "site_id int, url string"
        )
        pages_df = fetch_pages(sites_df, START_TIME.date(), transport)
        object_ids.append(
            download_archives(pages_df, tables.path("raw_archives"), transport)
            .fetched.first()
            .object_id
        )
        overwrite_release_partitions(pages_df, tables.path("download_pages"))

    saved_df = tables.read("raw_archives").select(
        "object_id", "site_id", "run_date", "path", "content"
    )
    assert_same_rows(
        saved_df,
        [
            (*key, START_TIME.date(), "raw/all.zip", b"bytes")
            for key in zip(object_ids, (7, 8))
        ],
    )
    assert object_ids[0] == object_ids[2] != object_ids[1]
    assert_same_rows(
        discover_jobs()["download_reconciliation"](spark, str(tmp_path)).select(
            "status"
        ),
        [("stored",)] * 2,
    )
    assert_same_rows(
        discover_jobs()["stream_archive_ingest"](spark, str(tmp_path)).select(
            "site_id"
        ),
        [(7,), (8,)],
    )


def test_failed_release_keeps_serving_previous_month_and_rerun_is_idempotent(
    spark, tmp_path
):
    def run_month(
        month: int, cause_by_site: dict[int, str | None]
    ) -> tuple[list, list]:
        release = {
            "run_date": datetime.date(2024, month, 1),
            "attempt": 1,
            "html": "<a href=all.zip>",
        }
        pages = [
            release | {"page_id": n, "site_id": n, "url": f"https://{n}.example/"}
            for n in cause_by_site
        ]
        responses = [
            release
            | {
                "response_id": n,
                "url": f"https://{n}.example/all.zip",
                "status": 200 if cause else 503,
            }
            | {"content": zip_file(release_files([deaths_row(cause=cause)]))}
            for n, cause in cause_by_site.items()
        ]
        input_dir = write_tables(
            tmp_path / "in", download_pages=pages, download_responses=responses
        )
        report_df = discover_jobs()["pages_to_warehouse"](
            spark, input_dir, str(tmp_path)
        )
        warehouse_counts_df = (
            spark.read.parquet(str(tmp_path / "warehouse"))
            .groupBy("site_id", "cause_code")
            .count()
        )
        outcomes_df = report_df.selectExpr(
            "site_id", "outcome", "MONTH(serving_run_date)", "warehouse_rows"
        )
        return sorted(to_tuples(outcomes_df)), sorted(to_tuples(warehouse_counts_df))

    run_month(1, {1: "A00", 2: "A00", 3: "A00"})
    for _ in range(2):
        outcomes, warehouse_counts = run_month(2, {1: "B00", 2: None})

        assert outcomes == [(1, "ok", 2, 6), (2, "download_failed", 1, 6)]
        assert warehouse_counts == [(1, "B00", 6), (2, "A00", 6), (3, "A00", 6)]
        assert TableFolder(spark, str(tmp_path)).read("raw_archives").count() == 4


def test_download_command_fails_when_page_fetch_fails(spark, tmp_path):
    assert (
        main(
            [
                "download",
                "--url",
                "file:///page",
                "--output",
                str(tmp_path / "out"),
                "--retry-delay",
                "0",
            ]
        )
        == 1
    )
    assert not (tmp_path / "out").exists()


def test_http_get_encodes_only_unsafe_characters_and_rejects_file_urls(monkeypatch):
    monkeypatch.setattr(
        urllib.request, "urlopen", lambda url, timeout: io.BytesIO(url.encode())
    )

    assert (
        http_get("https://site.example/é a%20b.zip?x=1&y")
        == b"https://site.example/%C3%A9%20a%20b.zip?x=1&y"
    )
    with pytest.raises(ValueError, match="Not an HTTP address"):
        http_get("file:///private.zip")
