"""Fetch each release's download pages and the archives they link to."""

import datetime
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    expr,
    lit,
    max_by,
    struct,
)

from ratebook.errors import DownloadError
from ratebook.layout import RELEASE_KEY
from ratebook.operators.reshape import union_by_name
from ratebook.sinks import LARGE_VALUE_OPTIONS, replace_partitions
from ratebook.sources.pages import extract_archive_links
from ratebook.sources.tables import TableFolder
from ratebook.sources.web import REQUEST_KEY, ReplayTransport, Transport
from ratebook.workspace import new_temp_path, materialize, get_partition_count

logger = logging.getLogger(__name__)

MAX_ATTEMPTS = 2
_RELEASE_PARTITION_COLUMNS = ["run_date", "site_id"]
_LARGE_OBJECT_BYTES = 2**20


class DownloadResult(NamedTuple):
    """Each release's attempt count (``tries``) and final ``error``, if any, plus the data ``fetched`` for successful ones."""

    releases: DataFrame
    fetched: DataFrame

    def raise_on_failure(self) -> None:
        """Raise :class:`DownloadError` if any release failed on every attempt."""
        if failure := self.releases.filter("error IS NOT NULL").first():
            raise DownloadError(
                f"Site {failure.site_id} failed for {failure.run_date} at {failure.error}"
            )


def _fetch_releases_with_retry(
    requests: DataFrame, transport: Transport
) -> DownloadResult:
    """Fetch every ``url`` of each release, retrying the whole release on failure so that attempts are never mixed.

    Each URL is requested once per attempt, even if several releases share it. Responses are materialized to shared
    storage so that downstream actions never repeat a request.
    """
    release_dfs, fetched_dfs = [], []
    for attempt in range(1, MAX_ATTEMPTS + 1):
        responses = transport.answer(requests.select(REQUEST_KEY).distinct(), attempt)
        responses = materialize(
            responses.withColumn("stored_at", current_timestamp()),
            "answers",
            LARGE_VALUE_OPTIONS,
        )
        errors = responses.filter("error IS NOT NULL").selectExpr(
            *REQUEST_KEY, "url || ': ' || error AS error"
        )
        outcomes = (
            requests.join(errors, REQUEST_KEY, "left")
            .groupBy(RELEASE_KEY)
            .agg(F.min("error").alias("error"))
        )
        outcomes = materialize(outcomes.withColumn("tries", lit(attempt)), "tries")
        succeeded = outcomes.filter("error IS NULL")
        failed = outcomes.filter("error IS NOT NULL")
        release_dfs.append(outcomes if attempt == MAX_ATTEMPTS else succeeded)
        fetched_dfs.append(
            requests.join(succeeded, RELEASE_KEY, "left_semi").join(
                responses.drop("error"), REQUEST_KEY
            )
        )
        if attempt == MAX_ATTEMPTS or failed.isEmpty():
            break
        requests = requests.join(failed, RELEASE_KEY, "left_semi")
    return DownloadResult(union_by_name(release_dfs), union_by_name(fetched_dfs))


def fetch_pages(
    sites: DataFrame, run_date: datetime.date, transport: Transport
) -> DataFrame:
    """Fetch the page for each ``site_id`` and ``url``, returning rows with the ``download_pages`` schema.

    Raises :class:`DownloadError` if a page fails twice, since its release would otherwise appear empty.
    """
    requests = sites.select(
        col("site_id").cast("long"), lit(run_date).alias("run_date"), "url"
    ).distinct()
    result = _fetch_releases_with_retry(requests, transport)
    result.raise_on_failure()
    return result.fetched.selectExpr(
        "XXHASH64(site_id, run_date, url) AS page_id",
        *RELEASE_KEY,
        "url",
        "MAKE_VALID_UTF8(STRING(content)) AS html",
    )


def overwrite_release_partitions(df: DataFrame, table_dir: str) -> None:
    """Overwrite the partitions in ``table_dir`` for the releases in ``df``, leaving all other partitions unchanged."""
    replace_partitions(df, table_dir, _RELEASE_PARTITION_COLUMNS, LARGE_VALUE_OPTIONS)


def download_archives(
    pages: DataFrame, raw_dir: str, transport: Transport
) -> DownloadResult:
    """Download every archive the pages link to and store it, by release, in the raw objects table at ``raw_dir``.

    A release that fails twice writes nothing, keeps its existing data and does not block other releases. If several
    links share a raw path, the last one wins. The table has the ``raw_archives`` columns plus ``file_url``. Object IDs
    are derived from the site, month and path, so they are stable across runs.
    """
    links = extract_archive_links(pages).filter("file_url IS NOT NULL")
    url_without_fragment = "SUBSTRING_INDEX(file_url, '#', 1) AS url"
    links = links.selectExpr(
        *RELEASE_KEY,
        "target_path AS path",
        "file_url",
        "page_id",
        "link_no",
        url_without_fragment,
    )
    last_link = F.max(struct("page_id", "link_no", "file_url")).alias("link")
    requests = materialize(
        links.groupBy(*RELEASE_KEY, "path", "url").agg(last_link), "requests"
    )
    result = _fetch_releases_with_retry(requests, transport)

    last_url_by_path = requests.groupBy(*RELEASE_KEY, "path").agg(
        max_by("url", "link").alias("url")
    )
    objects = result.fetched.join(
        last_url_by_path, last_url_by_path.columns, "left_semi"
    ).selectExpr(
        "XXHASH64(site_id, run_date, path) AS object_id",
        *RELEASE_KEY,
        "path",
        "stored_at",
        "COALESCE(content, X'') AS content",
        "link.file_url",
    )
    # Write a release's small objects to one file, and salt its large ones by path so they are written in parallel.
    salt = expr(f"IF(LENGTH(content) > {_LARGE_OBJECT_BYTES}, path, NULL)")
    overwrite_release_partitions(
        objects.repartition(
            get_partition_count(pages.sparkSession), *RELEASE_KEY, salt
        ),
        raw_dir,
    )
    releases = (
        pages.select(RELEASE_KEY).distinct().join(result.releases, RELEASE_KEY, "left")
    )
    releases = materialize(
        releases.withColumn("tries", coalesce("tries", lit(1))), "download-report"
    )
    if failed_count := releases.filter("error IS NOT NULL").count():
        logger.warning(
            "%d releases could not be downloaded in %d tries",
            failed_count,
            MAX_ATTEMPTS,
        )
    stored_objects = pages.sparkSession.read.schema(objects.schema).parquet(raw_dir)
    return DownloadResult(
        releases,
        stored_objects.join(
            result.releases.filter("error IS NULL"), RELEASE_KEY, "left_semi"
        ),
    )


def run_download_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fetch every linked archive from the recorded responses, and list each release's objects or its error."""
    tables = TableFolder(spark, data_dir)
    raw_dir = TableFolder(spark, output_dir or new_temp_path(spark, "raw")).path(
        "raw_archives"
    )
    transport = ReplayTransport(tables.read("download_responses"))
    releases, objects = download_archives(
        tables.read("download_pages"), raw_dir, transport
    )
    metadata_exprs = (
        "BIGINT(LENGTH(content)) AS size_bytes",
        "SHA2(content, 256) AS sha256",
    )
    return releases.join(
        objects.selectExpr(*RELEASE_KEY, "path", "file_url", *metadata_exprs),
        RELEASE_KEY,
        "left",
    )
