"""Discover archive links on the download pages and reconcile them with the stored objects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length

from ratebook.layout import RELEASE_KEY
from ratebook.sources.archives import RAW_PREFIX
from ratebook.sources.pages import extract_archive_links
from ratebook.sources.tables import TableFolder


def run_discover_archive_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every archive link on the download pages, with its URL and target raw object path."""
    pages = TableFolder(spark, data_dir).read("download_pages")
    return extract_archive_links(pages.select("page_id", "url", "html")).drop("url")


def download_reconciliation(pages: DataFrame, objects: DataFrame) -> DataFrame:
    """Reconcile archive links with stored objects, returning one row per release and raw path found in either.

    ``status`` is 'stored' if a linked archive was downloaded, 'missing' if it was not, and 'unlinked'
    if no page of the object's release links to it.
    """
    linked = (
        extract_archive_links(pages.select(*RELEASE_KEY, "url", "html"))
        .filter("target_path IS NOT NULL")
        .groupBy(*RELEASE_KEY, col("target_path").alias("path"))
        .agg(
            count("*").alias("link_count"),
            count_distinct("file_url").alias("url_count"),
        )
    )
    stored = (
        objects.filter(col("path").startswith(RAW_PREFIX))
        .groupBy(*RELEASE_KEY, "path")
        .agg(F.max(length("content")).cast("long").alias("size_bytes"))
    )
    return linked.join(stored, [*RELEASE_KEY, "path"], "full").selectExpr(
        *RELEASE_KEY,
        "path",
        "COALESCE(link_count, 0) AS link_count",
        "COALESCE(url_count, 0) AS url_count",
        "size_bytes",
        "CASE WHEN link_count IS NULL THEN 'unlinked' WHEN size_bytes IS NULL THEN 'missing' ELSE 'stored' END status",
    )


def run_download_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the archives linked from each release's pages with the stored objects."""
    tables = TableFolder(spark, data_dir)
    return download_reconciliation(
        tables.read("download_pages"), tables.read("raw_archives")
    )
