"""The end-to-end monthly batch, from download pages to the warehouse."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, last, length

from ratebook.layout import RELEASE_KEY
from ratebook.plans.ingest.download import download_archives
from ratebook.plans.pipeline.aggregate import death_percentages
from ratebook.plans.pipeline.refresh import (
    SITES_SCHEMA,
    select_latest_releases,
    upsert_releases,
)
from ratebook.plans.pipeline.releases import check_releases, prepare_releases
from ratebook.plans.pipeline.selection import DEFAULT_SELECTION, Selection
from ratebook.sinks import WarehouseTable, overwrite_parquet
from ratebook.sources.tables import TableFolder
from ratebook.sources.web import ReplayTransport, Transport
from ratebook.workspace import new_temp_path, materialize


def _with_served_release(outcomes: DataFrame, warehouse_rows: DataFrame) -> DataFrame:
    """Add the site's latest successful release as of each release, along with its totals from ``warehouse_rows``."""
    totals = warehouse_rows.groupBy(RELEASE_KEY).agg(
        count("*").alias("warehouse_rows"),
        F.sum("death_percentage").alias("percentage_sum"),
    )
    successful_release_sql = "IF(outcome = 'ok' OR warehouse_rows > 0, STRUCT(run_date, warehouse_rows, percentage_sum), NULL)"
    served_release = last(expr(successful_release_sql), ignorenulls=True).over(
        Window.partitionBy("site_id").orderBy("run_date")
    )
    return (
        outcomes.join(totals, RELEASE_KEY, "full")
        .withColumn("served", served_release)
        .filter("outcome IS NOT NULL")
        .selectExpr(
            *outcomes.columns,
            "served.run_date AS serving_run_date",
            "COALESCE(served.warehouse_rows, 0) AS warehouse_rows",
            "served.percentage_sum",
        )
    )


def pages_to_warehouse(
    pages: DataFrame,
    transport: Transport,
    work_dir: str,
    table: WarehouseTable,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Download, extract, route, validate, prepare and aggregate every release in ``pages``, and report on each.

    ``outcome`` is either 'download_failed', with details in ``error``, or the release's validation status. Only an
    'ok' release replaces its site's rows in ``table``, and a failed release does not block the others.
    ``serving_run_date``, ``warehouse_rows`` and ``percentage_sum`` describe the site's rows after applying its
    releases in order, up to and including this one.
    ``raw_archives.parquet``, ``release_report``, ``cleaned`` and this ``batch_report`` are written under ``work_dir``.
    """
    spark = pages.sparkSession
    downloads = download_archives(
        pages, TableFolder(spark, work_dir).path("raw_archives"), transport
    )
    validation = check_releases(
        downloads.fetched, f"{work_dir}/release_report", selection
    )
    cleaned = prepare_releases(
        validation.records, validation.passed(), f"{work_dir}/cleaned"
    )
    percentages = materialize(
        death_percentages(cleaned, selection, RELEASE_KEY), "percentages"
    )

    download_sizes = downloads.fetched.groupBy(RELEASE_KEY).agg(
        count("*").alias("objects"), F.sum(length("content")).alias("size_bytes")
    )
    outcome_sql = "IF(error IS NULL, COALESCE(status, 'no_icd10_file'), 'download_failed') AS outcome"
    outcomes = (
        downloads.releases.join(download_sizes, RELEASE_KEY, "left")
        .join(validation.report, RELEASE_KEY, "left")
        .fillna(0, ["objects", "size_bytes"])
        .selectExpr(
            *RELEASE_KEY, "tries", "objects", "size_bytes", outcome_sql, "error"
        )
    )
    existing_rows = table.read(spark, SITES_SCHEMA)
    combined_rows = percentages.unionByName(
        existing_rows.join(validation.passed(), RELEASE_KEY, "left_anti")
    )
    report = overwrite_parquet(
        _with_served_release(outcomes, combined_rows), f"{work_dir}/batch_report"
    )

    incoming_releases = select_latest_releases(validation.passed(), existing_rows)
    incoming_rows = percentages.join(incoming_releases, RELEASE_KEY, "left_semi")
    table.overwrite(
        upsert_releases(existing_rows, incoming_releases, incoming_rows), SITES_SCHEMA
    )
    return report


def run_pages_to_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the monthly batch on the download pages and recorded responses, and return each release's outcome."""
    tables = TableFolder(spark, data_dir)
    output_dir = output_dir or new_temp_path(spark, "monthly-batch")
    transport = ReplayTransport(tables.read("download_responses"))
    table = WarehouseTable(f"{output_dir}/warehouse")
    return pages_to_warehouse(
        tables.read("download_pages"), transport, output_dir, table
    ).drop("error")
