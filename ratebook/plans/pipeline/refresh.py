"""Monthly batch job that processes raw archives and upserts each site's rows into the warehouse."""

import logging
import time
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from ratebook.layout import RELEASE_KEY
from ratebook.operators.joins import Lookup
from ratebook.plans.pipeline.aggregate import WAREHOUSE_SCHEMA, death_percentages
from ratebook.plans.pipeline.releases import check_releases, prepare_releases
from ratebook.plans.pipeline.selection import DEFAULT_SELECTION, Selection
from ratebook.sinks import WarehouseTable
from ratebook.sources.tables import TableFolder
from ratebook.workspace import new_temp_path, materialize

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

SITES_SCHEMA = StructType(
    [
        StructField("site_id", LongType()),
        StructField("run_date", DateType()),
        *WAREHOUSE_SCHEMA,
    ]
)


def retry_once(
    stage_name: str, stage_fn: Callable[[], Result], delay_seconds: float
) -> Result:
    """Call ``stage_fn``, retrying once after a delay if it fails. The stage must be idempotent."""
    try:
        return stage_fn()
    except Exception:
        logger.exception(
            "Stage '%s' failed; retrying in %s seconds", stage_name, delay_seconds
        )
    time.sleep(delay_seconds)
    return stage_fn()


def _get_latest_per_site(releases: DataFrame) -> DataFrame:
    return releases.groupBy("site_id").agg(F.max("run_date").alias("run_date"))


def select_latest_releases(
    valid_releases: DataFrame, existing_rows: DataFrame
) -> DataFrame:
    """Return each site's latest valid release, skipping sites whose ``existing_rows`` are newer."""
    return valid_releases.join(
        _get_latest_per_site(valid_releases.union(existing_rows.select(*RELEASE_KEY))),
        RELEASE_KEY,
        "left_semi",
    )


def upsert_releases(
    existing_rows: DataFrame, incoming_releases: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Return ``existing_rows`` with the rows of every site in ``incoming_releases`` replaced by ``new_rows``.

    The result reads from the target table, so it is materialized to shared storage before that table is overwritten.
    """
    return materialize(
        new_rows.unionByName(
            existing_rows.join(incoming_releases, "site_id", "left_anti")
        ),
        "warehouse",
    )


def _drop_superseded_releases(
    archives: DataFrame, existing_rows: DataFrame
) -> DataFrame:
    loaded_dates = Lookup(
        _get_latest_per_site(existing_rows).withColumnRenamed("run_date", "serving"),
        ["site_id"],
    )
    return (
        loaded_dates.join(archives, "left")
        .filter("serving IS NULL OR run_date >= serving")
        .drop("serving")
    )


def monthly_refresh(
    archives: DataFrame,
    work_dir: str,
    table: WarehouseTable,
    selection: Selection = DEFAULT_SELECTION,
    retry_delay: float = 30,
) -> DataFrame:
    """Upsert the death percentages from each site's latest valid release, and return the updated table.

    ``archives`` may hold the full history or only the new month. Releases older than the one already loaded are not
    extracted, releases superseded by a newer valid one are validated but not prepared, and a site with no valid
    release keeps its existing rows. If the table cannot be read, nothing is written.
    ``release_report`` and ``cleaned`` are written under ``work_dir``. Each stage is retried once.
    """
    spark = archives.sparkSession
    existing_rows = table.read(spark, SITES_SCHEMA)
    recent_archives = _drop_superseded_releases(archives, existing_rows)
    checked = retry_once(
        "check",
        lambda: check_releases(
            recent_archives, f"{work_dir}/release_report", selection
        ),
        retry_delay,
    )

    incoming_releases = select_latest_releases(checked.passed(), existing_rows)
    cleaned_dir = f"{work_dir}/cleaned"
    cleaned = retry_once(
        "prepare",
        lambda: prepare_releases(checked.records, incoming_releases, cleaned_dir),
        retry_delay,
    )

    new_rows = death_percentages(cleaned, selection, RELEASE_KEY)
    merged_rows = retry_once(
        "aggregate",
        lambda: upsert_releases(existing_rows, incoming_releases, new_rows),
        retry_delay,
    )
    retry_once("load", lambda: table.overwrite(merged_rows, SITES_SCHEMA), retry_delay)
    return table.read(spark, SITES_SCHEMA)


def run_monthly_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the monthly batch from the raw archives to the warehouse table."""
    output_dir = output_dir or new_temp_path(spark, "refresh")
    archives = TableFolder(spark, data_dir).read("raw_archives")
    return monthly_refresh(
        archives, output_dir, WarehouseTable(f"{output_dir}/warehouse")
    )
