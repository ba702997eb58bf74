"""Merge corrections into the deaths table and track their version history.

Updates to a key are ordered by event time (``revised_at``), then by ID. Arrival time is ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from ratebook.functions.causes import is_single_cause
from ratebook.functions.cells import parse_count
from ratebook.functions.wide import sum_or_zero
from ratebook.layout import DEATHS_COLUMNS, RECORD_KEY
from ratebook.operators.joins import Lookup, null_safe_join
from ratebook.operators.ordering import add_rank_and_running_total
from ratebook.sinks import overwrite_parquet
from ratebook.sources.tables import TableFolder
from ratebook.workspace import (
    checkpoint,
    new_temp_path,
    repartition_small_scan,
    materialize,
)

UPDATE_ORDER = ["revised_at", "update_id"]
IS_UPSERT = "change_type = 'upsert'"
IS_DELETE = "change_type = 'delete'"
IS_ACCEPTED = f"{IS_UPSERT} OR {IS_DELETE}"


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest upsert or delete for each key, from a batch or streaming DataFrame.

    Using an aggregation deduplicates redelivered updates and combines rows for hot keys before the shuffle.
    """
    value_columns = [column for column in updates.columns if column not in RECORD_KEY]
    latest = expr(
        f"MAX_BY(STRUCT({', '.join(value_columns)}), STRUCT({', '.join(UPDATE_ORDER)})) AS latest"
    )
    return (
        updates.filter(IS_ACCEPTED)
        .groupBy(*RECORD_KEY)
        .agg(latest)
        .select(*RECORD_KEY, "latest.*")
    )


def merge_updates(deaths: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each key's latest update to ``deaths``: an upsert replaces all its rows and a delete removes them.

    ``update_id`` identifies the upsert that produced a row and is null for unchanged rows.
    """
    return apply_latest_updates(
        deaths, materialize(latest_updates(updates), "latest-updates")
    )


def apply_latest_updates(deaths: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge like :func:`merge_updates`, given the already materialized result of :func:`latest_updates`."""
    unchanged = Lookup(latest.select(*RECORD_KEY), RECORD_KEY).join(deaths, "left_anti")
    upserts = latest.filter(IS_UPSERT).selectExpr(*DEATHS_COLUMNS, "update_id")
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def run_merge_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ICD-10 deaths with all upserts and deletes applied."""
    tables = TableFolder(spark, data_dir)
    merged = merge_updates(
        repartition_small_scan(tables.read("deaths_icd10")),
        tables.read("death_updates"),
    )
    return overwrite_parquet(
        merged, f"{output_dir or new_temp_path(spark, 'merge')}/merged_deaths"
    )


def update_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per upsert.

    Each version is valid from its ``revised_at`` until the key's next update, whose change type is ``ended_by``.
    """
    changes = updates.filter(IS_ACCEPTED).select(
        *RECORD_KEY,
        *UPDATE_ORDER,
        "change_type",
        parse_count("deaths1").alias("total_deaths"),
    )
    sequenced = add_rank_and_running_total(
        changes.distinct(),
        RECORD_KEY,
        UPDATE_ORDER,
        f"INT({IS_UPSERT})",
        ["revised_at", "change_type"],
    )
    return sequenced.filter(IS_UPSERT).selectExpr(
        "update_id",
        *RECORD_KEY,
        "INT(running_total) AS version_no",
        "revised_at AS valid_from",
        "following.revised_at AS valid_to",
        "following.change_type AS ended_by",
        "total_deaths",
    )


def run_update_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every corrected version of a death record with its validity period."""
    history = update_history(TableFolder(spark, data_dir).read("death_updates"))
    return overwrite_parquet(
        history, f"{output_dir or new_temp_path(spark, 'history')}/update_history"
    )


def correction_impact(deaths: DataFrame, updates: DataFrame) -> DataFrame:
    """Preview the effect of :func:`merge_updates` on each affected country and year, for review before publishing.

    A key is 'added' or 'replaced' by an upsert and 'withdrawn' by a delete; 'unmatched' deletes match no existing row.
    ``deaths_removed`` and ``deaths_added`` sum the all-ages counts of single causes in the removed and inserted rows.
    """
    total_deaths = when(is_single_cause(), parse_count("deaths1"))
    changes = updates.select(
        *RECORD_KEY, *UPDATE_ORDER, "change_type", total_deaths.alias("new_deaths")
    )
    latest = checkpoint(latest_updates(changes))
    # Semi-join before the shuffle when there are few corrections; with many, this would only add a second shuffle.
    if (updated_keys := Lookup(latest.select(*RECORD_KEY), RECORD_KEY)).is_small:
        deaths = updated_keys.join(deaths, "left_semi")
    existing = deaths.groupBy(*RECORD_KEY).agg(
        lit(True).alias("is_stored"), F.sum(total_deaths).alias("old_deaths")
    )
    return (
        null_safe_join(latest, existing, RECORD_KEY, "left")
        .groupBy("country", "year")
        .agg(
            expr(f"COUNT_IF({IS_UPSERT} AND is_stored IS NULL) AS added_keys"),
            expr(f"COUNT_IF({IS_UPSERT} AND is_stored) AS replaced_keys"),
            expr(f"COUNT_IF({IS_DELETE} AND is_stored) AS withdrawn_keys"),
            expr(f"COUNT_IF({IS_DELETE} AND is_stored IS NULL) AS unmatched_deletes"),
            sum_or_zero("old_deaths").alias("deaths_removed"),
            sum_or_zero(when(expr(IS_UPSERT), col("new_deaths"))).alias("deaths_added"),
        )
        .withColumn("net_change", expr("deaths_added - deaths_removed"))
    )


def run_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows and deaths the corrections would add and remove in each country and year."""
    tables = TableFolder(spark, data_dir)
    return correction_impact(tables.read("deaths_icd10"), tables.read("death_updates"))
