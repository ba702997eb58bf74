"""Change detection between consecutive monthly releases."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, lag, lead

from ratebook.functions.cells import serialize_columns
from ratebook.layout import COUNT_COLUMNS, ICD10_FILES, RECORD_KEY, RELEASE_KEY
from ratebook.plans.ingest.extraction import join_file_blocks, route_files, stage_files
from ratebook.sources.csv_blocks import parse_records_by_name
from ratebook.sources.tables import TableFolder


def release_row_changes(objects: DataFrame) -> DataFrame:
    """Return the ICD-10 record keys that each release added, removed or changed since its site's previous release.

    A key has changed if its set of distinct counts differs, so duplicating a record, moving it to another
    file or reordering columns is not a change. Each file is parsed once: a record is emitted as the new side
    of its own release and the old side of the next, so an aggregation replaces a self-join.
    """
    site_window = Window.partitionBy("site_id").orderBy("run_date")
    releases = (
        objects.select(*RELEASE_KEY)
        .distinct()
        .withColumns(
            {
                "before": lag("run_date").over(site_window),
                "after": lead("run_date").over(site_window),
            }
        )
    )
    blocks = stage_files(objects, ICD10_FILES)
    files = route_files(blocks).join(releases, RELEASE_KEY)
    records = parse_records_by_name(
        join_file_blocks(files, blocks), releases.columns, [*RECORD_KEY, *COUNT_COLUMNS]
    )

    comparison_keys = [*RELEASE_KEY, "previous_run_date", *RECORD_KEY]
    return (
        records.withColumn("counts", serialize_columns(COUNT_COLUMNS))
        .selectExpr(
            "site_id",
            "STACK(2, run_date, before, TRUE, after, run_date, FALSE) AS (run_date, previous_run_date, is_new)",
            *RECORD_KEY,
            "counts",
        )
        .filter("run_date IS NOT NULL AND previous_run_date IS NOT NULL")
        .groupBy(*comparison_keys, "counts")
        .agg(expr("COUNT_IF(NOT is_new) AS old"), expr("COUNT_IF(is_new) AS new"))
        .groupBy(*comparison_keys)
        .agg(
            expr("SUM(old) AS old_rows"),
            expr("SUM(new) AS new_rows"),
            expr("ANY(old = 0 OR new = 0) differs"),
        )
        .filter("differs")
        .selectExpr(
            *comparison_keys,
            "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change",
            "old_rows",
            "new_rows",
        )
    )


def run_release_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which death rows each release added, removed or revised."""
    return release_row_changes(TableFolder(spark, data_dir).read("raw_archives"))
