"""Validate and load the CSV files inside the archives."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    expr,
    min_by,
    size,
    transform,
    when,
)

from ratebook import layout
from ratebook.functions.files import get_columns_by_file_type, get_file_revision
from ratebook.layout import RELEASE_KEY
from ratebook.plans.ingest.extraction import join_file_blocks, route_files, stage_files
from ratebook.sinks import overwrite_parquet
from ratebook.sources.archives import BLOCK_KEY, unpack_archives
from ratebook.sources.csv_blocks import (
    header_names,
    column_positions,
    parse_records_by_name,
    parse_records_by_position,
)
from ratebook.sources.tables import TableFolder
from ratebook.workspace import new_temp_path


def csv_header_check(objects: DataFrame) -> DataFrame:
    """Compare each delivered data file's header with the published schema, returning one row per file.

    Column names are compared case-insensitively. ``reordered`` is true if the expected columns that are present
    appear in a different order, which silently corrupts data read by position.
    """
    files = unpack_archives(
        objects.select("object_id", "path", "content"),
        layout.DATA_FILES,
        with_content=False,
    )
    expected_columns = get_columns_by_file_type(
        layout.DEATHS_HEADER, layout.POPULATION_HEADER, layout.COUNTRIES_HEADER
    )
    return (
        files.filter("entry_no IS NOT NULL")
        .withColumns(
            {"found": header_names(lower_case=False), "expected": expected_columns}
        )
        .withColumns(
            {
                f"{column}_lower": expr(f"TRANSFORM({column}, n -> LOWER(n))")
                for column in ("found", "expected")
            }
        )
        .selectExpr(
            "object_id",
            "entry_no",
            "file_name",
            "ARRAY_JOIN(FILTER(expected, n -> NOT ARRAY_CONTAINS(found_lower, LOWER(n))), ',') AS missing_columns",
            "ARRAY_JOIN(FILTER(found, n -> NOT ARRAY_CONTAINS(expected_lower, LOWER(n))), ',') AS extra_columns",
            "ARRAY_INTERSECT(found_lower, expected_lower) <> ARRAY_INTERSECT(expected_lower, found_lower) AS reordered",
        )
    )


def run_csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing, extra and reordered columns in the delivered files."""
    return csv_header_check(TableFolder(spark, data_dir).read("raw_archives"))


def load_death_files(objects: DataFrame) -> DataFrame:
    """Parse every deaths file in the archives by column name, tagging each record with its ICD revision and lineage."""
    blocks = unpack_archives(
        objects.select("object_id", "path", "content"), layout.DEATHS_FILES
    ).filter("entry_no IS NOT NULL")
    repartitioned = blocks.withColumn("icd_code", get_file_revision()).repartition(
        *BLOCK_KEY
    )
    records = parse_records_by_name(
        repartitioned, ["object_id", "entry_no", "icd_code"], layout.DEATHS_COLUMNS
    )
    return records.selectExpr(
        "object_id",
        "entry_no",
        "record_no",
        "icd_code",
        *layout.DEATHS_COLUMNS,
        "ragged",
    )


def run_load_death_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all deaths files in the archives into one wide table."""
    deaths = load_death_files(TableFolder(spark, data_dir).read("raw_archives"))
    return overwrite_parquet(
        deaths, f"{output_dir or new_temp_path(spark, 'load')}/deaths"
    )


def stack_files_by_position(objects: DataFrame) -> DataFrame:
    """Union each release's ICD-10 files by column position, using the first file's column names.

    Columns unused by the preparation step are dropped first. If a release's files then differ in column count, it
    yields no rows. ``misaligned`` flags records from files with a different header, whose values land in the wrong columns.
    """
    blocks = stage_files(objects, layout.ICD10_FILES)
    used_positions = transform(
        "names", lambda name, index: when(~name.isin(layout.UNUSED_COLUMNS), index)
    )
    release_window = Window.partitionBy(*RELEASE_KEY)
    files = (
        route_files(blocks)
        .withColumns(
            {"file_no": expr("INT(RIGHT(file_name, 1))"), "names": header_names()}
        )
        .withColumn("used", array_compact(used_positions))
        .withColumn("names", expr("TRANSFORM(used, at -> names[at])"))
        .withColumns(
            {
                "naming": min_by("names", "file_no").over(release_window),
                "same_width": F.min(size("used")).over(release_window)
                == F.max(size("used")).over(release_window),
            }
        )
        .filter("same_width")
        .withColumn(
            "places", column_positions(layout.REQUIRED_DEATHS_COLUMNS, col("naming"))
        )
        .selectExpr(
            "*",
            "TRANSFORM(places, place -> GET(used, place)) AS positions",
            "names <> naming AS misaligned",
        )
    )
    lineage_columns = [*RELEASE_KEY, "file_no"]
    records = parse_records_by_position(
        join_file_blocks(files, blocks),
        [*lineage_columns, "misaligned"],
        layout.REQUIRED_DEATHS_COLUMNS,
    )
    return records.selectExpr(
        *lineage_columns, "record_no", *layout.REQUIRED_DEATHS_COLUMNS, "misaligned"
    )


def run_stack_files_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each release's ICD-10 files by position, and flag the rows that end up misaligned."""
    return stack_files_by_position(TableFolder(spark, data_dir).read("raw_archives"))
