"""Validate and prepare all releases in one batch, directly from the raw archives.

Every key includes the release key, so the same set of Spark jobs handles any number of releases. A failed
check is recorded in a report instead of raising, so it does not block the other releases.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    bool_or,
    col,
    collect_set,
    count,
    expr,
    size,
    when,
)

from ratebook import layout
from ratebook.functions.files import get_columns_by_file_type, get_file_revision
from ratebook.functions.wide import constant_array
from ratebook.layout import POPULATION_JOIN_KEY, RELEASE_KEY
from ratebook.operators.joins import balanced_join
from ratebook.plans.ingest.extraction import (
    join_file_blocks,
    route_files,
    stage_files,
    find_unreadable_archives,
)
from ratebook.plans.pipeline.prepare import to_cleaned_rows, prepare_join_inputs
from ratebook.plans.pipeline.selection import DEFAULT_SELECTION, Selection
from ratebook.sinks import overwrite_parquet
from ratebook.sources.csv_blocks import header_names, parse_records_by_name
from ratebook.sources.tables import SourceTables, TableFolder
from ratebook.workspace import checkpoint, new_temp_path, materialize

logger = logging.getLogger(__name__)

_REQUIRED_FILES = [name for name in layout.DATA_FILES if name not in layout.ICD10_FILES]
_ALL_REQUIRED_COLUMNS = [
    *layout.REQUIRED_DEATHS_COLUMNS,
    *layout.POPULATION_BAND_COLUMNS,
    "name",
]


class _Unpacked(NamedTuple):
    """The staged ``blocks`` of the data files and the routed ``files``, both materialized to avoid recomputation."""

    blocks: DataFrame
    files: DataFrame

    @classmethod
    def of(cls, archives: DataFrame, selection: Selection) -> "_Unpacked":
        blocks = stage_files(
            archives, layout.DATA_FILES, wanted_value=selection.country
        )
        return cls(blocks, checkpoint(route_files(blocks)))


def _read_selected_records(
    unpacked: _Unpacked, selection: Selection, columns: Sequence[str]
) -> DataFrame:
    """Parse the routed files of every type in a single pass and return the records matching ``selection``."""
    routed_blocks = join_file_blocks(unpacked.files, unpacked.blocks)
    records = parse_records_by_name(
        routed_blocks,
        [*RELEASE_KEY, "file_name"],
        columns,
        wanted_value=selection.country,
    )
    has_no_year = col("file_name") == layout.COUNTRIES_FILE
    return records.filter(
        selection.has_country() & (selection.has_year() | has_no_year)
    )


def _find_joinable_releases(records: DataFrame) -> DataFrame:
    """Flag releases in which any deaths row has a matching population row and country name, without running the join."""
    file_name = col("file_name")
    has_key = col("year").isNotNull() & col("sex").isNotNull()
    has_match = bool_or(has_key & get_file_revision().isNotNull()) & bool_or(
        file_name == layout.POPULATION_FILE
    )
    return (
        records.filter("country IS NOT NULL")
        .groupBy(*RELEASE_KEY, *POPULATION_JOIN_KEY)
        .agg(
            has_match.alias("is_paired"),
            bool_or(file_name == layout.COUNTRIES_FILE).alias("is_named"),
        )
        .groupBy(*RELEASE_KEY, "country")
        .agg(expr("ANY(is_paired) AND ANY(is_named) AS has_pairs"))
        .drop("country")
    )


def _build_gate_report(
    archives: DataFrame, unpacked: _Unpacked, records: DataFrame
) -> DataFrame:
    required_columns = get_columns_by_file_type(
        layout.REQUIRED_DEATHS_COLUMNS,
        layout.REQUIRED_POPULATION_COLUMNS,
        layout.REQUIRED_COUNTRIES_COLUMNS,
    )
    has_missing_column = size(array_except(required_columns, header_names())) > 0
    check_results = archives.select(*RELEASE_KEY)
    for check_result in (
        find_unreadable_archives(unpacked.blocks).select(*RELEASE_KEY, "error"),
        unpacked.files.select(
            *RELEASE_KEY, "file_name", has_missing_column.alias("lacks_column")
        ),
        _find_joinable_releases(records),
    ):
        check_results = check_results.unionByName(
            check_result, allowMissingColumns=True
        )

    delivered_files = collect_set("file_name")
    missing_icd10_files = array_except(
        constant_array(layout.ICD10_FILES), delivered_files
    )
    status = (
        when(count("error") > 0, "bad_archive")
        .when(size(missing_icd10_files) == len(layout.ICD10_FILES), "no_icd10_file")
        .when(
            size(array_except(constant_array(_REQUIRED_FILES), delivered_files)) > 0,
            "missing_file",
        )
        .when(bool_or("lacks_column"), "missing_column")
        .when(bool_or("has_pairs"), "ok")
        .otherwise("empty_selection")
    )
    return check_results.groupBy(*RELEASE_KEY).agg(
        (len(layout.ICD10_FILES) - size(missing_icd10_files)).alias("icd10_files"),
        status.alias("status"),
        missing_icd10_files.alias("absent_icd10_files"),
    )


def release_gate_report(
    archives: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return one row per release, with ``status`` set to 'ok' or the first validation check that failed.

    The checks are 'bad_archive', 'no_icd10_file', 'missing_file' (any other data file), 'missing_column'
    and 'empty_selection'. A release can pass with some ICD-10 files missing; ``absent_icd10_files`` lists them.
    """
    unpacked = _Unpacked.of(archives, selection)
    return _build_gate_report(
        archives,
        unpacked,
        _read_selected_records(unpacked, selection, POPULATION_JOIN_KEY),
    )


def run_release_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each release passes validation, or which check it fails."""
    return release_gate_report(TableFolder(spark, data_dir).read("raw_archives")).drop(
        "absent_icd10_files"
    )


class CheckedReleases(NamedTuple):
    """The saved validation report and the selected records of all releases."""

    report: DataFrame
    records: DataFrame

    def passed(self) -> DataFrame:
        """Return the keys of the releases that passed every check."""
        return self.report.filter("status = 'ok'").select(*RELEASE_KEY)


def check_releases(
    archives: DataFrame, report_dir: str, selection: Selection = DEFAULT_SELECTION
) -> CheckedReleases:
    """Extract, route and parse all releases, and write their :func:`release_gate_report` to ``report_dir``."""
    unpacked = _Unpacked.of(archives, selection)
    records = materialize(
        _read_selected_records(unpacked, selection, _ALL_REQUIRED_COLUMNS), "records"
    )
    report = overwrite_parquet(
        _build_gate_report(archives, unpacked, records), report_dir
    )
    failed_count, partial_count = report.selectExpr(
        "COUNT_IF(status <> 'ok')",
        "COUNT_IF(status = 'ok' AND SIZE(absent_icd10_files) > 0)",
    ).first()
    if failed_count:
        logger.warning(
            "%d releases failed a check and are left out; see %s",
            failed_count,
            report_dir,
        )
    if partial_count:
        logger.info(
            "%d releases go on without some revision-10 parts; see %s",
            partial_count,
            report_dir,
        )
    return CheckedReleases(report, records)


def prepare_releases(
    records: DataFrame, releases: DataFrame, cleaned_dir: str
) -> DataFrame:
    """Overwrite ``cleaned_dir`` with the cleaned data for ``releases``, joining records only within each release."""
    file_name = col("file_name")
    sources = SourceTables(
        records.withColumn("icd_code", get_file_revision()).filter(
            "icd_code IS NOT NULL"
        ),
        records.filter(file_name == layout.POPULATION_FILE),
        # The inner join drops releases without country names, so filtering this smallest input is enough.
        records.filter(file_name == layout.COUNTRIES_FILE).join(
            releases, RELEASE_KEY, "left_semi"
        ),
    )
    joined = balanced_join(
        *prepare_join_inputs(sources, RELEASE_KEY), [*RELEASE_KEY, *POPULATION_JOIN_KEY]
    )
    return overwrite_parquet(to_cleaned_rows(joined, RELEASE_KEY), cleaned_dir)


def prepare_from_archives(
    archives: DataFrame, output_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Write ``release_report`` and ``cleaned`` (valid releases only) under ``output_dir``; return the cleaned data."""
    checked = check_releases(archives, f"{output_dir}/release_report", selection)
    return prepare_releases(checked.records, checked.passed(), f"{output_dir}/cleaned")


def run_prepare_from_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract, route, validate and prepare every release."""
    archives = TableFolder(spark, data_dir).read("raw_archives")
    return prepare_from_archives(
        archives, output_dir or new_temp_path(spark, "releases")
    )
