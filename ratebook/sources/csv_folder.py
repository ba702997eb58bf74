"""Read an already extracted release from a folder using Spark's CSV source."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ratebook import layout, storage
from ratebook.errors import MissingFileError
from ratebook.operators.reshape import require_columns, union_by_name, union_by_position
from ratebook.sources.tables import SourceTables, tag_revision

logger = logging.getLogger(__name__)


def _strip_bom_and_carriage_returns(df: DataFrame) -> DataFrame:
    """Strip the byte-order mark and trailing carriage returns, which Spark keeps in multiline mode.

    Spark could detect the line ending from a file's first line, but some files mix LF and CRLF.
    """
    fields = [f"field{i}" for i in range(len(df.columns))]
    trim_exprs = (
        rf"IF({next_field} IS NULL AND ENDSWITH({field}, '\r'), NULLIF(LEFT({field}, LENGTH({field}) - 1), ''), {field})"
        for field, next_field in zip(fields, [*fields[1:], "NULL"])
    )
    column_names = (name.strip('\N{BYTE ORDER MARK}"\r') for name in df.columns)
    return df.toDF(*fields).selectExpr(*trim_exprs).toDF(*column_names)


def read_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a CSV file with a header, loading every column as an untrimmed string and empty fields as null.

    Quoted fields may contain line breaks, so each file is read by a single task. If a publisher's files have no
    multiline fields, pass ``multi_line=False`` to let Spark split large files.
    """
    reader = spark.read.options(header=True, escape='"')
    if not multi_line:
        return reader.csv(storage.require_path(spark, path))
    return _strip_bom_and_carriage_returns(
        reader.csv(storage.require_path(spark, path), multiLine=True, lineSep="\n")
    )


def read_deaths_parts(
    spark: SparkSession,
    paths: Sequence[str],
    by_position: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Union the part files of one revision. Missing parts are logged and skipped, but at least one must exist.

    Columns are matched by name. Set ``by_position`` to match them by position instead, for publishers
    whose later parts have unreliable headers.
    """
    part_dfs = {}
    for path in paths:
        try:
            part_dfs[path] = read_csv(spark, path, multi_line)
        except MissingFileError:
            logger.warning("Skipping absent part %s", path)
    if not part_dfs:
        raise MissingFileError(f"None of the parts exists: {', '.join(paths)}")
    if by_position:
        combined_df = union_by_position(
            df.drop(*layout.UNUSED_COLUMNS) for df in part_dfs.values()
        )
        return require_columns(
            combined_df, layout.REQUIRED_DEATHS_COLUMNS, next(iter(part_dfs))
        )
    return union_by_name(
        require_columns(df, layout.REQUIRED_DEATHS_COLUMNS, path)
        for path, df in part_dfs.items()
    )


def read_release_folder(
    spark: SparkSession,
    folder: str,
    file_name_overrides: Mapping[str, str] | None = None,
    by_position: bool = False,
    multi_line: bool = True,
) -> SourceTables:
    """Read the source tables for preparation from a folder of CSV files. Only ICD-10 parts may be missing.

    ``file_name_overrides`` maps standard file names to the names used in this folder, where they differ.
    """

    def resolve_path(name: str) -> str:
        return f"{folder}/{(file_name_overrides or {}).get(name, name)}"

    def read_required(name: str, columns: list[str]) -> DataFrame:
        return require_columns(
            read_csv(spark, resolve_path(name), multi_line), columns, resolve_path(name)
        )

    icd10_df = read_deaths_parts(
        spark,
        [resolve_path(name) for name in layout.ICD10_FILES],
        by_position,
        multi_line,
    )
    older_revision_dfs = [
        tag_revision(read_required(name, layout.REQUIRED_DEATHS_COLUMNS), revision)
        for name, revision in layout.OLDER_DEATHS_FILES.items()
    ]
    return SourceTables(
        union_by_name([tag_revision(icd10_df, 10), *older_revision_dfs]),
        read_required(layout.POPULATION_FILE, layout.REQUIRED_POPULATION_COLUMNS),
        read_required(layout.COUNTRIES_FILE, layout.REQUIRED_COUNTRIES_COLUMNS),
    )
