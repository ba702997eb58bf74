"""Schemas and readers for the Parquet input tables, each stored as ``NAME.parquet`` in one folder."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratebook import layout, storage
from ratebook.operators.reshape import require_columns, union_by_name


def _build_string_schema(columns) -> str:
    return ", ".join(f"{name} string" for name in columns)


# Maps each deaths table to its ICD revision.
DEATHS_TABLES = {f"deaths_icd{revision}": revision for revision in layout.REVISIONS}
SCHEMAS = {
    **dict.fromkeys(DEATHS_TABLES, _build_string_schema(layout.DEATHS_COLUMNS)),
    "population": _build_string_schema(layout.POPULATION_COLUMNS),
    "country_codes": _build_string_schema(layout.COUNTRIES_HEADER),
    "cause_codes": (
        "code string, icd_code int, parent_code string, title string, only_sex string, next_codes array<string>"
    ),
    "download_pages": "page_id bigint, site_id bigint, run_date date, url string, html string",
    "download_responses": "response_id bigint, run_date date, url string, attempt int, status int, content binary",
    "raw_archives": "object_id bigint, site_id bigint, run_date date, path string, stored_at timestamp, content binary",
    "death_updates": (
        "update_id bigint, revised_at timestamp, received_at timestamp, change_type string, "
        + _build_string_schema(layout.DEATHS_COLUMNS)
    ),
}


class SourceTables(NamedTuple):
    """Inputs to preparation: wide-format deaths tagged with ``icd_code``, wide-format population and country names."""

    deaths: DataFrame
    population: DataFrame
    countries: DataFrame


def tag_revision(deaths_df: DataFrame, revision: int) -> DataFrame:
    """Add an ``icd_code`` column holding the ICD revision used to code the causes of death."""
    return deaths_df.withColumn("icd_code", lit(revision))


@dataclass(frozen=True)
class TableFolder:
    """Reader for the tables under ``data_dir``. Each table may be a single file or a folder of files."""

    spark: SparkSession
    data_dir: str

    def path(self, table_name: str) -> str:
        """Return the table's storage path."""
        return f"{self.data_dir}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read a table with its declared schema, which avoids inferring one from the Parquet footers."""
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def stream(self, table_name: str, bytes_per_batch: int = 256 * 2**30) -> DataFrame:
        """Read a table as a file stream with size-bounded micro-batches."""
        reader = self.spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxBytesPerTrigger", bytes_per_batch
        )
        # The file stream source only accepts a literal path for a folder, so match a single file with a glob.
        is_folder = storage.is_folder(self.spark, self.path(table_name))
        return reader.parquet(
            self.path(table_name)
            if is_folder
            else f"{self.data_dir}/{table_name}[.]parquet"
        )

    def all_deaths(self) -> DataFrame:
        """Union the deaths tables of all four ICD revisions, tagged with ``icd_code``."""
        return union_by_name(
            tag_revision(self.read(name), revision)
            for name, revision in DEATHS_TABLES.items()
        )

    def sources(self) -> SourceTables:
        """Read deaths, population and country names with their declared schemas."""
        return SourceTables(
            self.all_deaths(), self.read("population"), self.read("country_codes")
        )

    def checked_sources(self) -> SourceTables:
        """Like :meth:`sources`, but raise on a missing required column instead of reading it as null."""
        deaths_df = union_by_name(
            tag_revision(self._checked(name, layout.REQUIRED_DEATHS_COLUMNS), revision)
            for name, revision in DEATHS_TABLES.items()
        )
        return SourceTables(
            deaths_df,
            self._checked("population", layout.REQUIRED_POPULATION_COLUMNS),
            self._checked("country_codes", layout.REQUIRED_COUNTRIES_COLUMNS),
        )

    def _checked(self, name: str, columns: list[str]) -> DataFrame:
        return require_columns(
            self.spark.read.parquet(storage.require_path(self.spark, self.path(name))),
            columns,
            name,
        )
