"""Preparation stage: join deaths to population and country names, then unpivot to one row per age band.

The join key is country, year and sex, compared as exact strings. Regions are ignored and nothing is deduplicated,
so regional and duplicate rows fan out; ``join_loss_and_fanout`` reports where. Raw values pass through unchanged.
Joining the wide rows before unpivoting the bands shuffles 26 times fewer rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from ratebook import layout
from ratebook.errors import EmptySelectionError
from ratebook.functions.cells import (
    YEAR_PATTERN,
    add_digits_only_flag,
    full_match_sql,
    number_sql,
)
from ratebook.functions.wide import all_of
from ratebook.layout import POPULATION_JOIN_KEY
from ratebook.operators.joins import adaptive_inner_join
from ratebook.operators.reshape import require_columns, to_long
from ratebook.plans.pipeline.selection import DEFAULT_SELECTION, SELECT_ALL, Selection
from ratebook.sinks import log_preview, overwrite_parquet
from ratebook.sources.tables import SourceTables, TableFolder
from ratebook.workspace import new_temp_path

DEFAULT_FILE_COUNT = 4
_PREVIEW_CANDIDATES = 100
# Files in a year partition are not sorted by these columns, so Parquet min/max statistics would allow almost no
# data skipping. Computing them costs two string comparisons per value written.
_UNSORTED_COLUMNS = (
    "country",
    "sex",
    "age_group",
    "list",
    "cause",
    "death_count",
    "population",
    "country_name",
)
_YEAR_FILE_OPTIONS = {
    "parquet.size.statistics.enabled": "false",
    **{
        f"parquet.column.statistics.enabled#{column}": "false"
        for column in _UNSORTED_COLUMNS
    },
}


def prepare_join_inputs(
    sources: SourceTables, extra_keys: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return deaths and population with country names, dropping rows with a null join key, which cannot match.

    ``extra_keys`` lists additional join columns shared by all three inputs, such as the release key.
    """
    deaths = require_columns(
        sources.deaths,
        [*extra_keys, *layout.REQUIRED_DEATHS_COLUMNS, "icd_code"],
        "deaths",
    )
    population = require_columns(
        sources.population,
        [*extra_keys, *layout.REQUIRED_POPULATION_COLUMNS],
        "population",
    )
    countries = require_columns(
        sources.countries,
        [*extra_keys, *layout.REQUIRED_COUNTRIES_COLUMNS],
        "country names",
    )
    population_with_names = population.join(
        countries.withColumnRenamed("name", "country_name"), [*extra_keys, "country"]
    )
    has_key = all_of(f"{key} IS NOT NULL" for key in POPULATION_JOIN_KEY)
    # The infant band columns have no corresponding population columns.
    return deaths.filter(has_key).drop(
        *layout.INFANT_BAND_COLUMNS
    ), population_with_names.filter(has_key)


def to_cleaned_rows(joined: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot each joined wide row into 26 rows of the cleaned dataset, one per age band."""
    value_columns = {
        "death_count": layout.DEATH_BAND_COLUMNS,
        "population": layout.POPULATION_BAND_COLUMNS,
    }
    cause_columns = ["list", "cause", "icd_code"]
    long_df = to_long(
        joined,
        [*extra_keys, *POPULATION_JOIN_KEY, *cause_columns, "country_name"],
        "age_group",
        map(str, layout.BANDS),
        value_columns,
    )
    return long_df.select(
        *extra_keys,
        *POPULATION_JOIN_KEY,
        "age_group",
        *cause_columns,
        *value_columns,
        "country_name",
    )


def _sample_joined_rows(sources: SourceTables, cleaned: DataFrame) -> DataFrame:
    """Return preview rows from the unfiltered join, using a small lookup instead of running the whole join.

    The ``cleaned`` rows are a subset of that join, and are appended as a fallback in case the sample has no matches.
    """
    # Collect to the driver first: a limit inside the plan would read and shuffle that many rows from every partition.
    sample_rows = sources.deaths.limit(_PREVIEW_CANDIDATES).toArrow()
    is_sampled_country = col("country").isin(
        sample_rows["country"].unique().to_pylist()
    )
    joined = (
        cleaned.sparkSession.createDataFrame(sample_rows)
        .join(sources.population.filter(is_sampled_country), POPULATION_JOIN_KEY)
        .join(
            sources.countries.filter(is_sampled_country).withColumnRenamed(
                "name", "country_name"
            ),
            "country",
        )
    )
    return to_cleaned_rows(joined).unionByName(cleaned)


def prepare(
    sources: SourceTables,
    cleaned_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    file_count: int | None = DEFAULT_FILE_COUNT,
    preview: bool = False,
    by_year: bool = False,
) -> DataFrame:
    """Overwrite the cleaned dataset in ``cleaned_dir`` and return the saved data.

    A missing column or an empty selection raises before anything is written. The output has ``file_count``
    files regardless of size; None lets Spark decide. With ``by_year``, the count applies to each
    ``calendar_year=N`` partition, and all years that are not four digits share one partition.
    ``preview`` logs five rows from before the selection is applied and five from after.
    """
    deaths, population = prepare_join_inputs(selection.narrow(sources))
    partition_columns, options = (
        (["calendar_year"], _YEAR_FILE_OPTIONS) if by_year else ([], None)
    )
    if by_year:
        calendar_year = expr(
            f"IF({full_match_sql('year', YEAR_PATTERN)}, INT(year), NULL)"
        )
        deaths, population = (
            df.withColumn("calendar_year", calendar_year) for df in (deaths, population)
        )
    joined = adaptive_inner_join(
        deaths,
        population,
        [*POPULATION_JOIN_KEY, *partition_columns],
        gather_by=partition_columns,
    )
    if joined is None:
        raise EmptySelectionError(
            f"No deaths with population and a country name for {selection}"
        )
    if file_count is not None:
        joined = joined.repartition(file_count)
    cleaned = overwrite_parquet(
        to_cleaned_rows(joined, partition_columns),
        cleaned_dir,
        partition_columns,
        options,
    ).drop(*partition_columns)
    if preview:
        log_preview(_sample_joined_rows(sources, cleaned), "Joined rows")
        log_preview(cleaned, "Selected rows")
    return cleaned


def run_prepare_cleaned_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned dataset for the default country and report years."""
    output_dir = output_dir or new_temp_path(spark, "preparation")
    return prepare(
        TableFolder(spark, data_dir).checked_sources(),
        f"{output_dir}/cleaned",
        preview=True,
    )


def compute_control_totals(cleaned: DataFrame) -> DataFrame:
    """Return row counts and sums per country, year and ICD revision, to reconcile a load with its source."""
    value_columns = ["death_count", "population"]
    return (
        add_digits_only_flag(cleaned, value_columns)
        .withColumns({column: expr(number_sql(column)) for column in value_columns})
        .groupBy("country", "year", "icd_code")
        .agg(
            count("*").alias("row_count"),
            count("death_count").alias("numeric_deaths"),
            F.sum("death_count").alias("death_sum"),
            F.sum("population").alias("population_sum"),
        )
    )


def run_prepare_all_countries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned dataset for every country and year, and return control totals of the saved data."""
    output_dir = output_dir or new_temp_path(spark, "preparation")
    sources = TableFolder(spark, data_dir).checked_sources()
    return compute_control_totals(
        prepare(
            sources, f"{output_dir}/cleaned", SELECT_ALL, file_count=None, by_year=True
        )
    )
