"""Unpivot the source tables to long format, without filtering rows or changing their string values."""

from pyspark.sql import DataFrame, SparkSession

from ratebook import layout
from ratebook.operators.reshape import to_long
from ratebook.sinks import overwrite_parquet
from ratebook.sources.tables import TableFolder
from ratebook.workspace import new_temp_path, repartition_small_scan

BAND_LABELS = [str(band) for band in layout.BANDS]
INFANT_LABELS = [f"IM{band}" for band in layout.INFANT_BANDS]


def deaths_long(deaths: DataFrame) -> DataFrame:
    """Unpivot each deaths row into 30 rows, including the infant bands IM1-IM4 that the cleaned dataset drops."""
    id_columns = ["country", "year", "list", "cause", "sex", "icd_code"]
    return to_long(
        deaths,
        id_columns,
        "age_group",
        BAND_LABELS + INFANT_LABELS,
        {"death_count": layout.COUNT_COLUMNS},
    )


def run_deaths_long(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deaths of all four ICD revisions as one long-format table."""
    long_df = deaths_long(
        repartition_small_scan(TableFolder(spark, data_dir).all_deaths())
    )
    return overwrite_parquet(
        long_df, f"{output_dir or new_temp_path(spark, 'long')}/deaths_long"
    )


def population_long(population: DataFrame) -> DataFrame:
    """Unpivot each population row into 26 rows. Regional and duplicate rows are kept as separate rows."""
    return to_long(
        population,
        layout.POPULATION_JOIN_KEY,
        "age_group",
        BAND_LABELS,
        {"population": layout.POPULATION_BAND_COLUMNS},
    )


def run_population_long(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write population as a long-format table of rate denominators."""
    long_df = population_long(TableFolder(spark, data_dir).read("population"))
    return overwrite_parquet(
        long_df, f"{output_dir or new_temp_path(spark, 'long')}/population_long"
    )
