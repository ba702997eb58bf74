"""Risk of premature death from the four main chronic diseases, a common health policy indicator."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, expm1, regexp_extract, when

from ratebook.functions.ages import get_band_columns
from ratebook.functions.wide import add_up, alias_columns, sums
from ratebook.layout import POPULATION_JOIN_KEY
from ratebook.plans.counts import (
    CAUSE_KEY,
    max_counts_by_key,
    get_national_population,
    filter_national_rows,
)
from ratebook.sources.tables import TableFolder

# Inclusive range of three-character ICD-10 codes for each disease.
CHRONIC_DISEASES = {
    "cancer": ("C00", "C97"),
    "diabetes": ("E10", "E14"),
    "circulatory": ("I00", "I99"),
    "respiratory": ("J30", "J98"),
}
# Ages 30 to 69.
PREMATURE_BANDS = range(12, 20)
_YEARS_PER_BAND = 5


def premature_death_risk(deaths: DataFrame, population: DataFrame) -> DataFrame:
    """Compute the probability that a 30-year-old dies before 70, per country, year, sex and disease.

    Competing causes are ignored. ``combined_risk`` is the probability of dying from any of the reported diseases.
    ``risk`` requires deaths and population in all eight age bands; if any is missing, both risks are null.
    Years reported under several code lists are deduplicated by taking each band's maximum deaths across lists.
    """
    death_columns = get_band_columns("deaths", PREMATURE_BANDS)
    code = regexp_extract("cause", r"\A([A-Z][0-9]{2})[0-9]?\z", 1)
    disease = coalesce(
        *(
            when(code.between(*code_range), name)
            for name, code_range in CHRONIC_DISEASES.items()
        )
    )
    chronic_df = (
        filter_national_rows(deaths)
        .withColumn("disease", disease)
        .filter("disease IS NOT NULL")
    )
    hazard = _YEARS_PER_BAND * add_up(
        f"TRY_DIVIDE(deaths{band}, pop{band})" for band in PREMATURE_BANDS
    )
    population_window = Window.partitionBy(*POPULATION_JOIN_KEY)
    has_all_hazards = bool_and(col("hazard").isNotNull()).over(population_window)
    return (
        max_counts_by_key(chronic_df, [*CAUSE_KEY, "list", "disease"], death_columns)
        .groupBy(*POPULATION_JOIN_KEY, "disease", "list")
        .agg(*sums(death_columns))
        .groupBy(*POPULATION_JOIN_KEY, "disease")
        .agg(*alias_columns({column: f"MAX({column})" for column in death_columns}))
        .join(
            get_national_population(
                population, get_band_columns("pop", PREMATURE_BANDS)
            ),
            POPULATION_JOIN_KEY,
        )
        .select(
            *POPULATION_JOIN_KEY,
            "disease",
            add_up(death_columns).alias("deaths"),
            hazard.alias("hazard"),
        )
        .withColumns(
            {
                "risk": -expm1(-col("hazard")),
                "combined_risk": when(
                    has_all_hazards, -expm1(-F.sum("hazard").over(population_window))
                ),
            }
        )
        .drop("hazard")
    )


def run_premature_death_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk of dying between 30 and 70 from cancer, diabetes, circulatory or chronic respiratory disease."""
    tables = TableFolder(spark, data_dir)
    return premature_death_risk(tables.read("deaths_icd10"), tables.read("population"))
