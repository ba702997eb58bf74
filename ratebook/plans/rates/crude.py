"""Crude death rates: deaths divided by the population at risk."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, when

from ratebook.functions.ages import (
    AGE_CATEGORIES,
    KNOWN_AGE_BANDS,
    get_band_columns,
    get_group_columns,
)
from ratebook.functions.causes import is_single_cause, is_total
from ratebook.functions.cells import filter_valid_years
from ratebook.functions.wide import add_up, sum_non_null
from ratebook.layout import INFANT_BAND_COLUMNS, POPULATION_JOIN_KEY, LOCATION_KEY
from ratebook.operators.joins import null_safe_join
from ratebook.operators.ordering import add_rank_and_running_total
from ratebook.operators.reshape import to_long
from ratebook.plans.counts import (
    CAUSE_KEY,
    RATE_BASE,
    max_counts_by_key,
    national_deaths,
    get_national_population,
    national_totals,
    usable_cells_sql,
)
from ratebook.sources.tables import TableFolder
from ratebook.workspace import checkpoint


def corrected_death_percentage(deaths: DataFrame, population: DataFrame) -> DataFrame:
    """Compute death percentages without the warehouse table's double counting.

    Each location is joined to its own population, rows are deduplicated, the all-ages and unknown-age bands are
    excluded, infants count as children, and a band is included only if both its deaths and population are usable.
    """
    join_keys = [*LOCATION_KEY, "year", "sex"]

    def deduplicate_band_counts(
        df: DataFrame, keys: list[str], prefix: str
    ) -> DataFrame:
        valid_df = filter_valid_years(
            df.filter("country IS NOT NULL AND sex IS NOT NULL")
        )
        return max_counts_by_key(
            valid_df, keys, get_band_columns(prefix, KNOWN_AGE_BANDS)
        )

    cause_deaths_df = deduplicate_band_counts(
        deaths.filter(is_single_cause()), [*join_keys, "cause"], "deaths"
    )
    value_columns = {
        "deaths": get_group_columns("deaths", AGE_CATEGORIES),
        "population": get_group_columns("pop", AGE_CATEGORIES),
    }
    totals = {}
    for deaths_column, population_column, category_bands in zip(
        *value_columns.values(), AGE_CATEGORIES.values()
    ):
        totals[deaths_column], totals[population_column] = map(
            add_up, usable_cells_sql(category_bands)
        )
    joined_df = null_safe_join(
        cause_deaths_df,
        deduplicate_band_counts(population, join_keys, "pop"),
        join_keys,
    ).withColumns(totals)
    return (
        to_long(
            joined_df,
            [*join_keys, "cause"],
            "age_group_category",
            AGE_CATEGORIES,
            value_columns,
        )
        .filter("population > 0")
        .selectExpr(
            *join_keys,
            "age_group_category",
            "cause",
            *value_columns,
            "100 * deaths / population AS death_percentage",
        )
    )


def run_corrected_death_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute death percentages per location without double counting."""
    tables = TableFolder(spark, data_dir)
    return corrected_death_percentage(
        tables.read("deaths_icd10"), tables.read("population")
    )


def crude_rate_trend(
    deaths: DataFrame, population: DataFrame, window_years: int = 3
) -> DataFrame:
    """Compute all-cause deaths per 100,000 by country, year and sex, with a rolling pooled rate and a country rank."""
    rolling_window = (
        Window.partitionBy("country", "sex")
        .orderBy("year")
        .rangeBetween(1 - window_years, 0)
    )
    rates_df = national_totals(deaths.filter(is_total()), population).select(
        *POPULATION_JOIN_KEY,
        "deaths",
        "population",
        expr(f"{RATE_BASE} * deaths / population AS rate"),
        (
            RATE_BASE
            * F.sum("deaths").over(rolling_window)
            / F.sum("population").over(rolling_window)
        ).alias("pooled_rate"),
        count("*").over(rolling_window).cast("int").alias("pooled_years"),
    )
    ranked_df = add_rank_and_running_total(
        checkpoint(rates_df), ["year", "sex"], [desc("rate")]
    )
    return ranked_df.selectExpr(*rates_df.columns, "INT(rank) AS country_rank")


def run_crude_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track all-cause death rates across the four ICD revisions, with a three-year pooled rate and a country rank."""
    tables = TableFolder(spark, data_dir)
    return crude_rate_trend(tables.all_deaths(), tables.read("population"))


def infant_death_rates(deaths: DataFrame, population: DataFrame) -> DataFrame:
    """Compute infant (first year) and neonatal (first 28 days) deaths per 1,000 live births.

    The newborn columns are null unless both the first and last infant bands are populated, because the source
    otherwise has no age breakdown.
    """
    births_df = (
        get_national_population(population, ["lb"])
        .withColumnRenamed("lb", "births")
        .filter("births > 0")
    )
    has_age_breakdown = (
        col(INFANT_BAND_COLUMNS[0]).isNotNull()
        & col(INFANT_BAND_COLUMNS[-1]).isNotNull()
    )
    return (
        national_deaths(deaths, INFANT_BAND_COLUMNS)
        .withColumn("infant_deaths", sum_non_null(INFANT_BAND_COLUMNS))
        .withColumn(
            "newborn_deaths",
            when(has_age_breakdown, sum_non_null(INFANT_BAND_COLUMNS[:-1])),
        )
        .filter("infant_deaths IS NOT NULL")
        .join(births_df, POPULATION_JOIN_KEY)
        .selectExpr(
            *CAUSE_KEY,
            "births",
            "infant_deaths",
            "newborn_deaths",
            "1000 * infant_deaths / births AS infant_rate",
            "1000 * newborn_deaths / births AS newborn_rate",
        )
    )


def run_infant_death_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute infant and newborn deaths per 1,000 live births by cause."""
    tables = TableFolder(spark, data_dir)
    return infant_death_rates(tables.read("deaths_icd10"), tables.read("population"))
