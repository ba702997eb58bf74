"""Compute warehouse death percentages directly from the wide tables, without building the cleaned dataset.

The join is many-to-many within each country, year and sex. The sum of deaths over the joined rows therefore
equals the pre-join sum times the number of population rows, and vice versa.
Pre-aggregating both sides avoids the cost of join fan-out and key skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StringType, StructField, StructType

from ratebook.functions.ages import (
    WAREHOUSE_CATEGORIES,
    get_band_columns,
    get_band_columns_by_group,
    get_group_columns,
)
from ratebook.functions.causes import format_icd_code, is_single_cause
from ratebook.functions.cells import (
    parse_year_lenient,
    add_digits_only_flag,
    number_sql,
)
from ratebook.functions.wide import alias_columns, sum_non_null_sql, sums
from ratebook.layout import BANDS, POPULATION_JOIN_KEY
from ratebook.operators.reshape import to_long
from ratebook.plans.pipeline.aggregate import WAREHOUSE_SCHEMA, percentage
from ratebook.sinks import WarehouseTable
from ratebook.sources.tables import SourceTables, TableFolder
from ratebook.workspace import new_temp_path

DEATH_SUMS = get_group_columns("deaths", WAREHOUSE_CATEGORIES)
POPULATION_SUMS = get_group_columns("pop", WAREHOUSE_CATEGORIES)
ALL_COUNTRIES_SCHEMA = StructType(
    [StructField("country", StringType()), *WAREHOUSE_SCHEMA]
)


def _sum_by_category(df: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    columns_by_category = get_band_columns_by_group(prefix, WAREHOUSE_CATEGORIES)
    sum_exprs = {
        name: f"SUM({sum_non_null_sql(map(number_sql, columns))})"
        for name, columns in columns_by_category.items()
    }
    flagged = add_digits_only_flag(df, get_band_columns(prefix, BANDS))
    return flagged.groupBy(*keys).agg(
        count("*").alias(f"{prefix}_rows"), *alias_columns(sum_exprs)
    )


def _scale_columns(columns: Sequence[str], factor: str) -> list[Column]:
    return alias_columns({column: f"{column} * {factor}" for column in columns})


def denominators(
    population: DataFrame, countries: DataFrame | None = None
) -> DataFrame:
    """Return the population row count and sums by age category for each country, year and sex.

    If ``countries`` is given, both are multiplied by the country's number of name rows, and countries
    without a name row are dropped.
    """
    totals = _sum_by_category(population, POPULATION_JOIN_KEY, "pop")
    if countries is None:
        return totals
    name_counts = countries.groupBy("country").agg(count("*").alias("names"))
    return totals.join(name_counts, "country").select(
        *POPULATION_JOIN_KEY, *_scale_columns(["pop_rows", *POPULATION_SUMS], "names")
    )


def compute_paired_sums(deaths: DataFrame, population_sums: DataFrame) -> DataFrame:
    """Return post-join death and population sums by age category, per country, year, sex and formatted ICD code."""
    single_cause_deaths = deaths.filter(is_single_cause()).withColumn(
        "cause_code", format_icd_code()
    )
    keys = [*POPULATION_JOIN_KEY, "cause_code"]
    return (
        _sum_by_category(single_cause_deaths, keys, "deaths")
        .join(population_sums, POPULATION_JOIN_KEY)
        .select(
            *keys,
            *_scale_columns(DEATH_SUMS, "pop_rows"),
            *_scale_columns(POPULATION_SUMS, "deaths_rows"),
        )
    )


def aggregate_paired_sums(paired_sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the death and population sums by ``keys``."""
    return paired_sums.groupBy(*keys).agg(*sums(DEATH_SUMS + POPULATION_SUMS))


def to_percentage_rows(
    paired_sums: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each row of paired sums into six warehouse percentage rows, one per age category."""
    values = {"death_percentage": list(map(percentage, DEATH_SUMS, POPULATION_SUMS))}
    long_df = to_long(
        paired_sums,
        [*extra_keys, "year", "sex", "cause_code"],
        "age_group_category",
        WAREHOUSE_CATEGORIES,
        values,
    )
    return long_df.select(*extra_keys, *WAREHOUSE_SCHEMA.names)


def death_percentage_all_countries(sources: SourceTables) -> DataFrame:
    """Compute the warehouse death percentages for every country and year.

    Years are joined as strings and parsed afterwards, so '2010' and '2010.0' are aggregated into one row.
    """
    paired_sums = compute_paired_sums(
        sources.deaths, denominators(sources.population, sources.countries)
    )
    return to_percentage_rows(
        aggregate_paired_sums(
            paired_sums.withColumn("year", parse_year_lenient()),
            [*POPULATION_JOIN_KEY, "cause_code"],
        ),
        ["country"],
    )


def run_death_percentage_all_countries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the warehouse table for every country and year."""
    table = WarehouseTable(
        f"{output_dir or new_temp_path(spark, 'all-countries')}/warehouse"
    )
    table.overwrite(
        death_percentage_all_countries(TableFolder(spark, data_dir).sources()),
        ALL_COUNTRIES_SCHEMA,
    )
    return table.read(spark, ALL_COUNTRIES_SCHEMA)
