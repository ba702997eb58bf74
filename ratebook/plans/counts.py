"""Typed views of the raw tables, shared by many analyses.

Rates need one value per country, so the national views keep only rows with no region or subgroup, a
four-digit year and male or female sex. Duplicates are resolved by taking the maximum of each count column,
so exact duplicates have no effect and a valid value takes precedence over a malformed one.

Each view aggregates before joining, so the population is joined once per key and cause, not once per row.
"""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ratebook.functions.ages import (
    ABRIDGED_GROUPS,
    AGE_CATEGORIES,
    KNOWN_AGE_BANDS,
    get_band_columns,
    get_band_columns_by_group,
    get_group_columns,
    sum_bands_by_group,
)
from ratebook.functions.causes import is_single_cause
from ratebook.functions.cells import count_sql, add_digits_only_flag, filter_valid_years
from ratebook.functions.wide import all_of, array_of, alias_columns, sum_non_null_sql
from ratebook.layout import POPULATION_JOIN_KEY

CAUSE_KEY = [*POPULATION_JOIN_KEY, "cause"]
SERIES_KEY = ["country", "sex", "cause"]

# Rates are expressed per this many people.
RATE_BASE = 100_000

CATEGORY_CELLS = get_band_columns_by_group("deaths", AGE_CATEGORIES)
CATEGORY_DEATHS = list(CATEGORY_CELLS)
GROUPS = range(len(ABRIDGED_GROUPS))
GROUP_DEATHS = get_group_columns("deaths", ABRIDGED_GROUPS)
GROUP_POPULATION = get_group_columns("pop", ABRIDGED_GROUPS)
LETTERS = string.ascii_uppercase


def max_counts_by_key(
    df: DataFrame, keys: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Return one row per key with the maximum of each count column."""
    max_exprs = {column: f"MAX({count_sql(column)})" for column in count_columns}
    return (
        add_digits_only_flag(df, count_columns)
        .groupBy(*keys)
        .agg(*alias_columns(max_exprs))
    )


def sum_counts_by_key(
    df: DataFrame, keys: Sequence[str], column_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Sum each named group of count columns per key. A group with no counts sums to null."""
    sum_exprs = {
        name: f"SUM({sum_non_null_sql(map(count_sql, columns))})"
        for name, columns in column_groups.items()
    }
    return (
        add_digits_only_flag(
            df, [column for columns in column_groups.values() for column in columns]
        )
        .groupBy(*keys)
        .agg(*alias_columns(sum_exprs))
    )


def sum_deaths_by_letter(causes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum numeric ``deaths`` per key for causes starting with A-Z, in total and per letter (the ``by_letter`` array)."""
    by_letter_sql = f"TRANSFORM(SEQUENCE(0, {len(LETTERS) - 1}), letter -> COALESCE(sums[letter], 0))"
    return (
        causes.filter(is_single_cause())
        .withColumn("letter", expr("ASCII(cause) - ASCII('A')"))
        .filter(col("letter").between(0, len(LETTERS) - 1))
        .groupBy(*keys, "letter")
        .agg(F.sum("deaths").alias("deaths"))
        .groupBy(*keys)
        .agg(
            F.sum("deaths").alias("deaths"),
            expr("MAP_FROM_ENTRIES(COLLECT_LIST(STRUCT(letter, deaths))) AS sums"),
        )
        .selectExpr(*keys, "deaths", f"{by_letter_sql} AS by_letter")
    )


def filter_valid_cause_rows(deaths: DataFrame) -> DataFrame:
    """Keep single-cause rows that have a country, a sex and a four-digit year, and cast the year to an integer."""
    return filter_valid_years(
        deaths.filter("country IS NOT NULL AND sex IS NOT NULL").filter(
            is_single_cause()
        )
    )


def place_totals(deaths: DataFrame) -> DataFrame:
    """Return the maximum all-ages ``deaths`` per country, year, sex, cause and ``admin1`` (null for national rows)."""
    valid_rows = deaths.filter("subdiv IS NULL").dropna(subset=CAUSE_KEY)
    totals = max_counts_by_key(
        valid_rows, [*CAUSE_KEY, "admin1"], ["deaths1"]
    ).withColumnRenamed("deaths1", "deaths")
    return totals.filter("deaths IS NOT NULL")


def filter_national_rows(df: DataFrame) -> DataFrame:
    """Keep the national rows of a deaths or population table, and cast the year to an integer."""
    is_national = "country IS NOT NULL AND admin1 IS NULL AND subdiv IS NULL AND sex IN ('1', '2')"
    return filter_valid_years(df.filter(is_national))


def national_deaths(deaths: DataFrame, count_columns: Sequence[str]) -> DataFrame:
    """Return the deduplicated national ``count_columns`` per country, year, sex and cause."""
    return max_counts_by_key(
        filter_national_rows(deaths).filter("cause IS NOT NULL"),
        CAUSE_KEY,
        count_columns,
    )


def get_national_population(
    population: DataFrame, count_columns: Sequence[str]
) -> DataFrame:
    """Return the deduplicated national ``count_columns`` per country, year and sex."""
    return max_counts_by_key(
        filter_national_rows(population), POPULATION_JOIN_KEY, count_columns
    )


def join_national_bands(
    deaths: DataFrame, population: DataFrame, bands: Sequence[int]
) -> DataFrame:
    """Join national deaths and population for the given age ``bands``, per country, year, sex and cause."""
    national_population = get_national_population(
        population, get_band_columns("pop", bands)
    )
    return national_deaths(deaths, get_band_columns("deaths", bands)).join(
        national_population, POPULATION_JOIN_KEY
    )


def usable_cells_sql(bands: Sequence[int]) -> tuple[list[str], list[str]]:
    """Build SQL for each band's deaths and population. Both are 0 unless deaths are known and population is positive."""
    is_usable = {band: f"deaths{band} IS NOT NULL AND pop{band} > 0" for band in bands}
    return (
        [f"IF({is_usable[band]}, deaths{band}, 0)" for band in bands],
        [f"IF({is_usable[band]}, pop{band}, 0)" for band in bands],
    )


def national_totals(deaths: DataFrame, population: DataFrame) -> DataFrame:
    """Return non-null all-ages ``deaths`` with a positive ``population``, per country, year, sex and cause."""
    totals = join_national_bands(deaths, population, [1]).withColumnsRenamed(
        {"deaths1": "deaths", "pop1": "population"}
    )
    return totals.filter("deaths IS NOT NULL AND population > 0")


def get_complete_population(population: DataFrame) -> DataFrame:
    """Return the national populations that are positive in every abridged age group, as ``GROUP_POPULATION`` columns."""
    by_band = get_national_population(
        population, get_band_columns("pop", KNOWN_AGE_BANDS)
    )
    by_group = by_band.select(
        *POPULATION_JOIN_KEY, *sum_bands_by_group("pop", ABRIDGED_GROUPS)
    )
    return by_group.filter(all_of(f"{column} > 0" for column in GROUP_POPULATION))


def join_complete_age_groups(deaths: DataFrame, population: DataFrame) -> DataFrame:
    """Join national causes with non-null deaths in every abridged age group (``GROUP_DEATHS``) to complete populations."""
    by_band = national_deaths(deaths, get_band_columns("deaths", KNOWN_AGE_BANDS))
    by_group = by_band.select(
        *CAUSE_KEY, *sum_bands_by_group("deaths", ABRIDGED_GROUPS)
    )
    complete_deaths = by_group.filter(
        all_of(f"{column} IS NOT NULL" for column in GROUP_DEATHS)
    )
    return complete_deaths.join(
        get_complete_population(population), POPULATION_JOIN_KEY
    )


def age_group_rates() -> Column:
    """Build the array of deaths per person for a row of :func:`join_complete_age_groups`, youngest group first."""
    return array_of(
        f"{deaths_col} / {population_col}"
        for deaths_col, population_col in zip(GROUP_DEATHS, GROUP_POPULATION)
    )


def value_in_year(year: int, value_sql: str) -> Column:
    """Build an aggregate that selects ``value_sql`` from the group's single row for ``year``, or null if there is none."""
    return expr(f"MAX(IF(year = {year}, {value_sql}, NULL))")
