"""Precomputed extracts for dashboard filters and spreadsheets."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from ratebook.functions.ages import (
    AGE_CATEGORIES,
    KNOWN_AGE_BANDS,
    get_band_columns,
    sum_bands_by_group,
)
from ratebook.functions.causes import format_icd_code, is_single_cause
from ratebook.functions.cells import parse_count, counts
from ratebook.functions.wide import add_up, all_of, alias_columns, sum_non_null, sums
from ratebook.layout import POPULATION_JOIN_KEY
from ratebook.operators.reshape import to_long
from ratebook.plans.counts import (
    CATEGORY_CELLS,
    CATEGORY_DEATHS,
    CAUSE_KEY,
    filter_valid_cause_rows,
    sum_counts_by_key,
)
from ratebook.plans.pipeline.selection import REPORT_YEARS
from ratebook.sinks import overwrite_csv
from ratebook.sources.tables import TableFolder
from ratebook.workspace import new_temp_path, materialize


def dashboard_cube(deaths: DataFrame) -> DataFrame:
    """Build a cube of deaths and contributing countries by year, sex, age category and cause. Null means all values.

    The cube is first built per country, which turns the exact distinct count into a plain count. Age is
    unpivoted last, so each row is expanded 8 times instead of 96.
    """
    dimensions = ["year", "sex", "cause_code"]
    by_band = filter_valid_cause_rows(deaths).select(
        *CAUSE_KEY, *counts(get_band_columns("deaths", KNOWN_AGE_BANDS))
    )
    by_category = by_band.select(
        *POPULATION_JOIN_KEY,
        format_icd_code().alias("cause_code"),
        *sum_bands_by_group("deaths", AGE_CATEGORIES),
    )
    measures = [*CATEGORY_DEATHS, "all_ages"]
    grouping_sets = [
        ["country", *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    country_counts = {
        f"countries_{measure}": f"COUNT_IF({measure} > 0)" for measure in measures
    }
    cube = (
        by_category.withColumn("all_ages", sum_non_null(CATEGORY_DEATHS))
        .groupingSets(grouping_sets, "country", *dimensions)
        .agg(*sums(measures))
        .groupBy(*dimensions)
        .agg(*sums(measures), *alias_columns(country_counts))
    )
    value_columns = {"deaths": measures, "countries": list(country_counts)}
    return (
        to_long(
            cube,
            dimensions,
            "age_group_category",
            [*AGE_CATEGORIES, None],
            value_columns,
        )
        .filter("deaths IS NOT NULL")
        .select(
            "year", "sex", "age_group_category", "cause_code", "deaths", "countries"
        )
    )


def run_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute deaths for every combination of the dashboard's filters."""
    return dashboard_cube(TableFolder(spark, data_dir).read("deaths_icd10"))


def deaths_by_year_wide(
    deaths: DataFrame, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Pivot deaths per country, sex and cause into one column per year. A year with no counts is null, not 0."""
    year_columns = {str(year): f"deaths_{year}" for year in years}
    return (
        deaths.filter(col("year").isin(list(year_columns)) & is_single_cause())
        .withColumn("deaths", parse_count("deaths1"))
        .groupBy("country", "sex", format_icd_code().alias("cause_code"))
        .agg(
            *(
                expr(f"SUM(deaths) FILTER (WHERE year = '{year}') AS {name}")
                for year, name in year_columns.items()
            )
        )
        .withColumn(
            "years_reported",
            add_up(f"INT({name} IS NOT NULL)" for name in year_columns.values()),
        )
    )


def run_deaths_by_year_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export deaths by country, sex and cause as CSV, with one column for each report year."""
    pivoted = materialize(
        deaths_by_year_wide(TableFolder(spark, data_dir).read("deaths_icd10")),
        "deaths-by-year",
    )
    overwrite_csv(
        pivoted, f"{output_dir or new_temp_path(spark, 'export')}/deaths_by_year"
    )
    return pivoted


def suppress_small_counts(deaths: DataFrame, least_shown: int = 5) -> DataFrame:
    """Sum deaths per country, year, sex, cause and age category, suppressing counts that could identify a person.

    Counts from 1 to ``least_shown - 1`` are set to null and flagged as ``hidden``. The cause's ``all_ages`` total is
    also set to null, since an exact total would help infer the suppressed counts. The output therefore does not depend
    on their values. Other totals, such as those from :func:`dashboard_cube`, must not be published alongside it.
    """
    if least_shown < 3:
        raise ValueError(
            "least_shown must be at least 3, or a hidden count could only be 1"
        )
    keys = [*POPULATION_JOIN_KEY, "cause_code"]
    in_suppressed_range = f"BETWEEN 1 AND {least_shown - 1}"
    by_cause = sum_counts_by_key(
        filter_valid_cause_rows(deaths).withColumn("cause_code", format_icd_code()),
        keys,
        CATEGORY_CELLS,
    )
    none_suppressed = all_of(
        f"COALESCE({column}, 0) NOT {in_suppressed_range}" for column in CATEGORY_DEATHS
    )
    by_cause = by_cause.withColumn(
        "all_ages", when(none_suppressed, sum_non_null(CATEGORY_DEATHS))
    )
    unpivoted = to_long(
        by_cause,
        [*keys, "all_ages"],
        "age_group_category",
        AGE_CATEGORIES,
        {"died": CATEGORY_DEATHS},
    )
    return unpivoted.filter("died IS NOT NULL").selectExpr(
        *keys,
        "age_group_category",
        f"IF(died {in_suppressed_range}, NULL, died) AS deaths",
        f"died {in_suppressed_range} AS hidden",
        "all_ages",
    )


def run_suppress_small_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare deaths by cause and age category for publication, suppressing counts from one to four."""
    return suppress_small_counts(TableFolder(spark, data_dir).read("deaths_icd10"))
