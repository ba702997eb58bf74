"""Redistribute deaths of ill-defined cause or unknown age in proportion to deaths of defined cause or known age."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.functions.ages import AGE_CATEGORIES
from ratebook.functions.causes import is_ill_defined, is_single_cause
from ratebook.functions.wide import add_up, alias_columns, sums
from ratebook.layout import (
    DEATH_BAND_COLUMNS,
    POPULATION_JOIN_KEY,
    RECORD_KEY,
    REPORT_KEY,
)
from ratebook.operators.joins import null_safe_join
from ratebook.operators.reshape import to_long
from ratebook.plans.counts import (
    CATEGORY_CELLS,
    CATEGORY_DEATHS,
    CAUSE_KEY,
    max_counts_by_key,
    filter_valid_cause_rows,
    sum_counts_by_key,
)
from ratebook.sources.tables import TableFolder


def redistribute_ill_defined(deaths: DataFrame) -> DataFrame:
    """Return each defined cause's deaths before and after adding its share of the report's ill-defined deaths.

    Shares are computed per age band. Ill-defined deaths in a band with no defined deaths are not redistributed.
    Rows are deduplicated first, so each window partition has one row per cause regardless of the report's size.
    """
    band_columns = DEATH_BAND_COLUMNS[1:]
    report_window = f"OVER (PARTITION BY {', '.join(REPORT_KEY)})"
    total_exprs = {
        **{
            f"vague_{column}": f"SUM(IF(is_vague, {column}, 0)) {report_window}"
            for column in band_columns
        },
        **{
            f"defined_{column}": f"SUM(IF(is_vague, 0, {column})) {report_window}"
            for column in band_columns
        },
    }
    reported = add_up(f"COALESCE({column}, 0)" for column in band_columns)
    redistributed = add_up(
        f"IF({column} > 0, {column} / defined_{column} * vague_{column}, 0)"
        for column in band_columns
    )
    return (
        max_counts_by_key(deaths.filter(is_single_cause()), RECORD_KEY, band_columns)
        .withColumn("is_vague", is_ill_defined())
        .select("*", *alias_columns(total_exprs))
        .filter("NOT is_vague")
        .select(
            *RECORD_KEY,
            reported.alias("reported_deaths"),
            (reported + redistributed).alias("adjusted_deaths"),
        )
    )


def run_redistribute_ill_defined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redistribute deaths of ill-defined cause across the defined causes of the same location, year, sex and age."""
    return redistribute_ill_defined(TableFolder(spark, data_dir).read("deaths_icd10"))


def redistribute_unknown_age(deaths: DataFrame) -> DataFrame:
    """Return known-age deaths and assigned unknown-age deaths per country, year, sex and age category.

    Unknown-age deaths follow the age distribution of their cause and sex across all countries and years.
    They remain unassigned if that cause and sex has no deaths of known age.
    """
    column_groups = {**CATEGORY_CELLS, "unknown": ["deaths26"]}
    causes = sum_counts_by_key(
        filter_valid_cause_rows(deaths), CAUSE_KEY, column_groups
    ).fillna(0, list(column_groups))
    age_distributions = (
        causes.groupBy("cause", "sex")
        .agg(*sums(column_groups))
        .withColumn("known", add_up(CATEGORY_DEATHS))
        .filter("known > 0 AND unknown > 0")
        .selectExpr(
            "cause",
            "sex",
            *(f"{column} / known AS share_{column}" for column in CATEGORY_DEATHS),
        )
    )
    assigned_exprs = {
        f"assigned_{column}": f"COALESCE(SUM(unknown * share_{column}), 0)"
        for column in CATEGORY_DEATHS
    }
    totals = (
        null_safe_join(causes, age_distributions, ["cause", "sex"], "left")
        .groupBy(*POPULATION_JOIN_KEY)
        .agg(*sums(CATEGORY_DEATHS), *alias_columns(assigned_exprs))
    )
    measures = {
        "known_deaths": CATEGORY_DEATHS,
        "assigned_deaths": list(assigned_exprs),
    }
    return to_long(
        totals, POPULATION_JOIN_KEY, "age_group_category", AGE_CATEGORIES, measures
    )


def run_redistribute_unknown_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deaths of unknown age to age categories using the age distribution of the same cause and sex."""
    return redistribute_unknown_age(TableFolder(spark, data_dir).read("deaths_icd10"))
