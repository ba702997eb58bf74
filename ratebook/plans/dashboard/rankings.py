"""Cause-of-death rankings within each country.

Regional and duplicate rows are summed. Ranking runs after aggregation, so each window partition has one row
per cause regardless of how many rows a country reported.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, least, rank, row_number, when

from ratebook.functions.ages import AGE_CATEGORIES
from ratebook.functions.causes import format_icd_code, is_single_cause
from ratebook.functions.cells import parse_count
from ratebook.operators.reshape import to_long
from ratebook.plans.counts import (
    CATEGORY_CELLS,
    CATEGORY_DEATHS,
    filter_valid_cause_rows,
    sum_counts_by_key,
)
from ratebook.plans.pipeline.selection import REPORT_YEARS
from ratebook.sources.tables import TableFolder


def cause_share_by_age(deaths: DataFrame) -> DataFrame:
    """Compute each cause's share and cumulative share of deaths per country and age category, largest cause first."""
    keys = ["country", "cause_code"]
    valid_rows = deaths.filter(
        col("country").isNotNull() & is_single_cause()
    ).withColumn("cause_code", format_icd_code())
    by_cause = sum_counts_by_key(valid_rows, keys, CATEGORY_CELLS)

    rank_window = Window.partitionBy("country", "age_group_category").orderBy(
        desc("deaths"), "cause_code"
    )
    total = F.sum("deaths").over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    running_total = F.sum("deaths").over(
        rank_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        to_long(
            by_cause,
            keys,
            "age_group_category",
            AGE_CATEGORIES,
            {"deaths": CATEGORY_DEATHS},
        )
        .filter("deaths > 0")
        .select("country", "age_group_category", "cause_code", "deaths")
        .withColumns(
            {"share": col("deaths") / total, "running_share": running_total / total}
        )
    )


def run_cause_share_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute proportional mortality by cause for every country and age category."""
    return cause_share_by_age(TableFolder(spark, data_dir).read("deaths_icd10"))


def leading_causes_with_titles(
    deaths: DataFrame, countries: DataFrame, cause_codes: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the causes ranked ``top_n`` or better per country, year, sex and ICD revision. Ties share a rank.

    Cause titles and country names are joined last and never change the row count. If a country has several
    names, the first in sort order is used.
    """
    group_keys = ["country", "year", "sex", "icd_code"]
    top_causes = (
        filter_valid_cause_rows(deaths)
        .groupBy(*group_keys, "cause")
        .agg(F.sum(parse_count("deaths1")).alias("deaths"))
        .filter("deaths > 0")
        .withColumn(
            "cause_rank",
            rank().over(Window.partitionBy(*group_keys).orderBy(desc("deaths"))),
        )
        .filter(col("cause_rank") <= top_n)
    )
    return (
        top_causes.join(
            cause_codes.selectExpr("icd_code", "code AS cause", "title"),
            ["icd_code", "cause"],
            "left",
        )
        .join(
            countries.groupBy("country").agg(F.min("name").alias("country_name")),
            "country",
            "left",
        )
        .select(
            "country",
            "country_name",
            "year",
            "sex",
            "icd_code",
            "cause",
            "title",
            "deaths",
            "cause_rank",
        )
    )


def run_leading_causes_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each country's five leading causes per year, sex and ICD revision, with cause titles and country names."""
    tables = TableFolder(spark, data_dir)
    return leading_causes_with_titles(
        tables.all_deaths(), tables.read("country_codes"), tables.read("cause_codes")
    )


def cause_rank_shift(
    deaths: DataFrame,
    first_year: int = REPORT_YEARS[0],
    last_year: int = REPORT_YEARS[-1],
    top_n: int = 10,
) -> DataFrame:
    """Classify each cause in a country's ``top_n`` in either year as 'entered', 'left', 'up', 'down' or 'same'.

    Only countries with deaths in both years are included.
    """
    years = [str(first_year), str(last_year)]
    yearly_totals = (
        deaths.filter(
            col("country").isNotNull() & col("year").isin(years) & is_single_cause()
        )
        .select("country", "cause", "year", parse_count("deaths1").alias("deaths"))
        .groupBy("country", "cause")
        .agg(
            *(
                expr(
                    f"SUM(deaths) FILTER (WHERE year = '{y}' AND deaths > 0) AS deaths_{y}"
                )
                for y in years
            )
        )
    )
    country_window = Window.partitionBy("country")
    ranks = {
        f"rank_{year}": when(
            col(f"deaths_{year}").isNotNull(),
            row_number().over(country_window.orderBy(desc(f"deaths_{year}"), "cause")),
        )
        for year in years
    }
    has_both_years = (
        least(*(count(f"deaths_{year}").over(country_window) for year in years)) > 0
    )
    old_rank, new_rank = map(col, ranks)
    movement = (
        when(old_rank.isNull() | (old_rank > top_n), "entered")
        .when(new_rank.isNull() | (new_rank > top_n), "left")
        .when(new_rank < old_rank, "up")
        .when(new_rank > old_rank, "down")
        .otherwise("same")
    )
    return (
        yearly_totals.withColumns({**ranks, "has_both_years": has_both_years})
        .filter(col("has_both_years") & (least(old_rank, new_rank) <= top_n))
        .select(*yearly_totals.columns, *ranks, movement.alias("movement"))
    )


def run_cause_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each country's top ten causes changed rank between the first and last report year."""
    return cause_rank_shift(TableFolder(spark, data_dir).read("deaths_icd10"))
