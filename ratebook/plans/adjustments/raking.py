"""Rake regional deaths to national totals using iterative proportional fitting."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.functions.causes import is_single_cause
from ratebook.layout import POPULATION_JOIN_KEY
from ratebook.operators.joins import null_safe_join
from ratebook.operators.proportional_fitting import fit_margins
from ratebook.plans.counts import CAUSE_KEY, place_totals
from ratebook.sources.tables import TableFolder


def rake_regional_deaths(deaths: DataFrame, iterations: int = 20) -> DataFrame:
    """Scale regional deaths to match each cause's national count while preserving each region's share of deaths.

    Each country, year and sex is fitted as a region-by-cause table. Causes without a national count are excluded.
    """
    totals = place_totals(deaths.filter(is_single_cause())).filter("deaths > 0")
    national_totals = totals.filter("admin1 IS NULL").selectExpr(
        *CAUSE_KEY, "deaths AS column_target"
    )
    cells = null_safe_join(
        totals.filter("admin1 IS NOT NULL"), national_totals, CAUSE_KEY
    ).withColumnRenamed("deaths", "value")
    fitted = fit_margins(cells, POPULATION_JOIN_KEY, "admin1", "cause", iterations)
    return fitted.selectExpr(
        *POPULATION_JOIN_KEY,
        "admin1",
        "cause",
        "value AS reported_deaths",
        "fitted AS adjusted_deaths"
    )


def run_rake_regional_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust regional deaths to the national total of each cause."""
    return rake_regional_deaths(TableFolder(spark, data_dir).read("deaths_icd10"))
