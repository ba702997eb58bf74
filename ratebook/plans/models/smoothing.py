"""Empirical Bayes smoothing of rates based on small death counts (Marshall, 1991)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ratebook.functions.causes import is_single_cause
from ratebook.operators.joins import null_safe_join
from ratebook.plans.counts import CAUSE_KEY, RATE_BASE, national_totals
from ratebook.sources.tables import TableFolder


def smoothed_cause_rates(deaths: DataFrame, population: DataFrame) -> DataFrame:
    """Shrink each country's rate toward the pooled rate of all countries for the same year, sex and cause.

    Shrinkage is stronger for smaller populations, and when there is little between-country variance beyond
    Poisson noise.
    """
    stratum_key = ["year", "sex", "cause"]
    totals = national_totals(deaths.filter(is_single_cause()), population)
    priors = (
        totals.groupBy(*stratum_key)
        .agg(
            expr("SUM(deaths) / SUM(DOUBLE(population)) AS mean"),
            expr(
                "SUM(deaths / population * deaths) / SUM(DOUBLE(population)) AS mean_square"
            ),
            expr("AVG(population) AS usual_population"),
        )
        .selectExpr(
            *stratum_key,
            "mean",
            "mean_square - mean * mean - mean / usual_population AS variance",
        )
    )
    return (
        null_safe_join(totals, priors, stratum_key)
        .withColumn(
            "weight",
            expr("IF(variance > 0, variance / (variance + mean / population), 0)"),
        )
        .selectExpr(
            *CAUSE_KEY,
            f"{RATE_BASE} * deaths / population AS raw_rate",
            f"{RATE_BASE} * mean AS prior_rate",
            "weight * raw_rate + (1 - weight) * prior_rate AS smoothed_rate",
        )
    )


def run_smoothed_cause_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stabilise the rates of rare causes and small countries by shrinking them toward the pooled rate."""
    tables = TableFolder(spark, data_dir)
    return smoothed_cause_rates(tables.read("deaths_icd10"), tables.read("population"))
