"""Compare cause-specific death rates between the sexes and against a historical baseline."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, try_divide

from ratebook.plans.counts import SERIES_KEY, national_totals
from ratebook.sources.tables import TableFolder

# Z-score for a 95% confidence interval.
Z_95 = 1.96


def sex_rate_ratio(deaths: DataFrame, population: DataFrame) -> DataFrame:
    """Compute the male-to-female death rate ratio, with a 95% confidence interval where both sexes have deaths."""
    group_keys = ["country", "year", "cause"]
    pivot_columns = [
        expr(f"MAX(IF(sex = '{code}', {measure}, NULL)) AS {sex}_{measure}")
        for measure in ("deaths", "population")
        for code, sex in (("1", "male"), ("2", "female"))
    ]
    ratio = expr(
        "TRY_DIVIDE(male_deaths / male_population, female_deaths / female_population)"
    )
    error_factor = exp(
        Z_95 * expr("SQRT(TRY_DIVIDE(1, male_deaths) + TRY_DIVIDE(1, female_deaths))")
    )
    return (
        national_totals(deaths, population)
        .groupBy(*group_keys)
        .agg(*pivot_columns)
        .filter("male_deaths IS NOT NULL AND female_deaths IS NOT NULL")
        .withColumns(
            {
                "rate_ratio": ratio,
                "ratio_low": ratio / error_factor,
                "ratio_high": ratio * error_factor,
            }
        )
        .drop("male_population", "female_population")
    )


def run_sex_rate_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare male and female death rates by country, year and cause."""
    tables = TableFolder(spark, data_dir)
    return sex_rate_ratio(tables.read("deaths_icd10"), tables.read("population"))


def excess_deaths(
    deaths: DataFrame,
    population: DataFrame,
    lookback_years: int = 5,
    min_years: int = 3,
) -> DataFrame:
    """Compare observed deaths with those expected at the pooled rate of the prior ``lookback_years`` calendar years."""
    baseline_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("year")
        .rangeBetween(-lookback_years, -1)
    )
    baseline_rate = F.sum("deaths").over(baseline_window) / F.sum("population").over(
        baseline_window
    )
    return (
        national_totals(deaths, population)
        .select(
            *SERIES_KEY,
            "year",
            count("*").over(baseline_window).cast("int").alias("baseline_years"),
            col("deaths").alias("observed"),
            (col("population") * baseline_rate).alias("expected"),
        )
        .filter(col("baseline_years") >= min_years)
        .withColumn("excess_ratio", try_divide("observed", "expected"))
    )


def run_excess_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each year's deaths from a cause with those expected from the previous five years."""
    tables = TableFolder(spark, data_dir)
    return excess_deaths(tables.read("deaths_icd10"), tables.read("population"))
