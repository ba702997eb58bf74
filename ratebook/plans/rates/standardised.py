"""Death rates adjusted for differences in age structure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sqrt, try_divide

from ratebook.functions.wide import add_up, array_of
from ratebook.operators.joins import null_safe_join
from ratebook.plans.counts import (
    CAUSE_KEY,
    GROUPS,
    GROUP_DEATHS,
    GROUP_POPULATION,
    RATE_BASE,
    SERIES_KEY,
    join_complete_age_groups,
    get_complete_population,
    value_in_year,
)
from ratebook.plans.pipeline.selection import REPORT_YEARS
from ratebook.sources.tables import TableFolder


def age_standardised_rate(deaths: DataFrame, population: DataFrame) -> DataFrame:
    """Compute directly standardised death rates per 100,000, with their Poisson standard error.

    The standard population pools all complete national populations into a single row of nineteen weights.
    """
    weights_df = (
        get_complete_population(population)
        .agg(
            array_of(f"SUM(DOUBLE({column}))" for column in GROUP_POPULATION).alias(
                "sizes"
            )
        )
        .selectExpr(
            "TRANSFORM(sizes, size -> size / AGGREGATE(sizes, 0D, (total, more) -> total + more))"
        )
    )
    rate = add_up(
        f"weights[{group}] / pop_{group} * deaths_{group}" for group in GROUPS
    )
    variance = add_up(
        f"POWER(weights[{group}] / pop_{group}, 2) * deaths_{group}" for group in GROUPS
    )
    return (
        join_complete_age_groups(deaths, population)
        .withColumn("weights", weights_df.scalar())
        .select(
            *CAUSE_KEY,
            add_up(GROUP_DEATHS).alias("deaths"),
            (RATE_BASE * rate).alias("standardised_rate"),
            (RATE_BASE * sqrt(variance)).alias("standard_error"),
        )
    )


def run_age_standardised_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age-standardised death rates that are comparable across countries and years."""
    tables = TableFolder(spark, data_dir)
    return age_standardised_rate(tables.read("deaths_icd10"), tables.read("population"))


def standardised_death_ratio(deaths: DataFrame, population: DataFrame) -> DataFrame:
    """Compute the standardised mortality ratio (observed / expected deaths) per country and cause.

    Expected deaths use age-specific rates pooled across all countries.
    """
    stratum_keys = ["year", "sex", "cause"]
    age_groups_df = join_complete_age_groups(deaths, population)
    pooled_rates = array_of(
        f"SUM(deaths_{group}) / SUM(DOUBLE(pop_{group}))" for group in GROUPS
    )
    reference_rates_df = age_groups_df.groupBy(*stratum_keys).agg(
        pooled_rates.alias("rates")
    )
    return (
        null_safe_join(age_groups_df, reference_rates_df, stratum_keys)
        .groupBy("country", "cause")
        .agg(
            F.sum(add_up(GROUP_DEATHS)).alias("observed"),
            F.sum(add_up(f"pop_{group} * rates[{group}]" for group in GROUPS)).alias(
                "expected"
            ),
        )
        .withColumn("death_ratio", try_divide("observed", "expected"))
    )


def run_standardised_death_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's deaths from a cause with those expected at the pooled rates of all countries."""
    tables = TableFolder(spark, data_dir)
    return standardised_death_ratio(
        tables.read("deaths_icd10"), tables.read("population")
    )


def rate_change_decomposition(
    deaths: DataFrame,
    population: DataFrame,
    first_year: int = REPORT_YEARS[0],
    last_year: int = REPORT_YEARS[-1],
) -> DataFrame:
    """Decompose the change in each crude rate between two years into the product of a risk and an ageing factor.

    The risk factor is the change with the first year's age structure held constant; the ageing factor is the residual.
    """
    is_comparison_year = col("year").isin(str(first_year), str(last_year))
    age_groups_df = join_complete_age_groups(
        deaths.filter(is_comparison_year), population.filter(is_comparison_year)
    ).withColumns(
        {"deaths": add_up(GROUP_DEATHS), "population": add_up(GROUP_POPULATION)}
    )
    pivoted_df = age_groups_df.groupBy(*SERIES_KEY).agg(
        value_in_year(first_year, "deaths").alias("first_deaths"),
        value_in_year(first_year, "deaths / population").alias("first_rate"),
        value_in_year(last_year, "deaths / population").alias("last_rate"),
        *(
            value_in_year(first_year, f"pop_{group}").alias(f"first_pop_{group}")
            for group in GROUPS
        ),
        *(
            value_in_year(last_year, f"deaths_{group} / pop_{group}").alias(
                f"last_rate_{group}"
            )
            for group in GROUPS
        ),
    )
    deaths_at_last_rates = add_up(
        f"last_rate_{group} * first_pop_{group}" for group in GROUPS
    )
    return (
        pivoted_df.filter("first_rate > 0 AND last_rate > 0")
        .select(
            *SERIES_KEY,
            expr("last_rate / first_rate AS total_factor"),
            (deaths_at_last_rates / col("first_deaths")).alias("risk_factor"),
        )
        .withColumn("ageing_factor", expr("total_factor / risk_factor"))
    )


def run_rate_change_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each cause's rate change over the report period into population ageing and change in risk."""
    tables = TableFolder(spark, data_dir)
    return rate_change_decomposition(
        tables.read("deaths_icd10"), tables.read("population")
    )
