"""Life tables and life expectancy decomposition by cause and age."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    first,
    greatest,
    inline,
    lead,
    lit,
    zip_with,
)

from ratebook.functions.ages import ABRIDGED_GROUPS
from ratebook.functions.causes import is_single_cause, is_total
from ratebook.functions.survival import (
    cumulative_hazards,
    expectancy_at_birth,
    life_expectancies,
)
from ratebook.functions.wide import constant_array
from ratebook.layout import POPULATION_JOIN_KEY
from ratebook.plans.counts import (
    CAUSE_KEY,
    GROUP_DEATHS,
    RATE_BASE,
    join_complete_age_groups,
    age_group_rates,
    value_in_year,
)
from ratebook.plans.pipeline.selection import REPORT_YEARS
from ratebook.sources.tables import TableFolder


def all_cause_rates(deaths: DataFrame, population: DataFrame) -> DataFrame:
    """Return death ``rates`` by abridged age group for each country, year and sex with enough data for a life table."""
    age_groups_df = join_complete_age_groups(
        deaths.filter(is_total()), population
    ).filter(col(GROUP_DEATHS[-1]) > 0)
    return age_groups_df.select(*POPULATION_JOIN_KEY, age_group_rates().alias("rates"))


def life_table(deaths: DataFrame, population: DataFrame) -> DataFrame:
    """Build an abridged life table per country, year and sex, assuming a constant hazard within each age group.

    ``survivors`` is the number reaching the age group per 100,000 births. Each life table is computed from arrays
    in a single row, so no window function is needed.
    """
    array_columns = {
        "age_from": constant_array(ABRIDGED_GROUPS),
        "death_rate": col("rates"),
        "hazard": cumulative_hazards("rates"),
        "life_expectancy": life_expectancies("rates"),
    }
    return (
        all_cause_rates(deaths, population)
        .withColumns(array_columns)
        .select(*POPULATION_JOIN_KEY, inline(arrays_zip(*array_columns)))
        .selectExpr(
            *POPULATION_JOIN_KEY,
            "age_from",
            "death_rate",
            f"{RATE_BASE} * EXP(-hazard) AS survivors",
            "life_expectancy",
        )
    )


def run_life_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a life table for every country, year and sex."""
    tables = TableFolder(spark, data_dir)
    return life_table(tables.all_deaths(), tables.read("population"))


def life_expectancy_gain_by_cause(
    deaths: DataFrame, population: DataFrame
) -> DataFrame:
    """Compute the gain in life expectancy at birth from eliminating each cause, per country, year and sex.

    Uses a cause-deleted life table: the cause's rates are subtracted from the all-cause rates, and other causes are
    assumed to be unchanged. ``years_gained`` is null for a cause that accounts for all deaths at 85 and over.
    """
    all_cause_df = all_cause_rates(deaths, population).withColumn(
        "life_expectancy", expectancy_at_birth("rates")
    )
    other_rates = zip_with(
        "rates",
        "own_rates",
        lambda total_rate, cause_rate: greatest(total_rate - cause_rate, lit(0.0)),
    )
    return (
        join_complete_age_groups(deaths.filter(is_single_cause()), population)
        .select(*CAUSE_KEY, age_group_rates().alias("own_rates"))
        .join(all_cause_df, POPULATION_JOIN_KEY)
        .withColumn("other_rates", other_rates)
        .select(
            *CAUSE_KEY,
            "life_expectancy",
            expectancy_at_birth("other_rates").alias("expectancy_without"),
        )
        .withColumn("years_gained", expr("expectancy_without - life_expectancy"))
    )


def run_life_expectancy_gain_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the years of life expectancy lost to each cause for every country, year and sex."""
    tables = TableFolder(spark, data_dir)
    return life_expectancy_gain_by_cause(
        tables.read("deaths_icd10"), tables.read("population")
    )


def life_expectancy_change_by_age(
    deaths: DataFrame,
    population: DataFrame,
    first_year: int = REPORT_YEARS[0],
    last_year: int = REPORT_YEARS[-1],
) -> DataFrame:
    """Decompose the change in life expectancy at birth between two years by age group (Arriaga, 1984).

    ``years_added`` is the contribution of the change in each group's death rate, and sums to ``total_change``.
    """
    is_comparison_year = col("year").isin(str(first_year), str(last_year))
    age_window = Window.partitionBy("country", "sex").orderBy("age_from")
    return (
        life_table(
            deaths.filter(is_comparison_year), population.filter(is_comparison_year)
        )
        .groupBy("country", "sex", "age_from")
        .agg(
            value_in_year(first_year, f"survivors / {RATE_BASE}").alias("reached"),
            value_in_year(first_year, "life_expectancy").alias("expectancy_before"),
            value_in_year(last_year, "life_expectancy").alias("expectancy_after"),
        )
        .dropna()
        .withColumn(
            "from_here_on", expr("reached * (expectancy_after - expectancy_before)")
        )
        .withColumns(
            {
                "years_added": col("from_here_on")
                - lead("from_here_on", default=0.0).over(age_window),
                "total_change": first("from_here_on").over(age_window),
            }
        )
        .drop("reached", "from_here_on")
    )


def run_life_expectancy_change_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each age group's contribution to the change in life expectancy over the report period."""
    tables = TableFolder(spark, data_dir)
    return life_expectancy_change_by_age(tables.all_deaths(), tables.read("population"))
