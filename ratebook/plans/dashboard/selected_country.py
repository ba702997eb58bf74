"""The two dashboard views for the selected country. Both match the warehouse table, including its double counting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    first,
    lag,
    row_number,
    try_divide,
    when,
)

from ratebook.functions.ages import WAREHOUSE_CATEGORIES
from ratebook.functions.cells import parse_year_lenient
from ratebook.functions.wide import sums
from ratebook.operators.reshape import to_long
from ratebook.plans.pipeline.paired_sums import (
    DEATH_SUMS,
    denominators,
    compute_paired_sums,
    to_percentage_rows,
    aggregate_paired_sums,
)
from ratebook.plans.pipeline.selection import DEFAULT_SELECTION, Selection
from ratebook.sources.tables import SourceTables, TableFolder
from ratebook.workspace import checkpoint


def _get_selected_paired_sums(sources: SourceTables, selection: Selection) -> DataFrame:
    deaths, population, countries = selection.narrow(sources)
    return compute_paired_sums(
        deaths, denominators(population, countries.filter(selection.has_name("name")))
    )


def top_causes_by_age(
    sources: SourceTables, selection: Selection = DEFAULT_SELECTION, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` causes per age category over all selected years, with their share of the category's deaths."""
    by_cause = (
        _get_selected_paired_sums(sources, selection)
        .groupBy("cause_code")
        .agg(*sums(DEATH_SUMS))
    )
    unpivoted = to_long(
        by_cause,
        ["cause_code"],
        "age_group_category",
        WAREHOUSE_CATEGORIES,
        {"deaths": DEATH_SUMS},
    )
    unpivoted = checkpoint(unpivoted.withColumn("deaths", expr("COALESCE(deaths, 0)")))
    # Aggregate the six category totals separately so each task can apply the top-N limit before the shuffle.
    totals = unpivoted.groupBy("age_group_category").agg(F.sum("deaths").alias("total"))
    rank = row_number().over(
        Window.partitionBy("age_group_category").orderBy(desc("deaths"), "cause_code")
    )
    return (
        unpivoted.withColumn("cause_rank", rank)
        .filter(col("cause_rank") <= top_n)
        .join(broadcast(totals), "age_group_category")
        .selectExpr(
            "age_group_category",
            "cause_rank",
            "cause_code",
            "deaths",
            "TRY_DIVIDE(deaths, total) AS share",
        )
    )


def run_top_causes_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten leading causes in each age category for the selected country and years."""
    return top_causes_by_age(TableFolder(spark, data_dir).sources())


def death_trend_by_age(percentages: DataFrame) -> DataFrame:
    """Sum warehouse percentages per age category, sex and year, with ratios to the previous year and the first year."""
    series_window = Window.partitionBy("age_group_category", "sex").orderBy("year")
    previous_year_total = when(
        lag("year").over(series_window) == col("year") - 1,
        lag("total_percentage").over(series_window),
    )
    return (
        percentages.groupBy("age_group_category", "sex", "year")
        .agg(
            count("*").alias("causes"),
            F.sum("death_percentage").alias("total_percentage"),
        )
        .withColumns(
            {
                "ratio_to_previous": try_divide(
                    "total_percentage", previous_year_total
                ),
                "ratio_to_first": try_divide(
                    "total_percentage", first("total_percentage").over(series_window)
                ),
            }
        )
    )


def run_death_trend_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the selected country's yearly mortality trend for each age category and sex."""
    paired_sums = _get_selected_paired_sums(
        TableFolder(spark, data_dir).sources(), DEFAULT_SELECTION
    )
    aggregated = aggregate_paired_sums(
        paired_sums.withColumn("year", parse_year_lenient()),
        ["year", "sex", "cause_code"],
    )
    return death_trend_by_age(to_percentage_rows(aggregated))
