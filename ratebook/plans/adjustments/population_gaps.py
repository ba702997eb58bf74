"""Impute missing population denominators."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, last, lit

from ratebook.layout import BANDS, POPULATION_JOIN_KEY, POPULATION_BAND_COLUMNS
from ratebook.operators.reshape import to_long
from ratebook.plans.counts import get_national_population, filter_national_rows
from ratebook.sources.tables import TableFolder
from ratebook.workspace import get_sort_partition_count, materialize

# Each sorted row holds a cell, its key, its age band and the previous reported cell.
_FIELDS_PER_CELL = 10


def estimate_cells(
    required_keys: DataFrame, reported: DataFrame, band_columns: Mapping[int, str]
) -> DataFrame:
    """Return an ``estimate`` and its ``method`` for each required country, year and sex and each ``band``.

    The method is 'reported', 'interpolated' between the nearest reported years, 'carried' forward or backward when
    only one side has a reported year, or 'none'. The time series for each country and sex has one row per
    four-digit year and is shuffled in wide format, before ``band_columns`` are unpivoted.
    """
    time_series = materialize(
        required_keys.withColumn("is_needed", lit(True)).join(
            reported, POPULATION_JOIN_KEY, "full"
        ),
        "timelines",
    )
    # Rows are unpivoted after the shuffle, so the shuffle size does not reflect how much each task will sort.
    num_partitions = get_sort_partition_count(
        time_series.sparkSession,
        time_series.count() * len(band_columns) * _FIELDS_PER_CELL,
    )
    time_series = time_series.repartition(num_partitions, "country", "sex")
    cells = to_long(
        time_series,
        [*POPULATION_JOIN_KEY, "is_needed"],
        "band",
        band_columns,
        {"residents": list(band_columns.values())},
    )
    window = Window.partitionBy("country", "sex", "band").rowsBetween(
        Window.unboundedPreceding, 0
    )
    last_reported = last(
        expr("IF(residents IS NULL, NULL, STRUCT(year, residents))"), ignorenulls=True
    )
    interpolated_delta = "TRY_DIVIDE((after.residents - before.residents) * (year - before.year), after.year - before.year)"
    return (
        cells.withColumns(
            {
                "before": last_reported.over(window.orderBy("year")),
                "after": last_reported.over(window.orderBy(desc("year"))),
            }
        )
        .filter("is_needed")
        .selectExpr(
            *POPULATION_JOIN_KEY,
            "band",
            "before.year AS year_before",
            "after.year AS year_after",
            f"COALESCE(before.residents + {interpolated_delta}, before.residents, after.residents) AS estimate",
            """CASE WHEN residents IS NOT NULL THEN 'reported' WHEN before IS NULL AND after IS NULL THEN 'none'
                    WHEN before IS NULL OR after IS NULL THEN 'carried' ELSE 'interpolated' END AS method""",
        )
    )


def population_gap_fill(deaths: DataFrame, population: DataFrame) -> DataFrame:
    """Return :func:`estimate_cells` results for age bands with no population in years that have national deaths."""
    required_keys = filter_national_rows(deaths).select(*POPULATION_JOIN_KEY).distinct()
    reported = get_national_population(population, POPULATION_BAND_COLUMNS)
    return estimate_cells(
        required_keys, reported, dict(zip(BANDS, POPULATION_BAND_COLUMNS))
    ).filter("method <> 'reported'")


def run_population_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the population for years that have deaths but no denominator."""
    tables = TableFolder(spark, data_dir)
    return population_gap_fill(tables.all_deaths(), tables.read("population"))
