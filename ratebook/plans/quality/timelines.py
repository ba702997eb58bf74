"""Time series checks. Each series has one row per four-digit year, so its size is bounded for any input."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    inline,
    lag,
    row_number,
    sort_array,
)

from ratebook.functions.cells import filter_valid_years
from ratebook.layout import LOCATION_KEY, REVISIONS
from ratebook.plans.counts import max_counts_by_key
from ratebook.sources.tables import TableFolder


def reporting_spans(deaths: DataFrame, population: DataFrame) -> DataFrame:
    """Return each country's spans of consecutive reporting years, with their ICD revisions and population coverage."""
    country_years = deaths.select("country", "year", "icd_code").unionByName(
        population.select("country", "year"), allowMissingColumns=True
    )
    reported_years = (
        filter_valid_years(country_years.filter("country IS NOT NULL"))
        .groupBy("country", "year")
        .agg(
            expr("BIT_OR(SHIFTLEFT(1, icd_code)) AS revision_bits"),
            expr("ANY(icd_code IS NULL) has_population"),
        )
        .filter("revision_bits IS NOT NULL")
    )
    country_window = Window.partitionBy("country").orderBy("year")
    revision_labels = [
        expr(f"IF(BIT_GET(BIT_OR(revision_bits), {bit}) = 1, '{bit}', NULL)")
        for bit in sorted(REVISIONS)
    ]
    return (
        reported_years.withColumns(
            {
                "run": col("year") - row_number().over(country_window),
                "year_before": lag("year").over(country_window),
            }
        )
        .groupBy("country", "run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            expr("NULLIF(MAX(year - year_before - 1), 0) AS gap_before"),
            concat_ws(",", *revision_labels).alias("revisions"),
            expr("INT(COUNT_IF(has_population)) AS years_with_population"),
        )
        .drop("run")
    )


def run_reporting_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each country's spans of consecutive reporting years."""
    tables = TableFolder(spark, data_dir)
    return reporting_spans(tables.all_deaths(), tables.read("population"))


def _median(sorted_array: str) -> Column:
    return expr(
        f"({sorted_array}[(SIZE({sorted_array}) - 1) DIV 2] + {sorted_array}[SIZE({sorted_array}) DIV 2]) / 2"
    )


def death_spike_alerts(
    deaths: DataFrame,
    min_years: int = 7,
    min_deaths: int = 20,
    median_factor: float = 2,
    mad_threshold: float = 5,
) -> DataFrame:
    """Return the years with an abnormally high death count for a location, sex and cause.

    A spike exceeds both ``median_factor`` times the series median and the median plus ``mad_threshold`` median absolute
    deviations (MAD). Medians are used because the spike itself would skew a mean.
    """
    series_key = [*LOCATION_KEY, "sex", "cause"]
    valid_rows = filter_valid_years(
        deaths.filter("country IS NOT NULL AND cause IS NOT NULL")
    )
    return (
        max_counts_by_key(valid_rows, [*series_key, "year"], ["deaths1"])
        .filter("deaths1 IS NOT NULL")
        .groupBy(*series_key)
        .agg(
            expr("COLLECT_LIST(STRUCT(year, deaths1 AS deaths)) AS years"),
            F.max("deaths1").alias("peak"),
        )
        .filter(f"SIZE(years) >= {min_years} AND peak >= {min_deaths}")
        .withColumn("levels", sort_array("years.deaths"))
        .withColumn("median_deaths", _median("levels"))
        .withColumn(
            "distances",
            expr("SORT_ARRAY(TRANSFORM(levels, level -> ABS(level - median_deaths)))"),
        )
        .select(
            *series_key,
            inline("years"),
            "median_deaths",
            _median("distances").alias("deviation"),
        )
        .filter(f"deaths >= {min_deaths} AND deaths > {median_factor} * median_deaths")
        .filter(f"deaths > median_deaths + {mad_threshold} * deviation")
    )


def run_death_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag years in which deaths from a cause spike, which may indicate an outbreak or a coding error."""
    return death_spike_alerts(TableFolder(spark, data_dir).read("deaths_icd10"))
