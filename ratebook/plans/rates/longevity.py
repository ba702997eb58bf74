"""Age-at-death distributions and years of life lost."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, desc, expr, rank

from ratebook.functions.ages import KNOWN_AGE_BANDS, get_band_columns, get_band_midpoint
from ratebook.functions.causes import is_single_cause
from ratebook.functions.cells import (
    count_sql,
    add_digits_only_flag,
    serialize_columns,
    filter_valid_years,
)
from ratebook.functions.wide import add_up, array_of, sums
from ratebook.layout import LOCATION_KEY, RECORD_KEY, VALUE_COLUMNS
from ratebook.plans.counts import SERIES_KEY
from ratebook.sources.tables import TableFolder


def years_of_life_lost(deaths: DataFrame, age_limit: int = 75) -> DataFrame:
    """Rank causes per location and year by years of life lost before ``age_limit``. Exact duplicates count once."""
    premature_bands = [
        band for band in KNOWN_AGE_BANDS[:-1] if get_band_midpoint(band) < age_limit
    ]
    death_columns = get_band_columns("deaths", premature_bands)
    death_exprs = [f"COALESCE({count_sql(column)}, 0)" for column in death_columns]
    years_lost_exprs = [
        f"{count} * {age_limit - get_band_midpoint(band)}D"
        for band, count in zip(premature_bands, death_exprs)
    ]
    partition_keys = [*LOCATION_KEY, "year"]
    valid_df = filter_valid_years(
        deaths.filter(col("country").isNotNull() & is_single_cause())
    )
    return (
        add_digits_only_flag(valid_df, VALUE_COLUMNS)
        .withColumn("version", serialize_columns(VALUE_COLUMNS))
        .groupBy(*RECORD_KEY, "version")
        .agg(
            F.max(add_up(death_exprs)).alias("early_deaths"),
            F.max(add_up(years_lost_exprs)).alias("years_lost"),
        )
        .groupBy(*partition_keys, "cause")
        .agg(*sums(["early_deaths", "years_lost"]))
        .filter("years_lost > 0")
        .withColumn(
            "loss_rank",
            rank().over(
                Window.partitionBy(*partition_keys).orderBy(desc("years_lost"))
            ),
        )
    )


def run_years_of_life_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank causes by the years of life lost before age 75."""
    return years_of_life_lost(TableFolder(spark, data_dir).read("deaths_icd10"))


def age_at_death_quartiles(deaths: DataFrame) -> DataFrame:
    """Return the age bands containing the quartiles and mode of age at death, per country, sex and cause."""
    death_columns = get_band_columns("deaths", KNOWN_AGE_BANDS)
    first_band = KNOWN_AGE_BANDS[0]
    running_totals_sql = "AGGREGATE(by_band, ARRAY(0L), (totals, more) -> ARRAY_APPEND(totals, ELEMENT_AT(totals, -1) + more))"
    quartile_exprs = [
        f"{first_band - 1} + SIZE(FILTER(running, total -> 4 * total < {quartile} * deaths)) AS {name}"
        for quartile, name in enumerate(["lower_band", "median_band", "upper_band"], 1)
    ]
    return (
        add_digits_only_flag(deaths.dropna(subset=SERIES_KEY), death_columns)
        .groupBy(*SERIES_KEY)
        .agg(
            array_of(
                f"COALESCE(SUM({count_sql(column)}), 0)" for column in death_columns
            ).alias("by_band")
        )
        .filter("ARRAY_MAX(by_band) > 0")
        .withColumn("running", expr(running_totals_sql))
        .withColumn("deaths", array_max("running"))
        .selectExpr(
            *SERIES_KEY,
            "deaths",
            *quartile_exprs,
            f"INT({first_band - 1} + ARRAY_POSITION(by_band, ARRAY_MAX(by_band))) AS peak_band",
        )
    )


def run_age_at_death_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age-at-death quartiles for each country, sex and cause."""
    return age_at_death_quartiles(TableFolder(spark, data_dir).read("deaths_icd10"))
