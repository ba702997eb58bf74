"""Reconcile stated totals with the sum of their components across ages, causes and regions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr

from ratebook.functions.causes import is_total
from ratebook.functions.cells import (
    count_sql,
    counts,
    add_digits_only_flag,
    serialize_columns,
    unpacked,
)
from ratebook.functions.wide import add_up, alias_columns, sum_non_null
from ratebook.layout import (
    BANDS,
    COUNT_COLUMNS,
    DEATH_BAND_COLUMNS,
    INFANT_BAND_COLUMNS,
    RECORD_KEY,
    REPORT_KEY,
    VALUE_COLUMNS,
)
from ratebook.operators.reshape import to_long
from ratebook.plans.counts import CAUSE_KEY, place_totals
from ratebook.sources.tables import TableFolder


def age_total_check(deaths: DataFrame) -> DataFrame:
    """Return the rows whose 'all_ages' or 'infant' total differs from the sum of its bands. Requires no shuffle."""
    key_columns = ["icd_code", *RECORD_KEY]
    band_sums = deaths.select(*key_columns, *counts(COUNT_COLUMNS)).withColumns(
        {
            "by_age": sum_non_null(DEATH_BAND_COLUMNS[1:]),
            "by_infant_age": sum_non_null(INFANT_BAND_COLUMNS),
        }
    )
    comparison_columns = {
        "stated": ["deaths1", "deaths2"],
        "summed": ["by_age", "by_infant_age"],
    }
    checks = to_long(
        band_sums, key_columns, "check_name", ["all_ages", "infant"], comparison_columns
    )
    return checks.filter("stated <> summed").withColumn(
        "difference", expr("stated - summed")
    )


def run_age_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows whose all-ages or infant total does not match the sum of its bands."""
    return age_total_check(TableFolder(spark, data_dir).all_deaths())


def all_causes_total_check(deaths: DataFrame) -> DataFrame:
    """Count the bands in each report where the all-causes row differs from the sum of the other rows.

    Exact duplicates are counted once.
    """
    key_columns = ["icd_code", *REPORT_KEY]
    count_exprs = {band: count_sql(f"deaths{band}") for band in BANDS}
    stated_exprs = {
        f"stated{band}": f"MAX(IF(is_total, {count_exprs[band]}, NULL))"
        for band in BANDS
    }
    summed_exprs = {
        f"summed{band}": f"SUM(IF(is_total, 0, COALESCE({count_exprs[band]}, 0)))"
        for band in BANDS
    }
    deduplicated = deaths.select(
        *key_columns, "cause", serialize_columns(VALUE_COLUMNS).alias("cells")
    ).distinct()
    deserialized = deduplicated.withColumn("cells", unpacked("cells")).select(
        *key_columns,
        "cause",
        *alias_columns(
            {
                column: f"cells[{VALUE_COLUMNS.index(column)}]"
                for column in DEATH_BAND_COLUMNS
            }
        ),
    )
    return (
        add_digits_only_flag(deserialized, DEATH_BAND_COLUMNS)
        .withColumn("is_total", is_total())
        .groupBy(*key_columns)
        .agg(
            bool_or("is_total").alias("has_total"),
            *alias_columns(stated_exprs),
            *alias_columns(summed_exprs),
        )
        .withColumn(
            "bands_off",
            add_up(f"IF(stated{band} <> summed{band}, 1, 0)" for band in BANDS),
        )
        .selectExpr(
            *key_columns,
            "stated1 AS stated_total",
            "summed1 AS summed_total",
            "bands_off",
            "CASE WHEN NOT has_total THEN 'no_total' WHEN bands_off > 0 THEN 'mismatch' ELSE 'ok' END AS status",
        )
    )


def run_all_causes_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each report's all-causes row with its single causes, band by band."""
    return all_causes_total_check(TableFolder(spark, data_dir).all_deaths())


def regional_reconciliation(deaths: DataFrame) -> DataFrame:
    """Compute regional coverage of each cause's national death count, for countries and years with regional data."""
    region_filter_sql = "FILTER (WHERE admin1 IS NOT NULL)"
    return (
        place_totals(deaths)
        .groupBy(*CAUSE_KEY)
        .agg(
            expr("MAX(deaths) FILTER (WHERE admin1 IS NULL) AS national_deaths"),
            expr("COUNT(admin1) AS regions"),
            expr(f"SUM(deaths) {region_filter_sql} AS regional_deaths"),
            expr(f"MIN(STRUCT(-deaths, admin1)) {region_filter_sql} AS largest"),
        )
        .withColumn(
            "most_regions", F.max("regions").over(Window.partitionBy("country", "year"))
        )
        .filter("most_regions > 0")
        .selectExpr(
            *CAUSE_KEY,
            "national_deaths",
            "regions",
            "regional_deaths",
            "TRY_DIVIDE(regional_deaths, national_deaths) AS coverage",
            "largest.admin1 AS largest_region",
        )
    )


def run_regional_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deaths that a country's regions report with its national figures."""
    return regional_reconciliation(TableFolder(spark, data_dir).read("deaths_icd10"))
