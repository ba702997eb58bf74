"""Report-level checks: the share of usable data, and whether the age bands match the declared layout."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    when,
)

from ratebook.functions.causes import is_ill_defined, is_single_cause
from ratebook.functions.wide import add_up, constant_array, sum_or_zero
from ratebook.layout import BANDS, LOCATION_KEY, RECORD_KEY, REPORT_KEY, UNUSED_BANDS
from ratebook.operators.joins import Lookup
from ratebook.plans.counts import max_counts_by_key
from ratebook.sources.tables import TableFolder


def report_usability(
    deaths: DataFrame,
    cause_codes: DataFrame,
    high_threshold: float = 0.9,
    medium_threshold: float = 0.7,
) -> DataFrame:
    """Compute the share of ICD-10 deaths with a usable cause, sex and age, per location, year and list.

    The other shares break down the remainder by defect; a death may count toward several. ``grade`` is 'high' or
    'medium' when the usable share reaches the corresponding threshold, and 'low' otherwise. Rows are deduplicated,
    and deaths of unknown age are capped at the row's total.
    """
    icd10_codes = cause_codes.filter("icd_code = 10").selectExpr(
        "code AS cause", "TRUE AS is_listed"
    )
    defect_conditions = {
        "ill_defined_share": is_ill_defined(),
        "unlisted_cause_share": col("is_listed").isNull(),
        "unknown_sex_share": expr("(sex IN ('1', '2')) IS NOT TRUE"),
    }
    unknown_age_deaths = expr("LEAST(COALESCE(deaths26, 0), deaths1)")
    usable_deaths = when(
        ~greatest(*defect_conditions.values()), col("deaths1") - unknown_age_deaths
    )
    grade = when(col("usable_share") >= high_threshold, "high").when(
        col("usable_share") >= medium_threshold, "medium"
    )

    def share_of_deaths(death_count: Column) -> Column:
        return sum_or_zero(death_count) / F.sum("deaths1")

    deduplicated = max_counts_by_key(
        deaths.filter(is_single_cause()), RECORD_KEY, ["deaths1", "deaths26"]
    )
    return (
        Lookup(icd10_codes, ["cause"])
        .join(deduplicated.filter("deaths1 > 0"), "left")
        .groupBy(*LOCATION_KEY, "year", "list")
        .agg(
            F.sum("deaths1").alias("deaths"),
            *(
                share_of_deaths(when(condition, col("deaths1"))).alias(name)
                for name, condition in defect_conditions.items()
            ),
            share_of_deaths(unknown_age_deaths).alias("unknown_age_share"),
            share_of_deaths(usable_deaths).alias("usable_share"),
        )
        .withColumn("grade", grade.otherwise("low"))
    )


def run_report_usability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each report by the share of its deaths with a defined cause, a known sex and a known age."""
    tables = TableFolder(spark, data_dir)
    return report_usability(tables.read("deaths_icd10"), tables.read("cause_codes"))


def age_layout_check(deaths: DataFrame) -> DataFrame:
    """Return the reports whose populated age bands do not match the layout declared in ``frmat``.

    A wrong layout shifts ages silently: band 3 may mean age 1 or ages 1-4. A band is populated if it is non-null in any
    row of the report. ``fitting_frmat`` is the layout that the bands do match, if any. ``unexpected_bands`` and
    ``missing_bands`` are relative to the declared layout, and are null if that layout is unknown.
    """
    bands_by_layout = {
        code: constant_array(band for band in BANDS if band not in unused)
        for code, unused in UNUSED_BANDS.items()
    }
    populated_bands = col("filled")
    declared_bands = col("declared")
    key_columns = ["icd_code", *REPORT_KEY, "frmat"]
    band_bitmask = add_up(f"IF(deaths{band} IS NULL, 0, {1 << band})" for band in BANDS)
    return (
        deaths.groupBy(*key_columns)
        .agg(count("*").alias("row_count"), bit_or(band_bitmask).alias("bits"))
        .withColumns(
            {
                "filled": F.filter(
                    constant_array(BANDS), lambda band: bit_get("bits", band) == 1
                ),
                "declared": coalesce(
                    *(
                        when(col("frmat") == code, bands)
                        for code, bands in bands_by_layout.items()
                    )
                ),
            }
        )
        .filter(~populated_bands.eqNullSafe(declared_bands))
        .select(
            *key_columns,
            "row_count",
            coalesce(
                *(
                    when(populated_bands == bands, code)
                    for code, bands in bands_by_layout.items()
                )
            ).alias("fitting_frmat"),
            array_join(
                array_except(populated_bands, declared_bands).cast("array<string>"), ","
            ).alias("unexpected_bands"),
            array_join(
                array_except(declared_bands, populated_bands).cast("array<string>"), ","
            ).alias("missing_bands"),
        )
    )


def run_age_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports whose populated age bands do not match their declared age layout."""
    return age_layout_check(TableFolder(spark, data_dir).all_deaths())
