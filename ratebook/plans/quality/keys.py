"""Key checks: duplicate keys, invalid cause codes, and row loss or fan-out in the preparation joins."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, translate, when

from ratebook.functions.causes import is_single_cause
from ratebook.functions.cells import parse_count, serialize_columns
from ratebook.functions.wide import sum_or_zero
from ratebook.layout import (
    ALL_CAUSES,
    BANDS,
    POPULATION_JOIN_KEY,
    RECORD_KEY,
    VALUE_COLUMNS,
)
from ratebook.sources.tables import TableFolder


def duplicate_key_report(deaths: DataFrame) -> DataFrame:
    """Return duplicate keys per ICD revision. ``versions`` is 1 for exact duplicates and higher for conflicts."""
    key_columns = ["icd_code", *RECORD_KEY]
    return (
        deaths.select(
            *key_columns,
            serialize_columns(VALUE_COLUMNS).alias("version"),
            parse_count("deaths1").alias("total"),
        )
        .groupBy(*key_columns, "version", "total")
        .agg(count("*").alias("copies"))
        .groupBy(*key_columns)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("versions"),
            F.min("total").alias("min_total"),
            F.max("total").alias("max_total"),
        )
        .filter("row_count > 1")
    )


def run_duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate death rows, distinguishing exact duplicates from conflicting versions."""
    return duplicate_key_report(TableFolder(spark, data_dir).all_deaths())


def join_loss_and_fanout(
    deaths: DataFrame, population: DataFrame, countries: DataFrame
) -> DataFrame:
    """Measure row loss and fan-out in the preparation joins for each country, year and sex.

    The cleaned dataset's size is derived from the product of three row counts, so no row-level join is needed.
    """
    death_totals = deaths.groupBy(*POPULATION_JOIN_KEY).agg(
        count("*").alias("death_rows"),
        sum_or_zero(when(is_single_cause(), parse_count("deaths1"))).alias(
            "reported_deaths"
        ),
    )
    status_sql = """CASE WHEN population_rows = 0 THEN 'no_population' WHEN name_rows = 0 THEN 'no_name'
                     WHEN population_rows > 1 OR name_rows > 1 THEN 'multiplied' ELSE 'ok' END"""
    return (
        death_totals.join(
            population.groupBy(*POPULATION_JOIN_KEY).agg(
                count("*").alias("population_rows")
            ),
            POPULATION_JOIN_KEY,
            "left",
        )
        .join(
            countries.groupBy("country").agg(count("*").alias("name_rows")),
            "country",
            "left",
        )
        .fillna(0, ["population_rows", "name_rows"])
        .selectExpr(
            *POPULATION_JOIN_KEY,
            "death_rows",
            "population_rows",
            "name_rows",
            f"{len(BANDS)} * death_rows * population_rows * name_rows AS joined_rows",
            f"{status_sql} AS status",
            "reported_deaths",
        )
    )


def run_join_loss_and_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the preparation joins silently drop or fan out death rows."""
    return join_loss_and_fanout(*TableFolder(spark, data_dir).sources())


def cause_code_check(deaths: DataFrame, cause_codes: DataFrame) -> DataFrame:
    """Return cause codes flagged as 'unknown', 'misspelled' or 'wrong_sex', with the number of deaths affected.

    A code is misspelled if it becomes valid after normalization (removing spaces and dots, and upper-casing).
    The normalized value is returned as ``repaired_code``.
    """
    # translate() removes characters of the second argument that have no counterpart in the third.
    normalized_cause = translate(
        "cause", string.ascii_lowercase + " .", string.ascii_uppercase
    )
    code_usage = (
        deaths.filter(is_single_cause())
        .groupBy(
            "icd_code", "cause", expr("IF(sex IN ('1', '2'), sex, NULL) AS stated_sex")
        )
        .agg(
            count("*").alias("row_count"), F.sum(parse_count("deaths1")).alias("deaths")
        )
        .withColumn("tidied", normalized_cause)
    )
    exact_lookup = cause_codes.selectExpr(
        "icd_code", "code AS cause", "only_sex", "TRUE AS is_listed"
    )
    normalized_lookup = cause_codes.selectExpr(
        "icd_code", "code AS tidied", "TRUE AS is_repairable"
    )
    problem_sql = f"""CASE WHEN is_listed THEN IF(stated_sex <> only_sex, 'wrong_sex', NULL)
                       WHEN is_repairable OR tidied = '{ALL_CAUSES}' THEN 'misspelled' ELSE 'unknown' END"""
    return (
        code_usage.join(exact_lookup, ["icd_code", "cause"], "left")
        .join(normalized_lookup, ["icd_code", "tidied"], "left")
        .withColumn("problem", expr(problem_sql))
        .filter("problem IS NOT NULL")
        .groupBy(
            "icd_code",
            "cause",
            "problem",
            expr("IF(problem = 'misspelled', tidied, NULL) AS repaired_code"),
        )
        .agg(
            F.sum("row_count").alias("row_count"), sum_or_zero("deaths").alias("deaths")
        )
    )


def run_cause_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown, misspelled and wrong-sex cause codes, and suggest corrections."""
    tables = TableFolder(spark, data_dir)
    return cause_code_check(tables.all_deaths(), tables.read("cause_codes"))
