"""Validate column values against the published formats."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    inline,
    lit,
    map_keys,
    struct,
    when,
)

from ratebook import layout
from ratebook.functions.cells import (
    COUNT_PATTERN,
    YEAR_PATTERN,
    are_valid_counts,
    is_valid_count_sql,
    add_digits_only_flag,
    full_match_sql,
)
from ratebook.functions.wide import array_of, literal_sql
from ratebook.operators.joins import Lookup
from ratebook.operators.reshape import union_by_name
from ratebook.sinks import overwrite_parquet
from ratebook.sources.tables import DEATHS_TABLES, TableFolder
from ratebook.workspace import new_temp_path

# Validation regex for each key column required by data preparation.
KEY_PATTERNS = {
    "country": "[1-9][0-9]*",
    "year": YEAR_PATTERN,
    "list": "[0-9A-Z]{3}",
    "cause": "[0-9A-Z]{3,4}",
    "sex": "[129]",
}
# An all-null marker column whose null count gives the table's row count.
_ALL_ROWS_MARKER = "every_row"


def _get_columns_to_validate(df: DataFrame) -> list[str]:
    return [
        name
        for name in df.columns
        if name
        in (*KEY_PATTERNS, *layout.COUNT_COLUMNS, *layout.POPULATION_BAND_COLUMNS)
    ]


def _find_invalid_values(df: DataFrame) -> DataFrame:
    """Return one ``column_name``, ``value`` row for each null or malformed value."""
    columns = _get_columns_to_validate(df)
    key_checks = " ".join(
        f"WHEN '{key}' THEN {full_match_sql('value', pattern)}"
        for key, pattern in KEY_PATTERNS.items()
    )
    return (
        add_digits_only_flag(df, [name for name in columns if name not in KEY_PATTERNS])
        .withColumn(_ALL_ROWS_MARKER, lit(None).cast("string"))
        .unpivot("is_plain", [*columns, _ALL_ROWS_MARKER], "column_name", "value")
        .filter(
            f"CASE column_name {key_checks} ELSE {is_valid_count_sql('value')} END IS NOT TRUE"
        )
        .drop("is_plain")
    )


def validation_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, valid and malformed values per table and required column.

    The minimum malformed value is included as an example. Each table is scanned once. Only null and malformed values
    are aggregated; the valid count is derived from the row count.
    """
    group_keys = ["table_name", "column_name"]
    invalid_df = union_by_name(
        _find_invalid_values(df).withColumn("table_name", lit(name))
        for name, df in tables.items()
    )
    metrics = struct(
        expr("SUM(IF(value IS NULL, count, 0)) AS missing"),
        expr("SUM(IF(value IS NULL, 0, count)) AS malformed"),
        F.min("value").alias("example"),
    )
    metrics_df = (
        invalid_df.groupBy(*group_keys, "value")
        .count()
        .groupBy(*group_keys)
        .agg(metrics.alias("findings"))
    )
    # The map holds at most one entry per validated column. Columns with no invalid values must still be reported.
    lookup_df = metrics_df.selectExpr(
        "MAP_FROM_ENTRIES(COLLECT_LIST((ARRAY(table_name, column_name), findings))) found"
    )
    validated_columns = array_of(
        f"({literal_sql(name)}, '{column}')"
        for name, df in tables.items()
        for column in _get_columns_to_validate(df)
    )
    return (
        lookup_df.select("found", inline(validated_columns).alias(*group_keys))
        .selectExpr(
            *group_keys,
            "found[ARRAY(table_name, column_name)] AS own",
            f"COALESCE(found[ARRAY(table_name, '{_ALL_ROWS_MARKER}')].missing, 0) AS total",
        )
        .selectExpr(
            *group_keys,
            "COALESCE(own.missing, 0) AS null_count",
            "total - COALESCE(own.missing + own.malformed, 0) AS valid_count",
            "COALESCE(own.malformed, 0) AS malformed_count",
            "own.example",
        )
    )


def run_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, valid and malformed values in the deaths and population tables."""
    tables = TableFolder(spark, data_dir)
    return validation_report(
        {name: tables.read(name) for name in [*DEATHS_TABLES, "population"]}
    )


class QuarantineResult(NamedTuple):
    """Clean and rejected deaths rows. Each input row appears in exactly one of the two DataFrames."""

    clean: DataFrame
    rejected: DataFrame


def quarantine_bad_rows(
    deaths: DataFrame, countries: DataFrame, output_dir: str
) -> QuarantineResult:
    """Split deaths into typed valid rows and raw rejected rows annotated with ``reasons`` and ``bad_columns``.

    A row is rejected for an unknown country, a missing or malformed year, sex or cause, or any malformed count.
    All rows are written to ``screened`` in one pass, and its ``outcome=clean`` partition is the clean table. The few
    rejected rows also store their raw strings, which are used to write ``quarantine``.
    """
    known_countries_df = (
        countries.filter("country IS NOT NULL")
        .selectExpr("country", "TRUE AS is_listed")
        .distinct()
    )
    checks = {
        "country": col("is_listed"),
        **{
            key: expr(full_match_sql(key, KEY_PATTERNS[key]))
            for key in ("year", "sex", "cause")
        },
        "count": are_valid_counts(layout.COUNT_COLUMNS),
    }
    reasons = concat_ws(
        ",",
        *(
            when(is_valid, None).otherwise(reason)
            for reason, is_valid in checks.items()
        ),
    )
    validated_df = (
        Lookup(known_countries_df, ["country"])
        .join(deaths, "left")
        .withColumn("reasons", reasons)
        .drop("is_listed")
    )

    column_types = {"year": "INT", **dict.fromkeys(layout.COUNT_COLUMNS, "BIGINT")}
    typed_columns = {
        name: expr(f"TRY_CAST({name} AS {data_type})")
        for name, data_type in column_types.items()
    }
    outcome_columns = {
        "texts": expr(f"IF(reasons = '', NULL, ARRAY({', '.join(column_types)}))"),
        "outcome": expr("IF(reasons = '', 'clean', 'rejected')"),
    }
    screened_df = overwrite_parquet(
        validated_df.withColumns(typed_columns | outcome_columns),
        f"{output_dir}/screened",
        ["outcome"],
    )

    raw_columns = {
        name: expr(f"texts[{index}]") for index, name in enumerate(column_types)
    }
    map_entries_sql = ", ".join(
        f"'{column}', {column}" for column in layout.COUNT_COLUMNS
    )
    malformed_counts = expr(
        f"MAP_FILTER(MAP({map_entries_sql}), (name, text) -> NOT {full_match_sql('text', COUNT_PATTERN)})"
    )
    rejected_df = (
        screened_df.filter("outcome = 'rejected'")
        .withColumns(raw_columns)
        .drop(*outcome_columns)
    )
    rejected_df = rejected_df.withColumn(
        "bad_columns", array_join(map_keys(malformed_counts), ",")
    )
    clean_df = screened_df.filter("outcome = 'clean'").drop("reasons", *outcome_columns)
    return QuarantineResult(
        clean_df, overwrite_parquet(rejected_df, f"{output_dir}/quarantine")
    )


def run_quarantine_bad_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deaths to a typed clean table and a quarantine table, and return the quarantined keys and reasons."""
    tables = TableFolder(spark, data_dir)
    output_dir = output_dir or new_temp_path(spark, "screening")
    quarantine_df = quarantine_bad_rows(
        tables.all_deaths(), tables.read("country_codes"), output_dir
    ).rejected
    return quarantine_df.select(
        "icd_code", *layout.RECORD_KEY, "reasons", "bad_columns"
    )
