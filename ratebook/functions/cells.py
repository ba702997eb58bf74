"""Parsing and validation of the source tables' string columns.

None of these expressions raise on malformed input, whether or not ANSI mode is enabled.

Matching a regex against each of a row's thirty columns would cost more than reading the row. Jobs that aggregate many
columns therefore call :func:`add_digits_only_flag` and use the ``*_sql`` expressions, which skip the regex for
digits-only rows. Use these inside aggregates: Spark compiles each aggregate to a small method, whereas a projection of
thirty of them becomes one method too large for the JVM to optimise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DIGITS = 10
COUNT_PATTERN = rf" *[0-9]{{1,{MAX_DIGITS}}} *"
NUMBER_PATTERN = r" *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *"
YEAR_PATTERN = r"[0-9]{4}"


def full_match_sql(expr: str, pattern: str) -> str:
    """Return SQL that checks whether ``expr`` fully matches ``pattern``; null for null input."""
    return rf"{expr} RLIKE r'\A{pattern}\z'"


def _all_digits_sql(columns: Sequence[str]) -> str:
    return full_match_sql(f"CONCAT_WS('', {', '.join(columns)})", "[0-9]*+")


def _parse_count_sql(cell: str) -> str:
    return f"IF({full_match_sql(cell, COUNT_PATTERN)}, BIGINT({cell}), NULL)"


def parse_count(cell: str) -> Column:
    """Parse a column as a count: one to ten digits, optionally space-padded. Anything else becomes null."""
    return F.expr(_parse_count_sql(cell))


def counts(columns: Sequence[str]) -> list[Column]:
    """Parse each column like :func:`parse_count`, keeping its name."""
    return [F.expr(f"{_parse_count_sql(column)} AS {column}") for column in columns]


def are_valid_counts(columns: Sequence[str]) -> Column:
    """Check that every column is null or a valid count.

    A single regex match on the comma-joined values is enough, because an embedded comma changes the field count.
    """
    joined_sql = f"ARRAY_JOIN(ARRAY({', '.join(columns)}), ',', '0')"
    return F.expr(
        full_match_sql(
            joined_sql, f"{COUNT_PATTERN}(?:,{COUNT_PATTERN}){{{len(columns) - 1}}}+"
        )
    )


def parse_number(cell: str) -> Column:
    """Parse a column as a decimal number with optional sign, fraction and exponent. Anything else becomes null.

    The warehouse percentages use this lenient parser; the analyses use :func:`parse_count`.
    """
    return F.expr(f"IF({full_match_sql(cell, NUMBER_PATTERN)}, DOUBLE({cell}), NULL)")


def add_digits_only_flag(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``is_plain`` flag that is true when ``columns`` contain only digits, as they do in nearly all rows."""
    return df.withColumn("is_plain", F.expr(_all_digits_sql(columns)))


def is_valid_count_sql(cell: str) -> str:
    """Return SQL that checks for a valid count; null for null input. Requires :func:`add_digits_only_flag` on it."""
    return f"IF(is_plain, {cell} <> '' AND OCTET_LENGTH({cell}) <= {MAX_DIGITS}, {full_match_sql(cell, COUNT_PATTERN)})"


def count_sql(cell: str) -> str:
    """Return SQL equivalent to :func:`parse_count` for a column covered by :func:`add_digits_only_flag`."""
    return f"IF({is_valid_count_sql(cell)}, BIGINT({cell}), NULL)"


def number_sql(cell: str) -> str:
    """Return SQL equivalent to :func:`parse_number` for a column covered by :func:`add_digits_only_flag`."""
    return f"IF(IF(is_plain, {cell} <> '', {full_match_sql(cell, NUMBER_PATTERN)}), DOUBLE({cell}), NULL)"


def serialize_columns(columns: Sequence[str]) -> Column:
    """Serialize string columns into one string that is equal across rows only if all values are, including nulls.

    Grouping on it shuffles a fraction of the bytes of thirty separate short strings.
    """
    array_sql = f"ARRAY({', '.join(columns)})"
    return F.expr(
        f"IF({_all_digits_sql(columns)}, ARRAY_JOIN({array_sql}, ',', '-'), TO_JSON({array_sql}))"
    )


def unpacked(column: str) -> Column:
    """Deserialize the output of :func:`serialize_columns` into an array. Nulls may be returned as '-'."""
    return F.expr(
        f"IF(STARTSWITH({column}, '['), FROM_JSON({column}, 'array<string>'), SPLIT({column}, ','))"
    )


def parse_year_lenient(column: str = "year") -> Column:
    """Parse the year as the warehouse does: accept any number and truncate it, so '2010.0' becomes 2010."""
    return parse_number(column).try_cast("int")


def filter_valid_years(df: DataFrame) -> DataFrame:
    """Keep rows whose year is exactly four digits, and cast the year to an integer."""
    return df.filter(full_match_sql("year", YEAR_PATTERN)).withColumn(
        "year", F.expr("TRY_CAST(year AS INT)")
    )
