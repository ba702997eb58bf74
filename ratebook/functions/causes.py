"""Column expressions for cause-of-death codes."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from ratebook.layout import ALL_CAUSES


def is_single_cause(column: str = "cause") -> Column:
    """Return true for a specific cause, false for the all-causes total, and null (so filtered out) for a null cause."""
    return expr(f"{column} <> '{ALL_CAUSES}'")


def is_total(column: str = "cause") -> Column:
    """Check whether the row is the all-causes total. Never returns null."""
    return expr(f"{column} <=> '{ALL_CAUSES}'")


def is_ill_defined(column: str = "cause") -> Column:
    """Check whether an ICD-10 code denotes symptoms or an unknown cause rather than a disease or injury."""
    return col(column).startswith("R")


def format_icd_code(column: str = "cause") -> Column:
    """Format a code for display by inserting a dot before the last character of any four-character code."""
    return expr(
        f"IF(LENGTH({column}) = 4, OVERLAY({column} PLACING '.' FROM 4 FOR 0), {column})"
    )
