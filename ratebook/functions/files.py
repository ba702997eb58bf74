"""Column expressions that derive a source file's metadata from its ``file_name``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from ratebook import layout
from ratebook.functions.wide import constant_array


def get_file_revision() -> Column:
    """Return the ICD revision of a deaths file, or null for other files."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {revision}"
        for name, revision in layout.DEATHS_FILES.items()
    )
    return expr(f"CASE file_name {when_clauses} END")


def get_columns_by_file_type(
    deaths_columns: Sequence[str],
    population_columns: Sequence[str],
    countries_columns: Sequence[str],
) -> Column:
    """Return the list of column names that matches the file's type, as an array column."""
    file_name = col("file_name")
    return (
        when(file_name == layout.POPULATION_FILE, constant_array(population_columns))
        .when(file_name == layout.COUNTRIES_FILE, constant_array(countries_columns))
        .otherwise(constant_array(deaths_columns))
    )
