"""Aggregate the cleaned dataset into the warehouse table of deaths as a percentage of population."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from ratebook import storage
from ratebook.functions.ages import (
    OLDEST_CATEGORY,
    WAREHOUSE_CATEGORIES,
    AgeGrouping,
    map_band_to_category,
)
from ratebook.functions.causes import format_icd_code, is_single_cause
from ratebook.functions.cells import add_digits_only_flag, number_sql
from ratebook.operators.reshape import require_columns
from ratebook.plans.pipeline.prepare import prepare
from ratebook.plans.pipeline.selection import DEFAULT_SELECTION, Selection
from ratebook.sinks import WarehouseTable
from ratebook.sources.tables import TableFolder
from ratebook.workspace import new_temp_path

WAREHOUSE_KEY = ["year", "sex", "age_group_category", "cause_code"]
WAREHOUSE_SCHEMA = StructType(
    [
        StructField("year", IntegerType()),
        StructField("sex", StringType()),
        StructField("age_group_category", StringType()),
        StructField("cause_code", StringType()),
        StructField("death_percentage", FloatType()),
    ]
)
_REQUIRED_COLUMNS = [
    "year",
    "sex",
    "age_group",
    "cause",
    "death_count",
    "population",
    "country_name",
]


def percentage(deaths: str, population: str) -> str:
    """Return SQL for the percentage, computed as double and cast to float. A zero or null divisor gives null."""
    return f"FLOAT(TRY_DIVIDE({deaths}, {population}) * 100)"


def death_percentages(
    cleaned: DataFrame,
    selection: Selection = DEFAULT_SELECTION,
    extra_group_columns: Sequence[str] = (),
    categories: AgeGrouping = WAREHOUSE_CATEGORIES,
) -> DataFrame:
    """Compute total deaths as a percentage of total population per year, sex, age category and dotted ICD code.

    ``extra_group_columns`` are prepended to the grouping key. Each sum skips non-numeric values independently, so a
    row with an unparseable death count still contributes its population. Bands missing from ``categories`` default
    to the oldest category.
    """
    filtered = cleaned.filter(selection.has_name("country_name") & is_single_cause())
    percentage_sql = percentage(
        f"SUM({number_sql('death_count')})", f"SUM({number_sql('population')})"
    )
    return (
        add_digits_only_flag(filtered, ["year", "death_count", "population"])
        .groupBy(
            *extra_group_columns,
            expr(f"TRY_CAST({number_sql('year')} AS INT) AS year"),
            "sex",
            map_band_to_category("age_group", categories, OLDEST_CATEGORY).alias(
                "age_group_category"
            ),
            format_icd_code().alias("cause_code"),
        )
        .agg(expr(percentage_sql).alias("death_percentage"))
    )


def aggregate(
    spark: SparkSession,
    cleaned_dir: str,
    table: WarehouseTable,
    selection: Selection = DEFAULT_SELECTION,
) -> None:
    """Overwrite the warehouse table with percentages computed from the cleaned dataset in ``cleaned_dir``."""
    cleaned = require_columns(
        spark.read.parquet(storage.require_path(spark, cleaned_dir)),
        _REQUIRED_COLUMNS,
        cleaned_dir,
    )
    table.overwrite(death_percentages(cleaned, selection), WAREHOUSE_SCHEMA)


def run_aggregate_death_percentage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the default selection, load the warehouse table from it, and return that table sorted by key."""
    output_dir = output_dir or new_temp_path(spark, "batch")
    table = WarehouseTable(f"{output_dir}/warehouse")
    prepare(
        TableFolder(spark, data_dir).checked_sources(),
        f"{output_dir}/cleaned",
        file_count=None,
    )
    aggregate(spark, f"{output_dir}/cleaned", table)
    return table.read(spark, WAREHOUSE_SCHEMA).orderBy(*WAREHOUSE_KEY)
