"""Register the library's tables as temporary views for ad hoc SQL queries."""

from pyspark.sql import SparkSession

from ratebook import storage
from ratebook.plans.pipeline.long_tables import deaths_long, population_long
from ratebook.sources.tables import DEATHS_TABLES, SCHEMAS, TableFolder

CLEANED_VIEW = "cleaned_set"


def register_cleaned_set(
    spark: SparkSession, cleaned_dir: str, view_name: str = CLEANED_VIEW
) -> None:
    """Register the cleaned dataset in ``cleaned_dir`` as the temporary view ``view_name``."""
    spark.read.parquet(cleaned_dir).createOrReplaceTempView(view_name)


def register_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Register each table in ``data_dir`` as a temporary view and return the view names.

    Also registers ``deaths`` (all revisions), ``deaths_long`` and ``population_long`` if their source tables exist.
    """
    tables = TableFolder(spark, data_dir)
    views = {
        name: tables.read(name)
        for name in SCHEMAS
        if storage.exists(spark, tables.path(name))
    }
    if views.keys() >= DEATHS_TABLES.keys():
        views |= {
            "deaths": tables.all_deaths(),
            "deaths_long": deaths_long(tables.all_deaths()),
        }
    if "population" in views:
        views["population_long"] = population_long(views["population"])
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
