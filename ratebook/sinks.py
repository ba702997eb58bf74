"""Output sinks. Every sink overwrites existing data, so reruns are idempotent."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ratebook import storage
from ratebook.errors import UnreadableTableError
from ratebook.workspace import default_settings

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 5
# Write options for tables that store file contents: small row groups limit reader memory and allow finer splits.
LARGE_VALUE_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}
# Regardless of cluster defaults, overwrite all partitions and write the _SUCCESS marker that signals completion.
_STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
# Let each task write its few output partitions concurrently. Otherwise Spark sorts all of the task's rows first.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
# Formats that store a table as a directory, so a missing directory means the table does not exist.
_FILE_BASED_FORMATS = ("parquet", "orc", "csv", "json", "avro", "xml", "delta")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema`` exactly."""
    return df.selectExpr(
        *(
            f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(lit(None).cast(column.dataType).alias(column.name) for column in schema)
    )


def overwrite_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    writer = df.write.mode("overwrite").options(
        **_STATIC_OVERWRITE_OPTIONS, **(options or {})
    )
    with default_settings(
        df.sparkSession, _CONCURRENT_WRITER_SETTINGS if partition_by else {}
    ):
        writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], options: Mapping[str, str]
) -> None:
    """Overwrite only the partitions present in ``df``, leaving the rest of the Parquet table at ``path`` unchanged."""
    writer = df.write.mode("overwrite").partitionBy(*partition_by)
    writer.options(partitionOverwriteMode="dynamic", **options).parquet(path)


def overwrite_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV export at ``path``. Each file has a header, and leading and trailing whitespace is preserved."""
    df.write.mode("overwrite").csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def log_preview(df: DataFrame, title: str) -> None:
    """Log the first few rows of ``df`` for monitoring."""
    lines = [str(row.asDict()) for row in df.take(PREVIEW_ROWS)]
    logger.info("%s:\n%s", title, "\n".join(lines) or "(no rows)")


@dataclass(frozen=True)
class WarehouseTable:
    """A warehouse table read by dashboards.

    ``location`` is a directory, or the path expected by the connector named in ``format``.
    If ``in_catalog`` is set, it is a table name in the session catalog instead.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    in_catalog: bool = False

    def overwrite(self, df: DataFrame, schema: StructType) -> None:
        """Overwrite the table with ``df``, cast to the declared ``schema``."""
        writer = (
            conform_to_schema(df, schema)
            .write.format(self.format)
            .options(**self.options)
            .mode("overwrite")
        )
        if self.in_catalog:
            writer.saveAsTable(self.location)
        else:
            writer.save(self.location)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the table, returning an empty DataFrame if the catalog table or directory does not exist.

        With other connectors, a missing table cannot be distinguished from an unreachable one. Treating it as empty
        could cause data loss, so a failed read raises :class:`UnreadableTableError`.
        """
        if self.in_catalog:
            table_exists = spark.catalog.tableExists(self.location)
            return (
                conform_to_schema(spark.table(self.location), schema)
                if table_exists
                else create_empty_df(spark, schema)
            )
        reader = spark.read.format(self.format).options(**self.options)
        if self.format.lower() in _FILE_BASED_FORMATS:
            table_exists = storage.exists(spark, self.location)
            return (
                reader.schema(schema).load(self.location)
                if table_exists
                else create_empty_df(spark, schema)
            )
        try:
            return conform_to_schema(reader.load(self.location), schema)
        except (PySparkException, Py4JJavaError) as exc:
            hint = "If it is new, create it without rows first"
            raise UnreadableTableError(
                f"Cannot read the {self.format} table {self.location}. {hint}"
            ) from exc
