"""Exact duplicate detection, so that expensive processing can skip duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from ratebook.operators.joins import Lookup
from ratebook.workspace import materialize


def add_canonical_id(df: DataFrame, id_column: str) -> DataFrame:
    """Add ``original``: the smallest id among rows with the same ``fingerprint``, or the row's own id if that is null.

    Only duplicated fingerprints are joined back, after a partial aggregation. This avoids skew, as no task receives
    a whole group of duplicates.
    """
    grouped = df.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    duplicates_df = grouped.agg(
        F.min(id_column).alias("original"), count("*").alias("copies")
    ).filter("copies > 1")
    canonical_lookup = Lookup(
        materialize(duplicates_df.drop("copies"), "originals"), ["fingerprint"]
    )
    return canonical_lookup.join(df, "left").withColumn(
        "original", coalesce("original", id_column)
    )
