"""Deduplicate deaths where a location and year was reported under multiple ICD revisions or code lists."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, expr, row_number

from ratebook.layout import LOCATION_KEY
from ratebook.operators.joins import KeyBloomFilter, Lookup, null_safe_join, key_hash
from ratebook.sinks import overwrite_parquet
from ratebook.sources.tables import TableFolder
from ratebook.workspace import new_temp_path, materialize

_PLACE_YEAR_KEY = [*LOCATION_KEY, "year"]
_REPORT_KEY = [*_PLACE_YEAR_KEY, "icd_code", "list"]
_RECORD_KEY = [*_REPORT_KEY, "cause", "sex"]


def _drop_null_keys(deaths: DataFrame) -> DataFrame:
    return deaths.dropna(subset=["country", "year", "list", "cause"])


def _rank_reports(deaths: DataFrame) -> DataFrame:
    """Rank the reports of each location and year by latest revision, then most causes, then highest list code."""
    location_year_window = Window.partitionBy(*_PLACE_YEAR_KEY)
    ranking_window = location_year_window.orderBy(
        desc("icd_code"), desc("causes"), desc("list")
    )
    return materialize(
        _drop_null_keys(deaths)
        .groupBy(*_REPORT_KEY)
        .agg(count_distinct("cause").alias("causes"), count("*").alias("report_rows"))
        .withColumns(
            {
                "is_best": row_number().over(ranking_window) == 1,
                "candidates": count("*").over(location_year_window).cast("int"),
                "delivered": F.sum("report_rows").over(location_year_window),
            }
        ),
        "candidates",
    )


def _drop_superseded_reports(deaths: DataFrame, candidates: DataFrame) -> DataFrame:
    return Lookup(
        candidates.filter("NOT is_best").select(*_REPORT_KEY), _REPORT_KEY
    ).join(_drop_null_keys(deaths), "left_anti")


def keep_best_reports(deaths: DataFrame) -> DataFrame:
    """Return the rows of the reports that :func:`resolve_overlapping_reports` selects, including duplicates."""
    return _drop_superseded_reports(deaths, _rank_reports(deaths))


def _split_possible_duplicates(
    df: DataFrame, deaths: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, a subset of ``deaths``, into rows whose key may be duplicated and rows known to be unique.

    Only key hashes are counted. A hash collision is harmless: it just marks the rows as possible duplicates.
    """
    record_hash = key_hash(_RECORD_KEY).alias("record")
    duplicate_hashes = materialize(
        _drop_null_keys(deaths)
        .groupBy(record_hash)
        .count()
        .filter("count > 1")
        .select("record"),
        "repeated-keys",
    )
    possible_duplicates, unique_rows = KeyBloomFilter(
        duplicate_hashes, ["record"], duplicate_hashes.count()
    ).split(df.select("*", record_hash))
    return possible_duplicates.drop("record"), unique_rows.drop("record")


def resolve_overlapping_reports(deaths: DataFrame, output_path: str) -> DataFrame:
    """Write the distinct rows of the best report per location and year to ``output_path``, and return a summary.

    Ranking needs only the key columns, and the wide rows are anti-joined against the few superseded reports.
    Only possible duplicates are compared on all columns; the other rows are neither materialized nor shuffled.
    """
    candidates = _rank_reports(deaths)
    possible_duplicates, unique_rows = _split_possible_duplicates(
        _drop_superseded_reports(deaths, candidates), deaths
    )
    deduplicated = materialize(
        possible_duplicates.groupBy(*deaths.columns).agg(
            expr("COUNT(*) - 1 AS copies")
        ),
        "versions",
    )
    overwrite_parquet(unique_rows.unionByName(deduplicated.drop("copies")), output_path)
    duplicate_counts = deduplicated.groupBy(*_PLACE_YEAR_KEY).agg(
        F.sum("copies").alias("copies")
    )
    return (
        null_safe_join(
            candidates.filter("is_best"), duplicate_counts, _PLACE_YEAR_KEY, "left"
        )
        .withColumn("kept_rows", expr("report_rows - COALESCE(copies, 0)"))
        .selectExpr(
            *_REPORT_KEY,
            "candidates",
            "causes",
            "kept_rows",
            "delivered - kept_rows AS dropped_rows",
        )
    )


def run_resolve_overlapping_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep one report per location and year to avoid double-counting deaths."""
    output_dir = output_dir or new_temp_path(spark, "overlaps")
    return resolve_overlapping_reports(
        TableFolder(spark, data_dir).all_deaths(), f"{output_dir}/kept"
    )
