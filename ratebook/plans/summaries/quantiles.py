"""Approximate quantiles of death percentages across all countries and causes."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, posexplode

from ratebook.functions.ages import KNOWN_AGE_BANDS, get_band_columns
from ratebook.functions.causes import is_single_cause
from ratebook.functions.cells import parse_count, filter_valid_years
from ratebook.functions.wide import array_of, alias_columns
from ratebook.layout import POPULATION_JOIN_KEY
from ratebook.operators.joins import Lookup, null_safe_join
from ratebook.operators.ordering import add_rank_and_running_total
from ratebook.operators.quantiles import weighted_quantiles
from ratebook.operators.reshape import to_long
from ratebook.sources.tables import TableFolder
from ratebook.workspace import checkpoint, repartition_small_scan, materialize

PERCENTILES = (50, 90, 99)
# Above this many population rows per join key, joining distinct values is cheaper than joining rows.
_MAX_PAIRED_ROWS = 16
_STRATUM_KEY = ["year", "sex", "band"]
_CELL_KEY = [*POPULATION_JOIN_KEY, "band"]


def _filter_positive_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Parse the string ``columns`` as counts and keep the rows where all of them are positive."""
    for column in columns:
        df = (
            df.filter(f"{column} <> '0'")
            .withColumn(column, parse_count(column))
            .filter(f"{column} > 0")
        )
    return df


def _join_row_pairs(deaths: DataFrame, population: DataFrame) -> DataFrame:
    """Return ``deaths`` and ``pop`` per age band for each joined row pair. Bands are exploded only after the join."""

    def pack_bands(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *POPULATION_JOIN_KEY,
            array_of(get_band_columns(prefix, KNOWN_AGE_BANDS)).alias(f"all_{prefix}"),
        )

    pairs_df = Lookup(pack_bands(population, "pop"), POPULATION_JOIN_KEY).join(
        pack_bands(deaths, "deaths")
    )
    exploded_df = pairs_df.select(
        "*", posexplode("all_deaths").alias("place", "deaths")
    ).selectExpr(
        "year",
        "sex",
        f"place + {KNOWN_AGE_BANDS[0]} AS band",
        "deaths",
        "all_pop[place] AS pop",
        "1L AS weight",
    )
    return _filter_positive_counts(exploded_df, "deaths", "pop")


def _count_value_frequencies(df: DataFrame, prefix: str) -> DataFrame:
    """Count the occurrences of each distinct positive value per join key and age band."""
    long_df = to_long(
        df,
        POPULATION_JOIN_KEY,
        "band",
        KNOWN_AGE_BANDS,
        {prefix: get_band_columns(prefix, KNOWN_AGE_BANDS)},
    )
    frequencies_df = (
        _filter_positive_counts(long_df, prefix)
        .groupBy(*_CELL_KEY, prefix)
        .agg(count("*").alias(f"{prefix}_rows"))
    )
    return materialize(frequencies_df, "tallies")


def _compress_frequencies(frequencies_df: DataFrame, max_buckets: int) -> DataFrame:
    """Merge adjacent population values into at most ``max_buckets`` weighted buckets per join key and age band.

    Each bucket is represented by its maximum value.
    """
    totals_df = frequencies_df.groupBy(*_CELL_KEY).agg(F.sum("pop_rows").alias("total"))
    return (
        null_safe_join(
            add_rank_and_running_total(frequencies_df, _CELL_KEY, ["pop"], "pop_rows"),
            totals_df,
            _CELL_KEY,
        )
        .groupBy(
            *_CELL_KEY,
            expr(f"(running_total - pop_rows) * {max_buckets} DIV total AS step"),
        )
        .agg(F.max("pop").alias("pop"), F.sum("pop_rows").alias("pop_rows"))
        .drop("step")
    )


def _join_weighted_pairs(
    deaths: DataFrame, population: DataFrame, max_buckets: int
) -> DataFrame:
    """Join like :func:`_join_row_pairs`, but collapse equal pairs into one row with their combined ``weight``."""
    population_buckets_df = materialize(
        _compress_frequencies(_count_value_frequencies(population, "pop"), max_buckets),
        "populations",
    )
    pairs_df = Lookup(population_buckets_df, _CELL_KEY).join(
        _count_value_frequencies(deaths, "deaths")
    )
    return pairs_df.selectExpr(
        *_STRATUM_KEY, "deaths", "pop", "deaths_rows * pop_rows AS weight"
    )


def approx_percentage_quantiles(
    deaths: DataFrame, population: DataFrame, rank_error: float = 0.0025
) -> DataFrame:
    """Estimate percentiles of positive death percentages per year, sex and band, over all pairs in the cleaned data.

    Each death count is joined to at most ``ceil(1 / rank_error)`` population values. This bucketing can lower a rank
    by less than ``rank_error``, and the quantile search can raise it by at most the same amount. Every row keeps its
    full weight, and the result is deterministic. Whether a key is joined by rows or by distinct values affects only
    performance.
    """
    max_buckets = math.ceil(1 / rank_error)
    has_key = "country IS NOT NULL AND sex IS NOT NULL"
    input_dfs = [
        filter_valid_years(df.filter(has_key))
        for df in (deaths.filter(is_single_cause()), population)
    ]
    skewed_keys_df = checkpoint(
        input_dfs[1]
        .groupBy(POPULATION_JOIN_KEY)
        .count()
        .filter(col("count") > min(_MAX_PAIRED_ROWS, max_buckets))
    )
    if skewed_keys_df.isEmpty():
        pairs_df = _join_row_pairs(*input_dfs)
    else:
        skew_lookup = Lookup(skewed_keys_df, POPULATION_JOIN_KEY)
        non_skewed_dfs, skewed_dfs = (
            [skew_lookup.join(df, how) for df in input_dfs]
            for how in ("left_anti", "left_semi")
        )
        pairs_df = _join_row_pairs(*non_skewed_dfs).unionByName(
            _join_weighted_pairs(*skewed_dfs, max_buckets)
        )
    percentages_df = materialize(pairs_df, "paired-counts").selectExpr(
        *_STRATUM_KEY, "100 * deaths / pop AS value", "weight"
    )
    return (
        weighted_quantiles(percentages_df, _STRATUM_KEY, PERCENTILES, rank_error)
        .groupBy(*_STRATUM_KEY, col("total").alias("value_count"))
        .agg(
            *alias_columns(
                {
                    f"p{p}": f"MAX(IF(percentile = {p}, estimate, NULL))"
                    for p in PERCENTILES
                }
            )
        )
    )


def run_approx_percentage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of death percentages, for dashboard scales and plausibility thresholds."""
    tables = TableFolder(spark, data_dir)
    return approx_percentage_quantiles(
        repartition_small_scan(tables.read("deaths_icd10")), tables.read("population")
    )
