"""Profile the deaths tables with distinct counts, heavy hitters and an audit sample."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    hll_sketch_agg,
    row_number,
)

from ratebook.functions.causes import is_single_cause
from ratebook.functions.cells import filter_valid_years
from ratebook.functions.wide import fingerprint, sum_or_zero
from ratebook.layout import BANDS, DEATH_BAND_COLUMNS, LOCATION_KEY, RECORD_KEY
from ratebook.operators.reshape import to_long, union_by_name
from ratebook.plans.counts import sum_counts_by_key
from ratebook.sources.tables import TableFolder

# 2**14 registers give a standard error of 0.8%.
_SKETCH_PRECISION_BITS = 14


def approx_distinct_series(deaths: DataFrame) -> DataFrame:
    """Count rows and estimate distinct series and causes per ICD revision and year, per revision, and overall.

    A single pass builds HyperLogLog sketches per revision and year. Rollups merge them to avoid double counting.
    """
    sketches_df = (
        filter_valid_years(deaths.filter("cause IS NOT NULL"))
        .groupBy("icd_code", "year")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(
                fingerprint([*LOCATION_KEY, "sex", "cause"]), _SKETCH_PRECISION_BITS
            ).alias("series"),
            hll_sketch_agg(fingerprint(["cause"]), _SKETCH_PRECISION_BITS).alias(
                "cause"
            ),
        )
    )
    rollup_aggs = [
        sum_or_zero("row_count").alias("row_count"),
        *(
            expr(f"HLL_SKETCH_ESTIMATE(HLL_UNION_AGG({name})) AS {name}_estimate")
            for name in ("series", "cause")
        ),
    ]
    by_revision_df = sketches_df.groupingSets(
        [["icd_code", "year"], ["icd_code"]], "icd_code", "year"
    ).agg(*rollup_aggs)
    overall_df = sketches_df.agg(*rollup_aggs).selectExpr(
        "INT(NULL) AS icd_code", "INT(NULL) AS year", "*"
    )
    return union_by_name([by_revision_df, overall_df])


def run_approx_distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct series and causes per ICD revision and year."""
    return approx_distinct_series(TableFolder(spark, data_dir).all_deaths())


def find_heavy_hitter_causes(
    deaths: DataFrame, share_denominator: int = 100
) -> DataFrame:
    """Return the causes that account for at least ``1 / share_denominator`` of the deaths in each age band.

    Each task shuffles one row of partial sums per cause. A sketch would shuffle no less, so exact counts are used.
    """
    cause_totals_df = sum_counts_by_key(
        deaths.filter(is_single_cause()),
        ["cause"],
        {column: [column] for column in DEATH_BAND_COLUMNS},
    )
    long_df = to_long(
        cause_totals_df,
        ["cause"],
        "band",
        BANDS,
        {"deaths_estimate": DEATH_BAND_COLUMNS},
    ).filter("deaths_estimate > 0")
    band_totals_df = long_df.groupBy("band").agg(
        F.sum("deaths_estimate").alias("band_deaths")
    )
    return (
        long_df.join(broadcast(band_totals_df), "band")
        .filter(f"deaths_estimate > (band_deaths - 1) DIV {share_denominator}")
        .select("band", "cause", "band_deaths", "deaths_estimate")
    )


def run_heavy_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the causes that account for at least one percent of deaths in each age band."""
    return find_heavy_hitter_causes(TableFolder(spark, data_dir).read("deaths_icd10"))


def audit_sample(deaths: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``size`` distinct record keys per country, with sampling weights.

    The keys with the smallest hashes are selected, so the sample is independent of row order and duplicates.
    Spark keeps only the top ``size`` rows per country in each task before shuffling by country.
    """
    record_keys_df = deaths.filter("country IS NOT NULL").select(*RECORD_KEY).distinct()
    sample_window = Window.partitionBy("country").orderBy(
        fingerprint(RECORD_KEY, seed), *RECORD_KEY
    )
    return (
        record_keys_df.withColumn("draw", row_number().over(sample_window))
        .filter(col("draw") <= size)
        .join(
            record_keys_df.groupBy("country").agg(count("*").alias("records")),
            "country",
        )
        .selectExpr(
            *RECORD_KEY, "records", f"records / LEAST(records, {size}) AS weight"
        )
    )


def run_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of twenty death records from every country, with sampling weights."""
    return audit_sample(TableFolder(spark, data_dir).read("deaths_icd10"))
