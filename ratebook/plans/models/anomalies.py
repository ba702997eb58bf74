"""Anomaly detection for yearly country reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, percentile_approx, posexplode

from ratebook.functions.ages import (
    AGE_CATEGORIES,
    KNOWN_AGE_BANDS,
    get_band_columns,
    get_group_columns,
    sum_bands_by_group,
)
from ratebook.functions.causes import is_single_cause
from ratebook.functions.wide import alias_columns, sums
from ratebook.layout import POPULATION_JOIN_KEY
from ratebook.operators.reshape import to_long
from ratebook.plans.counts import (
    CATEGORY_DEATHS,
    sum_deaths_by_letter,
    national_deaths,
    get_national_population,
)
from ratebook.sources.tables import TableFolder
from ratebook.workspace import materialize

FEATURE_FAMILIES = ("age", "rate", "cause")

_REPORT_KEY = ["country", "year"]
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349


def _build_age_features(cause_deaths: DataFrame, population: DataFrame) -> DataFrame:
    """Compute the square root of each age category's share of deaths, and its log rate where population is known."""
    value_columns = {
        "deaths": CATEGORY_DEATHS,
        "residents": get_group_columns("pop", AGE_CATEGORIES),
    }
    national_pop = get_national_population(
        population, get_band_columns("pop", KNOWN_AGE_BANDS)
    )
    by_sex = (
        national_deaths(cause_deaths, get_band_columns("deaths", KNOWN_AGE_BANDS))
        .select(*POPULATION_JOIN_KEY, *sum_bands_by_group("deaths", AGE_CATEGORIES))
        .groupBy(*POPULATION_JOIN_KEY)
        .agg(*sums(CATEGORY_DEATHS))
        .join(
            national_pop.select(
                *POPULATION_JOIN_KEY, *sum_bands_by_group("pop", AGE_CATEGORIES)
            ),
            POPULATION_JOIN_KEY,
            "left",
        )
    )
    return (
        to_long(
            by_sex.repartition(*_REPORT_KEY),
            _REPORT_KEY,
            "feature",
            AGE_CATEGORIES,
            value_columns,
        )
        .filter("deaths IS NOT NULL")
        .groupBy(*_REPORT_KEY, "feature")
        .agg(
            *sums(value_columns),
            expr("SUM(deaths) FILTER (WHERE residents > 0) + 0.5D AS matched"),
        )
        .withColumn("total", F.sum("deaths").over(Window.partitionBy(*_REPORT_KEY)))
        .filter("total > 0")
        .selectExpr(
            *_REPORT_KEY,
            "feature",
            """STACK(2, 'age', SQRT(deaths / total), 0.25D / total, 'rate', LN(matched) - LN(residents), 1 / matched)
               AS (family, value, noise)""",
        )
        .filter("value IS NOT NULL")
    )


def _build_cause_features(cause_deaths: DataFrame) -> DataFrame:
    """Compute the square root of the share of deaths for each first letter of the cause code."""
    totals = national_deaths(cause_deaths, ["deaths1"]).withColumnRenamed(
        "deaths1", "deaths"
    )
    return (
        sum_deaths_by_letter(totals, _REPORT_KEY)
        .filter("deaths > 0")
        .select("*", posexplode("by_letter").alias("letter", "part"))
        .selectExpr(
            *_REPORT_KEY,
            "CHR(ASCII('A') + letter) AS feature",
            "'cause' AS family",
            "SQRT(part / deaths) AS value",
            "0.25D / deaths AS noise",
        )
    )


def anomalous_reports(deaths: DataFrame, population: DataFrame) -> DataFrame:
    """Score each national report (country and year) for anomalies in its age, rate and cause features.

    Each feature's center and scale come from its median and quartiles over all reports, which are robust to
    outliers. A report's deviation is standardized by that scale combined with its own sampling noise, so small
    countries are not flagged by chance alone. A family's score is its root mean square deviation, about 1 for a
    typical report. ``anomaly_score`` is the highest of the three; ``strongest_signal`` names the feature with the
    largest absolute deviation.
    """
    cause_deaths = deaths.filter(is_single_cause())
    features = materialize(
        _build_age_features(cause_deaths, population).unionByName(
            _build_cause_features(cause_deaths)
        ),
        "features",
    )
    # Small enough to broadcast: at most 38 rows (6 age categories in 2 families, plus 26 cause letters).
    feature_stats = (
        features.groupBy("family", "feature")
        .agg(
            percentile_approx("value", [0.25, 0.5, 0.75]).alias("quartiles"),
            expr("ANY(value <> 0) AS is_used"),
        )
        .filter("is_used")
    )
    robust_std_sql = f"(quartiles[2] - quartiles[0]) / {_IQR_PER_SIGMA}"
    score_exprs = {
        f"{family}_score": f"SQRT(AVG(deviation * deviation) FILTER (WHERE family = '{family}'))"
        for family in FEATURE_FAMILIES
    }
    return (
        features.join(broadcast(feature_stats), ["family", "feature"])
        .withColumn(
            "deviation",
            expr(f"(value - quartiles[1]) / SQRT(POWER({robust_std_sql}, 2) + noise)"),
        )
        .groupBy(*_REPORT_KEY)
        .agg(
            *alias_columns(score_exprs),
            expr(
                "MAX(STRUCT(ABS(deviation), deviation, family, feature)) AS strongest"
            ),
        )
        .selectExpr(
            *_REPORT_KEY,
            f"GREATEST({', '.join(score_exprs)}) AS anomaly_score",
            *score_exprs,
            "strongest.family || ' ' || strongest.feature AS strongest_signal",
            "strongest.deviation AS strongest_deviation",
        )
    )


def run_anomalous_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each country's yearly report for unusual age and cause patterns, to prioritize reports for review."""
    tables = TableFolder(spark, data_dir)
    return anomalous_reports(tables.read("deaths_icd10"), tables.read("population"))
