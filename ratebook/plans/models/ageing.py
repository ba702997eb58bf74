"""Models of adult mortality by age. Spark aggregates each series into arrays, and NumPy fits them in batches."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, posexplode, size

from ratebook.functions.ages import get_band_midpoint
from ratebook.functions.causes import is_total
from ratebook.functions.wide import add_up, all_of, array_of
from ratebook.plans.counts import SERIES_KEY, join_national_bands, usable_cells_sql
from ratebook.sources.tables import TableFolder

# Ages 30 to 84.
ADULT_BANDS = range(12, 23)
ANCHOR_AGE = 60

_YEARS_FROM_ANCHOR = [get_band_midpoint(band) - ANCHOR_AGE for band in ADULT_BANDS]
# Upper bound on the change in log rate per year of age, given that deaths and population fit in 64 bits.
_MAX_SLOPE = 20.0
_BISECTION_STEPS = 56


def _fit_exponential(population: pd.Series, mean_age: pd.Series) -> pd.DataFrame:
    """Solve for the slope at which the expected and observed mean ages at death match (the Poisson MLE).

    The expected mean increases monotonically with the slope, so bisection converges from any starting point.
    """
    exposure = np.stack(population)
    ages = np.array(_YEARS_FROM_ANCHOR)
    target = mean_age.to_numpy()
    slope, step = np.zeros(len(exposure)), _MAX_SLOPE
    for _ in range(_BISECTION_STEPS):
        step /= 2
        expected = exposure * np.exp(np.outer(slope, ages))
        slope += np.where(expected @ ages < target * expected.sum(axis=1), step, -step)
    return pd.DataFrame(
        {
            "slope": slope,
            "exposure": (exposure * np.exp(np.outer(slope, ages))).sum(axis=1),
        }
    )


def ageing_curve_fit(
    deaths: DataFrame, population: DataFrame, min_bands: int = 3
) -> DataFrame:
    """Fit a Gompertz curve per country, sex and cause, returning the rate at 60 and its growth factor per year of age.

    Years are pooled, and the curve is the Poisson maximum-likelihood fit, so it reproduces the total deaths.
    """
    death_exprs, population_exprs = usable_cells_sql(ADULT_BANDS)
    band_indices = range(len(ADULT_BANDS))
    fit_udf = pandas_udf(_fit_exponential, "slope double, exposure double")
    return (
        join_national_bands(deaths, population, ADULT_BANDS)
        .groupBy(*SERIES_KEY)
        .agg(
            array_of(f"SUM({expr})" for expr in death_exprs).alias("died"),
            array_of(f"SUM(DOUBLE({expr}))" for expr in population_exprs).alias(
                "lived"
            ),
        )
        .where(add_up(f"INT(died[{i}] > 0)" for i in band_indices) >= min_bands)
        .withColumn("deaths", add_up(f"died[{i}]" for i in band_indices))
        .withColumn(
            "age_sum",
            add_up(f"died[{i}] * {age}D" for i, age in enumerate(_YEARS_FROM_ANCHOR)),
        )
        .withColumn("fit", fit_udf("lived", F.expr("age_sum / deaths")))
        .selectExpr(
            *SERIES_KEY,
            "deaths",
            "deaths / fit.exposure AS rate_at_60",
            "EXP(fit.slope) AS yearly_factor",
        )
    )


def run_ageing_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit how fast the death rate of each cause rises with adult age in every country."""
    tables = TableFolder(spark, data_dir)
    return ageing_curve_fit(tables.read("deaths_icd10"), tables.read("population"))


def _fit_one_factor(surfaces: pd.Series) -> pd.Series:
    """Fit each flattened year-by-band rate matrix as band means plus a rank-1 SVD term, on the log scale."""

    def fit_surface(rates: np.ndarray) -> np.ndarray:
        log_rates = np.log(rates).reshape(-1, len(ADULT_BANDS))
        band_means = log_rates.mean(axis=0)
        year_vectors, singular_values, band_vectors = np.linalg.svd(
            log_rates - band_means, full_matrices=False
        )
        return np.exp(
            band_means
            + singular_values[0] * np.outer(year_vectors[:, 0], band_vectors[0])
        ).ravel()

    return surfaces.map(fit_surface)


def age_year_factor_model(
    deaths: DataFrame, population: DataFrame, min_years: int = 5
) -> DataFrame:
    """Return observed and fitted all-cause rates of a Lee-Carter model, log rate = a(band) + b(band) * k(year).

    Each country and sex is fitted by least squares over the years with positive counts in all adult bands.
    """
    band_count = len(ADULT_BANDS)
    fit_udf = pandas_udf(_fit_one_factor, "array<double>")
    return (
        join_national_bands(deaths.where(is_total()), population, ADULT_BANDS)
        .where(all_of(f"deaths{band} > 0 AND pop{band} > 0" for band in ADULT_BANDS))
        .withColumn(
            "rates", array_of(f"deaths{band} / pop{band}" for band in ADULT_BANDS)
        )
        .groupBy("country", "sex")
        .agg(F.expr("SORT_ARRAY(COLLECT_LIST(STRUCT(year, rates))) AS surface"))
        .where(size("surface") >= min_years)
        .selectExpr(
            "country", "sex", "surface.year AS years", "FLATTEN(surface.rates) AS rates"
        )
        .select("*", posexplode(fit_udf("rates")).alias("at", "fitted_rate"))
        .selectExpr(
            "country",
            "sex",
            f"years[at DIV {band_count}] AS year",
            f"{ADULT_BANDS[0]} + at % {band_count} AS band",
            "rates[at] AS observed_rate",
            "fitted_rate",
        )
    )


def run_age_year_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each country's death rates with one age pattern and one time index."""
    tables = TableFolder(spark, data_dir)
    return age_year_factor_model(tables.all_deaths(), tables.read("population"))
