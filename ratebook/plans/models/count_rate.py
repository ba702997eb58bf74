"""A global Poisson model of all-cause deaths: population times a factor per country, per year, and per sex and band.

The number of country factors grows with the data, but each has a closed form given the shared factors. Only the
shared factors are therefore optimized, by Newton's method: at most 10,000 years plus 32 pairs of sex and band. In
each iteration the executors compute partial sums of the likelihood, gradient and Hessian over their countries.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr

from ratebook.errors import ConvergenceError
from ratebook.functions.causes import is_total
from ratebook.functions.wide import array_of
from ratebook.plans.counts import join_national_bands, usable_cells_sql
from ratebook.sources.tables import TableFolder
from ratebook.workspace import checkpoint

# Ages 5 to 84.
MODEL_BANDS = range(7, 23)

_AGE_TERM_COUNT = 2 * len(MODEL_BANDS)
_MAX_STEPS = 200
_MAX_LOG_STEP = 4.0
_TOLERANCE = 1e-10
_RESULT_SCHEMA = (
    "country string, year int, sex string, observed bigint, expected double"
)


class _CountryBatchFit(NamedTuple):
    """Fit of a batch of countries given the shared factors, with one row per report and one column per sex and band."""

    country: np.ndarray
    year: np.ndarray
    observed: np.ndarray
    expected: np.ndarray


def _fit_countries(
    reports: pa.ListArray, years: np.ndarray, log_factors: np.ndarray
) -> _CountryBatchFit:
    flat_reports = reports.flatten()
    is_female = flat_reports.field("sex").to_numpy(zero_copy_only=False)[:, None] == "2"

    def pivot_by_sex_and_band(field_name: str) -> np.ndarray:
        counts = (
            flat_reports.field(field_name)
            .flatten()
            .to_numpy()
            .reshape(-1, len(MODEL_BANDS))
            .astype(float)
        )
        return np.hstack([counts * ~is_female, counts * is_female])

    country_idx = reports.value_parent_indices().to_numpy()
    year_idx = np.searchsorted(years, flat_reports.field("year").to_numpy())
    observed = pivot_by_sex_and_band("died")
    exposure = pivot_by_sex_and_band("lived") * np.exp(
        log_factors[year_idx, None] + log_factors[len(years) :]
    )
    country_factor = np.bincount(country_idx, observed.sum(axis=1)) / np.bincount(
        country_idx, exposure.sum(axis=1)
    )
    return _CountryBatchFit(
        country_idx, year_idx, observed, exposure * country_factor[country_idx, None]
    )


def _compute_newton_terms(fit: _CountryBatchFit, year_count: int) -> np.ndarray:
    """Stack the Hessian, observed totals, expected totals and deviance (first cell of the last row) in one matrix."""

    def sum_by_group(
        group_idx, values: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        totals = np.zeros(shape)
        np.add.at(totals, group_idx, values)
        return totals

    def sum_marginals(matrix: np.ndarray) -> np.ndarray:
        return np.concatenate([matrix.sum(axis=1), matrix.sum(axis=0)])

    country_count = fit.country[-1] + 1
    year_by_age = sum_by_group(fit.year, fit.expected, (year_count, _AGE_TERM_COUNT))
    country_by_year = sum_by_group(
        (fit.country, fit.year), fit.expected.sum(axis=1), (country_count, year_count)
    )
    per_country = np.hstack(
        [
            country_by_year,
            sum_by_group(fit.country, fit.expected, (country_count, _AGE_TERM_COUNT)),
        ]
    )

    hessian = (
        np.diag(sum_marginals(year_by_age))
        - (per_country.T / country_by_year.sum(axis=1)) @ per_country
    )
    hessian[:year_count, year_count:] += year_by_age
    hessian[year_count:, :year_count] += year_by_age.T
    has_deaths = fit.observed > 0
    deviance = np.zeros(len(hessian))
    deviance[0] = fit.observed[has_deaths] @ np.log(
        fit.observed[has_deaths] / fit.expected[has_deaths]
    )
    observed = sum_marginals(
        sum_by_group(fit.year, fit.observed, (year_count, _AGE_TERM_COUNT))
    )
    return np.vstack([hessian, observed, sum_marginals(year_by_age), deviance])


def _sum_newton_terms(
    country_reports: DataFrame, years: np.ndarray, log_factors: np.ndarray
) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fits = (
            _fit_countries(batch["reports"], years, log_factors) for batch in batches
        )
        terms = np.ravel(
            sum((_compute_newton_terms(fit, len(years)) for fit in fits), 0.0)
        )
        nonzero_idx = np.flatnonzero(terms)
        yield pa.record_batch({"cell": nonzero_idx, "value": terms[nonzero_idx]})

    cell_sums = (
        country_reports.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    totals = np.zeros((len(log_factors) + 3, len(log_factors)))
    totals.flat[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    return totals


def _fit_shared_factors(country_reports: DataFrame, years: np.ndarray) -> np.ndarray:
    """Fit the shared factors and return their logarithms: year factors first, then sex and band factors."""
    log_factors = np.zeros(len(years) + _AGE_TERM_COUNT)
    observed, expected = _sum_newton_terms(country_reports, years, log_factors)[-3:-1]
    # Initialize from the crude age pattern. A band with zero deaths is fixed at factor 0 and is not optimized.
    is_free = observed > 0
    log_factors[~is_free] = -np.inf
    is_age = is_free & (np.arange(len(is_free)) >= len(years))
    log_factors[is_age] = np.log(observed[is_age] / expected[is_age])

    step = np.zeros(len(is_free))
    best_deviance = np.inf
    for _ in range(_MAX_STEPS):
        totals = _sum_newton_terms(country_reports, years, log_factors + step)
        hessian = totals[:-3]
        gradient = observed - totals[-2]
        deviance = totals[-1, 0]
        if deviance > best_deviance + _TOLERANCE * observed.sum():
            step /= 2
            continue
        log_factors = log_factors + step
        best_deviance = deviance
        if np.all(np.abs(gradient) <= _TOLERANCE * observed):
            return log_factors
        # Factors are identifiable only up to a constant, so the system is singular; use the minimum-norm solution.
        scale = np.sqrt(observed[is_free])
        scaled_hessian = hessian[np.ix_(is_free, is_free)] / np.outer(scale, scale)
        step[is_free] = (
            np.linalg.lstsq(scaled_hessian, gradient[is_free] / scale, rcond=1e-13)[0]
            / scale
        )
        step *= min(1, _MAX_LOG_STEP / np.abs(step).max())
    raise ConvergenceError(f"The rate model did not converge in {_MAX_STEPS} steps")


def count_rate_model(deaths: DataFrame, population: DataFrame) -> DataFrame:
    """Return observed and expected deaths per country, year and sex under the global maximum-likelihood fit."""
    death_exprs, population_exprs = usable_cells_sql(MODEL_BANDS)
    country_reports = checkpoint(
        join_national_bands(deaths.filter(is_total()), population, MODEL_BANDS)
        .withColumns(
            {"died": array_of(death_exprs), "lived": array_of(population_exprs)}
        )
        .filter("ARRAY_MAX(died) > 0")
        .groupBy("country")
        .agg(expr("COLLECT_LIST(STRUCT(year, sex, died, lived)) AS reports"))
    )
    years = np.sort(
        [
            row[0]
            for row in country_reports.select(explode("reports.year"))
            .distinct()
            .collect()
        ]
    )
    log_factors = _fit_shared_factors(country_reports, years)

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fit = _fit_countries(batch["reports"], years, log_factors)
            reports = batch["reports"].flatten()
            yield pa.record_batch(
                {
                    "country": batch["country"].take(fit.country),
                    "year": reports.field("year"),
                    "sex": reports.field("sex"),
                    "observed": fit.observed.sum(axis=1).astype(np.int64),
                    "expected": fit.expected.sum(axis=1),
                }
            )

    return country_reports.mapInArrow(predict_partition, _RESULT_SCHEMA)


def run_count_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model of deaths by country, year, sex and age to all data, and compare each report with it."""
    tables = TableFolder(spark, data_dir)
    return count_rate_model(tables.all_deaths(), tables.read("population"))
