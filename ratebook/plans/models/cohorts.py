"""Age, period and cohort effects on each country's all-cause death rates.

Cohort is period minus age, so a linear trend cannot be attributed to period or cohort. Following Holford (1983),
it is reported once, as drift, and the period and cohort factors capture only deviations from linearity.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    pandas_udf,
    posexplode,
    sort_array,
    struct,
)

from ratebook.errors import ConvergenceError
from ratebook.functions.ages import get_band_columns, first_age
from ratebook.functions.causes import is_total
from ratebook.operators.reshape import to_long
from ratebook.plans.counts import join_national_bands
from ratebook.sources.tables import TableFolder
from ratebook.workspace import materialize, get_partition_count

# Ages 5 to 84, in bands as wide as the periods.
FIVE_YEAR_BANDS = range(7, 23)
PERIOD_YEARS = 5

# Weak L2 regularization keeps the effect of a cohort with zero deaths finite.
_RIDGE_PENALTY = 1e-3
# A fit has converged when the death-weighted RMS change in its log rates over one iteration is below this.
_CONVERGENCE_TOLERANCE = 1e-6
_CELL_COLUMNS = ["period_from", "age_from", "deaths", "population"]
_EFFECT_COLUMNS = [
    "age_rate",
    "yearly_drift",
    "drift_factor",
    "period_factor",
    "cohort_factor",
]


def _build_detrended_basis(values: np.ndarray) -> np.ndarray:
    """Build a basis over the distinct ``values`` that is orthogonal to the intercept and the linear trend."""
    levels, level_indices = np.unique(values, return_inverse=True)
    basis = np.linalg.qr(np.vander(levels - levels.mean(), 2), mode="complete").Q
    return basis[level_indices, 2:]


def _fit_surface(
    period: np.ndarray,
    age: np.ndarray,
    deaths: np.ndarray,
    population: np.ndarray,
    max_steps: int,
) -> list[np.ndarray | None]:
    """Fit one country and sex by IRLS and return the ``_EFFECT_COLUMNS`` per cell, or all None if not converged."""
    terms = [age[:, None] == np.unique(age), period[:, None] - np.unique(period).mean()]
    terms += [_build_detrended_basis(period), _build_detrended_basis(period - age)]
    design = np.hstack(terms)
    crude_rate = deaths.sum() / population.sum()
    exposure = crude_rate * population
    log_ratio = np.log((deaths + 0.5) / exposure)
    for _ in range(max_steps):
        expected = exposure * np.exp(log_ratio)
        information = (design.T * expected) @ design + _RIDGE_PENALTY * np.eye(
            design.shape[1]
        )
        coefs = np.linalg.solve(
            information, design.T @ (expected * log_ratio + deaths - expected)
        )
        prev_log_ratio = log_ratio
        log_ratio = design @ coefs
        if (
            np.average((log_ratio - prev_log_ratio) ** 2, weights=expected)
            < _CONVERGENCE_TOLERANCE**2
        ):
            break
    else:
        return [None] * len(_EFFECT_COLUMNS)
    coefs_by_term = np.split(coefs, np.cumsum([term.shape[1] for term in terms]))
    age_factor, *factors = (
        np.exp(term @ coef) for term, coef in zip(terms, coefs_by_term)
    )
    return [
        crude_rate * age_factor,
        np.repeat(np.exp(coefs_by_term[1]), len(age)),
        *factors,
    ]


def age_period_cohort_model(
    deaths: DataFrame, population: DataFrame, min_periods: int = 3, max_steps: int = 200
) -> DataFrame:
    """Fit a Poisson model per country and sex, returning one row per country, sex, five-year period and age band.

    ``fitted_rate`` is the product of ``age_rate``, ``drift_factor`` (``yearly_drift`` compounded from the middle
    period), ``period_factor`` and ``cohort_factor``. ``birth_cohort`` is the cell's central year of birth.
    Raises :class:`ConvergenceError` if any fit does not converge within ``max_steps`` iterations.
    """

    @pandas_udf(", ".join(f"{name} array<double>" for name in _EFFECT_COLUMNS))
    def fit_udf(batch: pd.DataFrame) -> pd.DataFrame:
        fits = [
            _fit_surface(*cells, max_steps) for cells in batch.itertuples(index=False)
        ]
        return pd.DataFrame(fits, columns=_EFFECT_COLUMNS)

    value_columns = {
        name: get_band_columns(name, FIVE_YEAR_BANDS) for name in ("deaths", "pop")
    }
    yearly_counts = join_national_bands(
        deaths.where(is_total()), population, FIVE_YEAR_BANDS
    )
    surfaces = (
        to_long(
            yearly_counts,
            ["country", "sex", "year"],
            "age_from",
            map(first_age, FIVE_YEAR_BANDS),
            value_columns,
        )
        .where("deaths IS NOT NULL AND pop > 0")
        .groupBy(
            "country",
            "sex",
            expr(f"year - year % {PERIOD_YEARS} AS period_from"),
            "age_from",
        )
        .agg(F.sum("deaths").alias("deaths"), F.sum("pop").alias("population"))
        .repartition(get_partition_count(deaths.sparkSession), "country", "sex")
        .groupBy("country", "sex")
        .agg(sort_array(collect_list(struct(*_CELL_COLUMNS))).alias("cells"))
        .where(
            f"SIZE(ARRAY_DISTINCT(cells.period_from)) >= {min_periods} AND ARRAY_MAX(cells.deaths) > 0"
        )
    )
    fitted = materialize(
        surfaces.withColumn(
            "fit", fit_udf(struct(*(f"cells.{name}" for name in _CELL_COLUMNS)))
        ),
        "fits",
    )
    if (
        unconverged := fitted.where("fit.age_rate IS NULL")
        .select("country", "sex")
        .first()
    ):
        raise ConvergenceError(
            f"Country {unconverged.country}, sex {unconverged.sex} did not settle in {max_steps} steps"
        )
    return (
        fitted.select("country", "sex", "fit", posexplode("cells").alias("at", "cell"))
        .selectExpr(
            "country",
            "sex",
            "cell.*",
            *(f"fit.{name}[at] AS {name}" for name in _EFFECT_COLUMNS),
        )
        .selectExpr(
            "country",
            "sex",
            "period_from",
            "age_from",
            "period_from - age_from AS birth_cohort",
            "deaths",
            "population",
            *_EFFECT_COLUMNS,
            "age_rate * drift_factor * period_factor * cohort_factor AS fitted_rate",
        )
    )


def run_age_period_cohort_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate the effects of age, calendar period and birth cohort on each country's death rates."""
    tables = TableFolder(spark, data_dir)
    return age_period_cohort_model(tables.all_deaths(), tables.read("population"))
