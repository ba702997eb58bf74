"""Minimum covariance determinant (MCD) estimation for any number of groups, using only DataFrame operations.

Fitting uses the concentration steps (C-steps) of Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum
Covariance Determinant Estimator" (1999). Covariances are ridge-regularized, as in Boudt et al., "The Minimum
Regularized Covariance Determinant Estimator" (2020), because a feature may be constant across most of a group.

Each row has a feature vector ``point`` (an array of doubles) and ``peers``, an array of grouping keys from coarse to
fine. Every prefix of ``peers`` identifies a group, and the empty prefix is the global group. Matrices are stored as
flat arrays in row-major order.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, floor, lit, log2, median

from ratebook.operators.joins import Lookup
from ratebook.workspace import checkpoint

_BINS_PER_DOUBLING = 16
# Convergence tolerance. A smaller log-determinant decrease changes the standard deviations by under 2.5% combined.
_MIN_IMPROVEMENT = 0.05
_EXPLODE_PREFIXES_SQL = (
    "EXPLODE(TRANSFORM(SEQUENCE(0, SIZE(peers)), depth -> SLICE(peers, 1, depth)))"
)


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    """Return the Wilson-Hilferty (1931) normal approximation to the cube root of a chi-square divided by ``dof``."""
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, variance**0.5)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate the chi-square quantile at ``probability`` for ``dof`` degrees of freedom."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _consistency_factor(support: float, n_dims: int) -> float:
    """Return the ratio of a normal distribution's covariance to that of its central ``support`` fraction."""
    cutoff = chi_square_quantile(support, n_dims)
    return support / _wilson_hilferty_distribution(n_dims + 2).cdf(
        (cutoff / (n_dims + 2)) ** (1 / 3)
    )


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance from ``point`` to ``centre``, given the ``precision`` matrix."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * n_dims + j}] * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return F.abs(expr(" + ".join(terms)))


def _matrix_inverse_sql(matrix: str, size: int) -> str:
    """Build SQL for the Gauss-Jordan inverse (``cells``) and ``log_determinant`` of a positive definite matrix."""
    pivot = f"swept.cells[k * {size + 1}]"
    elimination_step = f"""(swept, k) -> STRUCT(
        TRANSFORM(swept.cells, (cell, place) -> CASE
            WHEN place = k * {size + 1} THEN 1 / cell
            WHEN place DIV {size} = k THEN cell / {pivot}
            WHEN place % {size} = k THEN -cell / {pivot}
            ELSE cell - swept.cells[place - place % {size} + k] * swept.cells[k * {size} + place % {size}] / {pivot}
        END) AS cells,
        swept.log_determinant + LN({pivot}) AS log_determinant)"""
    return f"AGGREGATE(SEQUENCE(0, {size - 1}), STRUCT({matrix} AS cells, 0D AS log_determinant), {elimination_step})"


def _initialize_fits(
    members: DataFrame, floors: Sequence[float], min_group: int
) -> DataFrame:
    """Initialize each group's fit with the feature medians as its centre and the ridge term as its covariance.

    Features are first rounded to multiples of half their floor, so each median only sees a few dozen distinct values.
    """
    dims = range(len(floors))
    medians = array(
        *(
            median(F.round(col("point")[i] * 2 / floors[i])) * floors[i] / 2
            for i in dims
        )
    )
    groups = members.groupBy("peers").agg(
        count("*").alias("members"), medians.alias("centre")
    )
    return groups.filter(f"members >= {min_group} OR SIZE(peers) = 0").select(
        "peers",
        "centre",
        lit(
            [floors[i] ** -2.0 if i == j else 0.0 for i, j in product(dims, dims)]
        ).alias("precision"),
        lit(float("inf")).alias("least_log_determinant"),
    )


def _run_concentration_step(
    members: DataFrame, fits: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    """Refit each group on the ``support`` fraction of its rows closest to the centre under the current fit.

    Rows are aggregated into narrow distance bins instead of being sorted, so a group of any size reduces to a few
    hundred rows before the shuffle. The bin that straddles the cutoff gets a fractional weight.
    """
    n_dims, dims = len(floors), range(len(floors))
    terms = {f"mean_{i}": f"point[{i}]" for i in dims}
    terms |= {
        f"mean_{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in combinations_with_replacement(dims, 2)
    }
    distance_bin = floor(
        log2(squared_mahalanobis_distance(n_dims) + 1e-3) * _BINS_PER_DOUBLING
    ).alias("shell")
    bins = (
        Lookup(fits, ["peers"])
        .join(members)
        .groupBy("peers", "least_log_determinant", distance_bin)
    )
    sums = bins.agg(
        count("*").alias("members"),
        *(expr(f"SUM({sql}) AS {name}") for name, sql in terms.items()),
    )
    target_count = f"{support}D * SUM(members) OVER (PARTITION BY peers)"
    preceding_count = "SUM(members) OVER (PARTITION BY peers ORDER BY shell) - members"
    moments = (
        sums.withColumn(
            "share",
            expr(
                f"GREATEST(0, LEAST(1, ({target_count} - ({preceding_count})) / members))"
            ),
        )
        .groupBy("peers", "least_log_determinant")
        .agg(
            *(
                expr(f"SUM(share * {name}) / SUM(share * members) AS {name}")
                for name in terms
            )
        )
    )
    factor = _consistency_factor(support, n_dims)
    covariance = ", ".join(
        f"{factor}D * (mean_{min(i, j)}_{max(i, j)} - mean_{i} * mean_{j}) + {floors[i] ** 2 if i == j else 0}D"
        for i, j in product(dims, dims)
    )
    return moments.withColumn(
        "inverse", expr(_matrix_inverse_sql(f"ARRAY({covariance})", n_dims))
    ).selectExpr(
        "peers",
        f"ARRAY({', '.join(f'mean_{i}' for i in dims)}) AS centre",
        "inverse.cells AS precision",
        "least_log_determinant - inverse.log_determinant AS gain",
        "LEAST(least_log_determinant, inverse.log_determinant) AS least_log_determinant",
    )


def fit_robust_covariance(
    points: DataFrame, floors: Sequence[float], support: float, min_group: int
) -> DataFrame:
    """Estimate a robust ``centre`` and ``precision`` matrix for each distinct ``peers`` value in ``points``.

    The estimates come from ``fitted_on``: the longest prefix with at least ``min_group`` rows, falling back to the
    global group. ``floors`` gives the minimum standard deviation of each feature. The fit tolerates an outlier
    fraction of up to ``1 - support`` per group. All rows are used, without sampling. Iteration stops once no
    determinant decreases appreciably, which is guaranteed because the ridge term bounds them from below.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and below 1")
    members = points.selectExpr("point", f"{_EXPLODE_PREFIXES_SQL} AS peers")
    fits = checkpoint(_initialize_fits(members, floors, min_group))
    while True:
        fits = checkpoint(_run_concentration_step(members, fits, floors, support))
        if (fits.agg(F.max("gain")).first()[0] or 0) < _MIN_IMPROVEMENT:
            break
    prefixes = (
        points.select("peers")
        .distinct()
        .selectExpr("peers", f"{_EXPLODE_PREFIXES_SQL} AS fitted_on")
    )
    candidate_fits = Lookup(
        fits.withColumnRenamed("peers", "fitted_on"), ["fitted_on"]
    ).join(prefixes)
    longest_prefix_fit = expr(
        "MAX_BY(STRUCT(fitted_on, centre, precision), SIZE(fitted_on)) AS fit"
    )
    return checkpoint(
        candidate_fits.groupBy("peers").agg(longest_prefix_fit).select("peers", "fit.*")
    )
