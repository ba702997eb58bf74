"""Log-linear trend models of each cause's death rate, computed entirely from Spark aggregates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, try_divide

from ratebook.operators.joins import null_safe_join
from ratebook.plans.counts import RATE_BASE, SERIES_KEY, national_totals
from ratebook.plans.pipeline.selection import REPORT_YEARS
from ratebook.sources.tables import TableFolder
from ratebook.workspace import checkpoint

_ERROR_TIE_TOLERANCE = 1e-9


def _compute_log_rates(deaths: DataFrame, population: DataFrame) -> DataFrame:
    positive_totals = national_totals(deaths, population).filter("deaths > 0")
    return positive_totals.selectExpr(
        *SERIES_KEY,
        "year",
        f"{RATE_BASE} * deaths / population AS rate",
        "LN(rate) AS log_rate",
    )


def cause_trend_fit(
    deaths: DataFrame, population: DataFrame, min_years: int = 5
) -> DataFrame:
    """Fit a least-squares trend to each series. A ``yearly_factor`` of 0.98 means a 2% decline per year."""
    return (
        _compute_log_rates(deaths, population)
        .groupBy(*SERIES_KEY)
        .agg(
            expr("INT(COUNT(*)) AS years_used"),
            expr("MAX(year) AS last_year"),
            expr("EXP(REGR_SLOPE(log_rate, year)) AS yearly_factor"),
            expr(
                "EXP(AVG(log_rate) + REGR_SLOPE(log_rate, year) * (MAX(year) - AVG(year))) AS fitted_last_rate"
            ),
        )
        .filter(col("years_used") >= min_years)
    )


def run_cause_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the average yearly change in the death rate of every country, sex and cause."""
    tables = TableFolder(spark, data_dir)
    return cause_trend_fit(tables.read("deaths_icd10"), tables.read("population"))


def trend_break_year(
    deaths: DataFrame, population: DataFrame, min_years: int = 10, margin: int = 3
) -> DataFrame:
    """Find each series' best breakpoint by segmented regression, with the yearly factor before and after it.

    The first and last ``margin`` years are excluded as candidates. A breakpoint at year k adds the hinge regressor
    max(year - k, 0), whose effect is derived from running sums over the later years. All candidates are therefore
    evaluated in one ordered window pass, without a self-join.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    later_years_window = series_window.orderBy(desc("year")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def aggregate_over(window, **aggregates: str) -> dict[str, Column]:
        return {
            name: expr(aggregate).over(window) for name, aggregate in aggregates.items()
        }

    linear_fit = (
        _compute_log_rates(deaths, population)
        .withColumns(
            aggregate_over(
                series_window,
                n="COUNT(*)",
                mean_year="AVG(year)",
                mean_log_rate="AVG(log_rate)",
            )
        )
        .filter(col("n") >= min_years)
        .selectExpr(
            *SERIES_KEY,
            "year",
            "n",
            "year - mean_year AS x",
            "log_rate - mean_log_rate AS y",
        )
        .withColumns(aggregate_over(series_window, xx="SUM(x * x)", xy="SUM(x * y)"))
        .selectExpr("*", "xy / xx AS slope", "y - slope * x AS residual")
    )
    candidates = (
        linear_fit.withColumns(
            aggregate_over(
                later_years_window,
                m="COUNT(*)",
                sum_x="SUM(x)",
                sum_xx="SUM(x * x)",
                sum_r="SUM(residual)",
            )
        )
        .withColumns(aggregate_over(later_years_window, sum_xr="SUM(x * residual)"))
        .filter(f"m BETWEEN {margin} AND n - 1 - {margin}")
        .selectExpr(
            "*",
            "sum_x - m * x AS hinge",
            "sum_xx - x * sum_x AS hinge_x",
            "sum_xr - x * sum_r AS hinge_residual",
            "hinge_residual / (hinge_x - x * hinge - hinge * hinge / n - hinge_x * hinge_x / xx) AS bend",
            "bend * hinge_residual AS error_saved",
            "slope - bend * hinge_x / xx AS slope_before",
        )
    )
    return (
        candidates.withColumns(
            aggregate_over(series_window, most_saved="MAX(error_saved)")
        )
        .filter(col("most_saved") - col("error_saved") <= _ERROR_TIE_TOLERANCE)
        .groupBy(*SERIES_KEY)
        .agg(
            expr("INT(MAX(n)) AS years_used"),
            expr("MIN(year) AS break_year"),
            expr("EXP(MIN_BY(slope_before, year)) AS factor_before"),
            expr("EXP(MIN_BY(slope_before + bend, year)) AS factor_after"),
        )
    )


def run_trend_break_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the breakpoint year of each cause's trend, and the yearly change before and after it."""
    tables = TableFolder(spark, data_dir)
    return trend_break_year(tables.read("deaths_icd10"), tables.read("population"))


def death_rate_forecast(
    deaths: DataFrame,
    population: DataFrame,
    last_year: int = REPORT_YEARS[-1],
    horizon: int = 5,
    min_years: int = 8,
    decay: float = 0.9,
    slope_prior_std: float = 0.015,
    damping: float = 0.98,
) -> DataFrame:
    """Forecast each series' rate for the ``horizon`` years after ``last_year``, using only data up to that year.

    The trend is fitted by weighted least squares, with weights multiplied by ``decay`` for each year back in time.
    Noisy slopes are shrunk toward the cause's mean slope over all countries, with prior standard deviation
    ``slope_prior_std``. After the series' last observed year, the slope is multiplied by ``damping`` each year,
    which bounds the extrapolation of stale series.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    history = (
        _compute_log_rates(deaths, population)
        .filter(col("year") <= last_year)
        .withColumn(
            "own_last_year", F.max("year").over(Window.partitionBy(*SERIES_KEY))
        )
        .selectExpr(
            "*",
            "year - own_last_year AS x",
            "log_rate AS y",
            f"POWER({decay}, -x) AS weight",
        )
    )
    moments = {"x": "x", "y": "y", "xx": "x * x", "xy": "x * y", "yy": "y * y"}
    trend_fits = checkpoint(
        history.groupBy(*SERIES_KEY, "own_last_year")
        .agg(
            expr("COUNT(*) AS years"),
            expr("SUM(weight) / MAX(weight) AS effective_years"),
            expr("MAX_BY(rate, year) AS last_rate"),
            *(
                expr(f"SUM(weight * {term}) / SUM(weight) AS mean_{name}")
                for name, term in moments.items()
            ),
        )
        .filter(col("years") >= min_years)
        .selectExpr(
            *SERIES_KEY,
            "own_last_year",
            "last_rate",
            "mean_x",
            "mean_y",
            "mean_xx - mean_x * mean_x AS spread_x",
            "(mean_xy - mean_x * mean_y) / spread_x AS slope",
            "GREATEST((mean_yy - mean_y * mean_y) / spread_x - slope * slope, 0) / effective_years AS slope_variance",
        )
    )
    # Add two zero-slope pseudo-observations so the prior does not overfit a cause that few countries report.
    priors = trend_fits.groupBy("cause").agg(
        expr("SUM(slope) / (COUNT(*) + 2) AS prior")
    )
    slope_weight_sql = (
        f"{slope_prior_std**2}D / ({slope_prior_std**2}D + slope_variance)"
    )
    damped_years_sql = (
        f"{damping / (1 - damping)}D * (1 - POWER({damping}, year - own_last_year))"
    )
    log_forecast_sql = f"mean_y + (prior + {slope_weight_sql} * (slope - prior)) * ({damped_years_sql} - mean_x)"
    return (
        null_safe_join(trend_fits, priors, ["cause"])
        .withColumn(
            "year", expr(f"EXPLODE(SEQUENCE({last_year + 1}, {last_year + horizon}))")
        )
        .selectExpr(
            *SERIES_KEY,
            "year",
            "last_rate",
            f"EXP({log_forecast_sql}) AS forecast_rate",
        )
    )


def run_death_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each cause's death rate for the five years after the report period."""
    tables = TableFolder(spark, data_dir)
    return death_rate_forecast(tables.read("deaths_icd10"), tables.read("population"))


def forecast_backtest(
    deaths: DataFrame, population: DataFrame, last_year: int = REPORT_YEARS[-1]
) -> DataFrame:
    """Backtest :func:`death_rate_forecast` against the rates observed after ``last_year``.

    Returns the mean absolute error of the log rate per cause and ``years_ahead``, for the forecast and for a naive
    baseline that carries the last rate forward. A ``relative_error`` below 1 means the forecast beats the baseline,
    and a positive ``bias`` means it overestimates.
    """
    return (
        death_rate_forecast(deaths, population, last_year)
        .join(
            _compute_log_rates(deaths, population).filter(col("year") > last_year),
            [*SERIES_KEY, "year"],
        )
        .groupBy("cause", (col("year") - last_year).alias("years_ahead"))
        .agg(
            expr("COUNT(*) AS series"),
            expr("AVG(LN(forecast_rate) - log_rate) AS bias"),
            expr("AVG(ABS(LN(forecast_rate) - log_rate)) AS forecast_error"),
            expr("AVG(ABS(LN(last_rate) - log_rate)) AS last_rate_error"),
        )
        .withColumn("relative_error", try_divide("forecast_error", "last_rate_error"))
    )


def run_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the forecasts against later observations, by cause and years ahead."""
    tables = TableFolder(spark, data_dir)
    return forecast_backtest(tables.read("deaths_icd10"), tables.read("population"))
