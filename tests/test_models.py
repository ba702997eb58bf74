"""Check fitted and approximate results against reference computations, optimality conditions and holdout years."""

import itertools

import numpy as np
import pandas as pd
import pytest

from ratebook.catalog import discover_jobs
from ratebook.errors import ConvergenceError
from ratebook.functions.ages import first_age
from ratebook.layout import RECORD_KEY
from ratebook.plans.models.cohorts import age_period_cohort_model
from ratebook.plans.models.trends import death_rate_forecast
from ratebook.plans.summaries.inventory import audit_sample
from ratebook.plans.summaries.quantiles import approx_percentage_quantiles
from ratebook.sources.tables import TableFolder
from tests.compare import assert_same_rows, query
from tests.tables import deaths_row, population_row, write_tables

SERIES_KEYS = ["country", "sex", "cause"]
LETTER_CAUSE_FILTER = "icd_code = 10 AND country IS NOT NULL AND cause <> 'AAA' AND regexp_matches(cause, '^[A-Z]')"


def _run_job(spark, name: str, data_dir: str) -> pd.DataFrame:
    return discover_jobs()[name](spark, data_dir).toArrow().to_pandas()


def test_raking_matches_twenty_iterations_of_dense_reference(spark, data_dir):
    cells = query(
        data_dir,
        """SELECT r.*, n.deaths AS national FROM place_totals r JOIN place_totals n USING (country, year, sex, cause)
        WHERE r.admin1 IS NOT NULL AND n.admin1 IS NULL AND cause <> 'AAA' AND r.deaths > 0 AND n.deaths > 0""",
    )
    expected = []
    for key, group in cells.groupby(["country", "year", "sex"]):
        table = group.pivot(index="admin1", columns="cause", values="deaths").astype(
            float
        )
        cause_targets = group.groupby("cause")["national"].max()
        region_targets = table.sum(axis=1) / table.sum().sum() * cause_targets.sum()
        fitted = table.to_numpy()
        for _ in range(20):
            fitted *= (region_targets.to_numpy() / np.nansum(fitted, axis=1))[:, None]
            fitted *= cause_targets.to_numpy() / np.nansum(fitted, axis=0)
        table = pd.DataFrame(fitted, table.index, table.columns)
        expected += [
            (*key, c.admin1, c.cause, c.deaths, table.at[c.admin1, c.cause])
            for c in group.itertuples()
        ]

    assert expected
    assert_same_rows(discover_jobs()["rake_regional_deaths"](spark, data_dir), expected)


def test_break_year_matches_brute_force_piecewise_regression(spark, data_dir):
    rates = query(
        data_dir,
        "SELECT *, ln(deaths / residents) AS y FROM national_totals WHERE deaths > 0",
    )
    expected = []
    for key, series in rates.sort_values("year").groupby(SERIES_KEYS):
        if len(series) < 10:
            continue
        fits = []
        for knot in series["year"].iloc[3:-3]:
            x = series["year"].to_numpy() - knot
            design = np.column_stack(
                [np.ones(len(x)), np.minimum(x, 0), np.maximum(x, 0)]
            )
            coefficients, (sse,), *_ = np.linalg.lstsq(design, series["y"])
            fits.append((sse, knot, *np.exp(coefficients[1:])))
        expected.append(
            (
                *key,
                len(series),
                *next(fit[1:] for fit in fits if fit[0] <= min(fits)[0] + 1e-9),
            )
        )

    assert expected
    assert_same_rows(discover_jobs()["trend_break_year"](spark, data_dir), expected)


def test_break_year_is_earliest_candidate_for_log_linear_series(spark, tmp_path):
    years = [str(year) for year in range(2000, 2012)]
    deaths = [deaths_row(str(2**step), year=year) for step, year in enumerate(years)]
    folder = write_tables(
        tmp_path,
        deaths_icd10=deaths,
        population=[population_row(year=year) for year in years],
    )

    assert_same_rows(
        discover_jobs()["trend_break_year"](spark, folder),
        [("5020", "1", "A000", 12, 2003, 2.0, 2.0)],
    )


def test_ageing_curves_satisfy_likelihood_equations(spark, data_dir):
    bands = query(
        data_dir,
        """SELECT country, sex, cause, 5 * band - 27.5::DOUBLE AS age, sum(deaths)::DOUBLE d, sum(residents)::DOUBLE p
        FROM national_causes WHERE band BETWEEN 12 AND 22 AND deaths IS NOT NULL AND residents > 0
        GROUP BY country, sex, cause, band
        QUALIFY count(*) FILTER (d > 0) OVER (PARTITION BY country, sex, cause) >= 3""",
    )
    cells = bands.merge(
        _run_job(spark, "ageing_curve_fit", data_dir),
        "outer",
        SERIES_KEYS,
        validate="many_to_one",
    )
    fitted = (
        cells["p"] * cells["rate_at_60"] * cells["yearly_factor"] ** (cells["age"] - 60)
    )
    groups = cells.assign(
        f=fitted, f_age=fitted * cells["age"], d_age=cells["d"] * cells["age"]
    ).groupby(SERIES_KEYS)

    assert len(cells) and not cells.isna().any(axis=None)
    assert (groups["deaths"].max() == groups["d"].sum()).all()
    assert np.allclose(
        groups[["f", "f_age"]].sum(), groups[["d", "d_age"]].sum(), rtol=1e-11, atol=0
    )


def test_factor_model_is_optimal_rank_one_approximation(spark, data_dir):
    observed = query(
        data_dir,
        """SELECT * FROM (
            SELECT country, sex, year, band, deaths / residents AS rate FROM national_all_causes
            WHERE band BETWEEN 12 AND 22 AND deaths > 0 AND residents > 0
            QUALIFY count(*) OVER (PARTITION BY country, sex, year) = 11
        ) QUALIFY count(*) OVER (PARTITION BY country, sex) >= 55""",
    )
    cells = observed.merge(
        _run_job(spark, "age_year_factor_model", data_dir),
        "outer",
        validate="one_to_one",
    )

    assert len(cells) and (cells["rate"] == cells["observed_rate"]).all()
    for _, group in cells.groupby(["country", "sex"]):
        actual, fitted = (
            np.log(group.pivot(index="year", columns="band", values=v))
            for v in ("rate", "fitted_rate")
        )
        min_sse = np.linalg.eigvalsh(actual.cov(ddof=0) * len(actual))[:-1].sum()
        assert np.linalg.matrix_rank(fitted - fitted.mean(), tol=1e-9) <= 1
        assert ((actual - fitted) ** 2).sum().sum() == pytest.approx(min_sse)


def test_count_rate_model_matches_iterative_proportional_fitting(spark, data_dir):
    cells = query(
        data_dir,
        """SELECT *, sex || band AS age FROM national_all_causes
        WHERE band BETWEEN 7 AND 22 AND deaths IS NOT NULL AND residents > 0
        QUALIFY sum(deaths) OVER (PARTITION BY country, year, sex) > 0""",
    )
    fitted = cells["residents"].to_numpy(float)
    observed = cells["deaths"].to_numpy(float)
    for levels in [
        pd.factorize(cells[factor])[0] for factor in ("country", "year", "age")
    ] * 2_000:
        fitted *= (np.bincount(levels, observed) / np.bincount(levels, fitted))[levels]
    expected = (
        cells.assign(fitted=fitted)
        .groupby(["country", "year", "sex"])[["deaths", "fitted"]]
        .sum()
        .reset_index()
    )

    expected_rows = list(expected.itertuples(index=False, name=None))
    assert_same_rows(
        discover_jobs()["count_rate_model"](spark, data_dir),
        expected_rows,
        tolerance=1e-7,
    )


def test_count_rate_model_handles_zero_death_bands_and_disconnected_countries(
    spark, tmp_path
):
    reports = [
        {"country": "1", "year": "2000"},
        {"country": "1", "year": "2001"},
        {"country": "2", "year": "1950"},
    ]
    deaths = [
        deaths_row(str(count), cause="AAA", deaths7="0", **key)
        for count, key in enumerate(reports, 1)
    ]
    folder = write_tables(
        tmp_path,
        deaths_icd9=deaths,
        population=[population_row(**key) for key in reports],
    )

    result = _run_job(spark, "count_rate_model", folder)

    assert sorted(result["observed"]) == [15, 30, 45] and np.allclose(
        result["expected"], result["observed"]
    )


def test_forecast_beats_naive_baseline_on_holdout_years(spark, sample_dir):
    tables = TableFolder(spark, sample_dir)
    deaths = tables.read("deaths_icd10")
    population = tables.read("population")
    forecast = death_rate_forecast(deaths, population).toArrow()
    actuals = query(
        sample_dir,
        "SELECT *, 100000 * deaths / residents AS rate FROM national_totals WHERE deaths > 0",
    )

    holdout = forecast.to_pandas().merge(actuals)
    mae, naive_mae = (
        np.abs(np.log(holdout[name] / holdout["rate"])).mean()
        for name in ("forecast_rate", "last_rate")
    )
    assert len(holdout) > 1_000 and mae < 0.95 * naive_mae
    assert_same_rows(
        death_rate_forecast(
            deaths.where("year <= '2015'"), population.where("year <= '2015'")
        ),
        forecast,
    )


def test_forecast_returns_finite_rates_for_all_series_with_enough_history(
    spark, data_dir
):
    expected = query(
        data_dir,
        """SELECT country, sex, cause, unnest(range(2016, 2021)), arg_max(100000 * deaths / residents, year)
        FROM national_totals WHERE deaths > 0 AND year <= 2015 GROUP BY country, sex, cause HAVING count(*) >= 8""",
    )
    forecast = discover_jobs()["death_rate_forecast"](spark, data_dir).toArrow()

    assert_same_rows(
        forecast.drop_columns("forecast_rate"),
        list(expected.itertuples(index=False, name=None)),
    )
    assert np.isfinite(np.log(forecast["forecast_rate"].to_numpy())).all()


def test_forecast_extrapolates_damped_trend_for_stale_series(spark, tmp_path):
    deaths_by_year = {str(1950 + n): str(1_000 * 2**n) for n in range(8)}
    deaths = [deaths_row(count, year=year) for year, count in deaths_by_year.items()]
    population = [population_row("100000", year=year) for year in deaths_by_year]
    tables = TableFolder(
        spark, write_tables(tmp_path, deaths_icd10=deaths, population=population)
    )

    forecast = death_rate_forecast(
        tables.read("deaths_icd10"), tables.read("population"), damping=0.9
    )

    doublings = {
        year: sum(0.9**n for n in range(1, year - 1957 + 1))
        for year in range(2016, 2021)
    }
    assert_same_rows(
        forecast.select("year", "forecast_rate"),
        [(y, 128_000 * 2**n) for y, n in doublings.items()],
    )


def test_cohort_model_raises_when_not_converged(spark, sample_dir):
    tables = TableFolder(spark, sample_dir)

    with pytest.raises(ConvergenceError, match="in 1 steps"):
        age_period_cohort_model(
            tables.all_deaths(), tables.read("population"), max_steps=1
        )


def test_cohort_model_recovers_synthetic_effects(spark, tmp_path):
    def simulate(period: int, age: int) -> str:
        effects = (1.3 if period == 1990 else 1) * (1.5 if period - age == 1940 else 1)
        return str(round(1e5 * 1.08**age * 0.98 ** (period - 1990) * effects))

    years = range(1970, 2015)
    cells = [
        {
            f"deaths{band}": simulate(year - year % 5, first_age(band))
            for band in range(7, 23)
        }
        for year in years
    ]
    deaths = [
        deaths_row(cause="AAA", year=str(year), **counts)
        for year, counts in zip(years, cells)
    ]
    population = [population_row("1000000000", year=str(year)) for year in years]

    fit = _run_job(
        spark,
        "age_period_cohort_model",
        write_tables(tmp_path, deaths_icd9=deaths, population=population),
    )

    period_factors = fit.groupby("period_from")["period_factor"].max()
    cohort_factors = fit.groupby("birth_cohort")["cohort_factor"].max()
    assert period_factors[1990] / np.sqrt(
        period_factors[1985] * period_factors[1995]
    ) == pytest.approx(1.3, rel=1e-4)
    assert cohort_factors[1940] / np.sqrt(
        cohort_factors[1935] * cohort_factors[1945]
    ) == pytest.approx(1.5, rel=1e-4)
    assert np.allclose(fit["yearly_drift"], 0.98, atol=1e-3)
    assert np.allclose(
        fit["fitted_rate"], fit["deaths"] / fit["population"], rtol=1e-4, atol=0
    )


def test_cohort_model_reproduces_total_deaths_per_period(spark, data_dir):
    fit = _run_job(spark, "age_period_cohort_model", data_dir).eval(
        "fitted = fitted_rate * population"
    )

    totals = fit.groupby(["country", "sex", "period_from"])[["fitted", "deaths"]].sum()
    assert len(totals) and np.allclose(
        totals["fitted"], totals["deaths"], rtol=1e-3, atol=0.1
    )


def test_injected_anomalies_score_highest_regardless_of_population_size(
    spark, tmp_path
):
    rng = np.random.default_rng(6)
    deaths = []
    population = []
    for country, year in itertools.product(range(20), ("2010", "2011", "2012")):
        residents = 10 ** (6 - country % 3)
        population.append(
            population_row(str(residents), country=str(country), year=year)
        )
        for cause, base_rate in (("A00", 1), ("C50", 5), ("I21", 9), ("R99", 1)):
            means = (
                residents
                * base_rate
                * 1e-5
                * 1.25 ** np.arange(24)
                * rng.lognormal(0, 0.1)
            )
            if year == "2011":
                means = {
                    0: means[::-1],
                    3: means * 10,
                    6: means * (1, 8)[cause == "R99"] / 1.4,
                }.get(country, means)
            counts = rng.poisson(means)
            cells = {
                f"deaths{band}": str(count)
                for band, count in enumerate([counts.sum(), *counts], 1)
            }
            deaths.append(
                deaths_row(country=str(country), year=year, cause=cause, **cells)
            )

    scores = _run_job(
        spark,
        "anomalous_reports",
        write_tables(tmp_path, deaths_icd10=deaths, population=population),
    )

    top3 = scores.nlargest(3, "anomaly_score").set_index("country")
    assert (
        len(scores) == 60
        and set(top3.index) == {"0", "3", "6"}
        and set(top3["year"]) == {2011}
    )
    assert (
        top3.at["3", "strongest_signal"].startswith("rate")
        and top3.at["6", "strongest_signal"] == "cause R"
    )
    assert scores["anomaly_score"].median() < 1.5


def test_anomaly_scores_are_finite_and_unique_per_country_year(spark, data_dir):
    scores = _run_job(spark, "anomalous_reports", data_dir)

    assert len(scores) and not scores.duplicated(["country", "year"]).any()
    assert np.isfinite(scores["anomaly_score"]).all()


def _reference_cause_profiles(data_dir: str, keys: list[str]) -> pd.DataFrame:
    select = f"SELECT {', '.join(keys)}, cause[1] AS letter, sum(counts[1])::DOUBLE AS deaths FROM death_rows"
    totals = query(
        data_dir, f"{select} WHERE {LETTER_CAUSE_FILTER} AND counts[1] > 0 GROUP BY ALL"
    ).dropna()
    return totals.pivot(index=keys, columns="letter", values="deaths").fillna(0)


def test_similar_countries_match_brute_force_nearest_neighbours(spark, data_dir):
    profiles = _reference_cause_profiles(data_dir, ["country"])
    unit_vectors = profiles.div(np.linalg.norm(profiles, axis=1), axis=0)
    similarities = unit_vectors @ unit_vectors.T

    peers = _run_job(spark, "similar_countries", data_dir).sort_values(
        ["country", "peer_rank"]
    )

    assert list(peers["peer_rank"]) == [1, 2, 3, 4, 5] * len(profiles)
    assert peers.groupby("country")["similarity"].is_monotonic_decreasing.all()
    assert np.allclose(
        peers["similarity"],
        [similarities.at[row.country, row.peer] for row in peers.itertuples()],
    )
    top5_cutoff = similarities.apply(lambda column: column.nlargest(6).min())
    assert (
        peers["similarity"] >= peers["country"].map(top5_cutoff) - 1e-6
    ).mean() >= 0.95


def test_clusters_converge_with_low_inertia(spark, data_dir):
    profiles = _reference_cause_profiles(data_dir, ["country", "calendar_year"])
    totals = profiles.sum(axis=1)[lambda total: total >= 100]
    shares = profiles.loc[totals.index].div(totals, axis=0).to_numpy()

    result = _run_job(spark, "cause_profile_clusters", data_dir).sort_values(
        ["country", "year"]
    )

    assert list(result["deaths"]) == list(totals) and set(result["cluster"]) == set(
        range(5)
    )
    centroids = np.array(
        [shares[result["cluster"] == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(shares[:, None] - centroids, axis=2)
    assert np.allclose(
        result["distance"],
        distances[range(len(shares)), result["cluster"]],
        rtol=1e-9,
        atol=1e-12,
    )
    assert (result["distance"] <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (result["distance"] ** 2).sum() <= 0.8 * shares.var(axis=0).sum() * len(
        shares
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = query(
        data_dir,
        """SELECT icd_code, calendar_year AS year, count(*) AS row_count, count(DISTINCT cause) AS cause,
            count(DISTINCT [country, admin1, subdiv, sex, cause]) AS series
        FROM death_rows WHERE calendar_year IS NOT NULL AND cause IS NOT NULL
        GROUP BY ROLLUP (icd_code, calendar_year)""",
    )
    merged = exact.merge(
        _run_job(spark, "approx_distinct_series", data_dir),
        "outer",
        validate="one_to_one",
    )

    assert len(merged) == len(exact)
    for name in ("series", "cause"):
        assert (
            abs(merged[f"{name}_estimate"] - merged[name])
            <= np.maximum(0.05 * merged[name], 2)
        ).all()


@pytest.mark.parametrize("rank_error", [0.005, 1e-9])
def test_approx_quantiles_are_within_rank_error(spark, data_dir, rank_error):
    exact = query(
        data_dir,
        """SELECT d.calendar_year AS year, sex, band, list(100 * deaths / residents) AS percentages
        FROM death_cells AS d JOIN population_cells USING (country, year, sex, band)
        WHERE icd_code = 10 AND cause <> 'AAA' AND d.calendar_year IS NOT NULL AND band BETWEEN 2 AND 25
            AND deaths > 0 AND residents > 0
        GROUP BY ALL""",
    )
    tables = TableFolder(spark, data_dir)
    result = approx_percentage_quantiles(
        tables.read("deaths_icd10"), tables.read("population"), rank_error
    )

    merged = exact.merge(result.toArrow().to_pandas(), "outer", validate="one_to_one")
    assert len(merged) == len(exact)
    for row in merged.itertuples():
        assert row.value_count == len(row.percentages)
        for level, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low, high = np.quantile(
                row.percentages,
                [level - rank_error, level + rank_error],
                method="inverted_cdf",
            )
            assert low <= value <= high


def test_audit_sample_is_uniform_weighted_and_invariant_to_order_and_duplicates(
    spark, data_dir
):
    records = query(
        data_dir,
        f"""SELECT *, count(*) OVER (PARTITION BY country) AS records, records / least(20, records) AS weight
        FROM (SELECT DISTINCT {", ".join(RECORD_KEY)} FROM deaths_icd10 WHERE country IS NOT NULL)""",
    )
    deaths = TableFolder(spark, data_dir).read("deaths_icd10")
    sample = audit_sample(deaths).toArrow()

    sampled = sample.to_pandas().merge(records, validate="one_to_one")
    assert len(sampled) == len(sample)
    assert (
        sampled.groupby("country")
        .size()
        .equals(records.groupby("country").size().clip(upper=20))
    )
    for column in ("year", "sex"):
        expected = (1 / records["weight"]).groupby(records[column]).sum()
        assert (
            sampled.groupby(column).size().sub(expected, fill_value=0).abs()
            <= 5 * np.sqrt(expected) + 5
        ).all()
    assert_same_rows(
        audit_sample(deaths.union(deaths.where("sex = '1'")).repartition(3)), sample
    )


def test_approx_quantiles_are_within_rank_error_when_both_join_sides_are_skewed(
    spark, tmp_path
):
    rng = np.random.default_rng(10)
    # 2010 has enough population rows for adjacent values to be merged; 2011 has too few to trigger merging.
    sizes = {"2010": (300, 1_500), "2011": (4_000, 5)}
    cells = {
        year: (rng.integers(1, 90, d), rng.integers(100, 10**6, p))
        for year, (d, p) in sizes.items()
    }
    folder = write_tables(
        tmp_path,
        deaths_icd10=[
            deaths_row(None, year=year, deaths9=str(n))
            for year, (deaths, _) in cells.items()
            for n in deaths
        ],
        population=[
            population_row(None, year=year, pop9=str(n))
            for year, (_, pops) in cells.items()
            for n in pops
        ],
    )

    result = _run_job(spark, "approx_percentage_quantiles", folder)

    assert sorted(result["year"]) == [2010, 2011]
    for row in result.itertuples():
        deaths, pops = cells[str(row.year)]
        percentages = np.divide.outer(100 * deaths, pops)
        assert row.value_count == percentages.size
        for level, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low, high = np.quantile(
                percentages, [level - 0.003, level + 0.003], method="inverted_cdf"
            )
            assert low <= value <= high


def test_backtest_reports_forecast_errors(spark, data_dir):
    actuals = query(
        data_dir,
        "SELECT *, 100000 * deaths / residents AS rate FROM national_totals WHERE deaths > 0",
    )
    holdout = (
        _run_job(spark, "death_rate_forecast", data_dir)
        .merge(actuals)
        .eval("years_ahead = year - 2015")
    )
    errors = holdout.eval("bias = log(forecast_rate / rate)").eval(
        "last_rate_error = abs(log(last_rate / rate))"
    )
    groups = errors.eval("forecast_error = abs(bias)").groupby(["cause", "years_ahead"])

    scores = _run_job(spark, "forecast_backtest", data_dir).sort_values(
        ["cause", "years_ahead"]
    )

    metrics = ["bias", "forecast_error", "last_rate_error"]
    assert len(scores) and list(scores["series"]) == list(groups.size())
    assert np.allclose(scores[metrics], groups[metrics].mean())


def test_comparability_pools_countries_at_their_own_icd_transition_years(
    spark, tmp_path
):
    def make_rows(*records: tuple[str, int, str, str]) -> list[dict]:
        return [
            deaths_row(count, country=country, year=str(year), cause=c)
            for country, year, c, count in records
        ]

    codes = [(9, "B01", ["A00", "A01"]), (10, "A00", None), (10, "A01", None)]
    folder = write_tables(
        tmp_path,
        cause_codes=[
            dict(zip(("icd_code", "code", "next_codes"), code)) for code in codes
        ],
        deaths_icd9=make_rows(
            ("1", 1998, "B01", "10"), ("1", 1999, "B01", "99"), ("2", 2003, "B01", "30")
        )
        + make_rows(("gap", 1990, "B01", "99"), (None, 1998, "B01", "99")),
        deaths_icd10=make_rows(
            ("1", 1999, "A000", "8"), ("1", 1999, "A01", "7"), ("1", 2000, "A00", "99")
        )
        + make_rows(
            ("2", 2004, "A01", "35"),
            ("2", 2004, "A01", "x"),
            ("gap", 1999, "A00", "9"),
            (None, 1999, "A00", "9"),
        ),
    )

    assert_same_rows(
        discover_jobs()["revision_comparability"](spark, folder),
        [(9, "B01", 10, 2, 40, 50, 1.25)],
    )
