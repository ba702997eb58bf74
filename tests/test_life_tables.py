"""Tests for life expectancy decomposition by cause and age, against reference life tables computed forward from birth."""

import numpy as np
import pytest

from ratebook.functions.ages import ABRIDGED_GROUPS
from ratebook.plans.rates.life_tables import (
    run_life_expectancy_change_by_age,
    run_life_expectancy_gain_by_cause,
)
from tests.compare import query
from tests.tables import deaths_row, population_row, write_tables

AGE_BAND_WIDTHS = [1, 4, *[5] * 16]


def _reference_life_expectancy(rates) -> float:
    survivors, person_years = 1.0, 0.0
    for rate, width in zip(rates, AGE_BAND_WIDTHS):
        person_years += survivors * (-np.expm1(-rate * width) / rate if rate else width)
        survivors *= np.exp(-rate * width)
    return person_years + survivors / rates[-1] if rates[-1] else np.nan


def test_gain_matches_cause_deleted_life_table(spark, data_dir):
    rates = query(
        data_dir,
        """SELECT country, year, sex, cause, list(deaths / residents ORDER BY age_from) AS rates
        FROM complete_groups GROUP BY ALL""",
    )
    all_cause_rates = rates[
        (rates["cause"] == "AAA") & (rates["rates"].str[-1] > 0)
    ].drop(columns="cause")
    cause_rates = rates[rates["cause"] != "AAA"].merge(
        all_cause_rates.rename(columns={"rates": "overall"})
    )

    merged = cause_rates.merge(
        run_life_expectancy_gain_by_cause(spark, data_dir).toArrow().to_pandas(),
        "outer",
    )

    assert len(merged) == len(cause_rates) > 0
    cause_deleted = [
        _reference_life_expectancy(np.maximum(row.overall - row.rates, 0))
        for row in merged.itertuples()
    ]
    assert np.allclose(
        merged["life_expectancy"],
        merged["overall"].map(_reference_life_expectancy),
        rtol=1e-10,
    )
    assert np.allclose(
        merged["years_gained"],
        cause_deleted - merged["life_expectancy"],
        rtol=1e-9,
        atol=1e-9,
        equal_nan=True,
    )


def test_change_by_age_matches_stepwise_replacement_from_oldest_group(spark, tmp_path):
    deaths_before, deaths_after = np.random.default_rng(9).integers(
        1, 60, size=(2, len(ABRIDGED_GROUPS))
    )
    deaths_after[5] = deaths_before[5]

    def to_band_columns(prefix: str, values) -> dict:
        return {
            f"{prefix}{bands[0]}": str(value)
            for bands, value in zip(ABRIDGED_GROUPS.values(), values)
        }

    reports = [
        ("1", "2010", deaths_before),
        ("1", "2015", deaths_after),
        ("1", "2012", deaths_before),
        ("only-once", "2010", deaths_before),
    ]
    deaths = [
        deaths_row(
            None, cause="AAA", country=c, year=y, **to_band_columns("deaths", counts)
        )
        for c, y, counts in reports
    ]
    population = [
        population_row(None, country=c, year=y, **to_band_columns("pop", [2000] * 19))
        for c, y, _ in reports
    ]
    input_dir = write_tables(tmp_path, deaths_icd10=deaths * 2, population=population)

    rows = (
        run_life_expectancy_change_by_age(spark, input_dir)
        .orderBy("age_from")
        .collect()
    )

    expectancies = [
        _reference_life_expectancy(
            np.append(deaths_before[:i], deaths_after[i:]) / 2000
        )
        for i in range(len(deaths_before) + 1)
    ]
    assert [row.years_added for row in rows] == pytest.approx(
        -np.diff(expectancies), abs=1e-9
    )
    assert [row.total_change for row in rows] == pytest.approx(
        [expectancies[0] - expectancies[-1]] * len(rows)
    )
    assert rows[5].years_added == pytest.approx(0, abs=1e-9)
