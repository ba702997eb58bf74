"""Small test cases with expected results calculated by hand from each job's specification. All counts are synthetic."""

import itertools
import math

import pytest

from ratebook.catalog import discover_jobs
from ratebook.functions.ages import AGE_CATEGORIES
from tests.compare import assert_same_rows, physical_plan
from tests.tables import deaths_row, population_row, update_row, write_tables

KIDS, TEENS, YOUNG, ADULTS, ELDERS, OLD = AGE_CATEGORIES
AUSTRALIA = [{"country": "5020", "name": "Australia"}]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, *args: str, **tables: list[dict]):
        return discover_jobs()[name](
            spark, write_tables(tmp_path / "tables", **tables), *args
        )

    return run_job


def test_top_causes_fan_out_on_population_join_and_compute_share_of_all_causes(run):
    deaths = [deaths_row(None, cause=f"A{n:02}0", deaths8=str(n)) for n in range(1, 12)]
    deaths += [
        deaths_row(None, cause="A02", deaths9="2.0"),
        deaths_row(None, cause="AAA", deaths8="999"),
    ]
    deaths += [deaths_row(None, year="2009", deaths8="999")]
    population = [
        population_row(),
        population_row(admin1="901"),
        population_row(year="2009"),
    ]

    top_df = run(
        "top_causes_by_age",
        deaths_icd10=deaths,
        population=population,
        country_codes=AUSTRALIA,
    )

    # 1 + ... + 11 + 2 = 68 deaths, each joined to two population rows. 'A02' ties 'A02.0' for rank 10 and sorts first.
    expected = [(TEENS, 12 - n, f"A{n:02}.0", 2.0 * n, n / 68) for n in range(3, 12)]
    expected += [(TEENS, 10, "A02", 4.0, 2 / 68)]
    assert_same_rows(top_df.filter(top_df.age_group_category == TEENS), expected)
    assert tuple(
        top_df.filter(f"age_group_category = '{KIDS}' AND cause_rank = 1").first()
    )[2:] == ("A01.0", 0.0, None)
    assert "WindowGroupLimit" in physical_plan(top_df)


def test_trend_compares_with_previous_calendar_year_and_first_year(run):
    counts = [
        ("2010", "A00", "1"),
        ("2010", "B00", "3"),
        ("2011", "A00", "6"),
        ("2011", "B00", "x"),
    ]
    counts += [("2013", "A00", "2")]
    deaths = [
        deaths_row(None, year=year, cause=cause, deaths8=count)
        for year, cause, count in counts
    ]
    population = [population_row("100", year=year) for year in ("2010", "2011", "2013")]

    trend_df = run(
        "death_trend_by_age",
        deaths_icd10=deaths,
        population=population,
        country_codes=AUSTRALIA,
    )

    expected = [
        (2010, 2, 2.0, None, 1.0),
        (2011, 2, 3.0, 1.5, 1.5),
        (2013, 1, 1.0, None, 0.5),
    ]
    assert_same_rows(
        trend_df.filter(trend_df.age_group_category == TEENS),
        [(TEENS, "1", *row) for row in expected],
    )


def test_years_are_joined_as_strings_and_grouped_as_numbers(run):
    deaths = [
        deaths_row(None, deaths8="3"),
        deaths_row(None, year="2010.0", deaths8="1e1", deaths9=" 2 "),
    ]
    deaths += [
        deaths_row(None, year="n.d.", deaths8="1"),
        deaths_row(country="unnamed"),
    ]
    population = [
        population_row("100"),
        population_row("25", year="2010.0"),
        population_row("0", year="n.d."),
    ]
    population += [population_row(country="unnamed")]

    df = run(
        "death_percentage_all_countries",
        deaths_icd9=deaths,
        population=population,
        country_codes=AUSTRALIA,
    )

    # (3 + 10 + 2) deaths in a population of (200 + 50).
    expected = [
        ("5020", 2010, "1", TEENS, "A00.0", 6.0),
        ("5020", None, "1", TEENS, "A00.0", None),
    ]
    assert_same_rows(df.filter(df.age_group_category == TEENS), expected)


def test_cube_counts_distinct_countries_with_positive_deaths(run):
    deaths = [
        deaths_row(None, deaths1="99", deaths2="1", deaths8="2", deaths26="99"),
        deaths_row(None, sex="2", deaths8="4"),
        deaths_row(None, country="1000", deaths2="0", deaths8="8"),
    ]

    cube_df = run("dashboard_cube", deaths_icd10=deaths)

    cells = {("1", KIDS): (1, 1), ("1", TEENS): (10, 2), ("2", TEENS): (4, 1)}
    cells |= {("1", None): (11, 2), ("2", None): (4, 1)}
    cells |= {(None, KIDS): (1, 1), (None, TEENS): (14, 2), (None, None): (15, 2)}
    group_keys = itertools.product([2010, None], cells, ["A00.0", None])
    assert_same_rows(
        cube_df,
        [(year, *cell, cause, *cells[cell]) for year, cell, cause in group_keys],
    )


def test_life_table_with_deaths_only_in_infancy_and_from_age_85(run):
    deaths = [deaths_row("0", cause="AAA", deaths2="10", deaths25="60")]

    life_table_df = run(
        "life_table", deaths_icd10=deaths, population=[population_row("100")]
    )

    # The hazard is 0.1 for one year, zero for 84 years, then 60 / 300, giving a life expectancy of five years at 85.
    survival = math.exp(-0.1)
    expected = [
        (0, 0.1, 1e5, (1 - survival) / 0.1 + 89 * survival),
        (1, 0.0, 1e5 * survival, 89.0),
        (85, 0.2, 1e5 * survival, 5.0),
    ]
    assert_same_rows(
        life_table_df.filter("age_from IN (0, 1, 85)").drop("country", "year", "sex"),
        expected,
    )


def test_ill_defined_deaths_are_redistributed_per_age_band(run):
    counts = {
        "A00": ("1", "5", None),
        "B00": ("3", "0", None),
        "R99": ("8", "2", "7"),
        "AAA": ("99", "99", "99"),
    }
    deaths = [
        deaths_row(None, cause=c, deaths8=d8, deaths9=d9, deaths10=d10)
        for c, (d8, d9, d10) in counts.items()
    ]

    redistributed_df = run("redistribute_ill_defined", deaths_icd10=deaths * 2)

    expected = [("A00", 6, 6 + 8 / 4 + 2), ("B00", 3, 3 + 8 * 3 / 4)]
    assert_same_rows(
        redistributed_df.select("cause", "reported_deaths", "adjusted_deaths"), expected
    )


def test_unknown_age_deaths_follow_global_age_distribution(run):
    deaths = [
        deaths_row(None, deaths2="1", deaths26="8"),
        deaths_row(None, country="1000", year="1999", deaths25="3"),
    ]
    deaths += [deaths_row(None, cause="B00", deaths26="50")]

    redistributed_df = run("redistribute_unknown_age", deaths_icd10=deaths).filter(
        "country = '5020'"
    )

    expected = [
        (KIDS, 1, 2.0),
        (OLD, 0, 6.0),
        *((category, 0, 0.0) for category in (TEENS, YOUNG, ADULTS, ELDERS)),
    ]
    assert_same_rows(redistributed_df.drop("country", "year", "sex"), expected)


def test_final_estimates_apply_adjustments_sequentially(spark, run, tmp_path):
    deaths = [
        deaths_row(None, cause="A00", deaths8="999"),
        deaths_row(None, cause="B00", deaths8="6"),
        deaths_row(None, cause="C00", deaths26="7"),
        deaths_row(None, cause="R99", deaths8="2", deaths10="2", deaths26="4"),
        deaths_row(None, cause="A00", list="103", deaths8="999"),
    ]
    correction = update_row(
        1, 0, fill=None, cause="A00", deaths8="1", deaths9="3", deaths26="4"
    )
    population = [
        population_row("100", year="2009"),
        population_row("500", year="2013"),
    ]
    population += [population_row(None, pop8="50")]
    inputs = {
        "deaths_icd10": deaths,
        "death_updates": [correction],
        "population": population,
    }

    estimates_df = run("final_cause_estimates", str(tmp_path / "out"), **inputs)

    # Redistributing unknown ages gives band counts of 2 and 6 for A00, and 4 and 4 for R99. Redistributing R99 then
    # increases band 8 by 4 / 8. The population of band 9 is linearly interpolated to 200.
    expected = [
        (TEENS, "A00", 4, 9.0, 250.0, 3_600.0),
        (TEENS, "B00", 6, 9.0, 250.0, 3_600.0),
    ]
    assert_same_rows(estimates_df, [("5020", 2010, "1", *row) for row in expected])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "unspread")),
        [("5020", 2010, "1", 7, 4.0)],
    )


def test_malformed_age_band_makes_disease_and_combined_risk_null(run):
    deaths = [deaths_row(cause="C50"), deaths_row("2", cause="I21")]
    deaths += [
        deaths_row(cause="C50", sex="2"),
        deaths_row("2", cause="I21", sex="2", deaths15="x"),
    ]

    risks_df = run(
        "premature_death_risk",
        deaths_icd10=deaths,
        population=[population_row("200", sex=s) for s in "12"],
    )

    # Forty years at a rate of 1 in 200 give a cumulative hazard of 0.2.
    cancer, circulatory, combined = (
        1 - math.exp(-hazard) for hazard in (0.2, 0.4, 0.6)
    )
    expected = [
        ("1", "cancer", 8, cancer, combined),
        ("1", "circulatory", 16, circulatory, combined),
    ]
    expected += [
        ("2", "cancer", 8, cancer, None),
        ("2", "circulatory", None, None, None),
    ]
    assert_same_rows(risks_df.drop("country", "year"), expected)


def test_comparability_ratio_ignores_secondary_lists_regional_rows_and_duplicates(run):
    codes = [
        {"icd_code": 9, "code": "B01", "next_codes": ["A00"]},
        {"icd_code": 10, "code": "A00"},
    ]
    icd10_rows = [
        deaths_row("100"),
        deaths_row("100"),
        deaths_row("100", list="103", cause="A00"),
        deaths_row(admin1="901"),
    ]
    icd9_rows = [deaths_row("100", year="2009", list="09B", cause="B01")]

    ratios_df = run(
        "revision_comparability",
        deaths_icd9=icd9_rows,
        deaths_icd10=icd10_rows,
        cause_codes=codes,
    )

    assert_same_rows(ratios_df, [(9, "B01", 10, 1, 100, 100, 1.0)])


def test_suppressed_counts_cannot_be_inferred_from_published_values(run):
    # Each combination of counts gets its own cause, so causes with identical published values form the full candidate
    # set for an attacker who knows the suppression rules. The combinations include 1 + 1, 4 + 4 and 1 + 5.
    true_counts = {
        f"cause {counts}": counts
        for counts in itertools.product([*range(8), 614], repeat=3)
    }
    deaths = [
        deaths_row(
            None,
            cause=cause,
            deaths2=str(kids),
            deaths8=str(teens),
            deaths10=str(young),
        )
        for cause, (kids, teens, young) in true_counts.items()
    ]

    rows = run("suppress_small_counts", deaths_icd10=deaths).collect()

    published = {(row.cause_code, row.age_group_category): row[5:] for row in rows}
    candidates_by_output = {}
    for cause, counts in true_counts.items():
        candidates_by_output.setdefault(
            tuple(published[cause, age] for age in (KIDS, TEENS, YOUNG)), []
        ).append(counts)
    for output, candidates in candidates_by_output.items():
        for (count, is_suppressed, total), values in zip(
            output, map(set, zip(*candidates))
        ):
            assert values == (
                {1, 2, 3, 4} if is_suppressed else {count}
            ) and count not in (1, 2, 3, 4)
            assert total == (sum(candidates[0]) if len(candidates) == 1 else None)
