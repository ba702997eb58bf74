"""Tests for properties common to all jobs."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from ratebook.catalog import discover_jobs, load_sql_statements
from ratebook.errors import EmptySelectionError
from ratebook.plans.pipeline.prepare import prepare_join_inputs
from ratebook.plans.pipeline.selection import DEFAULT_SELECTION
from ratebook.sources.tables import TableFolder
from ratebook.workspace import get_shared_folder
from tests.compare import assert_same_rows, physical_plan, run_sql

JOBS = discover_jobs()
STATEMENTS = load_sql_statements()
JOBS_REJECTING_EMPTY_INPUT = {
    "prepare_cleaned_set",
    "prepare_all_countries",
    "aggregate_death_percentage",
}


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    if name in JOBS_REJECTING_EMPTY_INPUT:
        with pytest.raises(EmptySelectionError):
            JOBS[name](spark, empty_dir)
    elif name in STATEMENTS:
        assert_same_rows(
            JOBS[name](spark, empty_dir), run_sql(empty_dir, STATEMENTS[name])
        )
    else:
        expected = [(None, None, 0, 0, 0)] if name == "approx_distinct_series" else []
        assert_same_rows(JOBS[name](spark, empty_dir), expected)


def test_readme_lists_every_job_with_its_docstring():
    readme = (Path(__file__).parents[1] / "README.md").read_text()

    assert [
        name
        for name, job in JOBS.items()
        if f"| `{name}` | {job.__doc__} |" not in readme
    ] == []


def test_job_on_totals_prunes_age_band_columns(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    read_schemas = " ".join(
        re.findall(
            r"ReadSchema: (.*)", physical_plan(JOBS["excess_deaths"](spark, sample_dir))
        )
    )

    assert set(re.findall(r"(?:deaths|pop)[0-9]+", read_schemas)) == {"deaths1", "pop1"}


def test_selection_filters_are_pushed_down_to_every_scan(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    join_inputs = prepare_join_inputs(
        DEFAULT_SELECTION.narrow(TableFolder(spark, sample_dir).sources())
    )

    pushed_filters = [
        filters
        for df in join_inputs
        for filters in re.findall(r"PushedFilters: (.*)", physical_plan(df))
    ]

    assert len(pushed_filters) == 6 and all(
        "EqualTo(country,5020)" in filters for filters in pushed_filters
    )
    assert (
        sum(
            "In(year, [2010,2011,2012,2013,2014,2015])" in filters
            for filters in pushed_filters
        )
        == 5
    )


def test_estimates_are_joined_before_unpivot(spark, awkward_dir, written):
    JOBS["final_cause_estimates"](spark, awkward_dir)

    after_unpivot, before_unpivot = physical_plan(written[-1]).split("Generate stack")

    assert (
        "Join" not in after_unpivot
        and "Exchange" not in after_unpivot
        and before_unpivot.count("Join") == 1
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
