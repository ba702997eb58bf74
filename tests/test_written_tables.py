"""Tests for the side outputs of jobs and their behaviour when rerun or interrupted."""

import re
from functools import partial

import pytest
from pyspark.sql.functions import col, expr, length

from ratebook.catalog import discover_jobs, load_sql_statements, prepend_shared_views
from ratebook.layout import COUNT_COLUMNS
from ratebook.operators.joins import Lookup
from ratebook.plans.adjustments import overlaps
from ratebook.plans.corrections import incremental
from ratebook.plans.corrections.incremental import IncrementalPercentages
from ratebook.plans.corrections.merge import merge_updates
from ratebook.sinks import overwrite_parquet
from ratebook.sources.tables import DEATHS_TABLES, TableFolder
from tests.compare import (
    assert_same_rows,
    assert_scalable_plan,
    physical_plan,
    query,
    run_sql,
)
from tests.tables import deaths_row, population_row, update_row, write_tables


def test_each_row_is_either_clean_and_typed_or_quarantined_unchanged(
    spark, awkward_dir, tmp_path
):
    discover_jobs()["quarantine_bad_rows"](spark, awkward_dir, str(tmp_path))

    clean_df = spark.read.parquet(str(tmp_path / "screened" / "outcome=clean")).drop(
        "reasons", "texts"
    )
    rejected_sql = f"SELECT icd_code, * EXCLUDE (icd_code, reasons, bad_columns) FROM '{tmp_path}/quarantine/*.parquet'"
    casts = ", ".join(f"{name}::BIGINT AS {name}" for name in ["year", *COUNT_COLUMNS])
    clean_sql = prepend_shared_views(
        f"SELECT * REPLACE ({casts}) FROM (FROM deaths EXCEPT ALL {rejected_sql})"
    )
    assert_same_rows(clean_df, run_sql(awkward_dir, clean_sql).select(clean_df.columns))
    assert query(awkward_dir, f"{rejected_sql} EXCEPT ALL FROM deaths").empty


def test_keeps_only_distinct_rows_of_selected_reports(spark, awkward_dir, tmp_path):
    discover_jobs()["resolve_overlapping_reports"](spark, awkward_dir, str(tmp_path))

    kept_df = spark.read.parquet(str(tmp_path / "kept"))
    expected_sql = f"""SELECT DISTINCT d.* FROM deaths AS d
        JOIN ({load_sql_statements()["resolve_overlapping_reports"]}) AS chosen USING (country, year, icd_code, list)
        WHERE [d.admin1, d.subdiv] IS NOT DISTINCT FROM [chosen.admin1, chosen.subdiv] AND cause IS NOT NULL"""
    assert_same_rows(
        kept_df,
        run_sql(awkward_dir, prepend_shared_views(expected_sql)).select(
            kept_df.columns
        ),
    )


def test_deduplication_materialises_and_shuffles_only_rows_with_duplicate_keys(
    spark, tmp_path, written
):
    rows = [deaths_row(cause=f"A{i:03}", sex=sex) for i in range(500) for sex in "12"]
    input_dir = write_tables(
        tmp_path / "tables",
        deaths_icd10=[*rows, *[deaths_row()] * 300, deaths_row(fill="2")],
    )

    reports_df = discover_jobs()["resolve_overlapping_reports"](spark, input_dir)

    assert_same_rows(reports_df.select("kept_rows", "dropped_rows"), [(1001, 300)])
    wide_dfs = [df for df in written if "deaths1" in df.columns]
    grouped_dfs = [
        df
        for df in wide_dfs
        if re.search("Aggregate|Exchange hashpartitioning", physical_plan(df))
    ]
    assert 2 <= sum(df.count() for df in grouped_dfs) < 50


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_rows_are_duplicates_only_if_all_columns_match(
    spark, tmp_path, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(overlaps, "key_hash", lambda keys: length("country"))
    # The malformed values are synthetic.
    variants = [deaths_row(im_deaths4=value) for value in (None, "", "-", "1", " 1")]
    national = [
        *variants,
        deaths_row(sex=None, fill=None),
        deaths_row(sex=""),
        deaths_row(cause="B01"),
    ]
    regional = [deaths_row(admin1="1"), deaths_row(subdiv="1")]
    input_dir = write_tables(
        tmp_path / "tables",
        deaths_icd10=[
            *national,
            *national[:-1],
            *regional,
            *[deaths_row(cause=None)] * 2,
        ],
        deaths_icd9=[deaths_row()] * 2,
    )

    reports_df = discover_jobs()["resolve_overlapping_reports"](
        spark, input_dir, str(tmp_path)
    )

    expected_counts = [(None, None, 8, 9), ("1", None, 1, 0), (None, "1", 1, 0)]
    assert_same_rows(
        reports_df.select("admin1", "subdiv", "kept_rows", "dropped_rows"),
        expected_counts,
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "kept")),
        [(*row.values(), 10) for row in national + regional],
    )


def test_merge_updates_is_idempotent(spark, awkward_dir):
    merged_df = discover_jobs()["merge_updates"](spark, awkward_dir)

    remerged_df = merge_updates(
        merged_df.drop("update_id"),
        TableFolder(spark, awkward_dir).read("death_updates"),
    )

    assert_same_rows(remerged_df, merged_df)


def test_loads_recompute_only_affected_rows_and_tolerate_stale_data_replays_and_failures(
    spark, tmp_path, monkeypatch
):
    years = ["2010", "2010.0", "2011", "2012"]
    input_dir = write_tables(
        tmp_path / "tables",
        deaths_icd10=[
            *(deaths_row(year=year) for year in years),
            deaths_row(cause="B01"),
        ],
        population=[population_row(year=year) for year in years],
        country_codes=[{"country": "5020"}],
        death_updates=[
            update_row(1, minute=9, fill="5", year="2010.0"),
            update_row(2, minute=9, change_type="delete", year="2011"),
            update_row(3, minute=0, fill="7", year="2011"),
        ],
    )
    tables = TableFolder(spark, input_dir)
    first_df, stale_df = (
        tables.read("death_updates").filter(condition)
        for condition in ("update_id < 3", "update_id = 3")
    )
    table = IncrementalPercentages(spark, tables.sources(), str(tmp_path / "out"))
    table.initialise()

    def count_by_year_and_percentage():
        return table.read().groupBy("year", "death_percentage").count()

    def fail_before_commit(df, path):
        if "replaced" in path:
            raise OSError("storage went away")
        return overwrite_parquet(df, path)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(incremental, "overwrite_parquet", fail_before_commit)
        table.apply(first_df)
    assert_same_rows(
        count_by_year_and_percentage(),
        [(2010, 1.0, 12), (2011, 1.0, 6), (2012, 1.0, 6)],
    )

    for load_df in (first_df, stale_df, stale_df):
        table.apply(load_df)

    assert_same_rows(
        count_by_year_and_percentage(), [(2010, 3.0, 6), (2010, 1.0, 6), (2012, 1.0, 6)]
    )
    recomputed_df = spark.read.parquet(str(tmp_path / "out" / "percentages")).filter(
        col("load") > 0
    )
    assert_same_rows(
        recomputed_df.select("load", "year", "cause_code").distinct(),
        [(1, 2010, "A00.0")],
    )


def test_load_with_many_countries_pushes_filters_down_to_every_scan(
    spark, tmp_path, written, settings
):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    keys = [
        {"country": str(country), "year": year}
        for country in range(1000, 1400)
        for year in ("2010", "2011")
    ]
    input_dir = write_tables(
        tmp_path / "tables",
        deaths_icd10=[deaths_row(**key) for key in keys],
        population=[population_row(**key) for key in [*keys, {"year": "2010.0"}]],
        country_codes=keys[::2],
        death_updates=[
            update_row(update_id, 0, fill="2", **key)
            for update_id, key in enumerate(keys[:600:2])
        ],
    )
    tables = TableFolder(spark, input_dir)
    table = IncrementalPercentages(spark, tables.sources(), str(tmp_path / "out"))

    table.apply(tables.read("death_updates"))

    pushed_filters = re.findall(
        r"(?:deaths_icd\d+|population)\.parquet\].*PushedFilters: (.*)",
        physical_plan(written[-1]),
    )
    assert len(pushed_filters) >= 5
    for scan_filters in pushed_filters:
        assert set(re.findall(r"\(year,([^)]*)", scan_filters)) == {"2010", "2010.0"}
        assert (
            max(re.findall(r"LessThanOrEqual\(country,([^)]*)", scan_filters)) == "1299"
        )
    assert_same_rows(
        table.read().groupBy("death_percentage").count(),
        [(1.0, 500 * 6), (2.0, 300 * 6)],
    )


def test_load_too_large_to_broadcast_prefilters_rows_before_shuffle(
    spark, tmp_path, monkeypatch, shuffled
):
    monkeypatch.setattr(incremental, "Lookup", partial(Lookup, broadcast_bytes=0))
    input_dir = write_tables(
        tmp_path / "tables",
        deaths_icd10=[deaths_row(cause=f"A{i:03}") for i in range(500)],
        population=[population_row()],
        country_codes=[{"country": "5020"}],
        death_updates=[
            update_row(1, 0, fill="2"),
            update_row(2, 0, "delete", cause="A001"),
        ],
    )
    tables = TableFolder(spark, input_dir)
    table = IncrementalPercentages(spark, tables.sources(), str(tmp_path / "out"))

    table.apply(tables.read("death_updates"))

    assert_same_rows(
        table.read().groupBy("death_percentage").count(), [(1.0, 498 * 6), (2.0, 6)]
    )
    assert 2 * 6 <= max(df.count() for df in shuffled) < 50


def test_loads_before_latest_snapshot_are_not_reread(
    spark, awkward_dir, tmp_path, written
):
    tables = TableFolder(spark, awkward_dir)
    table = IncrementalPercentages(
        spark, tables.sources(), str(tmp_path), snapshot_every=2
    )

    for remainder in range(3):
        written.clear()
        table.apply(tables.read("death_updates").filter(f"update_id % 3 = {remainder}"))

    input_files = " ".join(
        path
        for df in [*written, table.read()]
        for path in df.inputFiles()
        if "spellings" not in path
    )
    assert set(re.findall(r"load=(\d+)", input_files)) == {"2", "3"}
    expected = run_sql(
        awkward_dir, load_sql_statements()["incremental_percentage_refresh"]
    )
    assert_same_rows(table.read(), expected, tolerance=2e-7)


def test_refresh_scans_sources_once_for_initial_table_and_once_for_all_loads(
    spark, awkward_dir, written
):
    discover_jobs()["incremental_percentage_refresh"](spark, awkward_dir)

    def count_scans(table: str) -> int:
        return sum(
            any(f"{table}.parquet" in path for path in df.inputFiles())
            for df in written
        )

    assert [count_scans(table) for table in DEATHS_TABLES] == [2] * 4
    # Population needs one extra scan to list its distinct raw year strings.
    assert count_scans("population") == 3


def test_batched_loads_write_same_output_as_sequential_loads(
    spark, awkward_dir, tmp_path
):
    tables = TableFolder(spark, awkward_dir)
    even_df, empty_df, odd_df = (
        tables.read("death_updates").filter(f"update_id % 2 = {remainder}")
        for remainder in (0, 2, 1)
    )
    batched, sequential = (
        IncrementalPercentages(
            spark, tables.sources(), str(tmp_path / name), snapshot_every=3
        )
        for name in ("together", "singly")
    )

    batched.apply(even_df, empty_df, odd_df, even_df)
    for load_df in (even_df, empty_df, odd_df, even_df):
        sequential.apply(load_df)

    for subdir in ("corrections", "replaced", "percentages"):
        assert_same_rows(
            *(
                spark.read.parquet(f"{table.folder}/{subdir}")
                for table in (batched, sequential)
            )
        )
    expected = run_sql(
        awkward_dir, load_sql_statements()["incremental_percentage_refresh"]
    )
    assert_same_rows(batched.read(), expected, tolerance=2e-7)


def test_large_loads_join_materialised_candidates_instead_of_full_tables(
    spark, awkward_dir, monkeypatch, shuffled
):
    monkeypatch.setattr(incremental, "Lookup", partial(Lookup, broadcast_bytes=0))

    refreshed_df = discover_jobs()["incremental_percentage_refresh"](spark, awkward_dir)

    input_files = " ".join(path for df in shuffled for path in df.inputFiles())
    assert input_files and not re.search(
        r"deaths_icd\d+\.parquet|percentages/load=0", input_files
    )
    expected = run_sql(
        awkward_dir, load_sql_statements()["incremental_percentage_refresh"]
    )
    assert_same_rows(refreshed_df, expected, tolerance=2e-7)


def test_shared_scan_stays_within_codegen_limits_with_many_countries_and_years(
    spark, tmp_path
):
    keys = [{"country": str(1000 + i), "year": str(1950 + i)} for i in range(64)]
    deaths_df = TableFolder(
        spark, write_tables(tmp_path, deaths_icd10=[deaths_row(**key) for key in keys])
    ).all_deaths()
    years_df = deaths_df.withColumn("table_year", expr("INT(year)"))
    keys_df = years_df.selectExpr(
        "country", "table_year", "sex", "'A00.0' AS cause_code"
    )
    row_filter = incremental.AffectedRowFilter(
        [Lookup(keys_df, keys_df.columns)], years_df.select("year", "table_year")
    )

    candidates_df = row_filter.candidate_deaths(deaths_df)

    assert len(candidates_df.collect()) == len(keys)
    assert_scalable_plan(candidates_df)
