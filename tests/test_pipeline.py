"""Tests for preparation and aggregation: hand-computed results, input validation, reruns and the CLI."""

import codecs
import logging

import pyarrow.parquet as pq
import pytest

from ratebook import layout
from ratebook.cli import main
from ratebook.errors import (
    EmptySelectionError,
    MissingColumnError,
    MissingFileError,
    UnreadableTableError,
)
from ratebook.plans.pipeline import refresh
from ratebook.plans.pipeline.aggregate import (
    WAREHOUSE_SCHEMA,
    run_aggregate_death_percentage,
)
from ratebook.plans.pipeline.batch import BatchRun
from ratebook.plans.pipeline.prepare import (
    prepare,
    run_prepare_all_countries,
    run_prepare_cleaned_set,
)
from ratebook.plans.pipeline.selection import Selection
from ratebook.sinks import WarehouseTable
from ratebook.sources.csv_folder import read_release_folder
from ratebook.sources.tables import TableFolder
from tests.compare import assert_same_rows, physical_plan, to_tuples
from tests.tables import (
    arrow_table,
    csv_file,
    deaths_row,
    population_row,
    raw_archive_rows,
    release_files,
    write_tables,
    zip_file,
)


def _make_age_band_cells(prefix: str, csv_values: str) -> dict:
    return {
        f"{prefix}{band}": cell or None
        for band, cell in zip((1, 2, 3, 8, 22), csv_values.split(","))
    }


DEATHS = [
    deaths_row(None, cause="AAA", **_make_age_band_cells("deaths", "100,10,20,30,40")),
    deaths_row(
        None,
        cause="A000",
        im_deaths1="1",
        **_make_age_band_cells("deaths", "10,1,2,3,4"),
    ),
    deaths_row(None, cause="B01", **_make_age_band_cells("deaths", "6,,2,0,4")),
    deaths_row(
        None, cause="B01", list="103", **_make_age_band_cells("deaths", "4,1,1,1,1")
    ),
    deaths_row(None, cause=None, **_make_age_band_cells("deaths", "9,9,9,9,9")),
    deaths_row(
        None, cause="B01", year="2016", **_make_age_band_cells("deaths", "6,1,1,1,3")
    ),
    deaths_row(
        None,
        cause="1001",
        year="2011",
        sex="2",
        **_make_age_band_cells("deaths", "8,2,2,2,2"),
    ),
    deaths_row(
        None, cause="B01", country="4000", **_make_age_band_cells("deaths", "6,1,1,1,3")
    ),
]
POPULATION = [
    population_row(None, **_make_age_band_cells("pop", "1000,100,200,300,400")),
    population_row(
        None, year="2011", sex="2", **_make_age_band_cells("pop", "800,200,200,200,200")
    ),
    population_row(
        None,
        year="2011",
        sex="2",
        admin1="901",
        **_make_age_band_cells("pop", "80,20,20,20,20"),
    ),
    population_row(
        None, country="4000", **_make_age_band_cells("pop", "1000,100,200,300,400")
    ),
]
# The five 2010 deaths rows each join to one population row; the single 2011 row joins to two.
EXPECTED_CLEANED_ROW_COUNT = (5 + 2) * 26
# Computed by hand. B01 appears in two lists, which doubles its denominator, and the regional population row
# fans out the join, which doubles the 2011 deaths.
EXPECTED_PERCENTAGES = [
    (2010, "1", "kid-before-10", "A00.0", 100 * 2 / 200),
    (2010, "1", "kid-before-10", "B01", 100 * 3 / 400),
    (2010, "1", "old-80+", "A00.0", 100 * 15 / 1500),
    (2010, "1", "old-80+", "B01", 100 * 16 / 3000),
    (2010, "1", "teenager-10-19", "A00.0", 100 * 3 / 300),
    (2010, "1", "teenager-10-19", "B01", 100 * 1 / 600),
    (2011, "2", "kid-before-10", "100.1", 100 * 4 / 220),
    (2011, "2", "old-80+", "100.1", 100 * 24 / 1320),
    (2011, "2", "teenager-10-19", "100.1", 100 * 4 / 220),
]
RELEASE_FILES = release_files(
    DEATHS[:3],
    Morticd10_part4=csv_file(layout.DEATHS_HEADER[::-1], DEATHS[3:]),
    pop=csv_file(layout.POPULATION_HEADER, POPULATION),
)


def _assert_expected_percentages(df) -> None:
    assert df.schema == WAREHOUSE_SCHEMA
    assert_same_rows(
        df.filter("death_percentage IS NOT NULL"), EXPECTED_PERCENTAGES, tolerance=1e-7
    )


def _write_files(folder, files: dict[str, bytes | None]) -> str:
    folder.mkdir()
    for name, data in files.items():
        if data is not None:
            (folder / name).write_bytes(data)
    return str(folder)


@pytest.fixture
def worked_dir(tmp_path) -> str:
    countries = [{"country": "5020", "name": "Australia"}]
    return write_tables(
        tmp_path / "tables",
        deaths_icd10=DEATHS,
        population=POPULATION,
        country_codes=countries,
    )


def test_aggregate_returns_expected_percentages_sorted_by_key(spark, worked_dir):
    result = run_aggregate_death_percentage(spark, worked_dir)

    _assert_expected_percentages(result)
    keys = [row[:4] for row in result.collect()]
    assert keys == sorted(keys) and len(keys) == 3 * 6


def test_prepare_logs_previews_and_writes_requested_file_count(
    spark, worked_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "ratebook"):
        run_prepare_cleaned_set(spark, worked_dir, str(tmp_path))

    assert [message.count("death_count") for message in caplog.messages] == [5, 5]
    assert len(list(tmp_path.glob("cleaned/*.parquet"))) == 4
    cleaned = prepare(
        TableFolder(spark, worked_dir).sources(),
        str(tmp_path / "cleaned"),
        file_count=1,
    )
    assert cleaned.count() == EXPECTED_CLEANED_ROW_COUNT
    assert len(list(tmp_path.glob("cleaned/*.parquet"))) == 1


def test_prepare_respects_file_count_for_millions_of_rows(spark, worked_dir, tmp_path):
    sources = TableFolder(spark, worked_dir).sources()
    large_df = sources.deaths.filter("cause = 'A000'").selectExpr(
        "*", "EXPLODE(SEQUENCE(1, 200000)) AS copy"
    )

    cleaned = prepare(
        sources._replace(deaths=large_df), str(tmp_path / "cleaned"), file_count=1
    )

    assert (
        cleaned.count() == 200_000 * 26
        and len(list(tmp_path.glob("cleaned/*.parquet"))) == 1
    )


def test_prepare_uses_broadcast_join_without_shuffle(
    spark, sample_dir, tmp_path, written
):
    prepare(TableFolder(spark, sample_dir).sources(), str(tmp_path), file_count=None)

    [plan] = map(physical_plan, written)
    assert "BroadcastHashJoin" in plan and " Exchange" not in plan


def test_prepare_all_countries_partitions_by_year_and_preserves_malformed_years(
    spark, awkward_dir, tmp_path
):
    run_prepare_all_countries(spark, awkward_dir, str(tmp_path))

    years = dict(
        to_tuples(
            spark.read.parquet(str(tmp_path / "cleaned"))
            .select("year", "calendar_year")
            .distinct()
        )
    )
    assert (years["2010"], years["2010.0"]) == (2010, None)
    assert len(list(tmp_path.glob("cleaned/calendar_year=*/*.parquet"))) == len(
        set(years.values())
    )


def test_parquet_statistics_are_written_only_for_data_skipping_columns(
    spark, worked_dir, tmp_path
):
    run_prepare_all_countries(spark, worked_dir, str(tmp_path / "out"))

    row_group = (
        pq.read_metadata(next(tmp_path.glob("out/cleaned/*/*.parquet")))
        .row_group(0)
        .to_dict()
    )
    assert [
        col["path_in_schema"] for col in row_group["columns"] if col["is_stats_set"]
    ] == ["year", "icd_code"]


def test_prepare_raises_on_missing_required_column(spark, worked_dir, tmp_path):
    pq.write_table(
        arrow_table("deaths_icd8", []).drop_columns("im_deaths4"),
        f"{worked_dir}/deaths_icd8.parquet",
    )

    with pytest.raises(
        MissingColumnError, match="deaths_icd8 lacks the columns im_deaths4"
    ):
        run_prepare_cleaned_set(spark, worked_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_restart_skips_preparation_and_failed_run_leaves_outputs_unchanged(
    spark, worked_dir, empty_dir, tmp_path
):
    cleaned_dir = str(tmp_path / "cleaned")
    table = WarehouseTable(str(tmp_path / "table"))
    sources = TableFolder(spark, worked_dir).sources()
    empty_sources = TableFolder(spark, empty_dir).sources()
    BatchRun("2024/01", sources, cleaned_dir, table).ensure_prepared()
    assert table.read(spark, WAREHOUSE_SCHEMA).isEmpty()

    BatchRun("2024/01", empty_sources, cleaned_dir, table).complete()
    with pytest.raises(EmptySelectionError):
        BatchRun(
            "2024/02", sources, cleaned_dir, table, Selection(country="4000")
        ).complete()

    _assert_expected_percentages(table.read(spark, WAREHOUSE_SCHEMA))
    assert spark.read.parquet(cleaned_dir).count() == EXPECTED_CLEANED_ROW_COUNT


def test_reusing_run_id_with_different_selection_reruns_preparation(
    spark, worked_dir, tmp_path
):
    run_args = (
        "june",
        TableFolder(spark, worked_dir).sources(),
        str(tmp_path / "cleaned"),
        WarehouseTable("unused"),
    )

    BatchRun(*run_args).ensure_prepared()
    BatchRun(*run_args, Selection(years=[2011])).ensure_prepared()

    assert_same_rows(
        spark.read.parquet(str(tmp_path / "cleaned")).select("year").distinct(),
        [("2011",)],
    )


def test_cli_fails_on_missing_input_without_writing_output(spark, tmp_path):
    missing_dir = str(tmp_path / "absent")
    output = tmp_path / "out"

    assert main(["prepare", "--tables", missing_dir, "--output", str(output)]) == 1
    assert main(["aggregate", "--input", missing_dir, "--output", str(output)]) == 1
    assert not output.exists()


def test_corrupt_cleaned_dataset_leaves_warehouse_table_intact(
    spark, worked_dir, tmp_path
):
    path_args = [
        "--tables",
        worked_dir,
        "--cleaned",
        str(tmp_path / "cleaned"),
        "--output",
        str(tmp_path / "table"),
    ]
    assert main(["batch", "--run-id", "first", *path_args]) == 0
    # Add a deliberately corrupt Parquet file.
    (tmp_path / "cleaned" / "part-damaged.parquet").write_bytes(b"no Parquet in here")

    with pytest.raises(Exception, match="part-damaged"):
        main(["batch", "--run-id", "first", *path_args])

    _assert_expected_percentages(spark.read.parquet(str(tmp_path / "table")))


def test_cli_loads_csv_files_into_catalog_table_and_overwrites_on_rerun(
    spark, tmp_path
):
    folder = _write_files(tmp_path / "files", RELEASE_FILES)
    cleaned_dir = str(tmp_path / "cleaned")

    assert main(["prepare", "--csv-folder", folder, "--output", cleaned_dir]) == 0
    assert (
        main(
            [
                "prepare",
                "--csv-folder",
                folder,
                "--output",
                cleaned_dir,
                "--years",
                "1900",
            ]
        )
        == 1
    )
    table_args = ["--output", "percentages", "--catalog", "--format", "orc"]
    for _ in range(2):
        assert main(["aggregate", "--input", cleaned_dir, *table_args]) == 0

    _assert_expected_percentages(spark.sql("SELECT * FROM percentages"))


def test_cli_loads_zip_files_into_warehouse(spark, tmp_path):
    source_args = [
        "--zip-folder",
        _write_files(tmp_path / "raw", {"all.zip": zip_file(RELEASE_FILES)}),
    ]

    assert (
        main(
            [
                "refresh",
                *source_args,
                "--work",
                str(tmp_path / "work"),
                "--output",
                str(tmp_path / "table"),
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "prepare-archives",
                *source_args,
                "--output",
                str(tmp_path / "2011"),
                "--years",
                "2011",
            ]
        )
        == 0
    )

    _assert_expected_percentages(
        spark.read.parquet(str(tmp_path / "table")).drop(*layout.RELEASE_KEY)
    )
    assert spark.read.parquet(str(tmp_path / "2011" / "cleaned")).count() == 2 * 26


def test_empty_zip_file_marks_release_as_bad_archive(spark, tmp_path):
    folder = _write_files(
        tmp_path / "raw",
        {"all.zip": zip_file(RELEASE_FILES), "part2.zip": b"", "_SUCCESS": b""},
    )

    assert (
        main(["prepare-archives", "--zip-folder", folder, "--output", str(tmp_path)])
        == 0
    )

    assert_same_rows(
        spark.read.parquet(str(tmp_path / "release_report")).select("status"),
        [("bad_archive",)],
    )


def test_cli_runs_listed_job_by_name(spark, worked_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "deaths_by_year_wide" in capsys.readouterr().out

    assert (
        main(
            [
                "run",
                "deaths_by_year_wide",
                "--tables",
                worked_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )

    result = spark.read.parquet(str(tmp_path / "out" / "result"))
    exported = spark.read.csv(
        str(tmp_path / "out" / "deaths_by_year"),
        result.schema,
        header=True,
        enforceSchema=False,
    )
    assert result.count() == 4
    assert_same_rows(exported, result)


def test_sql_command_registers_source_long_format_and_cleaned_views(
    spark, worked_dir, tmp_path
):
    prepare(TableFolder(spark, worked_dir).sources(), str(tmp_path / "cleaned"))
    row_counts = {
        "deaths": 8,
        "deaths_long": 8 * 30,
        "population_long": 4 * 26,
        "population": 4,
        "selected": EXPECTED_CLEANED_ROW_COUNT,
    }
    statement = " UNION ALL ".join(
        f"SELECT '{view}' AS name, COUNT(*) AS size FROM {view}" for view in row_counts
    )
    input_args = [
        "--tables",
        worked_dir,
        "--cleaned",
        str(tmp_path / "cleaned"),
        "--view",
        "selected",
    ]

    assert main(["sql", statement, *input_args, "--output", str(tmp_path / "out")]) == 0

    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "result")), list(row_counts.items())
    )


@pytest.mark.parametrize(
    ("changed", "error"),
    [
        ({"Morticd10_part1": None, "Morticd10_part4": None}, MissingFileError),
        ({"MortIcd7": None}, MissingFileError),
        ({"pop": None}, MissingFileError),
        ({"country_codes": b"country\n5020\n"}, MissingColumnError),
    ],
)
def test_incomplete_csv_folder_raises(spark, tmp_path, changed, error):
    with pytest.raises(error):
        read_release_folder(
            spark, _write_files(tmp_path / "files", {**RELEASE_FILES, **changed})
        )


def test_csv_parts_can_be_renamed_and_unioned_by_position(spark, tmp_path):
    mislabelled = csv_file(layout.DEATHS_HEADER, [deaths_row(cause="B01")]).replace(
        b"List,Cause", b"Cause,List"
    )
    folder = _write_files(tmp_path / "files", release_files(second=mislabelled))

    for by_position, cause in ((False, "104"), (True, "B01")):
        deaths = read_release_folder(
            spark, folder, {"Morticd10_part2": "second"}, by_position
        ).deaths
        assert_same_rows(
            deaths.filter("icd_code = 10").select("cause"), [("A000",), (cause,)]
        )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_quoted_field_does_not_corrupt_other_fields(
    spark, tmp_path, line_end
):
    csv_bytes = csv_file(
        layout.DEATHS_HEADER, [deaths_row(deaths2='see "note",\nbelow')], line_end
    )
    folder = _write_files(
        tmp_path / "files", release_files(Morticd10_part1=codecs.BOM_UTF8 + csv_bytes)
    )

    cleaned = prepare(read_release_folder(spark, folder), str(tmp_path / "cleaned"))

    assert_same_rows(
        cleaned.groupBy("death_count").count(), [("1", 25), ('see "note",\nbelow', 1)]
    )


def test_refresh_writes_nothing_when_target_table_is_unreadable(
    spark, awkward_dir, tmp_path, written
):
    archives = TableFolder(spark, awkward_dir).read("raw_archives")
    table = WarehouseTable("data.percentages", "noop")

    with pytest.raises(UnreadableTableError):
        refresh.monthly_refresh(archives, str(tmp_path), table, retry_delay=0)

    assert written == []


def _refresh(spark, folder, *releases: tuple[int, int, dict]) -> set[tuple]:
    rows = raw_archive_rows(
        *(
            (site, month, "raw/all.zip", zip_file(files))
            for site, month, files in releases
        )
    )
    archives = spark.createDataFrame(arrow_table("raw_archives", rows))
    table = refresh.monthly_refresh(
        archives, str(folder), WarehouseTable(str(folder / "table")), retry_delay=0
    )
    return set(
        to_tuples(
            table.selectExpr("site_id", "MONTH(run_date)", "cause_code")
            .groupBy(1, 2, 3)
            .count()
        )
    )


def test_refresh_replaces_only_sites_with_newer_valid_release(spark, tmp_path):
    initial = release_files()
    updated = release_files([deaths_row(cause="B01")])
    invalid = release_files(pop=None)
    renamed = release_files(country_codes=b"country,name\n5020,Other\n")
    _refresh(spark, tmp_path, *((site, 2, initial) for site in range(1, 7)))

    rows = _refresh(
        spark,
        tmp_path,
        (1, 3, updated),
        (2, 3, invalid),
        (3, 1, updated),
        (4, 3, renamed),
        (5, 2, initial),
    )

    assert rows == {(1, 3, "B01", 6), *((site, 2, "A00.0", 6) for site in (2, 3, 5, 6))}
    report = spark.read.parquet(str(tmp_path / "release_report"))
    assert_same_rows(
        report.filter("status <> 'ok'").select("site_id", "status"),
        [(2, "missing_file")],
    )
    assert report.first().absent_icd10_files == list(layout.ICD10_FILES[1:])
    assert report.filter("site_id = 3").isEmpty()


def test_failed_stage_is_retried_exactly_once():
    outcomes = [OSError(), "done", OSError(), OSError("again"), "too late"]

    def run_flaky_stage():
        outcome = outcomes.pop(0)
        if isinstance(outcome, OSError):
            raise outcome
        return outcome

    assert refresh.retry_once("load", run_flaky_stage, 0) == "done"
    with pytest.raises(OSError, match="again"):
        refresh.retry_once("load", run_flaky_stage, 0)
