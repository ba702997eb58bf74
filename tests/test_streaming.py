"""Check that streaming jobs converge to the batch result despite out-of-order data, restarts and crashes."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ratebook.catalog import discover_jobs, load_sql_statements
from ratebook.sources.tables import TableFolder
from ratebook.streaming.corrections import (
    CurrentTotals,
    MonthlyRevisions,
    SubmissionSessions,
    run_stream_submission_sessions,
)
from ratebook.streaming.keyed_table import KeyedTable
from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.tables import arrow_table, read_rows, update_row

STREAMED_TABLES = {
    "stream_archive_ingest": "raw_archives",
    "stream_death_percentage": "deaths_icd10",
    "stream_current_totals": "death_updates",
    "stream_monthly_revisions": "death_updates",
    "stream_submission_sessions": "death_updates",
}


def _append_input_file(input_dir, table: str, rows: list[dict]) -> None:
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_stream_handles_out_of_order_data_restart_and_crash(
    spark, awkward_dir, tmp_path, monkeypatch, name, table
):
    rows = read_rows(awkward_dir, table)
    random.Random(8).shuffle(rows)
    _append_input_file(
        tmp_path / "in", "population", read_rows(awkward_dir, "population")
    )
    original_upsert = KeyedTable.upsert

    def run_job():
        return discover_jobs()[name](spark, str(tmp_path / "in"), str(tmp_path / "out"))

    def upsert_then_crash(*args):
        original_upsert(*args)
        raise OSError("lost before the batch was marked as done")

    _append_input_file(tmp_path / "in", table, rows[0::3])
    run_job()
    _append_input_file(tmp_path / "in", table, rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_crash)
        run_job()
    _append_input_file(tmp_path / "in", table, rows[2::3])
    run_job()

    if table == "raw_archives":
        assert_same_rows(
            run_job(), list(brute_force.stream_archive_ingest(awkward_dir))
        )
        extracted_df = spark.read.parquet(str(tmp_path / "out" / "extracted")).filter(
            "block_no = 0"
        )
        assert extracted_df.count() == len(brute_force.entries(awkward_dir))
    else:
        assert_same_rows(
            run_job(), run_sql(awkward_dir, load_sql_statements()[name]), tolerance=2e-7
        )


@pytest.mark.parametrize("job", [CurrentTotals, MonthlyRevisions, SubmissionSessions])
def test_correction_streams_use_jvm_partial_aggregation_and_rocksdb_state(
    spark, awkward_dir, tmp_path, capsys, job
):
    stream = job(spark, str(tmp_path))
    query = stream.start(TableFolder(spark, awkward_dir).stream("death_updates"))
    query.awaitTermination()

    query.explain()
    plan = capsys.readouterr().out
    assert "partial_" in plan and "Arrow" not in plan
    assert "rocksdbGetCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    assert not any("/latest/" in path for path in stream.read().inputFiles())


def test_late_update_merges_two_sessions(spark, tmp_path):
    def get_session_sizes():
        sessions_df = run_stream_submission_sessions(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return [
            (row.updates, row.years_touched)
            for row in sessions_df.orderBy("first_revised_at").collect()
        ]

    _append_input_file(
        tmp_path,
        "death_updates",
        [update_row(1, 0), update_row(2, 60, year="2011"), update_row(3, 90.001)],
    )
    assert get_session_sizes() == [(1, 1), (1, 1), (1, 1)]

    _append_input_file(
        tmp_path, "death_updates", [update_row(4, 30, year=None), update_row(1, 0)]
    )
    assert get_session_sizes() == [(3, 2), (1, 1)]


def test_keyed_table_reads_from_latest_snapshot_and_replays_batches_idempotently(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], "key string, total bigint", snapshot_every=2
    )
    assert table.read().isEmpty()

    for batch_id, key in [
        (0, None),
        (1, "a"),
        (2, "b"),
        (2, "b"),
        (3, None),
        (3, None),
    ]:
        batch_df = spark.createDataFrame([(key, 1)], table.schema)
        table.add(
            batch_df, batch_id, lambda df: df.groupBy("key").sum().toDF("key", "total")
        )

    assert_same_rows(table.read(), [(None, 2), ("a", 1), ("b", 1)])
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=2",
        "batch=3",
    }
