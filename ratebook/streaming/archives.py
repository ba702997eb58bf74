"""Streaming ingestion that extracts archives as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratebook.functions.wide import sums
from ratebook.layout import RELEASE_KEY
from ratebook.sinks import LARGE_VALUE_OPTIONS, overwrite_parquet
from ratebook.sources.archives import unpack_archives
from ratebook.sources.tables import TableFolder
from ratebook.streaming.keyed_table import KeyedTable, start_foreach_batch
from ratebook.workspace import new_temp_path

_METRIC_COLUMNS = ["archives", "unreadable", "entries", "unpacked_bytes"]
_LEDGER_SCHEMA = (
    "site_id bigint, run_date date, archives bigint, unreadable bigint, entries bigint, unpacked_bytes bigint, "
    "last_stored_at timestamp"
)


def _aggregate_by_release(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*RELEASE_KEY).agg(
        *sums(_METRIC_COLUMNS), F.max("last_stored_at").alias("last_stored_at")
    )


class ArchiveIngest:
    """Appends the entries of incoming archives to ``extracted`` and tracks per-release metrics in ``ledger``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.ledger = KeyedTable(spark, f"{folder}/ledger", RELEASE_KEY, _LEDGER_SCHEMA)

    def start(
        self, objects_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Consume a stream of raw objects. Each archive is extracted once; metrics come from the written output."""
        return start_foreach_batch(
            unpack_archives(objects_df), self.folder, self._store, interval
        )

    def _store(self, blocks_df: DataFrame, batch_id: int) -> None:
        written_df = overwrite_parquet(
            blocks_df,
            f"{self.folder}/extracted/batch={batch_id}",
            options=LARGE_VALUE_OPTIONS,
        )
        metrics_df = written_df.selectExpr(
            *RELEASE_KEY,
            "IF(entry_no IS NULL, 1, 0) AS archives",
            "IF(error IS NULL, 0, 1) AS unreadable",
            "IF(block_no = 0, 1, 0) AS entries",
            "IF(block_no = 0, size_bytes, 0) AS unpacked_bytes",
            "stored_at AS last_stored_at",
        )
        self.ledger.add(
            _aggregate_by_release(metrics_df), batch_id, _aggregate_by_release
        )

    def read(self) -> DataFrame:
        """Return per-release counts of archives, unreadable archives, entries and bytes, and the last arrival time."""
        return self.ledger.read()


def run_stream_archive_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the archives received since the last run and return the metrics for all releases."""
    job = ArchiveIngest(spark, output_dir or new_temp_path(spark, "archive-ingest"))
    job.start(TableFolder(spark, data_dir).stream("raw_archives")).awaitTermination()
    return job.read()
