"""Run preparation and aggregation as a single restartable batch job."""

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratebook import storage
from ratebook.errors import EmptySelectionError
from ratebook.operators.reshape import union_by_name
from ratebook.plans.pipeline.aggregate import WAREHOUSE_SCHEMA, aggregate
from ratebook.plans.pipeline.prepare import prepare
from ratebook.plans.pipeline.selection import DEFAULT_SELECTION, Selection
from ratebook.sinks import WarehouseTable
from ratebook.sources.tables import SourceTables, TableFolder
from ratebook.workspace import checkpoint, new_temp_path

logger = logging.getLogger(__name__)

EARLIER_YEARS = range(2004, 2010)


@dataclass(frozen=True)
class BatchRun:
    """A single pipeline run. Restarting with the same ``run_id`` and selection resumes it."""

    run_id: str
    sources: SourceTables
    cleaned_dir: str
    table: WarehouseTable
    selection: Selection = DEFAULT_SELECTION

    def ensure_prepared(self) -> None:
        """Write the cleaned dataset, unless this run has already done so."""
        spark = self.sources.deaths.sparkSession
        # The marker file is stored in the cleaned directory, so it is deleted when a later run overwrites the dataset.
        run_hash = hashlib.sha256(
            repr((self.run_id, self.selection)).encode()
        ).hexdigest()
        marker_path = f"{self.cleaned_dir}/_prepared_by_{run_hash}"
        if storage.exists(spark, marker_path):
            logger.info(
                "Run %s resumes from the cleaned set in %s",
                self.run_id,
                self.cleaned_dir,
            )
            return
        prepare(self.sources, self.cleaned_dir, self.selection, file_count=None)
        storage.touch(spark, marker_path)

    def complete(self) -> None:
        """Run all remaining steps. If preparation rejects its input, the cleaned dataset and table are unchanged."""
        self.ensure_prepared()
        aggregate(
            self.sources.deaths.sparkSession,
            self.cleaned_dir,
            self.table,
            self.selection,
        )


def simulate_recovery(
    sources: SourceTables, cleaned_dir: str, table: WarehouseTable
) -> DataFrame:
    """Simulate a stop, a restart and a failure, and return a table snapshot after each, labeled by ``moment``.

    The first run loads the six years before the report period. The second, for the report period, is 'stopped'
    after preparation and then 'restarted'. The third selects no years and is labeled 'failed'.
    """
    spark = sources.deaths.sparkSession

    def try_run(run_id: str, selection: Selection, step=BatchRun.complete) -> None:
        try:
            step(BatchRun(run_id, sources, cleaned_dir, table, selection))
        except EmptySelectionError as error:
            logger.warning("Run %s failed and changed nothing: %s", run_id, error)

    def snapshot_table(label: str) -> DataFrame:
        return checkpoint(
            table.read(spark, WAREHOUSE_SCHEMA).select(lit(label).alias("moment"), "*")
        )

    try_run("earlier-years", Selection(years=EARLIER_YEARS))
    try_run("report-years", DEFAULT_SELECTION, BatchRun.ensure_prepared)
    stopped_snapshot = snapshot_table("stopped")
    try_run("report-years", DEFAULT_SELECTION)
    restarted_snapshot = snapshot_table("restarted")
    try_run("no-years", Selection(years=()))
    return union_by_name(
        [stopped_snapshot, restarted_snapshot, snapshot_table("failed")]
    )


def run_restart_and_overwrite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Show that a stopped run resumes, a rerun overwrites the table, and a failed run leaves it intact."""
    output_dir = output_dir or new_temp_path(spark, "drill")
    sources = TableFolder(spark, data_dir).checked_sources()
    return simulate_recovery(
        sources, f"{output_dir}/cleaned", WarehouseTable(f"{output_dir}/warehouse")
    )
