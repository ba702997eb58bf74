"""A Parquet sink for streams in update mode, which Spark's own file sink does not support."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ratebook import storage
from ratebook.operators.joins import Lookup
from ratebook.sinks import conform_to_schema, create_empty_df, overwrite_parquet
from ratebook.workspace import checkpoint, default_settings

# State never expires, so store it on disk rather than on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def start_foreach_batch(
    stream_df: DataFrame,
    base_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start an update-mode query that calls ``process_batch`` on each micro-batch and checkpoints under ``base_dir``.

    With a ``trigger_interval`` such as '5 minutes' the query keeps running; otherwise it processes the available
    data and stops. Interrupted batches are replayed, so ``process_batch`` must be idempotent.
    State is stored in RocksDB unless the session configures its own state store provider.
    """
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{base_dir}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(stream_df.sparkSession, _ROCKSDB_STATE_CONF):
        return writer.foreachBatch(process_batch).start()


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Each batch writes its changed rows to a ``batch=N`` partition.

    A replayed batch overwrites its own partition. Every ``snapshot_every``-th batch writes a full snapshot, so a
    read never scans more partitions than that, and partitions older than the latest snapshot may be expired.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    schema: str
    snapshot_every: int = 32

    def upsert(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert ``updates_df`` by key and return the rows written for this batch."""
        batch_df = conform_to_schema(updates_df, StructType.fromDDL(self.schema))
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            previous_df = self.read(before=batch_id).withColumn(
                "batch", lit(batch_id - 1)
            )
            batch_df = self._newest(
                batch_df.withColumn("batch", lit(batch_id)).unionByName(previous_df)
            )
        return overwrite_parquet(batch_df, f"{self.folder}/batch={batch_id}")

    def add(
        self,
        increments_df: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge ``increments_df`` with the existing rows for its keys using ``combine``, and upsert the result."""
        batch_df = conform_to_schema(increments_df, StructType.fromDDL(self.schema))
        if batch_id > 0:
            batch_df = checkpoint(batch_df)
            batch_df = combine(
                batch_df.unionByName(self.read(before=batch_id, keys_of=batch_df))
            )
        self.upsert(batch_df, batch_id)

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key, considering only batch IDs less than ``before`` if it is given.

        If ``keys_of`` is given, filter to its keys before shuffling any row versions.
        """
        schema = StructType.fromDDL(self.schema)
        batch_ids = [
            n
            for n in storage.list_committed_partitions(self.spark, self.folder, "batch")
            if before is None or n < before
        ]
        if not batch_ids:
            return create_empty_df(self.spark, schema)
        snapshot_id = max(
            (batch_id for batch_id in batch_ids if batch_id % self.snapshot_every == 0),
            default=0,
        )
        paths = [
            f"{self.folder}/batch={batch_id}"
            for batch_id in batch_ids
            if batch_id >= snapshot_id
        ]
        versions_df = (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )
        if keys_of is not None:
            versions_df = Lookup(keys_of.select(*self.keys), self.keys).join(
                versions_df, "left_semi"
            )
        return (
            versions_df.drop("batch") if len(paths) == 1 else self._newest(versions_df)
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        columns = versions_df.drop("batch").columns
        value_columns = ", ".join(name for name in columns if name not in self.keys)
        latest_df = versions_df.groupBy(*self.keys).agg(
            expr(f"MAX_BY(STRUCT({value_columns}), batch) AS newest")
        )
        return latest_df.select(*self.keys, "newest.*").selectExpr(*columns)
