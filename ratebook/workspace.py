"""Temporary directories and intermediate results on storage shared by all executors.

Everything is stored under ``spark.checkpoint.dir``, so it survives executor loss. Staging tables are deleted
when the application exits. Results and checkpoints are not, so set a retention policy on the directory.
"""

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ratebook.storage import create_temp_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_PARTITION_CONF_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
# Sorting this many short fields takes about 200 MB.
FIELDS_PER_TASK = 12_000_000


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="ratebook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to truncate its lineage. Cheaper than :func:`materialize` for loops and small results."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, prefix: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so later scans get column pruning and size statistics."""
    spark = df.sparkSession
    path = f"{create_temp_folder(spark, get_shared_folder(spark), prefix)}/rows"
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_partition_count(spark: SparkSession) -> int:
    """Return a partition count for stages whose shuffle size understates their cost, which AQE would over-coalesce."""
    configured_counts = [
        spark.conf.get(key, None) or "" for key in _PARTITION_CONF_KEYS
    ]
    return max(
        [
            spark.sparkContext.defaultParallelism,
            *(int(count) for count in configured_counts if count.isdigit()),
        ]
    )


def get_sort_partition_count(spark: SparkSession, total_fields: int) -> int:
    """Return enough partitions to sort ``total_fields`` fields without spilling, at least :func:`get_partition_count`."""
    return max(get_partition_count(spark), math.ceil(total_fields / FIELDS_PER_TASK))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores, ahead of processing that costs far more than the read.

    Only scans with fewer splits than cores are shuffled, so large tables are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.select().rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores)
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
