"""Path utilities backed by the Hadoop FileSystem API that Spark uses for reads and writes."""

import uuid

from pyspark.sql import SparkSession

from ratebook.errors import MissingFileError


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``MissingFileError`` if it does not exist."""
    if not exists(spark, path):
        raise MissingFileError(f"{path} is absent")
    return path


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_empty_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Recursively list zero-byte files under ``folder``, mapped to their modification time in epoch milliseconds."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    statuses = fs.listFiles(hadoop_path, True)
    empty_files = {}
    while statuses.hasNext():
        if (status := statuses.next()).getLen() == 0:
            empty_files[status.getPath().toString()] = status.getModificationTime()
    return empty_files


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so it resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file at ``path``, or the total size of all files under it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def list_committed_partitions(
    spark: SparkSession, folder: str, partition_col: str
) -> list[int]:
    """Return the sorted values N of the ``partition_col=N`` subfolders that contain a ``_SUCCESS`` marker."""
    fs, success_glob = _get_filesystem_and_path(
        spark, f"{folder}/{partition_col}=*/_SUCCESS"
    )
    partition_names = (
        status.getPath().getParent().getName()
        for status in fs.globStatus(success_glob) or []
    )
    return sorted(
        int(name.removeprefix(f"{partition_col}=")) for name in partition_names
    )
