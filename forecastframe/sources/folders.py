"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from collections.abc import Sequence

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    return sorted(
        status.getPath().getName() for status in _list_statuses(spark, folder)
    )


def count_entries(spark: SparkSession, folder: str) -> int:
    """Count the entries in ``folder``; much cheaper than fetching each name from the JVM."""
    return len(_list_statuses(spark, folder))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so readers never see a partial write."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


def _list_statuses(spark: SparkSession, folder: str) -> Sequence:
    fs, hadoop_path = _resolve(spark, folder)
    return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []


def _resolve(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
