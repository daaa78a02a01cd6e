"""Path helpers for any file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def to_hadoop_path(spark: SparkSession, path: str):
    """Convert a path string to a Hadoop ``Path``."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def get_file_system(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` for the path."""
    return to_hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    return get_file_system(spark, path).exists(to_hadoop_path(spark, path))


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves the path to."""
    return (
        get_file_system(spark, path)
        .makeQualified(to_hadoop_path(spark, path))
        .toUri()
        .toASCIIString()
    )


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files in a folder."""
    return (
        get_file_system(spark, folder)
        .getContentSummary(to_hadoop_path(spark, folder))
        .getLength()
    )


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children."""
    statuses = get_file_system(spark, folder).listStatus(to_hadoop_path(spark, folder))
    return [status.getPath().getName() for status in statuses]
