"""Helpers for Hadoop file system operations that PySpark does not expose."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which stays valid from any working directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def file_uri(spark: SparkSession, path: str) -> str | None:
    """Return the URI of a single file, or None for a folder or glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return (
        fs.makeQualified(hadoop_path).toUri().toASCIIString()
        if fs.isFile(hadoop_path)
        else None
    )


def fingerprint(spark: SparkSession, path: str) -> str | None:
    """Return a string that changes on overwrite or append, or None if the path does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{summary.getLength()} bytes in {summary.getFileCount()} files at {modified_at}"


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's files and subfolders."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders the caller wrote in this run."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)
