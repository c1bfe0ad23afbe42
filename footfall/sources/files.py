"""File and folder utilities for any file system that Spark can write to."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Spark writes this marker to an output folder after all data files are committed.
FINISHED_MARKER = "_SUCCESS"


def join(folder: str, *parts: str) -> str:
    """Join path segments onto `folder`."""
    return "/".join([folder.rstrip("/"), *parts])


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and fully qualified path for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or folder."""
    file_system, path = resolve_path(spark, pattern)
    return bool(file_system.globStatus(path))


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    file_system, path = resolve_path(spark, folder)
    return (
        [status.getPath().getName() for status in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, path = resolve_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def is_non_empty_folder(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder exists and is not empty."""
    file_system, path = resolve_path(spark, folder)
    return file_system.exists(path) and file_system.listStatusIterator(path).hasNext()


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if the output folder exists, so a job fails before computing its output."""
    if exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder within the same file system."""
    file_system, source_path = resolve_path(spark, source)
    if not file_system.rename(source_path, resolve_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether an output folder has a `_SUCCESS` marker."""
    return exists(spark, join(folder, FINISHED_MARKER))


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Create the `_SUCCESS` marker, for clusters whose writers are configured to omit it."""
    file_system, marker_path = resolve_path(spark, join(folder, FINISHED_MARKER))
    file_system.createNewFile(marker_path)


def finished_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct subfolders of `folder` that have a `_SUCCESS` marker."""
    file_system, marker_glob = resolve_path(spark, join(folder, "*", FINISHED_MARKER))
    return sorted(
        status.getPath().getParent().getName()
        for status in file_system.globStatus(marker_glob) or []
    )


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back.

    If `partition_by` is set, rows are first rebalanced by that column, which splits a skewed partition
    across several write tasks and keeps a small one in a single file.
    """
    writer = (
        df.hint("rebalance", partition_by).write.partitionBy(partition_by)
        if partition_by
        else df.write
    )
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
