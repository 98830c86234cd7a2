"""Helpers for local, HDFS and object store paths, built on the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """List the names of a directory's direct children, or return `[]` if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way on every node."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory. Raise `OSError` if `new_path` already exists or the rename fails."""
    (filesystem, source), (_, target) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, new_path)
    if filesystem.exists(target) or not filesystem.rename(source, target):
        raise OSError(f"{path} could not be renamed to {new_path}")
