"""Publish output tables so that reruns replace them and interrupted runs cannot corrupt them.

Spark's overwrite mode deletes a table before writing the new one. This module writes to a staging
directory instead and renames it into place only once the write completes. A published table is
therefore a plain directory that any tool can read, with no rows duplicated by reruns. Previous
versions are archived as `_history/<table>/v000001` and so on, next to the table and hidden from
readers. Nothing is deleted.
"""

import logging
import posixpath
import re
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from proportia.runtime import run_concurrently, new_scratch_path
from proportia.sources.filesystem import children, exists, rename

log = logging.getLogger(__name__)

_VERSION_PATTERN = re.compile(r"v(\d{6,})")


def _history(path: str) -> str:
    parent, table = posixpath.split(str(path).rstrip("/"))
    return posixpath.join(parent, "_history", table)


def _latest_archived_version(spark: SparkSession, path: str) -> int:
    matches = map(_VERSION_PATTERN.fullmatch, children(spark, _history(path)))
    return max((int(match[1]) for match in matches if match), default=0)


def _archived_version_path(path: str, version: int) -> str:
    return f"{_history(path)}/v{version:06d}"


def get_version_number(spark: SparkSession, path: str) -> int:
    """Return the number of times the table at `path` has been published."""
    return _latest_archived_version(spark, path) + exists(spark, path)


def get_current_version_path(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the table's current version, or None if no write has completed.

    This is `path` itself, unless a run was interrupted between the two renames in `publish`, in
    which case it is the latest archived version.
    """
    if exists(spark, path):
        return str(path)
    return (
        _archived_version_path(path, version)
        if (version := _latest_archived_version(spark, path))
        else None
    )


def publish(df: DataFrame, path: str, file_format: str = "parquet", **options) -> str:
    """Replace the table at `path` with `df` and return `path`.

    Directories not created by this function are never replaced. A small DataFrame built from local
    Python rows, such as model parameters, is written as a single file rather than one per core.
    """
    spark = df.sparkSession
    staging_path = f"{_history(path)}/draft-{uuid.uuid4().hex}"
    if exists(spark, path) and not exists(spark, _history(path)):
        raise FileExistsError(f"{path} is in the way, and was not published from here")
    (df.coalesce(1) if df.isLocal() else df).write.save(
        staging_path, file_format, **options
    )
    if exists(spark, path):
        rename(
            spark, path, _archived_version_path(path, get_version_number(spark, path))
        )
    rename(spark, staging_path, path)
    log.info("published %s", path)
    return str(path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a published Parquet table."""
    version_path = get_current_version_path(spark, path)
    if version_path is None:
        raise FileNotFoundError(f"no table has been published at {path}")
    return spark.read.parquet(version_path)


class Outputs:
    """Publishes a job's tables to its output directory."""

    def __init__(self, spark: SparkSession, folder: str | None, job: str):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, job)
        )

    def path(self, table: str) -> str:
        """Return the output path for `table`."""
        return f"{self.folder}/{table}"

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Publish a table and read it back from storage to avoid recomputing it downstream."""
        return self.spark.read.schema(df.schema).parquet(publish(df, self.path(table)))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish multiple tables concurrently and read them back from storage."""
        writes = [partial(self.write, table, df) for table, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes), strict=True))
