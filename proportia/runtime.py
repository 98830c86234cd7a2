"""Runtime utilities shared by all jobs: checkpointing, size limits and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Default size limits. Override them per session with `spark.proportia.<name>`.
DEFAULT_LIMITS = {
    "broadcastBytes": 32 * 1024 * 1024,
    "collectRows": 200_000,
    "filesPerBatch": 10_000,
    "hotKeyRows": 1_000_000,
    "tileRows": 65_536,
}

_MAX_CONCURRENT_ACTIONS = 8


class RowLimitExceededError(ValueError):
    """Raised when a DataFrame that is expected to be small exceeds its row limit."""


def get_size_limit(spark: SparkSession, name: str) -> int:
    """Return the configured value of a size limit, falling back to `DEFAULT_LIMITS`."""
    return int(spark.conf.get(f"spark.proportia.{name}", str(DEFAULT_LIMITS[name])))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all machines can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="proportia-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/proportia/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` as in `materialize`, computing the aggregate `metrics` in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_cols)), observation.get


def collect_small(df: DataFrame, description: str, required_rows: int = 0) -> list[Row]:
    """Collect a small DataFrame, raising `RowLimitExceededError` rather than risk a driver OOM.

    `required_rows` is the number of rows the caller needs regardless of the data. That many rows
    are always allowed, even if the configured limit is lower.
    """
    limit = max(get_size_limit(df.sparkSession, "collectRows"), required_rows)
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise RowLimitExceededError(
            f"more than {limit} {description}; see spark.proportia.collectRows"
        )
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, with exact size statistics for the optimiser."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_core_count(spark: SparkSession) -> int:
    """Return the session's default parallelism, used as the number of available cores."""
    return spark.sparkContext.defaultParallelism


def get_partition_count(df: DataFrame) -> int:
    """Return the number of partitions of a scanned or materialised DataFrame."""
    return df.rdd.getNumPartitions()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition `df` to one partition per core if it has fewer partitions than cores.

    Use before expensive per-row work. Inputs with enough partitions are returned without a shuffle.
    """
    num_cores = get_core_count(df.sparkSession)
    return df if get_partition_count(df) >= num_cores else df.repartition(num_cores)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
