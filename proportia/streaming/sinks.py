"""Append and upsert streaming sinks that tolerate restarts and replayed batches.

A run stops once it has processed all available data. Rerunning with the same output directory
resumes from its checkpoint and reads only new files.
"""

from collections.abc import Sequence
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from proportia.runtime import create_small_df
from proportia.sources.filesystem import exists
from proportia.sources.store import Outputs, get_current_version_path, publish

BATCHES_PER_SNAPSHOT = 32


def _run_available_now(writer: DataStreamWriter, outputs: Outputs) -> None:
    configured_writer = writer.option("checkpointLocation", outputs.path("checkpoint"))
    configured_writer.trigger(availableNow=True).start().awaitTermination()


def append_rows(stream_df: DataFrame, outputs: Outputs) -> DataFrame:
    """Append the stream to the Parquet table `rows` and return that table.

    Spark's file sink logs the files of each committed batch, which gives exactly-once semantics.
    """
    path = outputs.path("rows")
    _run_available_now(
        stream_df.writeStream.format("parquet").option("path", path), outputs
    )
    return outputs.spark.read.schema(stream_df.schema).parquet(path)


def upsert_rows(
    aggregate_df: DataFrame, keys: Sequence[str], outputs: Outputs
) -> DataFrame:
    """Upsert a streaming aggregate into the published table `rows` and return that table."""
    table = KeyedTable(outputs.spark, outputs.folder, aggregate_df.schema, keys)
    _run_available_now(
        aggregate_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        outputs,
    )
    table.publish()
    return table.current()


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Each batch appends its rows to a changelog, and a key's current row is the one with the highest
    batch ID. A batch replayed after a restart appends identical rows, so upserts are idempotent.
    The changelog is compacted into the published snapshot `rows` periodically and after each run.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, keys: Sequence[str]
    ):
        self._spark = spark
        self._schema = schema.toNullable()
        self._keys = list(keys)
        self._changes = f"{folder}/changes"
        self._rows = f"{folder}/rows"
        self._folded = f"{folder}/folded_batch"

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch's changed rows to the changelog, compacting periodically."""
        batch_df.write.mode("append").parquet(f"{self._changes}/batch={batch_id}")
        if (batch_id + 1) % BATCHES_PER_SNAPSHOT == 0:
            self.publish()

    def publish(self) -> None:
        """Compact pending changes into `rows`. If interrupted, they are safely reapplied later."""
        pending_ids = self._pending_batches()
        if pending_ids or not get_current_version_path(self._spark, self._rows):
            publish(self.current(), self._rows)
        if pending_ids:
            publish(
                create_small_df(self._spark, [pending_ids[-1:]], "batch bigint"),
                self._folded,
            )

    def current(self) -> DataFrame:
        """Return the latest row per key by merging the `rows` snapshot with pending batches."""
        snapshot_df = create_small_df(self._spark, [], self._schema)
        if snapshot_path := get_current_version_path(self._spark, self._rows):
            snapshot_df = self._spark.read.schema(self._schema).parquet(snapshot_path)
        if not (pending_ids := self._pending_batches()):
            return snapshot_df
        reader = self._spark.read.schema(
            StructType(list(self._schema)).add("batch", "long")
        )
        batch_paths = [f"{self._changes}/batch={batch_id}" for batch_id in pending_ids]
        changes_df = reader.option("basePath", self._changes).parquet(*batch_paths)
        versions_df = snapshot_df.withColumn("batch", lit(-1)).unionByName(changes_df)
        latest_row = max_by(struct(*self._schema.names), "batch").alias("latest")
        return versions_df.groupBy(*self._keys).agg(latest_row).select("latest.*")

    def _pending_batches(self) -> list[int]:
        """Return uncompacted batch IDs. IDs are contiguous, so no directory listing is needed."""
        first_id = 0
        if marker_path := get_current_version_path(self._spark, self._folded):
            first_id = (
                self._spark.read.schema("batch bigint")
                .parquet(marker_path)
                .first()
                .batch
                + 1
            )
        return list(
            takewhile(
                lambda n: exists(self._spark, f"{self._changes}/batch={n}"),
                count(first_id),
            )
        )
