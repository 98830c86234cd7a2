"""Deduplicate streaming records that are delivered more than once."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_key(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per `key`. Keys must be non-null and rows sharing one must be identical.

    Spark's stateful deduplication shuffles every duplicate to the task that owns its key.
    Deduplicating each Arrow batch before the shuffle prevents skew from bursts of redeliveries.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
