"""Joins that handle large lookup tables and skewed join keys."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from proportia.runtime import (
    get_core_count,
    materialize,
    materialize_with_metrics,
    get_size_limit,
)

_ROW_OVERHEAD_BYTES = 32

# Expected number of sampled rows for a key with `hotKeyRows` rows during hot key detection.
_SAMPLED_ROWS_PER_SALT = 100

# Caps the broadcast list of salted keys. Keys beyond the cap are still joined, just unsalted, and
# each accounts for at most about 1 / _MAX_SALTED_KEYS of the rows.
_MAX_SALTED_KEYS = 10_000


class Lookup:
    """A materialized lookup table with few rows per join key.

    It is broadcast if its measured size is within `spark.proportia.broadcastBytes`. Otherwise both
    sides are shuffled, and each key with more than `spark.proportia.hotKeyRows` rows is salted.
    `metrics` are additional aggregates to compute when the table is materialized.
    """

    def __init__(self, df: DataFrame, **metrics: Column):
        size_bytes = F.sum(
            octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
        )
        self.table, self.metrics = materialize_with_metrics(
            df, bytes=size_bytes, **metrics
        )
        broadcast_threshold = get_size_limit(df.sparkSession, "broadcastBytes")
        self.is_small = (self.metrics["bytes"] or 0) <= broadcast_threshold

    def join(self, df: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join `df` to the lookup; `how` is `inner`, `left`, `left_semi` or `left_anti`."""
        if self.is_small:
            return df.join(broadcast(self.table), list(on), how)
        return _salted_join(df, self.table, list(on), how)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str
) -> DataFrame:
    rows_per_salt = get_size_limit(df.sparkSession, "hotKeyRows")
    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
    # Materialize so that both sides see the same hot keys; a recomputed sample could differ.
    hot_keys_df = materialize(
        df.select(*on)
        .sample(sample_fraction, seed=0)
        .groupBy(*on)
        .agg(ceil(count("*") / (sample_fraction * rows_per_salt)).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(_MAX_SALTED_KEYS)
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(broadcast(hot_keys_df), on, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    # Include the partition ID in the hash so that even duplicate rows are spread across salts.
    row_hash = xxhash64(
        spark_partition_id(), *df.drop(*_unhashable_columns(df)).columns
    )
    salted_df = add_salt(df, pmod(row_hash, num_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _unhashable_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if "map<" in data_type]


def left_join_result(
    df: DataFrame, result_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join a per-key result to `df`; unmatched rows get nulls."""
    return Lookup(result_df).join(df, on, "left")


def inner_join_result(
    df: DataFrame, result_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join a per-key result to `df`; unmatched rows are dropped."""
    return Lookup(result_df).join(df, on)


def complete_grid(
    df: DataFrame,
    row_keys: Sequence[str],
    column_key: str,
    fill_values: Mapping[str, Any],
    domain: Column | None = None,
) -> DataFrame:
    """Densify a table keyed by `row_keys` and `column_key`, using `fill_values` for missing cells.

    Each observed combination of `row_keys` gets a cell for every value in the array `domain`, which
    defaults to the distinct values of `column_key`. Those values are hashed into buckets and each
    combination is replicated to every bucket, so neither side of the join has to be small.
    """
    if domain is not None:
        grid_df = df.select(*row_keys).withColumn(column_key, explode(domain))
    else:
        num_buckets = get_core_count(df.sparkSession)
        df = materialize(df)
        values_df = (
            df.select(column_key)
            .distinct()
            .withColumn("_slot", pmod(F.hash(column_key), num_buckets))
        )
        bucket_ids = explode(sequence(lit(0), lit(num_buckets - 1)))
        replicated_df = df.select(*row_keys).distinct().withColumn("_slot", bucket_ids)
        grid_df = replicated_df.join(values_df, "_slot").drop("_slot")
    fill_exprs = [
        coalesce(F.max(name), lit(value)).alias(name)
        for name, value in fill_values.items()
    ]
    return (
        df.unionByName(grid_df, allowMissingColumns=True)
        .groupBy(*row_keys, column_key)
        .agg(*fill_exprs)
    )
