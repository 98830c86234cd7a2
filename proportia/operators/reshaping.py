"""Deduplicate, unpivot and union DataFrames."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, struct


def dedup_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the lowest `order_by`; null is a valid key.

    Using an aggregate allows partial aggregation in each partition before the shuffle, so a
    heavily skewed key costs no more than any other.
    """
    value_columns = [name for name in df.columns if name not in keys]
    first_df = df.groupBy(*keys).agg(
        min_by(struct(*value_columns), order_by).alias("_first")
    )
    return first_df.select(*keys, "_first.*").select(df.columns)


def latest_per_key(
    df: DataFrame, key: str, order_by: str, *extra_aggs: Column
) -> DataFrame:
    """Return the latest record for each key, with the key's minimum and maximum `order_by`.

    These two columns are named `first_<order_by>` and `last_<order_by>`, and `extra_aggs` adds
    further aggregates. Works on both batch and streaming DataFrames.
    """
    value_columns = [name for name in df.columns if name not in (key, order_by)]
    latest_df = df.groupBy(key).agg(
        max_by(struct(*value_columns), order_by).alias("_latest"),
        F.min(order_by).alias(f"first_{order_by}"),
        F.max(order_by).alias(f"last_{order_by}"),
        *extra_aggs,
    )
    return latest_df.select(key, "_latest.*", *latest_df.columns[2:])


def melt(
    df: DataFrame,
    ids: Sequence[str],
    values: Sequence[str],
    name_column: str = "column_name",
    value_column: str = "value",
) -> DataFrame:
    """Unpivot from wide to long format: one row per input row and value column, keeping nulls."""
    return df.unpivot(list(ids), list(values), name_column, value_column)


def union_rows(dfs: Iterable[DataFrame], distinct: bool = False) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return union_df.distinct() if distinct else union_df
