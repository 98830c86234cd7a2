"""Shards clustered along a Hilbert curve over metadata columns, so filters on them can skip files.

A shard directory contains `rows/shard=<n>/*.parquet`, each file a contiguous range of the curve,
and the Parquet table `manifest` with each file's position and its min and max in each dimension.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from proportia.functions.columns import (
    all_of,
    bucket_index,
    nested_literal,
    quote_identifier,
)
from proportia.llm.corpus import find_duplicate_ids
from proportia.llm.hilbert import hilbert_index, rank_cell
from proportia.operators.joins import Lookup
from proportia.operators.ordering import SlicedWindow
from proportia.runtime import run_concurrently, materialize, get_size_limit
from proportia.sources.filesystem import children

_SORT_KEY_TYPE = "struct<curve_index: bigint, doc_id: bigint, slot: bigint>"


def stored_size() -> Column:
    """Return a document's size in a shard: its text length in bytes plus one terminator byte."""
    return zeroifnull(octet_length("text")).cast("bigint") + 1


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str],
    num_shards: int,
    balance: str = "rows",
    bits: int = 8,
) -> DataFrame:
    """Write all rows and columns to a new directory in Hilbert order and return the manifest.

    Rows are sorted by curve index, then `doc_id`, and split into `num_shards` contiguous ranges.
    With `balance="rows"`, row counts differ by at most one; with `"bytes"`, shard sizes are within
    one document of the mean. Nulls sort first in every dimension. Rows with the same id and curve
    index have no defined order and are split across shards like any others, however many there
    are. Existing `curve_index`, `shard` and `slot` columns are replaced.
    """
    if balance not in ("rows", "bytes") or num_shards < 1:
        raise ValueError(
            "balance is 'rows' or 'bytes', and there is at least one shard"
        )
    spark = docs.sparkSession
    columns = [col(quote_identifier(name)) for name in dimensions]
    cells = run_concurrently(
        spark, *[partial(rank_cell, docs, column, bits) for column in columns]
    )
    indexed_df = _add_tiebreaker(docs).withColumn(
        "curve_index", hilbert_index(cells, bits)
    )
    sort_columns = ["curve_index", "doc_id", "slot"]
    sort_key = struct(*sort_columns).cast(_SORT_KEY_TYPE)
    weight = stored_size() if balance == "bytes" else lit(1)
    shard = _assign_shard(
        sort_key,
        indexed_df.select(sort_key.alias("key"), weight.alias("weight")),
        num_shards,
    )

    sharded_df = (
        indexed_df.repartitionByRange(*sort_columns)
        .withColumn("shard", shard)
        .drop("slot")
    )
    sharded_df.sortWithinPartitions("shard", "curve_index", "doc_id").write.parquet(
        f"{path}/rows", partitionBy="shard", compression="zstd"
    )
    if not any(name.startswith("shard=") for name in children(spark, f"{path}/rows")):
        sharded_df.drop("shard").limit(0).write.parquet(f"{path}/rows/shard=0")

    def aggregate_dimensions(agg_func) -> Column:
        return struct(
            *[agg_func(col(quote_identifier(name))).alias(name) for name in dimensions]
        )

    position = struct("curve_index", "doc_id")
    file_stats = (
        spark.read.parquet(f"{path}/rows")
        .groupBy("shard", col("_metadata.file_name").alias("file_name"))
        .agg(
            count("*").alias("n_rows"),
            F.min(position).alias("first"),
            F.max(position).alias("last"),
            aggregate_dimensions(F.min).alias("least"),
            aggregate_dimensions(F.max).alias("greatest"),
        )
    )
    window = SlicedWindow(["shard"], struct("first", "last", "file_name"))
    manifest = window.running_totals(window.slice(file_stats), ["n_rows"]).selectExpr(
        "shard",
        "file_name",
        "n_rows_so_far - n_rows AS first_slot",
        "n_rows",
        "least",
        "greatest",
    )
    manifest.write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def _add_tiebreaker(docs: DataFrame) -> DataFrame:
    """Add a temporary `slot` column that distinguishes rows with duplicate or null ids.

    Only those rows are numbered. They are materialized so that task retries see the same numbers.
    """
    keyed_df = docs.select(
        zeroifnull("doc_id").alias("doc_id"), struct("*").alias("row")
    )
    duplicate_ids = find_duplicate_ids(keyed_df)
    if not duplicate_ids.metrics["n"]:
        return docs.withColumn("slot", lit(0))
    unique_df = (
        duplicate_ids.join(keyed_df, ["doc_id"], "left_anti")
        .select("row.*")
        .withColumn("slot", lit(0))
    )
    duplicates_df = duplicate_ids.join(keyed_df, ["doc_id"], "left_semi").select(
        "row.*"
    )
    return unique_df.union(
        materialize(duplicates_df.withColumn("slot", monotonically_increasing_id()))
    )


def _assign_shard(sort_key: Column, weights_df: DataFrame, num_shards: int) -> Column:
    """Return the shard id, with boundaries from keys and weights alone so text is sorted only once."""
    window = SlicedWindow([], "key")
    totals = window.running_totals(window.slice(materialize(weights_df)), ["weight"])
    doubled_midpoint = "cast(2 * weight_so_far - weight AS decimal(28))"
    shard_id = expr(f"int({doubled_midpoint} * {num_shards} div (2 * weight_total))")
    shard_starts = sorted(totals.groupBy(shard_id).agg(F.min("key")).collect())
    boundaries = nested_literal(
        [min_key.asDict() for _, min_key in shard_starts], f"array<{_SORT_KEY_TYPE}>"
    )
    shard_ids = nested_literal([0, *(shard for shard, _ in shard_starts)], "array<int>")
    return get(shard_ids, bucket_index(sort_key, boundaries, len(shard_starts)))


def prune_files(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Return the manifest rows of files whose min/max statistics overlap all inclusive `ranges`."""
    overlaps = (
        (col("least")[name] <= high) & (col("greatest")[name] >= low)
        for name, (low, high) in ranges.items()
    )
    return spark.read.parquet(f"{path}/manifest").filter(all_of(overlaps))


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[Any, Any]] | None = None
) -> DataFrame:
    """Read the rows within the inclusive dimension `ranges`, with `shard` and zero-based `slot`.

    Only matching files are opened. If there are too many to list in a filter, the other files are
    still skipped based on their Parquet statistics.
    """
    files = prune_files(spark, path, ranges or {}).select(
        "shard", "file_name", "first_slot"
    )
    df = spark.read.parquet(f"{path}/rows")
    if ranges:
        if files.count() <= get_size_limit(spark, "collectRows"):
            file_names = [file.file_name for file in files.collect()]
            df = df.filter(col("_metadata.file_name").isin(file_names))
        predicates = (
            col(quote_identifier(name)).between(*bounds)
            for name, bounds in ranges.items()
        )
        df = df.filter(all_of(predicates))
    with_metadata = df.select(
        "shard", "_metadata.file_name", "_metadata.row_index", struct("*").alias("row")
    )
    slot = (col("first_slot") + col("row_index")).alias("slot")
    return (
        Lookup(files).join(with_metadata, ["shard", "file_name"]).select("row.*", slot)
    )
