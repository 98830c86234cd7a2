"""Corpus table schemas and shared input/output helpers for document operators."""

import math
from collections.abc import Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from proportia.operators.counting import duplicate_keys
from proportia.operators.joins import Lookup
from proportia.runtime import get_core_count, materialize, ensure_min_partitions
from proportia.sources.tables import locate_table, read_validated_parquet

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

_MAX_TASKS = 1 << 17
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table's `TABLE_SCHEMAS` columns; raise `SchemaMismatchError` if any are missing."""
    return read_validated_parquet(
        spark, locate_table(spark, data_dir, table), TABLE_SCHEMAS[table]
    )


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MiB, unless the session already configures a size.

    With Spark's 64 MiB default, every task holds several off-heap copies of each batch, in both
    the JVM and the Python worker.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 8 << 20)


def texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, the sanitized text and `extra_cols`, partitioned to use all cores."""
    limit_arrow_batch_size(docs.sparkSession)
    return ensure_min_partitions(
        docs.select(col("doc_id").cast("bigint"), sanitized_text(), *extra_cols)
    )


def find_duplicate_ids(df: DataFrame, key: str = "doc_id") -> Lookup:
    """Return a lookup of duplicate ids, with their count as metric `n`. Scans only `key`."""
    return Lookup(duplicate_keys(df.select(key), [key]).select(key), n=count("*"))


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the smallest `order_by` value for each id.

    Only rows with duplicate ids are shuffled, unless there are too many such ids to broadcast. The
    selected rows are materialized, so deduplication runs once however often the result is read.
    """
    non_null_df = df.filter(col(key).isNotNull())
    duplicate_ids = find_duplicate_ids(non_null_df, key)
    if not duplicate_ids.metrics["n"]:
        return non_null_df

    def keep_min_row(candidates: DataFrame) -> DataFrame:
        min_row = min_by("row", struct(order_by, col("row").cast("string")))
        return materialize(
            candidates.groupBy(key).agg(min_row.alias("row")).select("row.*")
        )

    rows = non_null_df.select(key, order_by, struct("*").alias("row"))
    if not duplicate_ids.is_small:
        return keep_min_row(rows)
    unique_df = duplicate_ids.join(rows, [key], "left_anti").select("row.*")
    return unique_df.union(keep_min_row(duplicate_ids.join(rows, [key], "left_semi")))


def join_doc_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `results` (one row per `doc_id`) to `docs`, nesting the document columns in `row`.

    The text is shuffled only if the measured size of `results` is too large to broadcast.
    """
    return Lookup(results).join(
        docs.select("doc_id", struct("*").alias("row")), ["doc_id"], how
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded`, preserving all columns."""
    return join_doc_results(docs, excluded.select("doc_id"), "left_anti").select(
        "row.*"
    )


def block_count(docs: DataFrame, block_bytes: int) -> int:
    """Return the number of blocks of about `block_bytes` needed for `docs`, at least one per core."""
    row_bytes = zeroifnull(octet_length("text")) + 32
    total_bytes = docs.agg(zeroifnull(F.sum(row_bytes))).first()[0]
    return max(get_core_count(docs.sparkSession), math.ceil(total_bytes / block_bytes))


def task_count(num_partitions: int) -> int:
    """Return the number of tasks: one per partition, clamped between 1 and the per-stage limit."""
    return max(1, min(num_partitions, _MAX_TASKS))


def pack_blocks(
    docs: DataFrame, num_blocks: int, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Hash-partition documents into blocks, as `block`, `doc_id`, `extra_cols` and `packed` text.

    Operators with per-word lookups make two passes over a block: one to request each distinct word
    and one to apply the results. A row's block depends only on its content, so both passes see the
    same rows even if tasks are retried. Both read the compressed text from a single shuffle.
    """

    @arrow_udf("binary")
    def compress_text(column: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.array(
            map(compress, column.cast(pa.binary()).to_pylist()), pa.binary()
        )

    block = pmod(xxhash64("doc_id", "text"), lit(num_blocks)).cast("int").alias("block")
    rows = texts(docs, *extra_cols).select(
        block, "doc_id", *extra_cols, compress_text("text").alias("packed")
    )
    return rows.repartitionById(task_count(num_blocks), "block")


def unpack_block(block: pa.Table) -> tuple[pa.Table, list[bytes]]:
    """Return a block's remaining columns and decompressed texts, sorted by compressed content."""
    block = block.sort_by("packed")
    decompress = zstandard.ZstdDecompressor().decompress
    unpacked = [decompress(packed) for packed in block["packed"].to_pylist()]
    return block.drop_columns(["block", "packed"]), unpacked
