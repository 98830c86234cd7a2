"""Tests for Hilbert sharding: curve correctness, shard completeness and balance, and file pruning."""

import zlib
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from proportia.llm.corpus import TABLE_SCHEMAS
from proportia.llm.hilbert import hilbert_index, rank_cell
from proportia.llm.jobs import SHARD_DIMENSIONS, curve_shards
from proportia.llm.sharding import prune_files, read_shards, write_shards
from proportia.runtime import create_small_df
from tests.helpers import read_table_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    documents,
    with_clashing_columns,
)


def assert_contiguous_positions(rows) -> Counter:
    shard_sizes = Counter(row.shard for row in rows)
    positions = sorted((row.shard, row.slot) for row in rows)
    assert positions == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    return shard_sizes


@pytest.mark.parametrize(("width", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, width, bits):
    schema = ", ".join(f"x{axis} int" for axis in range(width))
    grid_df = create_small_df(spark, product(range(2**bits), repeat=width), schema)
    curve = sorted(
        grid_df.select(
            hilbert_index(list(map(col, grid_df.columns)), bits), "*"
        ).collect()
    )
    assert [row[0] for row in curve] == list(range(2 ** (width * bits)))
    for previous, current in pairwise(curve):
        assert (
            sum(abs(a - b) for a, b in zip(previous[1:], current[1:], strict=True)) == 1
        )


def test_rank_cells_have_equal_row_counts_for_skewed_values(spark):
    values_df = spark.range(64).select(F.pow(2.0, "id").alias("x"))
    cells = values_df.select("x", rank_cell(values_df, col("x"), 3)).collect()
    assert [cell for _, cell in sorted(cells)] == [rank // 8 for rank in range(64)]


def test_sample_is_sharded_evenly_with_text_preserved(spark, medium_data):
    actual = collect_by_doc_id(curve_shards(spark, medium_data))
    assert assert_contiguous_positions(actual.values()) == dict.fromkeys(range(8), 125)
    assert {i: (row.size, row.text_crc32) for i, row in actual.items()} == {
        row["doc_id"]: (len(row["text"].encode()) + 1, zlib.crc32(row["text"].encode()))
        for row in read_table_records(medium_data, "documents")
    }


def test_edge_case_rows_are_balanced_by_bytes_in_curve_order(
    spark, tmp_path, as_if_large
):
    texts = EDGE_CASE_TEXTS * 12
    rows = [
        (
            n,
            text,
            [None, "en", "de"][n % 3],
            "hot" if n % 2 else [None, f"s{n}"][n % 4 // 2],
            None,
        )
        for n, text in enumerate(texts)
    ]
    rows += [(None, "no id", None, None, 5), rows[4]]
    docs_df = with_clashing_columns(
        create_small_df(spark, rows, TABLE_SCHEMAS["documents"])
    )
    stale_df = docs_df.withColumns(
        dict.fromkeys(["shard", "slot", "curve_index"], lit("stale"))
    )
    write_shards(stale_df, str(tmp_path), SHARD_DIMENSIONS, 4, balance="bytes")
    actual = read_shards(spark, str(tmp_path)).orderBy("shard", "slot").collect()
    assert Counter(tuple(row[c] for c in docs_df.columns) for row in actual) == Counter(
        docs_df.collect()
    )
    assert [row.curve_index for row in actual] == sorted(
        row.curve_index for row in actual
    )
    shard_bytes = Counter(dict.fromkeys(assert_contiguous_positions(actual), 0))
    for row in actual:
        shard_bytes[row.shard] += len((row.text or "").encode()) + 1
    assert len(shard_bytes) == 4 and all(
        abs(size - shard_bytes.total() / 4) <= 9001 for size in shard_bytes.values()
    )


@pytest.mark.parametrize("hot_id", [7, None])
def test_duplicate_rows_do_not_skew_shard_sizes(spark, tmp_path, hot_id):
    pairs = [*((n, "x" * n) for n in range(60)), *[(hot_id, "copy")] * 45]
    write_shards(make_documents_df(spark, pairs), str(tmp_path), ["n_chars"], 8)
    actual = read_shards(spark, str(tmp_path)).collect()
    assert sorted(assert_contiguous_positions(actual).values()) == [13] * 7 + [14]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(pairs)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    write_shards(documents(spark, ["same"] * count), str(tmp_path), ["n_chars"], 8)
    actual = read_shards(spark, str(tmp_path)).collect()
    assert list(assert_contiguous_positions(actual).values()) == [1] * count


def test_range_filter_on_either_dimension_prunes_most_files(spark, tmp_path):
    grid_df = spark.range(1024).selectExpr(
        "id AS doc_id", "id % 32 AS x", "id div 32 AS y"
    )
    assert write_shards(grid_df, str(tmp_path), ["x", "y"], 16).count() == 16
    for dimension in ("x", "y"):
        assert prune_files(spark, str(tmp_path), {dimension: (8, 11)}).count() == 4
    result_df = read_shards(spark, str(tmp_path), {"x": (7, 8), "y": (0, 1)})
    assert set(collect_by_doc_id(result_df)) == {7, 8, 39, 40}
