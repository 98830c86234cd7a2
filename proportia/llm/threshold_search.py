"""Exact top-k inner-product search by the threshold algorithm (Fagin, Lotem and Naor, 2001).

Vectors are hash-partitioned into blocks and queries into lanes, both of bounded size. Each task
processes one tile (a block and a lane): it sorts the block once per dimension and scans the sorted
lists only as deep as each query requires.

Blocks are searched in rounds of increasing size. Each query's current k-th score is its lower bound
(`floor`) in the next round, so it stops earlier and emits only hits that could change its result.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from proportia.functions.numeric import is_finite
from proportia.llm.corpus import deduplicate_by_id
from proportia.runtime import (
    get_core_count,
    materialize,
    materialize_with_metrics,
    create_small_df,
)

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_NO_SCORE = np.iinfo(np.int64).min
_QUERIES_PER_BATCH = 128

# The total number of blocks searched grows by this factor each round.
_ROUND_GROWTH = 8


def quantize_vectors(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """Return `vec_id` and an integer `vector`, with each component quantized to floor(scale * x).

    Vectors that are null or contain a null, NaN or infinite component are dropped.
    """
    is_valid = forall(
        column, lambda x: coalesce(is_finite(x.cast("double")), lit(False))
    )
    quantized = transform(column, lambda x: floor(x.cast("double") * scale))
    return vectors.where(is_valid).select("vec_id", quantized.alias("vector"))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_rows: int = 16_384,
    lane_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top `k` vectors by inner product, as query_id, rank, vec_id and score.

    Both inputs have `vec_id` and an integer `vector`. A query never matches the vector with its own
    id, and ties are broken by the smaller id. If there are fewer than `k` candidates, all are
    returned. Shorter vectors are zero-padded. Rows with a null id, vector or component are dropped,
    and duplicate ids keep only the smallest vector. Scores must fit in 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, num_lanes = _assign_hash_partitions(queries, lane_rows, "lane")
    vectors, num_blocks = _assign_hash_partitions(vectors, block_rows, "block")
    spark = queries.sparkSession
    lane_ids = sequence(lit(0), lit(num_lanes - 1))
    top_hits = _rank_hits(create_small_df(spark, [], _HITS_SCHEMA), k)
    for first_block, last_block in _iter_round_ranges(
        num_blocks, math.ceil(get_core_count(spark) / num_lanes)
    ):
        min_scores = top_hits.where(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        block_ids = sequence(lit(first_block), lit(last_block))
        round_queries = queries.join(min_scores, "vec_id", "left").withColumn(
            "block", explode(block_ids)
        )
        round_vectors = vectors.where(col("block").between(first_block, last_block))
        hits = _search_tiles(
            round_queries, round_vectors.withColumn("lane", explode(lane_ids)), k
        )
        top_hits = materialize(_rank_hits(hits.unionByName(top_hits.drop("rank")), k))
    return top_hits


def _iter_round_ranges(
    num_blocks: int, initial_blocks: int
) -> Iterator[tuple[int, int]]:
    """Yield each round's inclusive block range, starting with a round of `initial_blocks` blocks."""
    start, end = 0, initial_blocks
    while start < num_blocks:
        yield start, min(end, num_blocks) - 1
        start, end = end, end * _ROUND_GROWTH


def _search_tiles(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_HITS_SCHEMA))

    def search(lane: pa.Table, block: pa.Table) -> pa.Table:
        if not (lane.num_rows and block.num_rows):
            return schema.empty_table()
        return pa.table(_search_tile(lane, block.sort_by("vec_id"), k), schema)

    tile_keys = ["block", "lane"]
    return (
        queries.groupBy(tile_keys)
        .cogroup(vectors.groupBy(tile_keys))
        .applyInArrow(search, _HITS_SCHEMA)
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _assign_hash_partitions(
    df: DataFrame, rows_per_partition: int, partition_column: str
) -> tuple[DataFrame, int]:
    valid_df = df.where(forall("vector", isnotnull))
    typed_df = valid_df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    deduplicated_df, metrics = materialize_with_metrics(
        deduplicate_by_id(typed_df, "vec_id", "vector"), n=count("*")
    )
    num_partitions = max(1, math.ceil(metrics["n"] / rows_per_partition))
    return (
        deduplicated_df.withColumn(
            partition_column, pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")
        ),
        num_partitions,
    )


def _search_tile(lane: pa.Table, block: pa.Table, k: int) -> list[np.ndarray]:
    num_dims = max(
        1, *(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (lane, block))
    )
    index = SortedLists(_to_matrix(block["vector"], num_dims))
    weights = _to_matrix(lane["vector"], num_dims)
    query_ids = lane["vec_id"].to_numpy()
    vec_ids = block["vec_id"].to_numpy()
    min_scores = lane["floor"].fill_null(_NO_SCORE + 1).to_numpy()
    batches = (
        slice(start, start + _QUERIES_PER_BATCH)
        for start in range(0, len(weights), _QUERIES_PER_BATCH)
    )
    # Fetch k + 1 results, since they may include the query's own vector.
    results = [
        index.search(weights[batch], k + 1, min_scores[batch]) for batch in batches
    ]
    rows, scores = (np.concatenate(arrays) for arrays in zip(*results, strict=True))
    is_hit = (scores >= min_scores[:, None]) & (vec_ids[rows] != query_ids[:, None])
    return [query_ids[np.nonzero(is_hit)[0]], vec_ids[rows[is_hit]], scores[is_hit]]


def _to_matrix(vectors: pa.ChunkedArray, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    has_value = np.arange(num_dims) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


class SortedLists:
    """An index over the rows of an integer matrix, with one sorted list per dimension."""

    def __init__(self, items: np.ndarray):
        self.items = items
        self.order = np.argsort(items, axis=0, kind="stable")
        self.values = np.take_along_axis(items, self.order, axis=0)
        self.random_accesses = 0

    def search(
        self, weights: np.ndarray, k: int, min_scores: np.ndarray | int = _NO_SCORE
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of each query's top `k` items; lower rows win ties.

        All queries scan the lists in lockstep, descending for positive weights and ascending for
        negative ones, and score each item when it is first seen. No unseen item can exceed the
        weighted sum of the values at the current depth, so a query stops once its k-th score
        exceeds that threshold. Equality is not enough, since an unseen item could win the tie.

        A query also stops once its entry in `min_scores` exceeds the threshold, so it may miss
        items that score below that bound.
        """
        dtype = self._exact_type(weights)
        rows = np.zeros((len(weights), k), np.int64)
        scores = np.full((len(weights), k), _NO_SCORE)
        cutoffs = np.maximum(scores[:, -1], min_scores)
        seen = np.zeros(len(self.items), bool)
        active = np.arange(len(weights))
        depth = 0
        while len(active) and not seen.all():
            active_weights = weights[active]
            next_depth = min(2 * depth + k, len(self.items))
            nonnegative_dims = (active_weights >= 0).any(axis=0)
            negative_dims = (active_weights < 0).any(axis=0)
            scanned = np.zeros_like(seen)
            scanned[self.order[::-1][depth:next_depth, nonnegative_dims]] = True
            scanned[self.order[depth:next_depth, negative_dims]] = True
            new_rows = np.flatnonzero(scanned & ~seen)
            seen[new_rows], depth = True, next_depth

            new_scores = (
                active_weights.astype(dtype) @ self.items[new_rows].astype(dtype).T
            )
            self.random_accesses += new_scores.size
            meets_cutoff = new_scores.max(axis=1, initial=_NO_SCORE) >= cutoffs[active]
            to_update = active[meets_cutoff]
            rows[to_update], scores[to_update] = _merge_top_k(
                rows[to_update],
                scores[to_update],
                new_rows,
                new_scores[meets_cutoff].astype(np.int64),
            )
            cutoffs = np.maximum(cutoffs, scores[:, -1])
            threshold = np.maximum(
                active_weights * self.values[-depth],
                active_weights * self.values[depth - 1],
            )
            active = active[cutoffs[active] <= threshold.sum(axis=1)]
        return rows, scores

    def _exact_type(self, weights: np.ndarray) -> type:
        """Choose an exact dtype: float64 multiplies fastest, but only if no sum can reach 2**53."""
        max_abs_values = np.abs(self.values[[0, -1]].astype(np.float64)).max(axis=0)
        score_bound = (np.abs(weights.astype(np.float64)) @ max_abs_values).max()
        if score_bound >= 2**63:
            raise OverflowError(
                "inner products may not fit 64 bits; quantise more coarsely"
            )
        return np.float64 if score_bound < 2**52 else np.int64


def _merge_top_k(
    rows: np.ndarray, scores: np.ndarray, new_rows: np.ndarray, new_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge `new_rows` (sorted ascending) and their `new_scores` into each query's current top k."""
    k = rows.shape[1]
    new_rows = np.broadcast_to(new_rows, new_scores.shape)
    if new_scores.shape[1] > k:
        kth_score = np.partition(new_scores, -k, axis=1)[:, [-k]]
        above = new_scores > kth_score
        tied = new_scores == kth_score
        selected = above | (
            tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
        )
        new_rows = new_rows[selected].reshape(-1, k)
        new_scores = new_scores[selected].reshape(-1, k)
    rows = np.hstack([rows, new_rows])
    scores = np.hstack([scores, new_scores])
    order = np.lexsort((rows, ~scores))[:, :k]
    return np.take_along_axis(rows, order, axis=1), np.take_along_axis(
        scores, order, axis=1
    )
