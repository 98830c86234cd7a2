"""Subword segmentation using a lattice built with joins, entirely in Spark SQL."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    conv,
    element_at,
    exists,
    explode,
    first,
    flatten,
    getbit,
    greatest,
    isnull,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from proportia.functions.columns import let, make_struct
from proportia.llm.piece_model import NUM_POSITIONS, PieceModel
from proportia.runtime import create_small_df


def segment_words(
    words: DataFrame,
    model: PieceModel,
    keys: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add the piece `ids` of each normalised `word` of 1 to `MAX_LATTICE_BYTES` bytes.

    Every substring no longer than the longest piece is joined to the piece table. The matches are
    the edges of the word's lattice, and a Viterbi pass over them finds the lowest-cost path. Rows
    must be unique on `keys` and `word`; if they are partitioned by either, no shuffle is needed.
    """
    cost_type = "array<int>" if model.is_bpe else "double"
    schema = f"piece string, id int, cost {cost_type}"
    pieces = create_small_df(words.sparkSession, model.costs(), schema)
    max_piece_length = max(map(len, model.ids))
    start, stop = col("start"), col("stop")

    spans = words.withColumn(
        "stop", explode(sequence(lit(1), length("word")))
    ).withColumn(
        "start", explode(sequence(greatest(stop - max_piece_length, lit(0)), stop - 1))
    )
    substring = F.substring("word", start + 1, stop - start)
    # Safe to broadcast: the piece table's size depends on the model, not the corpus.
    matched = spans.join(broadcast(pieces), substring == col("piece"), "left")
    edges = matched.filter(col("id").isNotNull() | (stop - start == 1))
    # Exactly one edge stops at 1, so store the `carry` columns only there to avoid copying them.
    edges = edges.select(
        *keys,
        "word",
        struct("stop", "start", "id", "cost").alias("edge"),
        *[when(stop == 1, col(name)).alias(name) for name in carry],
    )
    # Group by `word` first: the aggregation sorts on a prefix of the first key, and word prefixes
    # are the most selective.
    lattices = edges.groupBy("word", *keys).agg(
        sort_array(collect_list("edge")).alias("edges"),
        *[first(name, ignorenulls=True).alias(name) for name in carry],
    )
    semiring = _BpeSemiring() if model.is_bpe else _UnigramSemiring(model.unknown_cost)
    ids = let(
        semiring.cuts(_viterbi_path(semiring)),
        lambda cuts: _cuts_to_piece_ids(cuts, model),
    )
    return lattices.select(*keys, "word", *carry, ids.alias("ids"))


class _BpeSemiring:
    """Represents a BPE path as a sorted list of its merges, compared lexicographically."""

    path_type = "array<int>"

    def origin(self) -> Column:
        # This sentinel ends every list, so a path that continues with more merges compares lower.
        return array(lit(2**31 - 1))

    def by_piece(self, path: Column, edge: Column) -> Column:
        def append_merge(merges: Column, merge: Column) -> Column:
            return array_append(merges, merge + edge.start)

        return sort_array(aggregate(edge.cost, path, append_merge))

    def by_character(self, path: Column, edge: Column) -> Column:
        return path

    def cuts(self, path: Column) -> Column:
        all_cuts = lit(-1).cast("bigint")
        return aggregate(
            path,
            all_cuts,
            lambda cuts, merge: cuts.bitwiseXOR(_bit_mask(merge % NUM_POSITIONS)),
        )


@dataclass(frozen=True)
class _UnigramSemiring:
    """Orders unigram paths by total cost, breaking ties by the start of the last piece."""

    unknown_cost: float
    path_type = "struct<cost: double, start: int, cuts: bigint>"

    def origin(self) -> Column:
        return struct(lit(0.0), lit(0), lit(1))

    def by_piece(self, path: Column, edge: Column) -> Column:
        cost = path.cost + coalesce(edge.cost, lit(self.unknown_cost))
        return make_struct(
            cost=cost, start=edge.start, cuts=path.cuts.bitwiseOR(_bit_mask(edge.stop))
        )

    by_character = by_piece

    def cuts(self, path: Column) -> Column:
        return path.cuts


def _viterbi_path(semiring: _BpeSemiring | _UnigramSemiring) -> Column:
    """Return the best path through the lattice, using the Viterbi algorithm.

    Edges are processed in order of end position, tracking the best path to each position. The
    single-character edge sorts last among those ending at a position, so it finalises that path.
    """
    null_path = lit(None).cast(semiring.path_type)

    def relax(state: Column, edge: Column) -> Column:
        prefix = state.paths[edge.start]
        pending_state = make_struct(
            paths=state.paths, best=least(state.best, semiring.by_piece(prefix, edge))
        )
        best_path = least(state.best, semiring.by_character(prefix, edge))
        finalized_state = make_struct(
            paths=array_append(state.paths, best_path), best=null_path
        )
        return when(edge.stop - edge.start > 1, pending_state).otherwise(
            finalized_state
        )

    initial_state = make_struct(
        paths=array(semiring.origin().cast(semiring.path_type)), best=null_path
    )
    return aggregate(
        "edges", initial_state, relax, lambda state: element_at(state.paths, -1)
    )


def _cuts_to_piece_ids(cuts: Column, model: PieceModel) -> Column:
    """Return the piece ids of the edges that span consecutive set bits of the `cuts` bitmask."""

    def is_on_path(edge: Column) -> Column:
        ends_at_cut = getbit(cuts, edge.stop).cast("boolean")
        start_bit = _bit_mask(edge.start)
        return ends_at_cut & (
            cuts.bitwiseAND(_bit_mask(edge.stop) - start_bit) == start_bit
        )

    def encode_edge(edge: Column) -> Column:
        return when(isnull(edge.id), _fallback_ids(model, edge)).otherwise(
            array(edge.id)
        )

    def encode_path(path_edges: Column) -> Column:
        has_unknown = exists(path_edges.id, isnull)
        return when(has_unknown, flatten(transform(path_edges, encode_edge))).otherwise(
            path_edges.id
        )

    return let(F.filter("edges", is_on_path), encode_path)


def _fallback_ids(model: PieceModel, edge: Column) -> Column:
    """Encode an out-of-vocabulary character as byte ids if the model has them, else as unknown."""
    if model.first_byte_id is None:
        return array(lit(model.unknown_id))
    hex_digits = F.hex(F.substring("word", edge.stop, lit(1)))
    hex_bytes = regexp_extract_all(hex_digits, lit(".."), 0)
    return transform(
        hex_bytes, lambda byte: conv(byte, 16, 10).cast("int") + model.first_byte_id
    )


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), position)
