"""Connected components of group members under a pairwise predicate, without enumerating pairs.

Each task builds components within one tile of a group and compares only members that are not yet
connected, so a thousand near-duplicates cost about a thousand comparisons and produce as many edges.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from proportia.llm.components import (
    LINKS_SCHEMA,
    connected_components,
    with_component_root,
)
from proportia.llm.words import release_memory
from proportia.operators.joins import Lookup, inner_join_result
from proportia.runtime import materialize, materialize_with_metrics

# Takes a tile's payloads and returns a predicate that compares one member with many candidates.
Matcher = Callable[[Sequence[bytes]], Callable[[int, np.ndarray], np.ndarray]]


def link_groups(
    members: DataFrame, payloads: DataFrame, matcher: Matcher, tile_weight: int
) -> DataFrame:
    """Return the connected components formed by all matching pairs that share a group.

    `members` has columns `group`, `node` and `weight` and is read several times; `payloads` has
    `node` and `payload`. The first pass assigns each node to at most two of its groups, and to up
    to two tiles of any group whose weight exceeds `tile_weight`. These overlapping tiles connect
    any dense cluster at a cost linear in its size. The second pass handles groups that still have
    multiple components: members outside the largest component are compared with the whole group,
    tile by tile, so no edge is missed.
    """
    total_weight = F.sum("weight")
    num_tiles = (
        when(total_weight > tile_weight, ceil(2 * total_weight / tile_weight))
        .otherwise(1)
        .alias("tiles")
    )
    groups = (
        members.groupBy("group")
        .agg(count("*").alias("size"), num_tiles)
        .filter("size > 1")
    )
    groups = Lookup(groups, members=zeroifnull(F.sum("size")))
    members = groups.join(members, ["group"])
    group_info = struct("size", "group", "tiles")
    largest_and_sampled = array(
        F.max(group_info), max_by(group_info, xxhash64("node", "group"))
    )
    selected = members.groupBy("node").agg(
        array_distinct(largest_and_sampled).alias("places")
    )
    selected, metrics = materialize_with_metrics(
        selected.select("node", inline("places")), undivided=count_if(col("tiles") == 1)
    )
    tile_id = explode(
        array_distinct(array(_hash_bucket("tiles", 0), _hash_bucket("tiles", 1)))
    )
    assignments = selected.select(
        "group", tile_id.alias("tile"), "node", col("node").alias("root")
    )
    components = connected_components(
        _find_links_in_tiles(assignments, payloads, matcher)
    )

    # A group is fully resolved if all of its members were assigned to a single tile.
    if metrics["undivided"] == groups.metrics["members"]:
        return components
    resolved = (
        selected.groupBy("group", "size", "tiles")
        .count()
        .filter("count = size AND tiles = 1")
    )
    unresolved = materialize(
        with_component_root(
            members.join(resolved, "group", "left_anti"), "node", components
        )
    )
    component_weights = unresolved.groupBy("group", "root").agg(
        F.sum("weight").alias("weight")
    )
    num_lanes = ceil(2 * (F.sum("weight") - F.max("weight")) / tile_weight).alias(
        "lanes"
    )
    largest_root = max_by("root", struct("weight", "root")).alias("largest")
    disconnected = Lookup(
        component_weights.groupBy("group")
        .agg(num_lanes, largest_root)
        .filter("lanes > 0"),
        n=count("*"),
    )
    if not disconnected.metrics["n"]:
        return components
    candidates = disconnected.join(unresolved, ["group"])
    build_side = candidates.withColumns(
        {"row": _hash_bucket("tiles", 0), "lane": _each("lanes")}
    )
    probe_side = candidates.filter("root != largest").withColumns(
        {"row": _each("tiles"), "lane": _hash_bucket("lanes", 1)}
    )
    assignments = build_side.unionByName(probe_side).selectExpr(
        "group", "row * lanes + lane AS tile", "node", "root"
    )
    return connected_components(
        _find_links_in_tiles(assignments.distinct(), payloads, matcher).union(
            components
        )
    )


def _hash_bucket(num_buckets_col: str, seed: int) -> Column:
    return pmod(xxhash64("group", "node", lit(seed)), num_buckets_col)


def _each(num_buckets_col: str) -> Column:
    return explode(sequence(lit(0), col(num_buckets_col) - 1))


def _find_links_in_tiles(
    assignments: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(c.to_numpy(zero_copy_only=False).tolist() for c in batch), strict=True
            )
        )
        links = set()
        for _, tile_rows in groupby(rows, itemgetter(0, 1)):
            _, _, roots, tile_payloads = zip(*tile_rows, strict=True)
            links.update(spanning_links(np.array(roots), matcher(tile_payloads)))
            if len(links) > 1 << 16:
                yield _links_to_batch(links)
                links = set()
        yield _links_to_batch(links)
        release_memory()

    joined = inner_join_result(payloads, assignments, ["node"]).select(
        "group", "tile", "root", "payload"
    )
    tiles = joined.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "root"
    )
    return tiles.mapInArrow(find_links, LINKS_SCHEMA)


def _links_to_batch(links: set[tuple[int, int]]) -> pa.RecordBatch:
    nodes, roots = np.array(list(links), np.int64).reshape(-1, 2).T
    return pa.record_batch({"node": nodes, "root": roots})


def spanning_links(
    roots: np.ndarray, matches: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, int]]:
    """Yield an edge from each root to the smallest root reachable through matching members.

    `roots` must be sorted in ascending order. Members with the same root are already connected and
    are not compared with each other.
    """
    unvisited = np.arange(len(roots))
    visited = np.zeros(len(roots), bool)
    component_ids = np.searchsorted(roots, roots)
    while len(unvisited) > 1:
        start = unvisited[0]
        in_component = component_ids[unvisited] == start
        frontier = unvisited[in_component].tolist()
        unvisited = unvisited[~in_component]
        while frontier and len(unvisited):
            matched = component_ids[unvisited[matches(frontier.pop(), unvisited)]]
            if len(matched):
                visited[matched] = True
                is_connected = visited[component_ids[unvisited]]
                frontier += unvisited[is_connected].tolist()
                unvisited = unvisited[~is_connected]
                yield from (
                    (root, int(roots[start])) for root in roots[matched].tolist()
                )
