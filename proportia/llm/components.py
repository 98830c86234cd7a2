"""Distributed connected components for graphs too large for a single machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from proportia.operators.joins import Lookup
from proportia.runtime import materialize, materialize_with_metrics, get_size_limit

LINKS_SCHEMA = "node bigint, root bigint"

# An edge is only two integers, so a task can hold this many edges per row of a vector tile.
_LINKS_PER_TILE_ROW = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its component, `root`. Roots get no row of their own.

    In each iteration, every task contracts its edges into stars, then pointer jumping redirects
    each edge to its root's root. Both steps preserve connectivity and shorten long paths
    geometrically. The first iteration does not shuffle the input edges. Later ones repartition by
    the larger endpoint, which spreads the centre of a huge star across all tasks to avoid skew.
    """
    edges_per_task = _LINKS_PER_TILE_ROW * get_size_limit(
        edges.sparkSession, "tileRows"
    )
    edges, metrics = materialize_with_metrics(edges, n=count("*"))
    num_partitions = max(1, math.ceil(metrics["n"] / edges_per_task))
    edges = edges.coalesce(num_partitions)
    while True:
        stars = materialize(edges.mapInArrow(_contract_to_stars, LINKS_SCHEMA))
        by_node = (
            stars.union(stars.selectExpr("root", "NULL"))
            .toDF("root", "above")
            .groupBy("root")
        )
        # Converged once no leaf appears twice or is also the centre of a star.
        unresolved = by_node.agg(
            F.min("above").alias("above"), count("*").alias("roles")
        )
        unresolved = Lookup(
            unresolved.filter("above IS NOT NULL AND roles > 1"), n=count("*")
        )
        if not unresolved.metrics["n"]:
            return stars
        joined_df = unresolved.join(stars, ["root"], "left")
        edges = joined_df.selectExpr("node", "nvl(above, root) AS root").repartition(
            num_partitions, "node"
        )


def with_component_root(
    df: DataFrame, node_col: str, components: DataFrame
) -> DataFrame:
    """Add the component `root` of `node_col`. An isolated node is its own root."""
    joined_df = df.join(
        components.withColumnRenamed("node", node_col), node_col, "left"
    )
    return joined_df.withColumn("root", coalesce("root", node_col))


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [np.array([batch["node"], batch["root"]]) for batch in batches]
    if not edges:
        return
    nodes, edges = np.unique(np.hstack(edges), return_inverse=True)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        edges = parent[edges]
    is_leaf = nodes[parent] != nodes
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[parent[is_leaf]]})
