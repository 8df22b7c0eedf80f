"""Connected components of a graph represented as an edge list.

Each task first runs union-find on its local edges, which resolves the many small components in one
pass. Components that span tasks are resolved by the alternating large-star and small-star steps of
Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the path length, and no step collects a component into a single task.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster_analytics.operators.joins import null_safe_join
from roster_analytics.sources.scratch import materialize


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Label each `node` in the edge list with its `component`, the smallest reachable node.

    `edges` has the columns `node` and `other`. The `scope` columns are part of a node's key, so
    edges never cross scopes. Self-loops are ignored.
    """
    edges = edges.select(*scope, "node", "other").filter(
        F.col("node") != F.col("other")
    )
    # Rebalancing colocates a scope's edges but still splits a scope that is too large for one task.
    rebalanced_df = edges.hint("rebalance", *scope).sortWithinPartitions(
        *scope, "other"
    )
    edges = materialize(
        rebalanced_df.mapInArrow(_resolve_batches, edges.schema), "links"
    )
    while not _is_star_forest(edges, scope):
        edges = materialize(_small_star(_large_star(edges, scope), scope), "links")

    endpoints = F.explode(F.array("node", "other")).alias("node")
    return edges.select(*scope, endpoints, F.col("other").alias("component")).distinct()


def _resolve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find within each batch, linking each node directly to its smallest reachable node."""
    for batch in batches:
        parents: dict[tuple, tuple] = {}
        for *scope, node, other in zip(*batch.to_pydict().values()):
            roots = {
                _find_root(parents, (*scope, node)),
                _find_root(parents, (*scope, other)),
            }
            if len(roots) == 2:
                parents[max(roots)] = min(roots)
        if rows := [(*node, _find_root(parents, node)[-1]) for node in list(parents)]:
            yield pa.record_batch(list(map(list, zip(*rows))), schema=batch.schema)


def _find_root(parents: dict[tuple, tuple], node: tuple) -> tuple:
    while node in parents:
        parent = parents[node]
        parents[node] = parents.get(parent, parent)
        node = parent
    return node


def _symmetrize_links(edges: DataFrame) -> DataFrame:
    swapped_cols = {"node": F.col("other"), "other": F.col("node")}
    return edges.unionByName(edges.withColumns(swapped_cols))


def _is_star_forest(edges: DataFrame, scope: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    neighbour_bounds_df = (
        _symmetrize_links(edges)
        .groupBy(*scope, "node")
        .agg(F.min("other").alias("least"), F.max("other").alias("greatest"))
    )
    not_converged = (F.col("least") < F.col("node")) & (
        F.col("least") != F.col("greatest")
    )
    return neighbour_bounds_df.filter(not_converged).isEmpty()


def _large_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Replace each edge's smaller endpoint, `other`, with the minimum of it and its neighbours."""
    min_neighbours_df = (
        _symmetrize_links(edges)
        .groupBy(*scope, "other")
        .agg(F.min("node").alias("least"))
    )
    joined_df = null_safe_join(edges, min_neighbours_df, [*scope, "other"])
    return joined_df.select(
        *scope, "node", F.least("other", "least").alias("other")
    ).distinct()


def _small_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours_df = edges.groupBy(*scope, "node").agg(F.min("other").alias("least"))
    node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    joined_df = null_safe_join(edges, min_neighbours_df, [*scope, "node"])
    return joined_df.select(
        *scope, node.alias("node"), F.col("least").alias("other")
    ).distinct()
