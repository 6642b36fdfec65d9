"""Distributed connected components for graphs whose edges may not fit on a single machine.

Edges are rewired by alternating large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). Each step is a per-node minimum with map-side aggregation, followed by a many-to-one
join that is salted for hot nodes. Adjacency lists are never collected, and the edge count never grows.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.operators.joins import ROWS_PER_SALT_BUCKET, sliced_join
from hazecast.storage.scratch import materialize_as_parquet

_Join = Callable[..., DataFrame]


def connected_components(
    edges: DataFrame, rows_per_slice: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest id in its component.

    Roots have no row of their own. Edges are undirected and may be duplicated. Self-loops and edges with a null
    endpoint are ignored.
    """
    valid_edges = edges.toDF("one", "other").filter("one != other")
    edges = valid_edges.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    while True:
        edges = materialize_as_parquet(edges, "links")
        unconverged_count, max_degree = _convergence_stats(edges)
        if not unconverged_count:
            return edges
        is_skewed = max_degree > rows_per_slice
        join = (
            partial(sliced_join, rows_per_slice=rows_per_slice)
            if is_skewed
            else DataFrame.join
        )
        edges = _small_star(_large_star(edges, join), join)


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame, join: _Join) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id in its neighbourhood."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return join(edges, min_roots, ["root"], how="left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame, join: _Join) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join(edges, _min_root_per_node(edges), ["node"])
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _convergence_stats(edges: DataFrame) -> tuple[int, int]:
    """Return the count of unconverged nodes (with multiple roots, or both node and root) and the maximum degree."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, roots)")
    counts = endpoints.groupBy("id").agg(
        F.expr("sum(roots) AS roots"), F.expr("count(*) AS degree")
    )
    return counts.selectExpr(
        "count_if(roots > 0 AND degree > 1)", "max(degree)"
    ).first()
