"""Connected components of items that are transitively linked by shared values.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of edges never grows and the number of iterations is
polylogarithmic in the component size. Every edge points from a ``node`` to a smaller ``root``.
The hub nodes of large components are salted in every join.
"""

from pyspark.sql import DataFrame

from strata.functions.sql import quote
from strata.operators.frames import aggregate
from strata.operators.skew import skew_aware_lookup, find_hot_keys, salted_lookup
from strata.scratch import ScratchDir


def shared_value_edges(df: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Link each item to the smallest item with the same value, forming a star, not a clique."""
    items = df.select(id_col, value_col).filter(f"{quote(value_col)} IS NOT NULL")
    roots = aggregate(
        items, [value_col], root=f"min({quote(id_col)})", _last=f"max({quote(id_col)})"
    )
    shared_roots = roots.filter("root != _last").drop("_last")
    joined = skew_aware_lookup(items, shared_roots, value_col, [id_col])
    return (
        joined.selectExpr(f"{quote(id_col)} AS node", "root")
        .filter("node != root")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge from each node to the smallest node in its component, without self-loops."""
    scratch = ScratchDir(edges.sparkSession)
    edges = scratch.materialize(edges)
    while not _has_converged(edges):
        previous_scratch = scratch
        scratch = ScratchDir(edges.sparkSession)
        hot_keys = find_hot_keys(edges, "node", "root")
        next_edges = _small_star(_large_star(edges, hot_keys["root"]), hot_keys["node"])
        edges = scratch.materialize(next_edges)
        previous_scratch.close()
    return edges


def _large_star(edges: DataFrame, hot_roots: list) -> DataFrame:
    """Redirect each edge from its root to that root's smallest neighbour."""
    min_roots = aggregate(edges, ["node"], smallest="min(root)").withColumnRenamed(
        "node", "root"
    )
    joined = salted_lookup(edges, min_roots, "root", hot_roots, ["node"])
    return joined.selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star(edges: DataFrame, hot_nodes: list) -> DataFrame:
    """Connect each node and all its roots to the smallest of those roots."""
    min_roots = aggregate(edges, ["node"], smallest="min(root)")
    joined = salted_lookup(edges, min_roots, "node", hot_nodes, ["root"])
    next_edges = joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
    return next_edges.distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a root has degree one."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    degrees = aggregate(
        endpoints, ["id"], degree="count(*)", has_root="bool_or(has_root)"
    )
    return degrees.filter("has_root AND degree > 1").isEmpty()
