"""Graph traversal over linked names, in a number of iterations logarithmic in the longest path.

Each iteration is materialized, so query plans stay short and losing an executor only recomputes
part of one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.operators.lookup import lookup_join
from matchloom.sources.workspace import materialize


def follow_links(edges: DataFrame) -> DataFrame:
    """Resolve each start node to its final target using pointer jumping.

    ``edges`` has one row per ``start``, with its ``target`` and a ``stops`` flag marking that target
    as terminal. Every non-terminal target must also appear as a start. The result has each start's
    final target and hop count, both null if the path enters a cycle.
    """
    paths = edges.selectExpr(
        "start", "target", "stops", "1L AS hops", "stops AS just_stopped"
    )
    paths = materialize(paths, "walks")
    # Every suffix of a path is a shorter path, so if an iteration resolves none, no later one will.
    while not paths.where("just_stopped").isEmpty():
        keyed_paths = paths.withColumn("via", F.expr("if(stops, NULL, target)"))
        next_hops = paths.selectExpr(
            "start AS via", "struct(target, stops, hops) AS onward"
        )
        extended_paths = lookup_join(keyed_paths, next_hops, "via").selectExpr(
            "start",
            "coalesce(onward.target, target) AS target",
            "coalesce(onward.stops, true) AS stops",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.stops, false) AS just_stopped",
        )
        paths = materialize(extended_paths, "walks")
    return paths.selectExpr(
        "start", "if(stops, target, NULL) target", "if(stops, hops, NULL) hops"
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each connected node to its root, the minimum node of its component.

    ``edge_list`` has two columns of non-null nodes. Roots have no row of their own. This is the
    alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). It never increases the edge count and only aggregates a node's neighbours with min, so
    high-degree nodes are not a bottleneck.
    """
    pairs = edge_list.toDF("one", "other").where("one != other")
    edges = pairs.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_merge_roots(_shortcut_roots(edges)).distinct(), "edges")
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _shortcut_roots(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_roots, "root").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _merge_roots(edges: DataFrame) -> DataFrame:
    """Keep each node's minimum root and attach the node's other roots to it."""
    return lookup_join(edges, _min_root_per_node(edges), "node").selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (name, as_node, as_root)"
    )
    role_counts = endpoints.groupBy("name").agg(
        F.expr("sum(as_node) + max(as_root) AS roles")
    )
    return role_counts.where("roles > 1").isEmpty()
