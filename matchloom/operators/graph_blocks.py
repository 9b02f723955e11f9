"""Partitioning of weighted graphs into bounded-size blocks with few cross-block edges."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.operators.graphs import connected_components
from matchloom.operators.lookup import lookup_join
from matchloom.operators.reshape import union_all
from matchloom.operators.skew import estimate_task_count
from matchloom.sources.workspace import materialize

SOURCE_KEY = ["system", "node"]
TARGET_KEY = ["system", "neighbour"]


class GraphBlocks(NamedTuple):
    # All nodes, each with its assigned block.
    nodes: DataFrame
    # Edges handled within a single block, in one direction only, with their block.
    inner: DataFrame
    # All remaining edges, in both directions.
    outer: DataFrame


def partition_graph(
    nodes: DataFrame, edges: DataFrame, block_rows: int, hub_links: int
) -> GraphBlocks:
    """Partition a graph into blocks of about ``block_rows`` nodes and edges, preserving all edges.

    ``nodes`` has system and node columns. ``edges`` is a materialized table that also has
    neighbour and weight, and contains every edge in both directions.

    Hubs (nodes with degree above ``hub_links``) are treated as isolated nodes. Each connected
    component of the remaining graph stays in one block if it fits. Larger components are split by
    anchor, the minimum of a node and its neighbours.
    """
    degrees = edges.groupBy(SOURCE_KEY).agg(F.count("*").alias("near_hub"))
    hubs = materialize(degrees.where(F.col("near_hub") > hub_links), "hubs")
    flagged_edges = lookup_join(edges, hubs, SOURCE_KEY)
    flagged_edges = lookup_join(
        flagged_edges, hubs.toDF(*TARGET_KEY, "far_hub"), TARGET_KEY, keys_like=edges
    )
    is_regular_edge = F.expr(
        "near_hub IS NULL AND far_hub IS NULL AND node != neighbour"
    )
    regular_edges = (
        flagged_edges.where(is_regular_edge)
        .where("node > neighbour")
        .select(edges.columns)
    )

    min_neighbours = regular_edges.groupBy(SOURCE_KEY).agg(
        F.min("neighbour").alias("least"), F.count("*").alias("n")
    )
    anchored_nodes = nodes.join(
        min_neighbours.hint("merge"), SOURCE_KEY, "left"
    ).selectExpr(
        *nodes.columns,
        "xxhash64(system, coalesce(least, node)) AS anchor",
        "1 + coalesce(n, 0) AS n_rows",
    )
    anchored_nodes = materialize(anchored_nodes, "anchored-nodes")
    for join_key, anchor_column in ((SOURCE_KEY, "anchor"), (TARGET_KEY, "far_anchor")):
        regular_edges = regular_edges.join(
            anchored_nodes.select(*SOURCE_KEY, "anchor")
            .toDF(*join_key, anchor_column)
            .hint("merge"),
            join_key,
        )
    regular_edges = materialize(regular_edges, "anchored-links")

    anchor_blocks = _assign_anchor_blocks(
        anchored_nodes, regular_edges, block_rows
    ).hint("merge")
    assigned_edges = regular_edges.join(anchor_blocks, "anchor").selectExpr(
        *edges.columns, "if(is_whole OR anchor = far_anchor, block, NULL) AS block"
    )
    assigned_edges = materialize(assigned_edges, "placed-links")
    cut_edges = assigned_edges.where("block IS NULL").drop("block")
    reversed_edges = cut_edges.withColumns(
        {"node": F.col("neighbour"), "neighbour": F.col("node")}
    )
    outer_edges = union_all(
        [
            flagged_edges.where(~is_regular_edge).select(edges.columns),
            cut_edges,
            reversed_edges,
        ]
    )
    return GraphBlocks(
        anchored_nodes.join(anchor_blocks, "anchor").select(*nodes.columns, "block"),
        assigned_edges.where("block IS NOT NULL"),
        materialize(outer_edges, "outer-links"),
    )


def _assign_anchor_blocks(
    anchored_nodes: DataFrame, edges: DataFrame, block_rows: int
) -> DataFrame:
    """Assign each anchor to a block; is_whole is true if its entire component fits in one block."""
    roots = connected_components(edges.select("anchor", "far_anchor")).toDF(
        "anchor", "root"
    )
    anchor_sizes = anchored_nodes.groupBy("anchor").agg(F.sum("n_rows").alias("n_rows"))
    anchor_sizes = anchor_sizes.join(roots.hint("merge"), "anchor", "left")
    anchor_sizes = materialize(
        anchor_sizes.withColumn("root", F.coalesce("root", "anchor")), "anchors"
    )
    component_sizes = anchor_sizes.groupBy("root").agg(
        F.sum("n_rows").alias("too_many")
    )
    n_blocks = estimate_task_count(
        anchored_nodes.select("anchor").union(edges.select("anchor")), block_rows
    )
    return lookup_join(
        anchor_sizes, component_sizes.where(F.col("too_many") > block_rows), "root"
    ).selectExpr(
        "anchor",
        "too_many IS NULL AS is_whole",
        f"pmod(if(too_many IS NULL, root, anchor), {n_blocks}) AS block",
    )
