"""Distributed solver for sparse linear systems with one equation per graph node.

Uses flexible conjugate gradients (Notay, 2000) with a block-Jacobi preconditioner. In each
iteration, tasks solve blocks of closely connected nodes locally, and a join propagates the results
over the cross-block edges. The materialized iterations only need to resolve those edges, so few
are needed for clustered graphs such as leagues. Other graphs just take more iterations.

The ``offer`` column holds the preconditioned residual, and ``image`` its matrix-vector product.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.operators.graph_blocks import (
    TARGET_KEY,
    SOURCE_KEY,
    GraphBlocks,
    partition_graph,
)
from matchloom.operators.lookup import lookup_join
from matchloom.operators.skew import (
    SALT_COLUMN,
    build_hot_key_predicate,
    replicate_hot_keys,
    with_salt,
)
from matchloom.sources.workspace import materialize, temporary_tables

_STATE_COLUMNS = ["diagonal", "residual", "solution", "direction", "direction_image"]
# Blocks are solved to this fraction of the tolerance, so their error adds no extra iteration.
_BLOCK_PRECISION = 1e-4


def solve(
    nodes: DataFrame,
    links: DataFrame,
    tolerance: float,
    block_rows: int = 100_000,
    hub_links: int = 256,
) -> DataFrame:
    """Return the ``solution`` x of: diagonal * x - sum(weight * the neighbour's x) = target.

    ``nodes`` has system, node, diagonal and target. ``links`` is a materialized table with system,
    node, neighbour and weight. To guarantee convergence, every edge must appear in both directions
    and each diagonal must exceed the sum of its node's weights. Iteration stops once no absolute
    residual exceeds ``tolerance`` times its diagonal. ``block_rows`` and ``hub_links`` are passed
    to ``partition_graph`` and only affect how the work is distributed.
    """
    if not tolerance > 0:
        raise ValueError("tolerance must be positive")
    with temporary_tables(nodes.sparkSession) as persist_result:
        blocks = partition_graph(nodes, links, block_rows, hub_links)
        return persist_result(_iterate_until_converged(blocks, tolerance), "solution")


def _iterate_until_converged(blocks: GraphBlocks, tolerance: float) -> DataFrame:
    initial_values = ["double(diagonal)", "double(target)", "0d", "0d", "0d"]
    state = blocks.nodes.selectExpr("block", *SOURCE_KEY, *initial_values).toDF(
        "block", *SOURCE_KEY, *_STATE_COLUMNS
    )
    is_hot = build_hot_key_predicate(blocks.outer, SOURCE_KEY)
    outer_edges = with_salt(blocks.outer, is_hot)
    while True:
        state = _apply_block_preconditioner(
            state, blocks.inner, _BLOCK_PRECISION * tolerance
        )
        preconditioned = replicate_hot_keys(
            state.select(*SOURCE_KEY, "offer"), is_hot
        ).hint("merge")
        state = _update_solution(
            _apply_matrix(
                state, outer_edges.join(preconditioned, [*SOURCE_KEY, SALT_COLUMN])
            ),
            tolerance,
        )
        if state.where(F.expr("abs(residual) / diagonal") > tolerance).isEmpty():
            return state.select(*SOURCE_KEY, "solution")


def _apply_block_preconditioner(
    state: DataFrame, inner_edges: DataFrame, tolerance: float
) -> DataFrame:
    """Materialize each block's preconditioned residual and its product with the block's matrix."""
    schema = state.selectExpr("*", "0d AS offer", "0d AS image").schema
    grouped = state.groupBy("block").cogroup(inner_edges.groupBy("block"))
    solved = grouped.applyInPandas(
        lambda nodes, links: _solve_block(nodes, links, tolerance), schema
    )
    return materialize(solved, "solver-offers")


def _solve_block(
    nodes: pd.DataFrame, links: pd.DataFrame, tolerance: float
) -> pd.DataFrame:
    node_index = pd.MultiIndex.from_frame(nodes[SOURCE_KEY])
    src = node_index.get_indexer(pd.MultiIndex.from_frame(links[SOURCE_KEY]))
    dst = node_index.get_indexer(pd.MultiIndex.from_frame(links[TARGET_KEY]))
    diagonal = nodes["diagonal"].to_numpy()
    weight = links["weight"].to_numpy(float)

    def matvec(values: np.ndarray) -> np.ndarray:
        product = diagonal * values - np.bincount(
            src, weight * values[dst], len(values)
        )
        return product - np.bincount(dst, weight * values[src], len(values))

    residual = nodes["residual"].to_numpy()
    prev_rho = np.inf
    solution = direction = np.zeros(len(nodes))
    while np.abs(scaled_residual := residual / diagonal).max(initial=0) > tolerance:
        rho = (residual * scaled_residual).sum()
        direction = scaled_residual + rho / prev_rho * direction
        direction_product = matvec(direction)
        alpha = rho / (direction * direction_product).sum()
        solution = solution + alpha * direction
        residual = residual - alpha * direction_product
        prev_rho = rho
    return nodes.assign(offer=solution, image=matvec(solution))


def _apply_matrix(state: DataFrame, messages: DataFrame) -> DataFrame:
    """Materialize the full matrix-vector product by adding the cross-block contributions."""
    contributions = (
        messages.groupBy(TARGET_KEY)
        .agg(F.expr("sum(weight * offer)"))
        .toDF(*SOURCE_KEY, "pull")
    )
    updated_state = state.join(contributions.hint("merge"), SOURCE_KEY, "left")
    updated_state = updated_state.withColumn(
        "image", F.expr("image - coalesce(pull, 0)")
    )
    return materialize(updated_state.drop("pull"), "solver-step")


def _update_solution(state: DataFrame, tolerance: float) -> DataFrame:
    """Take one conjugate gradient step for each unconverged system, with a per-system step size."""
    system_stats = state.groupBy("system").agg(
        F.expr("sum(offer * residual) AS size"),
        F.expr("sum(offer * image) AS curvature"),
        F.expr("sum(offer * direction_image) AS overlap"),
        F.expr("sum(direction * direction_image) AS last_curvature"),
        F.expr("max(abs(residual) / diagonal) AS worst"),
    )
    coefficients = (
        system_stats.where(F.col("worst") > tolerance)
        .withColumn(
            "carry", F.expr("coalesce(try_divide(-overlap, last_curvature), 0)")
        )
        .selectExpr(
            "system", "carry", "try_divide(size, curvature + carry * overlap) AS step"
        )
    )
    beta = F.expr("coalesce(carry, 0)")
    alpha = F.expr("coalesce(step, 0)")
    direction = F.col("offer") + beta * F.col("direction")
    direction_product = F.col("image") + beta * F.col("direction_image")
    updates = {
        "solution": F.col("solution") + alpha * direction,
        "residual": F.col("residual") - alpha * direction_product,
        "direction": direction,
        "direction_image": direction_product,
    }
    with_coefficients = lookup_join(
        state, materialize(coefficients, "solver-lengths"), "system"
    )
    return with_coefficients.withColumns(updates).select(
        "block", *SOURCE_KEY, *_STATE_COLUMNS
    )
