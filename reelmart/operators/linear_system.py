"""Solve a sparse, symmetric, positive definite system with one join and one aggregation per iteration.

Uses conjugate gradients with a diagonal preconditioner, in the formulation of Chronopoulos and Gear (1989), which
allows all inner products to be collected as metrics while an iteration is materialised.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.skew import SaltingPlan
from reelmart.runtime.scratch import materialise_with_metrics, release

log = logging.getLogger(__name__)

_MAX_PASSES = 200
# Per-node state. The residual is divided by the diagonal, and ``<vector>_image`` is the matrix times that vector.
_STATE_COLUMNS = ("diagonal", "x", "residual", "direction", "direction_image")


def solve(
    equations: DataFrame,
    off_diagonal: DataFrame,
    salting: SaltingPlan,
    tolerance: float,
) -> DataFrame:
    """Solve ``diagonal * x + sum(coefficient * neighbour's x) = constant`` for each node's ``x``.

    ``equations`` holds (node, diagonal, constant), and ``off_diagonal`` holds (node, neighbour, coefficient) in both
    directions. Iteration stops when ``abs(residual) <= tolerance * abs(x)`` for every node.
    """
    # Shuffle the matrix once and cache it for all iterations. A lost cache partition is recomputed from its source.
    matrix = salting.partition(
        off_diagonal.union(equations.select("node", "node", "diagonal"))
    ).persist()
    state = equations.selectExpr(
        "node", "diagonal", "0d", "constant / diagonal", "0d", "0d"
    ).toDF("node", *_STATE_COLUMNS)
    metric_exprs = {
        "norm": F.expr("sum(diagonal * residual * residual)"),
        "curvature": F.expr("sum(residual_image * residual)"),
        "unsettled": F.expr(f"count_if(abs(residual) > {tolerance} * abs(x))"),
    }
    norm = math.inf
    step_size = 1.0
    previous_state = state
    try:
        for iteration in range(_MAX_PASSES):
            state, metrics = materialise_with_metrics(
                _with_residual_image(salting.join_dealt(matrix, state)), **metric_exprs
            )
            release(previous_state)
            previous_state = state
            if not metrics["unsettled"]:
                log.info("converged after %d passes", iteration)
                return state.select("node", "x")
            momentum, norm = metrics["norm"] / norm, metrics["norm"]
            step_size = norm / (metrics["curvature"] - momentum * norm / step_size)
            state = _update_state(state, momentum, step_size)
    finally:
        matrix.unpersist()
    raise ArithmeticError(f"no convergence in {_MAX_PASSES} passes")


def _with_residual_image(entries: DataFrame) -> DataFrame:
    """Multiply the matrix by the residual, taking each node's state from its diagonal entry to avoid a second join."""
    state_exprs = [
        F.expr(f"max(IF(on_diagonal, {name}, NULL)) AS {name}")
        for name in _STATE_COLUMNS
    ]
    return (
        entries.selectExpr(
            "neighbour AS node",
            "node = neighbour AS on_diagonal",
            "coefficient",
            *_STATE_COLUMNS,
        )
        .groupBy("node")
        .agg(*state_exprs, F.expr("sum(coefficient * residual) AS residual_image"))
    )


def _update_state(state: DataFrame, momentum: float, step_size: float) -> DataFrame:
    direction = f"(residual + {momentum!r}d * direction)"
    direction_image = f"(residual_image + {momentum!r}d * direction_image)"
    return state.selectExpr(
        "node",
        "diagonal",
        f"x + {step_size!r}d * {direction} AS x",
        f"residual - {step_size!r}d * {direction_image} / diagonal AS residual",
        f"{direction} AS direction",
        f"{direction_image} AS direction_image",
    )
