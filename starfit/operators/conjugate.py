"""Conjugate gradient solver for a positive definite system `A x = b`, with vectors stored as columns of one DataFrame."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starfit.functions.measures import double_literal
from starfit.sources.scratch import checkpoint


class Solution(NamedTuple):
    """Solver output. Column `x` of `table` holds the solution, with each value accurate to within `error_bound`."""

    table: DataFrame
    iterations: int
    error_bound: float


def solve_conjugate_gradient(
    unknowns: DataFrame,
    apply_matrix: Callable[[DataFrame], DataFrame],
    preconditioner_expr: str,
    error_bound_expr: str,
    tolerance: float,
    max_iterations: int | None = None,
) -> Solution:
    """Solve `A x = b`, collecting only three scalars to the driver per iteration.

    `unknowns` must be materialised and hold `b` in its `residual` column. `apply_matrix` adds the
    column `image`, the product of `A` and the column `direction`. `preconditioner_expr` is a SQL
    expression approximating the diagonal of `A`, and `error_bound_expr` is a SQL aggregate of the
    residuals that bounds the error.
    """
    state_df = unknowns.selectExpr("*", "0D AS x", "0D AS direction")
    iterations, prev_sq_norm = 0, float("inf")
    while True:
        sq_norm, error_bound = state_df.selectExpr(
            f"sum(residual * residual / {preconditioner_expr})",
            f"coalesce({error_bound_expr}, 0)",
        ).first()
        if error_bound <= tolerance or iterations == max_iterations:
            return Solution(state_df, iterations, error_bound)
        direction_expr = f"residual / {preconditioner_expr} + {double_literal(sq_norm / prev_sq_norm)} * direction"
        state_df = apply_matrix(state_df.withColumn("direction", expr(direction_expr)))
        state_df, metrics = checkpoint(state_df, curvature="sum(direction * image)")
        step_size = double_literal(sq_norm / metrics["curvature"])
        updates = {
            "x": expr(f"x + {step_size} * direction"),
            "residual": expr(f"residual - {step_size} * image"),
        }
        state_df = state_df.withColumns(updates).drop("image")
        iterations, prev_sq_norm = iterations + 1, sq_norm
