"""Joint fit of item and user effects that exactly minimises the penalised squared error.

Given the item effects, the optimal user effects have a closed form, so only the item effects `x` are
unknown. They solve `A x = b`, where, over the distinct user-item pairs with row counts `n`,

    (A x)[i] = (n_i + lam) x[i] - sum over i's pairs of n * (sum over that user's pairs of n * x) / (n_u + lam)

The system is solved by conjugate gradients with the diagonal preconditioner `n_i + lam`. Each
iteration is one pass over the pairs, and the vectors stay distributed as columns of an item table.
Alternating least squares would cost the same per pass but need several times as many passes.

`A` has no positive off-diagonal entries, and its row sums (the `margin` column) are positive. The
error of every effect is therefore bounded by the maximum `|residual| / margin`, and the stopping
criterion uses this bound rather than the step size.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starfit.functions.measures import double_literal, regularised_mean
from starfit.operators import conjugate
from starfit.operators.by_user import UserPartitionedTable
from starfit.operators.effects import DEFAULT_LAM, EffectsModel, compute_item_totals
from starfit.operators.lookup import Lookup, join_lookups
from starfit.sources.scratch import checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JointFit:
    """Result of a joint fit. Every effect in `model` is within `error_bound` of the exact solution."""

    model: EffectsModel
    iterations: int
    error_bound: float
    converged: bool


def fit_jointly(
    ratings: DataFrame,
    lam: float = DEFAULT_LAM,
    tolerance: float = 5e-5,
    max_iterations: int | None = None,
) -> JointFit:
    """Minimise `sum((rating - mu - b_i - b_u)^2) + lam * (sum(b_i^2) + sum(b_u^2))`, with `mu` the mean.

    It iterates until every effect is proven to be within `tolerance`, unless a caller who would
    rather have a rough fit soon gives `max_iterations`.
    """
    if not lam > 0:
        raise ValueError(
            "the joint fit has a unique solution only for a positive penalty"
        )
    totals = compute_item_totals(ratings)
    penalty = double_literal(lam)
    preconditioner = f"(n + {double_literal(lam)})"
    centred_df = ratings.selectExpr(
        "user_id",
        "item_id",
        "1L AS n",
        f"rating - {double_literal(totals.mu)} AS total",
    )

    with UserPartitionedTable(centred_df, totals) as by_user:
        pairs_df = by_user.with_sums(
            by_user.rows, {"user_n": "n", "user_total": "total"}
        )
        items = pairs_df.groupBy("item_id").agg(
            expr("sum(n) AS n"),
            expr(
                f"{penalty} + sum(n * {regularised_mean(penalty, 'user_n', lam)}) AS margin"
            ),
            expr(
                f"sum(total - n * {regularised_mean('user_total', 'user_n', lam)}) AS residual"
            ),
        )
        matvec = partial(
            _with_matvec_product, n_items=totals.n_keys, by_user=by_user, lam=lam
        )
        items, iterations, error_bound = conjugate.solve_conjugate_gradient(
            checkpoint(items)[0],
            matvec,
            preconditioner,
            "max(abs(residual) / margin)",
            tolerance,
            max_iterations,
        )

    b_i = Lookup(
        items.selectExpr("item_id", "n", "x AS b_i"),
        ["item_id"],
        ["b_i"],
        n_rows=totals.n_keys,
    )
    model = EffectsModel(totals.mu, lam, {"b_i": b_i}).extended(
        ratings, "b_u", ["user_id"]
    )
    converged = error_bound <= tolerance
    log.log(
        logging.INFO if converged else logging.WARNING,
        "joint fit: converged=%s after %d iterations, every effect within %.2g",
        converged,
        iterations,
        error_bound,
    )
    return JointFit(model, iterations, error_bound, converged)


def _with_matvec_product(
    items: DataFrame, n_items: int, by_user: UserPartitionedTable, lam: float
) -> DataFrame:
    """Add an `image` column with the matrix-vector product of `A` and the `direction` column."""
    pairs_df = join_lookups(
        by_user.rows, Lookup(items, ["item_id"], ["direction"], n_rows=n_items)
    )
    pairs_df = by_user.with_sums(pairs_df, {"user_n": "n", "pull": "n * direction"})
    cross_terms_df = pairs_df.groupBy("item_id").agg(
        expr(f"sum(n * {regularised_mean('pull', 'user_n', lam)}) AS echo")
    )
    product_sql = f"(n + {double_literal(lam)}) * direction - echo"
    return items.join(cross_terms_df, "item_id").selectExpr(
        "* EXCEPT (echo)", f"{product_sql} AS image"
    )
