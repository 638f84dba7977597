"""Matrix factorization: latent factors, instead of discrete groups, fitted to the residuals of the item and user effects.

Uses alternating least squares with a penalty that grows with the number of ratings (Zhou et al.,
"Large-scale Parallel Collaborative Filtering", 2008). Each side's normal equations are plain sums, so
hot keys are pre-aggregated before the shuffle. The ratings are partitioned by user once and never
reshuffled: an iteration transfers only the item factors and sums, provided those factors can be
broadcast. User factors are solved and used within the task that holds the user's ratings, and only
the final ones are materialized. MLlib's ALS is not used because it supports only 32-bit ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starfit.functions.measures import double_literal, to_aliased_columns
from starfit.operators.by_user import UserPartitionedTable
from starfit.operators.effects import (
    DEFAULT_LAM,
    EffectsModel,
    Step,
    fit_effects_model,
    compute_item_totals,
)
from starfit.operators.lookup import Lookup, join_lookups
from starfit.operators.user_runs import flag_run_starts, rebatch_by_user
from starfit.sources.schemas import USER_ITEM_KEY
from starfit.sources.tables import union_all


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters. A vector fitted on n ratings has an L2 penalty weight of `penalty + n * penalty_per_rating`."""

    n_factors: int = 10
    penalty: float = 3.0
    penalty_per_rating: float = 0.05
    n_iterations: int = 7
    seed: int = 0


@dataclass(frozen=True)
class FactorModel:
    """A fitted latent factor model. The `items` and `users` lookups have one column per factor."""

    base: EffectsModel
    items: Lookup
    users: Lookup

    def score(self, df: DataFrame) -> DataFrame:
        """Add `base_pred` and `pred`, which includes the dot product. Both are null for an unseen user or item."""
        scored_df = join_lookups(
            self.base.score(df), self.users, self.items, like=df
        ).withColumnRenamed("pred", "base_pred")
        dot_product = " + ".join(
            f"{item_col} * {user_col}"
            for item_col, user_col in zip(self.items.values, self.users.values)
        )
        return scored_df.selectExpr(
            *df.columns, "base_pred", f"base_pred + {dot_product} AS pred"
        )

    def table(self) -> DataFrame:
        """Return `(kind, id, n, effect, factors)` for every item and user, where `kind` is 'item' or 'user'."""

        def build_factor_table(
            kind: str, effect_name: str, factor_lookup: Lookup
        ) -> DataFrame:
            joined_df = self.base.table(effect_name).join(
                factor_lookup.table, factor_lookup.keys
            )
            factors_expr = f"array({', '.join(factor_lookup.values)}) AS factors"
            return joined_df.selectExpr(
                f"'{kind}' AS kind",
                f"{kind}_id AS id",
                "n",
                f"{effect_name} AS effect",
                factors_expr,
            )

        return union_all(
            [
                build_factor_table("item", "b_i", self.items),
                build_factor_table("user", "b_u", self.users),
            ]
        )


def build_factor_lookup(df: DataFrame, n_rows: int | None = None) -> Lookup:
    """Build a lookup from a DataFrame with an id column followed by one column per factor."""
    return Lookup(df, df.columns[:1], df.columns[1:], n_rows=n_rows)


def fit_factors(
    ratings: DataFrame,
    lam: float = DEFAULT_LAM,
    settings: FactorSettings = FactorSettings(),
) -> FactorModel:
    """Fit the model with ALS. Item factors are initialized from a seeded hash of their ids, so the fit is deterministic."""
    totals = compute_item_totals(ratings)
    base_model = fit_effects_model(ratings, Step.ITEM_USER, lam, totals=totals)
    init_exprs = [
        f"xxhash64({settings.seed}L, {i}, item_id) / pow(2, 64) AS item_{i}"
        for i in range(settings.n_factors)
    ]
    item_factors = build_factor_lookup(
        base_model.table("b_i").selectExpr("item_id", *init_exprs), totals.n_keys
    )
    residual_expr = (
        f"rating - n * ({double_literal(base_model.mu)} + b_i + b_u) AS total"
    )
    with UserPartitionedTable(
        ratings.selectExpr(*USER_ITEM_KEY, "1L AS n", "rating"),
        totals,
        list(base_model.effects.values()),
    ) as partitioned:

        def join_factors(factor_lookup: Lookup) -> DataFrame:
            return partitioned.with_values(factor_lookup).selectExpr("*", residual_expr)

        for _ in range(settings.n_iterations - 1):
            if partitioned.in_runs and item_factors.fits_broadcast:
                residuals_df = _with_user_factors(join_factors(item_factors), settings)
            else:
                residuals_df = join_factors(
                    _solve_factors(join_factors(item_factors), "user", "item", settings)
                )
            item_factors = _solve_factors(residuals_df, "item", "user", settings)
        return FactorModel(
            base_model,
            item_factors,
            _solve_factors(
                join_factors(item_factors), "user", "item", settings
            ).stored(),
        )


def _solve_factors(
    df: DataFrame, kind: str, fixed_kind: str, settings: FactorSettings
) -> Lookup:
    """Solve for each `kind`'s factors by ridge regression of its residuals on the `fixed_kind` factor columns in `df`."""
    fixed_cols = _get_factor_columns(fixed_kind, settings)
    output_cols = [f"{kind}_id", *_get_factor_columns(kind, settings)]
    solver = _make_ridge_solver(settings)
    terms = ["n", *(f"total * {factor}" for factor in fixed_cols)]
    terms += [
        f"n * {fixed_cols[i]} * {fixed_cols[j]}"
        for i, j in zip(*np.triu_indices(len(fixed_cols)))
    ]
    agg_exprs = {f"sum_{idx}": f"sum({term})" for idx, term in enumerate(terms)}

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [batch[0], *solver(np.column_stack(batch.columns[1:]))], output_cols
            )

    schema = ", ".join(
        [f"{output_cols[0]} bigint", *(f"{name} double" for name in output_cols[1:])]
    )
    return build_factor_lookup(
        df.groupBy(output_cols[0])
        .agg(*to_aliased_columns(agg_exprs))
        .mapInArrow(solve_batches, schema)
    )


def _with_user_factors(df: DataFrame, settings: FactorSettings) -> DataFrame:
    """Replace each row's item factors with its user's factors, as in `_solve_factors`. Each user's rows must be contiguous."""
    passthrough_cols = ["item_id", "n", "total"]
    solver = _make_ridge_solver(settings)
    item_cols = _get_factor_columns("item", settings)
    user_cols = _get_factor_columns("user", settings)

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_user(batches):
            is_user_start = flag_run_starts(batch["user_id"])
            user_offsets, user_idx = (
                np.flatnonzero(is_user_start),
                is_user_start.cumsum() - 1,
            )
            n, total, *item_factors = (
                batch[name].fill_null(0).to_numpy()
                for name in ["n", "total", *item_cols]
            )
            weighted_factors = [n * factor for factor in item_factors]
            products = (
                weighted_factors[i] * item_factors[j]
                for i, j in zip(*np.triu_indices(len(item_factors)))
            )
            terms = chain([n], (total * factor for factor in item_factors), products)
            user_factors = solver(
                np.column_stack([np.add.reduceat(term, user_offsets) for term in terms])
            )
            yield pa.record_batch(
                [
                    *batch.select(passthrough_cols).columns,
                    *(factor[user_idx] for factor in user_factors),
                ],
                passthrough_cols + user_cols,
            )

    schema = df.selectExpr(
        *passthrough_cols, *(f"{double_literal(None)} AS {name}" for name in user_cols)
    ).schema
    return df.select("user_id", *passthrough_cols, *item_cols).mapInArrow(
        solve_batches, schema
    )


def _make_ridge_solver(settings: FactorSettings) -> Callable[[np.ndarray], np.ndarray]:
    """Return a solver that takes one row of sums per vector (count, targets, Gram upper triangle) and returns one row per factor."""
    n_factors = settings.n_factors
    penalty = settings.penalty
    penalty_per_rating = settings.penalty_per_rating
    row_idx, col_idx = np.triu_indices(n_factors)

    def solve(sums: np.ndarray) -> np.ndarray:
        counts, targets, products = np.hsplit(sums, [1, 1 + n_factors])
        gram_matrices = np.empty((len(sums), n_factors, n_factors))
        gram_matrices[:, row_idx, col_idx] = gram_matrices[:, col_idx, row_idx] = (
            products
        )
        gram_matrices[:, range(n_factors), range(n_factors)] += (
            penalty + penalty_per_rating * counts
        )
        return np.linalg.solve(gram_matrices, targets[:, :, None])[:, :, 0].T

    return solve


def _get_factor_columns(kind: str, settings: FactorSettings) -> list[str]:
    return [f"{kind}_{i}" for i in range(settings.n_factors)]
