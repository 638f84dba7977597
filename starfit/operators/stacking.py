"""Stacking (Breiman, "Stacked Regressions", 1996): learn a weight per effect from out-of-fold predictions.

All effects share one penalty, so those estimated from few ratings are under-regularised and others
are over-regularised. This is not visible on the training data, but it is in out-of-fold predictions.
The weights are a least-squares fit over all those predictions. Spark aggregates the normal equations
in one pass, and only their coefficients are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct

from starfit.functions.measures import double_literal, rmse
from starfit.operators.effects import DEFAULT_LAM, EffectsModel, Step, fit_effects_model
from starfit.operators.folds import DEFAULT_FOLDS, open_folds
from starfit.operators.groups import GroupAssignments
from starfit.operators.lookup import Lookup
from starfit.sources.tables import create_small_table

# Strength of the L2 penalty that shrinks each weight towards 1, so that an effect
# with no out-of-fold evidence keeps its fitted values.
PRIOR_STRENGTH = 1.0


@dataclass(frozen=True)
class StackedModel:
    """An unweighted model (`plain`) fitted on all ratings, and the stacking `weights` of its effects."""

    plain: EffectsModel
    weights: Mapping[str, float]

    def model(self) -> EffectsModel:
        """Return a regular `EffectsModel` with each effect scaled by its weight, for storage, scoring and recommendations."""
        model = self.plain
        for name, effect in self.plain.effects.items():
            n_rows = effect.stored().n_rows
            weighted_df = effect.table.withColumn(name, col(name) * self.weights[name])
            model = model.with_effect(
                name,
                Lookup(
                    weighted_df,
                    effect.keys,
                    [name],
                    default=effect.default,
                    n_rows=n_rows,
                ),
            )
        return model

    def gains(self, holdout: DataFrame) -> DataFrame:
        """Return each `term` with its `weight` and the unweighted and weighted holdout RMSE of the terms up to it."""
        plain_sql = "mu"
        stacked_sql = "mu"
        metric_exprs = []
        for name, weight in self.weights.items():
            plain_sql = f"{plain_sql} + {name}"
            stacked_sql = f"{stacked_sql} + {double_literal(weight)} * {name}"
            metric_exprs.append(struct(count("*"), rmse(plain_sql), rmse(stacked_sql)))
        metrics = (
            self.plain.score(holdout)
            .where("pred IS NOT NULL")
            .agg(*metric_exprs)
            .first()
        )
        rows = [
            (*term_and_weight, *term_metrics)
            for term_and_weight, term_metrics in zip(self.weights.items(), metrics)
        ]
        schema = "term string, weight double, n_scored bigint, rmse_plain double, rmse_stacked double"
        return create_small_table(holdout.sparkSession, rows, schema)


def fit_stacked_model(
    ratings: DataFrame,
    step: Step,
    lam: float = DEFAULT_LAM,
    groups: GroupAssignments = GroupAssignments(),
    n_folds: int = DEFAULT_FOLDS,
) -> StackedModel:
    """Learn the weights by cross-validation, then fit the model on all ratings. If no row is scored, all weights are 1."""
    if step is Step.MEAN:
        raise ValueError("the MEAN model has no effect to weight")
    with open_folds(ratings, step, groups, n_folds) as folds:
        weights = fit_least_squares_weights(*folds.held_out(lam))
    return StackedModel(fit_effects_model(ratings, step, lam, groups), weights)


def fit_least_squares_weights(
    aggregated_df: DataFrame, terms: Sequence[str]
) -> dict[str, float]:
    """Fit a weight for each column in `terms`. Each input row aggregates `n` target values that sum to `total`."""

    def build_normal_equation_sql(term: str) -> str:
        products = [*(f"n * {term} * {other}" for other in terms), f"total * {term}"]
        return f"array({', '.join(f'coalesce(sum({product}), 0D)' for product in products)})"

    equations = np.array(
        aggregated_df.selectExpr(*map(build_normal_equation_sql, terms)).first()
    )
    gram = equations[:, :-1]
    moments = equations[:, -1]
    weights = np.linalg.solve(
        gram + PRIOR_STRENGTH * np.eye(len(terms)), moments + PRIOR_STRENGTH
    )
    return dict(zip(terms, weights.tolist()))
