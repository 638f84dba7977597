"""Compute the holdout error of the nested models at many penalties, without fitting each separately.

Training and holdout ratings are combined into one table of cells. A cell is a single rating, or an
aggregate of ratings that share a prediction, centred on the training mean:

    n, total          count and sum of the training rows
    held, held_total  count and sum of the holdout rows
    held_squares      sum of squares of the holdout rows

Predicting `mu + e` instead of `mu` reduces a cell's squared error by `e * (2 * held_total - held * e)`.
One pass over the cells, with a column `e` per penalty, therefore fits and scores every model at
once, without building effect tables or joining holdout rows to them.

A holdout row is scored only if its user and its item both occur in the training ratings.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from starfit.functions.measures import (
    double_literal,
    to_aliased_columns,
    regularised_mean,
    sum_expressions,
)
from starfit.operators.by_user import UserPartitionedTable
from starfit.operators.effects import Step, RatingTotals, compute_item_totals
from starfit.operators.groups import GroupAssignments
from starfit.operators.lookup import Lookup, join_lookups, build_key_lookup
from starfit.operators.search import PENALTY_GRID
from starfit.sources.scratch import checkpoint

# More penalties per pass would need too many columns for Spark's whole-stage code generation.
PENALTIES_PER_PASS = 14

# The effects of each model that are available at cell level. `b_iu` needs an extra aggregation.
_CELL_EFFECTS = {
    Step.MEAN: [],
    Step.ITEM: ["b_i"],
    Step.ITEM_USER: ["b_i", "b_u"],
    Step.ITEM_GROUP: ["b_i", "b_u", "b_ui"],
    Step.FULL: ["b_i", "b_u", "b_ui"],
}

_Trial = tuple[Step, float]


@dataclass
class PenaltySweep:
    """Evaluates trials against one holdout and caches the results. Create one with `open_sweep`.

    Item model sweeps set `known_users`. Sweeps of deeper models set `by_user`, the cells partitioned by user.
    """

    items: RatingTotals
    deepest: Step
    cells: DataFrame
    known_users: Lookup | None = None
    by_user: UserPartitionedTable | None = None
    n_scored: int | None = None
    _errors: dict[_Trial, float | None] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.cells.sparkSession

    def __call__(self, trials: Sequence[_Trial]) -> list[float | None]:
        """Return the RMSE of each `(step, lam)`, or None if no holdout row can be scored. Sets `n_scored`."""
        pending = self.unmeasured(trials)
        for lams in batched(
            _get_required_penalties(pending, Step.MEAN),
            PENALTIES_PER_PASS if self.by_user else len(PENALTY_GRID),
        ):
            self._measure([(step, lam) for step, lam in pending if lam in lams])
        return [self._errors[trial] for trial in trials]

    def unmeasured(self, trials: Sequence[_Trial]) -> list[_Trial]:
        """Return the distinct trials that have no cached result."""
        pending = [
            (step, float(lam))
            for step, lam in dict.fromkeys(trials)
            if (step, lam) not in self._errors
        ]
        for step, _ in pending:
            if step is Step.TIME or step > self.deepest:
                raise ValueError(f"this sweep cannot measure the {step.name} model")
        return pending

    def remember(self, trial: _Trial, n_scored: int, sse: float) -> None:
        """Cache a trial's RMSE, computed from its sum of squared errors `sse`."""
        self.n_scored = n_scored
        self._errors[trial] = math.sqrt(max(sse, 0.0) / n_scored) if n_scored else None

    def curve(
        self, step: Step, lams: Sequence[float] = PENALTY_GRID
    ) -> dict[float, float | None]:
        return dict(zip(lams, self([(step, lam) for lam in lams])))

    def cells_with_effects(self, lam: float) -> tuple[DataFrame, list[str]]:
        """Return the cells of known users with the deepest model's effects except `b_iu`, and the effect column names."""
        column_mapping = {
            _penalty_column_name(name, lam): name
            for name in _CELL_EFFECTS[self.deepest]
        }
        return self._with_effects([(self.deepest, lam)]).withColumnsRenamed(
            column_mapping
        ), list(column_mapping.values())

    def _measure(self, trials: list[_Trial]) -> None:
        """Evaluate `trials` in one pass over the cells and cache the results."""
        cells_df = self._with_effects(trials)
        sum_exprs = {"held": "held", "held_squares": "held_squares"}
        gain_exprs = []
        for step, lam in trials:
            effects_sql = (
                " + ".join(
                    _penalty_column_name(name, lam) for name in _CELL_EFFECTS[step]
                )
                or "0D"
            )
            gain_sql = _penalty_column_name(f"gain_{step:d}", lam)
            sum_exprs[gain_sql] = _error_reduction_sql(effects_sql, "held_total")
            if step is Step.FULL:
                # `b_iu` is fitted on the residuals per item and user group, and adds its own error reduction.
                train_residual_col = _penalty_column_name("left", lam)
                holdout_residual_col = _penalty_column_name("held_left", lam)
                sum_exprs |= {
                    "n": "n",
                    train_residual_col: f"total - n * ({effects_sql})",
                    holdout_residual_col: f"held_total - held * ({effects_sql})",
                }
                gain_sql += f" + {user_group_gain_sql(train_residual_col, holdout_residual_col, lam)}"
            gain_exprs.append(gain_sql)
        if _get_required_penalties(trials, Step.FULL):
            cells_df = cells_df.groupBy("item_id", "user_group").agg(
                *to_aliased_columns(sum_expressions(sum_exprs))
            )
        else:
            cells_df = cells_df.select(*to_aliased_columns(sum_exprs))

        totals_df = cells_df.where("held > 0").selectExpr(
            *[f"sum({expr})" for expr in ["held", "held_squares", *gain_exprs]]
        )
        n_scored, baseline_sse, *gains = totals_df.first()
        for trial, gain in zip(trials, gains):
            self.remember(
                trial, n_scored or 0, baseline_sse - gain if n_scored else 0.0
            )

    def _with_effects(self, trials: list[_Trial]) -> DataFrame:
        """Return the cells of known users, with a column for each effect and penalty that `trials` require."""
        b_i = {
            lam: regularised_mean("item_total", "item_n", lam)
            for lam in _get_required_penalties(trials, Step.ITEM)
        }
        main_effects = {
            _penalty_column_name("b_i", lam): effect for lam, effect in b_i.items()
        }
        if self.by_user is None:
            return self.cells.select("*", *to_aliased_columns(main_effects))

        # Both user terms (`b_u` and `b_ui`) are fitted from sums of the item model's residuals.
        user_sums = {"user_n": "n"}
        user_item_group_sums = {}
        interaction_effects = {}
        for lam in _get_required_penalties(trials, Step.ITEM_USER):
            user_sums[_penalty_column_name("user_left", lam)] = (
                f"total - n * {b_i[lam]}"
            )
            main_effects[_penalty_column_name("b_u", lam)] = regularised_mean(
                _penalty_column_name("user_left", lam), "user_n", lam
            )
        for lam in _get_required_penalties(trials, Step.ITEM_GROUP):
            user_item_group_sums |= {
                "taste_n": "n",
                _penalty_column_name("taste_left", lam): f"total - n * {b_i[lam]}",
            }
            residual_sql = f"{_penalty_column_name('taste_left', lam)} - taste_n * {_penalty_column_name('b_u', lam)}"
            interaction_effects[_penalty_column_name("b_ui", lam)] = (
                f"IF(taste_n > 0, {regularised_mean(residual_sql, 'taste_n', lam)}, 0)"
            )
        cells_df = self.by_user.with_sums(
            self.cells, user_sums, user_item_group_sums
        ).where("user_n > 0")
        return cells_df.select("*", *to_aliased_columns(main_effects)).select(
            "*", *to_aliased_columns(interaction_effects)
        )


@contextmanager
def open_sweep(
    train: DataFrame,
    holdout: DataFrame,
    deepest: Step,
    groups: GroupAssignments = GroupAssignments(),
    cache: bool = True,
    totals: RatingTotals | None = None,
) -> Iterator[PenaltySweep]:
    """Build the cells for every model up to `deepest` and yield a sweep. A single pass does not need `cache`.

    The item model needs only one cell per item. Deeper models also need cells to be separate per user.
    Pass `totals` to reuse an existing result of `compute_item_totals` for `train`.
    """
    groups = deepest.groups_used(groups)
    known_users = build_key_lookup(train, "user_id")
    item_totals = totals or compute_item_totals(
        train, groups.lookups if deepest > Step.ITEM else [known_users]
    )
    mu = double_literal(item_totals.mu)
    item_df = item_totals.table.selectExpr(
        "item_id", "n AS item_n", f"total - n * {mu} AS item_total"
    )
    item_lookup = Lookup(
        item_df, ["item_id"], ["item_n", "item_total"], n_rows=item_totals.n_keys
    )

    train_exprs = {"n": "1L", "total": f"rating - {mu}"}
    holdout_exprs = {
        "held": "1L",
        "held_total": f"rating - {mu}",
        "held_squares": f"(rating - {mu}) * (rating - {mu})",
    }
    if deepest <= Step.ITEM:
        cells_df = (
            join_lookups(holdout, known_users, how="left_semi")
            .groupBy("item_id")
            .agg(*to_aliased_columns(sum_expressions(holdout_exprs)))
        )
        cells_df, _ = checkpoint(
            join_lookups(cells_df, item_lookup, how="inner", skewed=False)
        )
        yield PenaltySweep(item_totals, deepest, cells_df, known_users=known_users)
        return

    def to_cells(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
        return df.selectExpr(
            "user_id",
            "item_id",
            *[
                f"{exprs.get(name, 0)} AS {name}"
                for name in train_exprs | holdout_exprs
            ],
        )

    cells_df = to_cells(train, train_exprs).union(to_cells(holdout, holdout_exprs))
    by_user = UserPartitionedTable(
        cells_df,
        item_totals,
        [item_lookup, *groups.lookups],
        "item_group" if groups.items else None,
    )
    with by_user if cache else nullcontext():
        yield PenaltySweep(
            item_totals,
            deepest,
            by_user.rows.where("item_n IS NOT NULL"),
            by_user=by_user,
        )


def user_group_gain_sql(
    train_residual_col: str, holdout_residual_col: str, lam: float
) -> str:
    """Return SQL for the squared error reduction from `b_iu`, given the residual sums of one item and user group."""
    return f"IF(n > 0, {_error_reduction_sql(regularised_mean(train_residual_col, 'n', lam), holdout_residual_col)}, 0)"


def _get_required_penalties(trials: list[_Trial], step: Step) -> list[float]:
    """Return the sorted, distinct penalties of the trials that need the term added by `step`."""
    return sorted({lam for trial_step, lam in trials if trial_step >= step})


def _penalty_column_name(name: str, lam: float) -> str:
    return re.sub(r"\W", "_", f"{name}_at_{lam}".replace("-", "minus_"))


def _error_reduction_sql(effect_sql: str, holdout_total_col: str) -> str:
    """Return SQL for the reduction in a cell's holdout squared error from adding `effect_sql` to the prediction."""
    return f"({effect_sql}) * (2 * {holdout_total_col} - held * ({effect_sql}))"
