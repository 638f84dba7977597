"""Cross-validation of the nested models, so that penalty tuning and model ranking do not depend on a single holdout.

No fold is fitted from scratch. One pass aggregates the ratings by item and fold, and each fold's mean
and item effects are derived by subtracting its own sums from the totals. The ratings are then shuffled
by user once, regardless of the number of folds. Each fold runs its penalty sweep on that shared table,
using its own rows as the holdout. Time series folds work the same way, but also exclude later periods.

If the item totals can be broadcast, the table has no per-fold columns and one pass evaluates all folds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema

from starfit.functions.measures import (
    double_literal,
    to_aliased_columns,
    regularised_mean,
    sum_expressions,
)
from starfit.operators.by_user import UserPartitionedTable
from starfit.operators.effects import DEFAULT_LAM, Step, RatingTotals
from starfit.operators.fold_sums import FoldSums
from starfit.operators.groups import GroupAssignments
from starfit.operators.lookup import Lookup, join_lookups
from starfit.operators.per_key import build_aggregate_lookup
from starfit.operators.search import SearchResult
from starfit.operators.sweep import (
    PENALTIES_PER_PASS,
    PenaltySweep,
    user_group_gain_sql,
)
from starfit.session import run_concurrently
from starfit.sources.schemas import USER_ITEM_KEY
from starfit.sources.scratch import checkpoint, checkpoint_columnar
from starfit.sources.tables import create_small_table, union_all

DEFAULT_FOLDS = 5
TUNED_STEPS = (Step.ITEM, Step.ITEM_USER, Step.ITEM_GROUP, Step.FULL)

_STEP_DEPTHS = {step: depth for depth, step in enumerate((Step.MEAN, *TUNED_STEPS))}


def fold_id_sql(n_folds: int) -> str:
    """Return SQL for a rating's 1-based fold. It depends only on the ids, so no (user, item) pair is in both training and holdout."""
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    return f"int(1 + (pmod(user_id, {n_folds}) + pmod(item_id, {n_folds})) % {n_folds})"


@dataclass(frozen=True)
class _MultiFoldEvaluator:
    """Evaluates trials for all `sweeps` of a shared table at once. `items` holds each fold's training totals."""

    by_user: UserPartitionedTable
    items: Lookup
    sweeps: list[PenaltySweep]
    in_order: bool

    def __call__(self, trials: Sequence[tuple[Step, float]]) -> None:
        """Evaluate pending trials. If a user's rows span multiple partitions, leave them to the individual sweeps."""
        if self.by_user.in_runs:
            pending_trials = sorted(
                {trial for sweep in self.sweeps for trial in sweep.unmeasured(trials)}
            )
            for lam_batch in batched(
                sorted({lam for _, lam in pending_trials}), PENALTIES_PER_PASS
            ):
                self._measure(
                    [(step, lam) for step, lam in pending_trials if lam in lam_batch]
                )

    def _measure(self, trials: list[tuple[Step, float]]) -> None:
        df = self.by_user.rows
        df = df.withColumns(
            {
                name: lit(0)
                for name in ("item_group", "user_group")
                if name not in df.columns
            }
        )
        key_exprs = {
            "fold": "0",
            "trial": "0",
            "item_id": "item_id",
            "user_group": "user_group",
        }
        value_exprs, metric_exprs = {"n": "0L", "held": "0L", "squares": "0D"}, {
            "held": "held",
            "squares": "squares",
        }
        for trial_idx, (step, lam) in enumerate(trials):
            if step is Step.FULL:
                value_exprs |= {
                    f"left_{trial_idx}": "0D",
                    f"held_left_{trial_idx}": "0D",
                }
                metric_exprs[f"gain_{trial_idx}"] = user_group_gain_sql(
                    f"left_{trial_idx}", f"held_left_{trial_idx}", lam
                )
        schema = df.select(
            *to_aliased_columns(key_exprs | value_exprs)
        ).schema.toNullable()
        depth_trials = [(_STEP_DEPTHS[step], lam) for step, lam in trials]
        means = [sweep.items.mu for sweep in self.sweeps]
        aggregator = FoldSums(
            depth_trials,
            [None if mean is None else float(mean) for mean in means],
            self.in_order,
        )
        items_broadcast = df.sparkSession.sparkContext.broadcast(
            self.items.table.toArrow()
        )
        arrow_schema = to_arrow_schema(schema)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return aggregator.add_up(batches, items_broadcast.value, arrow_schema)

        sums_df = (
            df.mapInArrow(aggregate_partition, schema)
            .groupBy(*key_exprs)
            .agg(*[F.sum(name).alias(name) for name in value_exprs])
        )
        try:
            metrics = (
                sums_df.groupBy("fold", "trial")
                .agg(*to_aliased_columns(sum_expressions(metric_exprs)))
                .collect()
            )
        finally:
            items_broadcast.destroy()
        metrics = {(row.fold, row.trial): row.asDict() for row in metrics}
        for fold, sweep in enumerate(self.sweeps, 1):
            gains = metrics.get((fold, None), {})
            for trial_idx, trial in enumerate(trials):
                trial_metrics = metrics.get(
                    (fold, trial_idx), {"held": 0, "squares": 0.0}
                )
                sweep.remember(
                    trial,
                    trial_metrics["held"],
                    trial_metrics["squares"] - gains.get(f"gain_{trial_idx}", 0.0),
                )


@dataclass(frozen=True)
class CrossValidationFolds:
    """The penalty sweep and row count of each fold. Create instances with `open_folds`.

    Evaluates trials through the same interface as a single sweep, so it works with any penalty search.
    """

    sweeps: list[PenaltySweep]
    sizes: list[int]
    passes: list[_MultiFoldEvaluator] = field(default_factory=list)

    @classmethod
    def joined(cls, fold_sets: Sequence[CrossValidationFolds]) -> CrossValidationFolds:
        """Concatenate the folds of all `fold_sets`, preserving order."""
        return cls(
            [sweep for fold_set in fold_sets for sweep in fold_set.sweeps],
            [size for fold_set in fold_sets for size in fold_set.sizes],
            [evaluator for fold_set in fold_sets for evaluator in fold_set.passes],
        )

    @property
    def spark(self) -> SparkSession:
        return self.sweeps[0].spark

    def __call__(self, trials: Sequence[tuple[Step, float]]) -> list[float | None]:
        """Return the RMSE of each `(step, lam)` pooled over all folds, or None if no rows were scored."""
        return [self._pooled(fold_rmses) for fold_rmses in zip(*self.by_fold(trials))]

    def by_fold(self, trials: Sequence[tuple[Step, float]]) -> list[list[float | None]]:
        run_concurrently(
            self.spark, [partial(evaluator, trials) for evaluator in self.passes]
        )
        return run_concurrently(
            self.spark, [partial(sweep, trials) for sweep in self.sweeps]
        )

    def results(self, searches: Mapping[Step, SearchResult]) -> DataFrame:
        """Return one row per step and fold with the best `lam`, the fold's `rmse` at that penalty and the pooled `cv_rmse`."""
        rows = []
        for step, search in searches.items():
            best_trial = [(step, search.best.lam)]
            (cv_rmse,) = self(best_trial)
            lam = None if cv_rmse is None else search.best.lam
            for fold, (sweep, size) in enumerate(zip(self.sweeps, self.sizes), 1):
                rows.append(
                    (
                        int(step),
                        fold,
                        lam,
                        size,
                        sweep.n_scored,
                        *sweep(best_trial),
                        cv_rmse,
                    )
                )
        schema = "step int, fold int, lam double, n_rows bigint, n_scored bigint, rmse double, cv_rmse double"
        return create_small_table(self.spark, rows, schema)

    def trials(self, searches: Mapping[Step, SearchResult]) -> DataFrame:
        """Return every penalty evaluated for each step, in order, with its `cv_rmse`."""
        rows = [
            (int(step), trial_number, trial.lam, trial.rmse)
            for step, search in searches.items()
            for trial_number, trial in enumerate(search.trials, 1)
        ]
        return create_small_table(
            self.spark, rows, "step int, trial int, lam double, cv_rmse double"
        )

    def held_out(self, lam: float) -> tuple[DataFrame, list[str]]:
        """Return each fold's scored (user, item) pairs with their out-of-fold `mu` and effects, plus the effect column names.

        Each pair aggregates `n` ratings, and `total` is the sum of their deviations from `mu`.
        """
        fold_dfs = run_concurrently(
            self.spark,
            [partial(_compute_holdout_sums, sweep, lam) for sweep in self.sweeps],
        )
        holdout_df = union_all(
            [df.withColumn("fold", lit(fold)) for fold, df in enumerate(fold_dfs, 1)]
        )
        return (
            holdout_df,
            holdout_df.drop(*USER_ITEM_KEY, "fold", "n", "total", "mu").columns,
        )

    def _pooled(self, fold_rmses: Sequence[float | None]) -> float | None:
        scored_folds = [
            (sweep.n_scored, rmse)
            for sweep, rmse in zip(self.sweeps, fold_rmses)
            if sweep.n_scored
        ]
        return (
            math.sqrt(
                sum(n * rmse**2 for n, rmse in scored_folds)
                / sum(n for n, _ in scored_folds)
            )
            if scored_folds
            else None
        )


def open_folds(
    ratings: DataFrame,
    deepest: Step,
    groups: GroupAssignments = GroupAssignments(),
    n_folds: int = DEFAULT_FOLDS,
) -> AbstractContextManager[CrossValidationFolds]:
    """Prepare folds for every model up to `deepest`. A row is scored only if both its user and its item appear in other folds."""
    return _open(
        ratings.withColumn("fold", expr(fold_id_sql(n_folds))),
        n_folds,
        deepest,
        groups,
        in_order=False,
    )


def open_time_series_folds(
    ratings: DataFrame,
    period: Column,
    n_periods: int,
    deepest: Step,
    groups: GroupAssignments = GroupAssignments(),
) -> AbstractContextManager[CrossValidationFolds]:
    """Like `open_folds`, but the model for each `period` from 1 is trained only on earlier periods. Period 0 is never scored."""
    return _open(
        ratings.withColumn("fold", period), n_periods, deepest, groups, in_order=True
    )


def predict_out_of_fold(
    ratings: DataFrame,
    step: Step,
    lam: float = DEFAULT_LAM,
    groups: GroupAssignments = GroupAssignments(),
    n_folds: int = DEFAULT_FOLDS,
) -> DataFrame:
    """Add `fold` to `ratings`, along with `mu`, the effects and `pred` from a model trained on the other folds.

    No rating leaks into its own prediction, so these columns can be used to train a downstream model. They
    are null if the row's user or item appears in no other fold. Existing columns with these names are replaced.
    """
    with open_folds(ratings, step, groups, n_folds) as folds:
        holdout_df, effect_cols = folds.held_out(lam)
        term_cols = ["mu", *effect_cols]
        holdout_df, metrics = checkpoint_columnar(
            holdout_df.select(*USER_ITEM_KEY, *term_cols)
        )
    df = ratings.drop("fold", "pred", *term_cols).withColumn(
        "fold", expr(fold_id_sql(n_folds))
    )
    df = join_lookups(
        df, Lookup(holdout_df, USER_ITEM_KEY, term_cols, n_rows=metrics["n_rows"])
    )
    return df.withColumn("pred", expr(" + ".join(term_cols)))


@contextmanager
def _open(
    ratings: DataFrame,
    n_folds: int,
    deepest: Step,
    groups: GroupAssignments,
    in_order: bool,
) -> Iterator[CrossValidationFolds]:
    groups, folds = deepest.groups_used(groups), range(1, n_folds + 1)
    overall_totals, item_lookup, train_totals = _compute_out_of_fold_totals(
        ratings, folds, ">=" if in_order else "="
    )
    sizes = [
        overall_totals.n_ratings - item_totals.n_ratings for item_totals in train_totals
    ]
    if in_order:
        sizes = [
            n_remaining - n_later for n_remaining, n_later in pairwise([*sizes, 0])
        ]

    stats_df = ratings.selectExpr(
        *USER_ITEM_KEY,
        "fold",
        "1L AS n",
        "rating AS total",
        "rating * rating AS squares",
    )
    secondary_key = "item_group" if groups.items else None
    extra_keys = {"fold": n_folds + 1 if in_order else 1}
    can_broadcast = item_lookup.fits_broadcast
    with UserPartitionedTable(
        stats_df,
        overall_totals,
        groups.lookups if can_broadcast else [item_lookup, *groups.lookups],
        secondary_key,
        extra_keys,
    ) as partitioned:
        shared_df = (
            join_lookups(partitioned.rows, item_lookup)
            if can_broadcast
            else partitioned.rows
        )
        keys = [
            *USER_ITEM_KEY,
            *(name for lookup in groups.lookups for name in lookup.values),
        ]
        sweeps = []
        for fold, item_totals in zip(folds, train_totals):
            fold_df = shared_df.where(f"fold <= {fold}") if in_order else shared_df
            sweeps.append(
                PenaltySweep(
                    item_totals,
                    deepest,
                    _build_fold_cells(fold_df, keys, fold, item_totals.mu),
                    by_user=partitioned,
                )
            )
        yield CrossValidationFolds(
            sweeps,
            sizes,
            (
                [_MultiFoldEvaluator(partitioned, item_lookup, sweeps, in_order)]
                if can_broadcast
                else []
            ),
        )


def _compute_out_of_fold_totals(
    ratings: DataFrame, folds: range, exclusion_op: str
) -> tuple[RatingTotals, Lookup, list[RatingTotals]]:
    """Return the overall item totals, a single lookup of every fold's training totals, and those totals as a per-fold list."""
    value_exprs = {
        "n": "1L",
        "total": "rating",
        "n_null": "int(user_id IS NULL OR item_id IS NULL OR rating IS NULL)",
    }
    train_exprs = {}
    for fold in folds:
        for name in ("n", "total"):
            value_exprs[f"own_{name}_{fold}"] = (
                f"IF(fold {exclusion_op} {fold}, {value_exprs[name]}, 0)"
            )
            train_exprs[f"{name}_{fold}"] = f"{name} - own_{name}_{fold}"
    totals_df = (
        ratings.groupBy("item_id")
        .agg(*to_aliased_columns(sum_expressions(value_exprs)))
        .select("item_id", "n", "total", "n_null", *to_aliased_columns(train_exprs))
    )
    grand_total_exprs = {
        name: f"coalesce(sum({name}), 0)" for name in totals_df.columns[1:]
    }
    totals_df, metrics = checkpoint(
        totals_df,
        **grand_total_exprs,
        **{f"n_rows_{fold}": f"count_if(n_{fold} > 0)" for fold in folds},
    )
    if metrics["n_null"]:
        raise ValueError(
            f"{metrics['n_null']} rows lack an id or the rating; set them aside before fitting"
        )

    def build_totals(suffix: str) -> RatingTotals:
        n, total, n_items = (
            metrics[name + suffix] for name in ("n", "total", "n_rows")
        )
        items_df = totals_df.selectExpr(
            "item_id", f"n{suffix} AS n", f"total{suffix} AS total"
        ).where("n > 0")
        return RatingTotals(items_df, "item_id", n_items, n, total / n if n else None)

    return (
        build_totals(""),
        Lookup(totals_df, ["item_id"], train_exprs, n_rows=metrics["n_rows"]),
        [build_totals(f"_{fold}") for fold in folds],
    )


def _build_fold_cells(
    df: DataFrame, keys: list[str], fold: int, mean: float | None
) -> DataFrame:
    """Project the shared table into the mean-centered training and holdout statistics for one fold's sweep."""
    is_holdout = f"fold = {fold}"
    mu = double_literal(mean)
    cell_exprs = {
        "n": f"IF({is_holdout}, 0, n)",
        "total": f"IF({is_holdout}, 0, total - n * {mu})",
        "held": f"IF({is_holdout}, n, 0)",
        "held_total": f"IF({is_holdout}, total - n * {mu}, 0)",
        "held_squares": f"IF({is_holdout}, squares - (2 * total - n * {mu}) * {mu}, 0)",
        "item_n": f"n_{fold}",
        "item_total": f"total_{fold} - n_{fold} * {mu}",
    }
    return df.select(*keys, *to_aliased_columns(cell_exprs)).where("item_n > 0")


def _compute_holdout_sums(sweep: PenaltySweep, lam: float) -> DataFrame:
    """Compute one fold of `CrossValidationFolds.held_out`. Aggregates while still partitioned by user, before any join can reshuffle."""
    cells_df, effect_cols = sweep.cells_with_effects(lam)
    is_full_model = sweep.deepest is Step.FULL
    agg_exprs = {
        "n": "sum(held)",
        "total": "sum(held_total)",
        "mu": double_literal(sweep.items.mu),
    }
    agg_exprs |= {
        name: f"max({name})"
        for name in ([*effect_cols, "user_group"] if is_full_model else effect_cols)
    }
    holdout_df = (
        cells_df.where("held > 0")
        .groupBy(*USER_ITEM_KEY)
        .agg(*to_aliased_columns(agg_exprs))
    )
    if not is_full_model:
        return holdout_df
    b_iu = regularised_mean(
        f"sum(total - n * ({' + '.join(effect_cols)}))", "sum(n)", lam
    )
    b_iu_lookup = build_aggregate_lookup(
        cells_df.where("n > 0"), ["item_id", "user_group"], {"b_iu": b_iu}, default=0.0
    )
    return join_lookups(holdout_df, b_iu_lookup, like=sweep.cells).drop("user_group")
