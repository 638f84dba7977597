"""Tune the regularisation penalty of built-in models and custom predictors."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from starfit.functions.measures import rmse
from starfit.operators.effects import EffectsModel, Step
from starfit.operators.groups import GroupAssignments
from starfit.operators.search import (
    PENALTY_GRID,
    INITIAL_LAM,
    TIE_TOLERANCE,
    SearchResult,
    select_best_penalty,
    search_coarse_to_fine,
)
from starfit.operators.splitting import filter_covered
from starfit.operators.sweep import PenaltySweep, open_sweep
from starfit.session import run_concurrently
from starfit.sources.scratch import checkpoint_columnar
from starfit.sources.tables import create_small_table

# Fits on the first DataFrame with the given penalty, and returns the second with a `pred` column.
Predictor = Callable[[DataFrame, DataFrame, float], DataFrame]

# Order-independent checksum of the ratings. Uses a sum because duplicate rows would cancel out under XOR.
_ROW_CHECKSUM_SQL = "sum(CAST(xxhash64(bigint(user_id), bigint(item_id), double(rating)) AS decimal(38, 0)))"


def tune_penalty(
    train: DataFrame,
    test: DataFrame,
    step: Step,
    groups: GroupAssignments = GroupAssignments(),
) -> SearchResult:
    """Run the coarse-to-fine penalty search for one built-in model."""
    with open_sweep(train, test, step, groups) as sweep:
        return search_coarse_to_fine(sweep, [step])[step]


def tune_predictors(
    train: DataFrame, test: DataFrame, predictors: Mapping[str, Predictor]
) -> dict[str, SearchResult]:
    """Run the coarse-to-fine penalty search for custom predictors.

    A predictor receives the test rows whose user and item both occur in `train`. A trial that drops,
    duplicates or modifies a row, or predicts null for it, has no RMSE and is never selected. Trials
    run concurrently, so a predictor may be called from multiple threads.
    """
    covered_df, expected = checkpoint_columnar(
        filter_covered(test, train), digest=_ROW_CHECKSUM_SQL
    )

    def evaluate_trial(name: str, lam: float) -> float | None:
        predictions_df = predictors[name](train, covered_df, lam)
        *count_and_checksum, error = predictions_df.agg(
            count("*"), expr(_ROW_CHECKSUM_SQL), rmse()
        ).first()
        return (
            error
            if count_and_checksum == [expected["n_rows"], expected["digest"]]
            else None
        )

    def evaluate_trials(trials: Sequence[tuple[str, float]]) -> list[float | None]:
        return run_concurrently(
            train.sparkSession, [partial(evaluate_trial, *trial) for trial in trials]
        )

    return search_coarse_to_fine(evaluate_trials, predictors)


def select_item_model_penalty(sweep: PenaltySweep) -> float:
    """Return the item model's best penalty on the full grid. The time model and the residual charts reuse it."""
    best = select_best_penalty(sweep.curve(Step.ITEM))
    return best.lam if best else INITIAL_LAM


def fit_grid_tuned_item_model(train: DataFrame, test: DataFrame) -> EffectsModel:
    """Fit the item model on `train` with the penalty from `select_item_model_penalty`."""
    with open_sweep(train, test, Step.ITEM) as sweep:
        return sweep.items.model("b_i", select_item_model_penalty(sweep))


def build_grid_table(sweep: PenaltySweep, step: Step) -> DataFrame:
    """Return one model's `rmse` at every penalty in the grid, flagging the best penalty with `is_best`."""
    curve = sweep.curve(step)
    best = select_best_penalty(curve)
    rows = [
        (lam, sweep.n_scored, error, best is not None and lam == best.lam)
        for lam, error in curve.items()
    ]
    return create_small_table(
        sweep.spark, rows, "lam double, n_scored bigint, rmse double, is_best boolean"
    )


def build_curves_table(sweep: PenaltySweep, steps: Sequence[Step]) -> DataFrame:
    """Return the `rmse` of each model in `steps` at every penalty in the grid."""
    trials = [(step, lam) for step in steps for lam in PENALTY_GRID]
    rows = [
        (int(step), lam, error) for (step, lam), error in zip(trials, sweep(trials))
    ]
    return create_small_table(sweep.spark, rows, "step int, lam double, rmse double")


def build_trials_table(sweep: PenaltySweep, step: Step) -> DataFrame:
    """Return every trial of one model's coarse-to-fine search, with the best result so far."""
    trials = search_coarse_to_fine(sweep, [step])[step].trials
    rows = [
        (trial_number, trial.level, trial.lam, trial.rmse, *trial.best)
        for trial_number, trial in enumerate(trials, 1)
    ]
    return create_small_table(
        sweep.spark,
        rows,
        "trial int, round_no int, lam double, rmse double, best_lam double, best_rmse double",
    )


def build_agreement_table(sweep: PenaltySweep, step: Step) -> DataFrame:
    """Return one row comparing the result of the coarse-to-fine search with that of the full grid search."""
    grid_lam, grid_rmse = select_best_penalty(sweep.curve(step)) or (None, None)
    search_best = search_coarse_to_fine(sweep, [step])[step].best
    same_rmse = (
        grid_rmse is not None and abs(grid_rmse - search_best.rmse) <= TIE_TOLERANCE
    )
    return create_small_table(
        sweep.spark,
        [(grid_lam, grid_rmse, *search_best, grid_lam == search_best.lam, same_rmse)],
        "grid_lam double, grid_rmse double, search_lam double, search_rmse double, same_lam boolean, same_rmse boolean",
    )
