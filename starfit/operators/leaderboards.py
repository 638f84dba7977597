"""Model comparison, with each model evaluated at its own regularisation penalty."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starfit.functions.measures import rmse
from starfit.operators.effects import Step, RatingTotals
from starfit.operators.groups import GroupAssignments
from starfit.operators.search import search_coarse_to_fine
from starfit.operators.sweep import PenaltySweep, open_sweep
from starfit.operators.temporal import TimeModel, fit_time_model
from starfit.operators.tuning import select_item_model_penalty
from starfit.session import run_concurrently
from starfit.sources.tables import create_small_table

# The steps that build up to the final model. The time effect is excluded because it barely improves the error.
FINAL_STEPS = (Step.MEAN, Step.ITEM, Step.ITEM_USER, Step.ITEM_GROUP, Step.FULL)


class ModelScore(NamedTuple):
    """A model's RMSE over the `n_scored` holdout rows whose user and item were both seen in training."""

    step: Step
    lam: float | None
    n_scored: int
    rmse: float | None


def evaluate_tuned_models(
    train: DataFrame,
    test: DataFrame,
    groups: GroupAssignments,
    steps: Sequence[Step] = FINAL_STEPS,
) -> list[ModelScore]:
    """Tune each model by coarse-to-fine search, and report its test error at the best penalty."""
    with open_sweep(train, test, max(steps), groups) as sweep:
        search_results = search_coarse_to_fine(
            sweep, [step for step in steps if step is not Step.MEAN]
        )
        return _evaluate_at_penalties(
            sweep,
            {
                step: search_results[step].best.lam if step in search_results else None
                for step in steps
            },
        )


def evaluate_refitted_models(
    dev: DataFrame,
    validation: DataFrame,
    groups: GroupAssignments,
    tuned_scores: Iterable[ModelScore],
    totals: RatingTotals | None = None,
) -> list[ModelScore]:
    """Refit each tuned model on `dev`, including the mean, and report its error on `validation`."""
    penalties = {score.step: score.lam for score in tuned_scores}
    with open_sweep(
        dev, validation, max(penalties), groups, cache=False, totals=totals
    ) as sweep:
        return _evaluate_at_penalties(sweep, penalties)


def evaluate_all_models(
    train: DataFrame, test: DataFrame, groups: GroupAssignments
) -> list[ModelScore]:
    """Evaluate all six models on `test`. The item model is tuned on the full grid, and the time model reuses its penalty."""

    def evaluate_baselines_and_time() -> list[ModelScore]:
        with open_sweep(train, test, Step.ITEM) as sweep:
            mean_score, item_score = evaluate_grid_baselines(sweep)
        return [
            mean_score,
            item_score,
            evaluate_time_model(
                fit_time_model(train, train.unionByName(test), item_score.lam), test
            ),
        ]

    def evaluate_remaining_models() -> list[ModelScore]:
        return evaluate_tuned_models(
            train, test, groups, (Step.ITEM_USER, Step.ITEM_GROUP, Step.FULL)
        )

    return sorted(
        score
        for scores in run_concurrently(
            train.sparkSession, [evaluate_baselines_and_time, evaluate_remaining_models]
        )
        for score in scores
    )


def evaluate_grid_baselines(sweep: PenaltySweep) -> list[ModelScore]:
    """Evaluate the mean model, and the item model at its best penalty on the full grid."""
    return _evaluate_at_penalties(
        sweep, {Step.MEAN: None, Step.ITEM: select_item_model_penalty(sweep)}
    )


def evaluate_time_model(model: TimeModel, holdout: DataFrame) -> ModelScore:
    """Evaluate the time model. Undated rows get no prediction, so it scores slightly fewer rows than the other models."""
    n_scored, error = (
        model.score(holdout).where("pred IS NOT NULL").agg(count("*"), rmse()).first()
    )
    return ModelScore(Step.TIME, model.base.lam, n_scored, error)


def build_leaderboard(spark: SparkSession, scores: Iterable[ModelScore]) -> DataFrame:
    rows = [(int(step), step.label, *result) for step, *result in scores]
    return create_small_table(
        spark, rows, "step int, method string, lam double, n_scored bigint, rmse double"
    )


def compare_to_baseline(
    spark: SparkSession, baseline: ModelScore, final: ModelScore
) -> DataFrame:
    """Return one row with each model's penalty and RMSE, and the `ratio` of the final RMSE to the baseline RMSE."""
    ratio = final.rmse / baseline.rmse if baseline.rmse else None
    return create_small_table(
        spark,
        [(baseline.lam, baseline.rmse, final.lam, final.rmse, ratio)],
        "baseline_lam double, baseline_rmse double, final_lam double, final_rmse double, ratio double",
    )


def _evaluate_at_penalties(
    sweep: PenaltySweep, penalties: dict[Step, float | None]
) -> list[ModelScore]:
    errors = sweep([(step, lam or 0.0) for step, lam in penalties.items()])
    return [
        ModelScore(step, lam, sweep.n_scored, error)
        for (step, lam), error in zip(penalties.items(), errors)
    ]
