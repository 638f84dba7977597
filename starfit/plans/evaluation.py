"""Evaluate the models with precomputed group assignments and publish the results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starfit.operators import leaderboards
from starfit.operators.diagnostics import evaluate_time_effect
from starfit.operators.effects import Step
from starfit.operators.folds import DEFAULT_FOLDS, TUNED_STEPS, open_folds
from starfit.operators.groups import GroupAssignments
from starfit.operators.search import search_coarse_to_fine
from starfit.operators.temporal import add_time_effect
from starfit.operators.tuning import fit_grid_tuned_item_model
from starfit.sources.outputs import VersionedOutput, Version


def publish_test_results(
    train: DataFrame, test: DataFrame, groups: GroupAssignments, output_dir: str
) -> Version:
    """Publish the test error of all six models as `results`."""
    spark = train.sparkSession
    results = leaderboards.evaluate_all_models(train, test, groups)
    return VersionedOutput(spark, output_dir).publish(
        {"results": leaderboards.build_leaderboard(spark, results)}
    )


def publish_validation_results(
    train: DataFrame,
    test: DataFrame,
    validation: DataFrame,
    groups: GroupAssignments,
    output_dir: str,
) -> Version:
    """Tune on `test`, refit on `train` plus `test`, and publish the errors on `validation` as `results`."""
    spark = train.sparkSession
    tuning_results = leaderboards.evaluate_tuned_models(train, test, groups)
    results = leaderboards.evaluate_refitted_models(
        train.unionByName(test), validation, groups, tuning_results
    )
    return VersionedOutput(spark, output_dir).publish(
        {"results": leaderboards.build_leaderboard(spark, results)}
    )


def publish_cross_validation(
    ratings: DataFrame,
    groups: GroupAssignments,
    output_dir: str,
    n_folds: int = DEFAULT_FOLDS,
    steps: Sequence[Step] = TUNED_STEPS,
) -> Version:
    """Tune each model in `steps` across all folds, and publish the per-fold `results` and the search `trials`."""
    with open_folds(ratings, max(steps), groups, n_folds) as folds:
        search_results = search_coarse_to_fine(folds, steps)
        tables = {
            "results": folds.results(search_results),
            "trials": folds.trials(search_results),
        }
    return VersionedOutput(ratings.sparkSession, output_dir).publish(
        tables, n_folds=n_folds
    )


def publish_time_study(
    train: DataFrame, test: DataFrame, validation: DataFrame, output_dir: str
) -> Version:
    """Publish the tables used to assess the time effect: `first_ratings`, `time_effect` and `results`."""
    dev_df = train.unionByName(test)
    model = add_time_effect(fit_grid_tuned_item_model(train, test), train, dev_df)
    tables = {
        "results": evaluate_time_effect(
            model, {"test": test, "validation": validation}
        ),
        "first_ratings": model.firsts.table,
        "time_effect": model.effect_by_day(dev_df),
    }
    return VersionedOutput(train.sparkSession, output_dir).publish(tables)
