"""Queries that tune the regularisation penalty and compare the tuned models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfit.functions.ratings import clip_rating
from starfit.operators import drift, leaderboards, tuning
from starfit.operators.effects import Step, RatingTotals
from starfit.operators.folds import predict_out_of_fold
from starfit.operators.sweep import open_sweep
from starfit.plans import evaluation
from starfit.plans.models import publish_stacked_model
from starfit.queries.models import load_predefined_groups
from starfit.sources.schemas import USER_ITEM_KEY, RATING_COLUMNS
from starfit.sources.scratch import new_scratch_path
from starfit.sources.tables import Inputs, create_small_table


def lambda_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item model's test error for all 41 penalties in the grid, flagging the best one."""
    with _open_penalty_sweep(spark, data_dir, Step.ITEM) as sweep:
        return tuning.build_grid_table(sweep, Step.ITEM)


def lambda_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test error of the item and user, item group and full models across the penalty grid."""
    with _open_penalty_sweep(spark, data_dir, Step.FULL) as sweep:
        return tuning.build_curves_table(
            sweep, (Step.ITEM_USER, Step.ITEM_GROUP, Step.FULL)
        )


def coarse_to_fine_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 11 trials of the coarse-to-fine penalty search for the item and user model."""
    with _open_penalty_sweep(spark, data_dir, Step.ITEM_USER) as sweep:
        return tuning.build_trials_table(sweep, Step.ITEM_USER)


def search_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether coarse-to-fine search and grid search select the same penalty for the item model."""
    with _open_penalty_sweep(spark, data_dir, Step.ITEM) as sweep:
        return tuning.build_agreement_table(sweep, Step.ITEM)


def tune_item_group_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best penalty and its test error for the item group model."""
    return _tune_penalty(spark, data_dir, Step.ITEM_GROUP)


def tune_full_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best penalty and its test error for the full model."""
    return _tune_penalty(spark, data_dir, Step.FULL)


def tune_custom_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune two custom models through the public API for user-defined predictors."""
    inputs = Inputs(spark, data_dir)
    # The first effect's sums do not depend on the penalty, so all trials reuse the same aggregation and join.
    user_totals = RatingTotals.of(inputs.train, "user_id")
    splits_with_totals = [
        user_totals.carried_by(df.select(*USER_ITEM_KEY, "rating"))
        for df in (inputs.train, inputs.test)
    ]

    def predict_user_only(_train: DataFrame, test: DataFrame, lam: float) -> DataFrame:
        return user_totals.model("b_u", lam, carried=True).score(test)

    def predict_user_item_clipped(
        train: DataFrame, test: DataFrame, lam: float
    ) -> DataFrame:
        scored = (
            user_totals.model("b_u", lam, carried=True)
            .extended(train, "b_i", ["item_id"])
            .score(test)
        )
        return scored.withColumn("pred", clip_rating("pred"))

    predictors = {
        "user_only": predict_user_only,
        "user_item_clipped": predict_user_item_clipped,
    }
    searches = tuning.tune_predictors(*splits_with_totals, predictors)
    rows = [(name, *search.best) for name, search in searches.items()]
    return create_small_table(spark, rows, "model string, lam double, rmse double")


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the validation error of the tuned full model with that of the tuned item and user baseline."""
    inputs = Inputs(spark, data_dir)
    groups = load_predefined_groups(inputs)
    tuned = leaderboards.evaluate_tuned_models(
        inputs.train, inputs.test, groups, (Step.ITEM_USER, Step.FULL)
    )
    baseline, final = leaderboards.evaluate_refitted_models(
        inputs.dev, inputs.validation, groups, tuned
    )
    return leaderboards.compare_to_baseline(spark, baseline, final)


def leaderboard_on_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all six models on the test ratings, each with its tuned penalty."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "leaderboard")
    return evaluation.publish_test_results(
        inputs.train, inputs.test, load_predefined_groups(inputs), output_dir
    ).table("results")


def leaderboard_on_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the five selected models, refit them on all development ratings and evaluate on the validation ratings."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "leaderboard")
    snapshots = inputs.train, inputs.test, inputs.validation
    return evaluation.publish_validation_results(
        *snapshots, load_predefined_groups(inputs), output_dir
    ).table("results")


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and compare the four penalised models with five-fold cross-validation on the development ratings."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "folds")
    return evaluation.publish_cross_validation(
        inputs.dev, load_predefined_groups(inputs), output_dir
    ).table("results")


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each development rating with the full model fitted on the other four folds, with one column per term."""
    inputs = Inputs(spark, data_dir)
    predictions = predict_out_of_fold(
        inputs.dev, Step.FULL, groups=load_predefined_groups(inputs)
    )
    return predictions.select(
        *RATING_COLUMNS, "fold", "mu", "b_i", "b_u", "b_ui", "b_iu", "pred"
    )


def stack_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold stacking weights for the full model's effects, and the validation error with and without them."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "stack")
    return publish_stacked_model(
        inputs.dev, inputs.validation, load_predefined_groups(inputs), output_dir
    ).table("gains")


def tune_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the four penalised models with yearly expanding-window cross-validation on the development ratings."""
    inputs = Inputs(spark, data_dir)
    return drift.tune_by_year(inputs.dev, load_predefined_groups(inputs))


def _open_penalty_sweep(spark: SparkSession, data_dir: str, deepest: Step):
    inputs = Inputs(spark, data_dir)
    return open_sweep(
        inputs.train, inputs.test, deepest, load_predefined_groups(inputs)
    )


def _tune_penalty(spark: SparkSession, data_dir: str, step: Step) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    best = tuning.tune_penalty(
        inputs.train, inputs.test, step, load_predefined_groups(inputs)
    ).best
    return create_small_table(spark, [best], "lam double, rmse double")
