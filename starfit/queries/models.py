"""Effects and predictions of the nested models, using the default penalty and the predefined groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfit.operators import diagnostics, list_quality
from starfit.operators.effects import (
    EffectsModel,
    Step,
    fit_effects_model,
    get_main_effects,
)
from starfit.operators.groups import GroupAssignments
from starfit.operators.revisions import filter_valid_ratings
from starfit.plans import factors, models, updates
from starfit.sources.schemas import RATING_COLUMNS
from starfit.sources.scratch import new_scratch_path
from starfit.sources.tables import Inputs, union_with_label


def load_predefined_groups(inputs: Inputs) -> GroupAssignments:
    """Load the manually curated item groups (`item_shelves`) and user groups (`user_segments`)."""
    return GroupAssignments.of(
        inputs.table("item_shelves"), inputs.table("user_segments")
    )


def fit_on_train(inputs: Inputs, step: Step) -> EffectsModel:
    """Fit the effects model for `step` on the training ratings."""
    return fit_effects_model(
        inputs.train,
        step,
        groups=(
            load_predefined_groups(inputs)
            if step >= Step.ITEM_GROUP
            else GroupAssignments()
        ),
    )


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test error of the baseline that always predicts the training mean."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.evaluate_mean_baseline(inputs.train, inputs.test)


def item_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's rating bias relative to the global mean."""
    return fit_on_train(Inputs(spark, data_dir), Step.ITEM).table("b_i")


def user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating bias after accounting for item effects."""
    return fit_on_train(Inputs(spark, data_dir), Step.ITEM_USER).table("b_u")


def user_item_group_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interaction effect for each user and item group."""
    return fit_on_train(Inputs(spark, data_dir), Step.ITEM_GROUP).table("b_ui")


def item_user_group_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interaction effect for each item and user group, after accounting for the other three effects."""
    return fit_on_train(Inputs(spark, data_dir), Step.FULL).table("b_iu")


def predict_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the training mean for every test rating."""
    return _compute_test_residuals(spark, data_dir, Step.MEAN, "pred")


def predict_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test ratings from the mean and the item effect."""
    return _compute_test_residuals(spark, data_dir, Step.ITEM, "pred")


def predict_item_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test ratings from item and user effects, and include the residuals."""
    return _compute_test_residuals(spark, data_dir, Step.ITEM_USER, "pred", "residual")


def predict_item_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test ratings from item and user effects plus the user's item group effect."""
    return _compute_test_residuals(
        spark, data_dir, Step.ITEM_GROUP, "item_group", "pred"
    )


def predict_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test ratings with the full model, with one column per model term."""
    return _compute_test_residuals(
        spark, data_dir, Step.FULL, "mu", "b_i", "b_u", "b_ui", "b_iu", "pred"
    )


def predict_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every user-item pair in the feed; `basis` indicates which of the two IDs were seen in training."""
    inputs = Inputs(spark, data_dir)
    pairs = inputs.table("rating_feed").where(
        "user_id IS NOT NULL AND item_id IS NOT NULL"
    )
    basis_expr = "IF(b_i IS NULL, IF(b_u IS NULL, 'neither', 'user'), IF(b_u IS NULL, 'item', 'both'))"
    scored = fit_on_train(inputs, Step.ITEM_USER).score(pairs, cold_start=True)
    return scored.selectExpr(
        "arrival_no", "user_id", "item_id", "pred", f"{basis_expr} AS basis"
    )


def refit_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit and save the full model on all development ratings, then score the validation ratings."""
    inputs = Inputs(spark, data_dir)
    published = models.refit_and_score(
        inputs.dev,
        inputs.validation,
        load_predefined_groups(inputs),
        new_scratch_path(spark, "refit"),
    )
    return published.table("predictions").select(*RATING_COLUMNS, "pred")


def evaluate_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error and coverage of a saved full model on the validation ratings and on the feed."""
    inputs = Inputs(spark, data_dir)
    model_dir = new_scratch_path(spark, "model")
    models.save_model(
        spark,
        fit_effects_model(inputs.dev, Step.FULL, groups=load_predefined_groups(inputs)),
        model_dir,
    )
    datasets = {
        "validation": inputs.validation,
        "feed": filter_valid_ratings(inputs.table("rating_feed")),
    }
    metrics = union_with_label(
        "dataset",
        {name: models.evaluate_stored(model_dir, df) for name, df in datasets.items()},
    )
    return metrics.selectExpr("dataset", "* EXCEPT (dataset)")


def recommend_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 unrated items, ranked by the full model's prediction."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "recommendations")
    return models.publish_recommendations(
        fit_on_train(inputs, Step.FULL), inputs.train, output_dir
    ).table("recommendations")


def evaluate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test ranking metrics of the top-10 recommendations with those of a popularity baseline."""
    inputs = Inputs(spark, data_dir)
    return list_quality.compare_ranking_metrics(
        fit_on_train(inputs, Step.FULL), inputs.train, inputs.test
    )


def train_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save a factor model, and return the effect and latent factors of every item and user."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "factors")
    factors.train_factor_model(inputs.train, inputs.test, output_dir)
    return factors.load_factor_model(spark, f"{output_dir}/model").table()


def converged_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit item and user effects jointly by penalised least squares, which a single pass only approximates."""
    published = models.publish_joint_model(
        Inputs(spark, data_dir).train, new_scratch_path(spark, "model")
    )
    return get_main_effects(models.read_model(published))


def refresh_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a saved item and user model with the feed as one batch, and return its effects."""
    inputs = Inputs(spark, data_dir)
    model_dir = new_scratch_path(spark, "model")
    updates.store_refreshable_model(inputs.train, model_dir)
    return get_main_effects(
        models.read_model(updates.refresh_model(inputs.table("rating_feed"), model_dir))
    )


def _compute_test_residuals(
    spark: SparkSession, data_dir: str, step: Step, *columns: str
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return (
        fit_on_train(inputs, step)
        .residuals(inputs.test)
        .select(*RATING_COLUMNS, *columns)
    )
