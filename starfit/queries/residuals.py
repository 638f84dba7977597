"""Residual analysis by time, genre and support (the rating count per user or item)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfit.functions.measures import support_label
from starfit.functions.ratings import utc_year
from starfit.operators import bootstrap, cube, diagnostics, drift, temporal
from starfit.operators.effects import Step, fit_effects_model
from starfit.operators.genres import fit_genre_model, fit_genre_preference_model
from starfit.operators.lookup import Lookup, join_lookups
from starfit.operators.sweep import open_sweep
from starfit.operators.tuning import fit_grid_tuned_item_model
from starfit.plans import evaluation
from starfit.queries.models import fit_on_train, load_predefined_groups
from starfit.sources.schemas import RATING_COLUMNS
from starfit.sources.scratch import new_scratch_path
from starfit.sources.tables import Inputs


def first_rating_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest timestamp of each item and user in the development ratings."""
    return temporal.get_first_timestamps_by_kind(Inputs(spark, data_dir).dev)


def elapsed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation ratings with item age and user tenure in days."""
    inputs = Inputs(spark, data_dir)
    return temporal.with_age_and_tenure(inputs.validation, inputs.dev).select(
        *RATING_COLUMNS, "item_days", "user_days"
    )


def daily_residual_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item and user model's mean training residual for each day of item age."""
    inputs = Inputs(spark, data_dir)
    residuals = fit_on_train(inputs, Step.ITEM_USER).residuals(inputs.train)
    return temporal.compute_daily_mean_residuals(
        residuals, temporal.get_first_timestamps(inputs.dev, "item_id"), "avg_error"
    )


def time_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the daily mean residuals into an effect for each day of item age."""
    inputs = Inputs(spark, data_dir)
    dev = inputs.dev
    return temporal.fit_time_model(inputs.train, dev).effect_by_day(dev)


def predict_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test ratings from item, user and item age effects."""
    inputs = Inputs(spark, data_dir)
    return (
        temporal.fit_time_model(inputs.train, inputs.dev)
        .score(inputs.test)
        .select(*RATING_COLUMNS, "days", "pred")
    )


def time_effect_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test and validation error with and without the time effect, to decide whether to keep it."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "time")
    return evaluation.publish_time_study(
        inputs.train, inputs.test, inputs.validation, output_dir
    ).table("results")


def residual_by_item_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned item model's mean test residual by days since the item's first rating."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.compute_residual_drift(
        _item_model_residuals(inputs), inputs.dev, "item_age"
    )


def residual_by_user_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned item model's mean test residual by days since the user's first rating."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.compute_residual_drift(
        _item_model_residuals(inputs), inputs.dev, "user_tenure"
    )


def residual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item age and user tenure residual series, each with a smoothed trend."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.residual_trends(_item_model_residuals(inputs), inputs.dev)


def residual_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the time model's test residuals by genre combination to show over- and under-prediction."""
    inputs = Inputs(spark, data_dir)
    train, test = inputs.train, inputs.test
    model = temporal.add_time_effect(
        fit_grid_tuned_item_model(train, test), train, inputs.dev
    )
    return diagnostics.residuals_by_genre(model, test)


def genre_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an effect for each genre string and report where it reduces the test error."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.evaluate_genre_effect(inputs.train, inputs.test)


def joint_genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit effects for the individual genres and report where they reduce the test error."""
    inputs = Inputs(spark, data_dir)
    return fit_genre_model(inputs.train).gains(inputs.test)


def user_genre_tastes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's preference for each genre they rated, after accounting for item, user and genre effects."""
    return fit_genre_preference_model(Inputs(spark, data_dir).train).table()


def predict_from_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test ratings from item, user and genre effects plus genre preferences; no groups are required."""
    inputs = Inputs(spark, data_dir)
    return (
        fit_genre_preference_model(inputs.train)
        .score(inputs.test)
        .select(*RATING_COLUMNS, "b_g", "b_ug", "pred")
    )


def error_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the final model's validation error by item group, user group and year, including all subtotals."""
    inputs = Inputs(spark, data_dir)
    scored = fit_effects_model(
        inputs.dev, Step.FULL, groups=load_predefined_groups(inputs)
    ).score(inputs.validation)
    return cube.build_error_cube(
        scored.withColumn("year", utc_year("ts")), ["item_group", "user_group", "year"]
    )


def error_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slices by group, year and support (singly or in pairs) where the final model's error is significantly higher."""
    inputs = Inputs(spark, data_dir)
    model = fit_effects_model(
        inputs.dev, Step.FULL, groups=load_predefined_groups(inputs)
    )
    scored = model.score(inputs.validation).withColumn("year", utc_year("ts"))
    for support_col, effect in {
        "item_support": model.effects["b_i"],
        "user_support": model.effects["b_u"],
    }.items():
        support_df = effect.stored().table.withColumn(support_col, support_label("n"))
        scored = join_lookups(
            scored,
            Lookup(support_df, effect.keys, [support_col], n_rows=effect.n_rows),
            like=inputs.validation,
        )
    return cube.compute_error_slices(
        scored, ["item_group", "user_group", "year", "item_support", "user_support"]
    )


def gain_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation error reduction from each term of the final model, with a 95% user-level bootstrap interval."""
    inputs = Inputs(spark, data_dir)
    return bootstrap.bootstrap_gain_intervals(
        fit_effects_model(inputs.dev, Step.FULL, groups=load_predefined_groups(inputs)),
        inputs.validation,
    )


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the test error by user and item rating count to show where shrinkage helps."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.compute_error_by_support(inputs.train, inputs.test)


def _item_model_residuals(inputs: Inputs) -> DataFrame:
    test = inputs.test
    with open_sweep(inputs.train, test, Step.ITEM) as sweep:
        return diagnostics.compute_tuned_item_residuals(sweep, test)


def user_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the drift in each user's rating bias over time and whether modelling it reduces their test error."""
    inputs = Inputs(spark, data_dir)
    return drift.compute_user_drift(inputs.train, inputs.test)


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's out-of-time error for models fitted on all earlier years, which a random holdout cannot measure."""
    inputs = Inputs(spark, data_dir)
    return drift.backtest_by_year(inputs.snapshots, load_predefined_groups(inputs))
