"""Model persistence, and jobs that use a saved model."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starfit.operators.effects import DEFAULT_LAM, EffectsModel, Step, fit_effects_model
from starfit.operators.folds import DEFAULT_FOLDS
from starfit.operators.groups import GroupAssignments
from starfit.operators.joint import fit_jointly
from starfit.operators.lookup import Lookup
from starfit.operators.recommend import recommend
from starfit.operators.stacking import fit_stacked_model
from starfit.sources.outputs import DraftVersion, VersionedOutput, Version
from starfit.sources.schemas import RATING_COLUMNS

_JOIN_OPTIONS = ("keys", "values", "default", "match_nulls")


def write_model(draft: DraftVersion, model: EffectsModel) -> None:
    """Write one table per effect and grouping to `draft`, and record `mu` and `lam` in its metadata."""
    auxiliary_lookups = {
        "item_groups": model.groups.items,
        "user_groups": model.groups.users,
        "user_side": model.user_side,
    }
    lookups = {
        name: lookup
        for name, lookup in (model.effects | auxiliary_lookups).items()
        if lookup is not None
    }
    draft.write_all({name: lookup.table for name, lookup in lookups.items()})
    join_options = {
        name: {option: getattr(lookup, option) for option in _JOIN_OPTIONS}
        for name, lookup in lookups.items()
    }
    draft.facts.update(
        mu=model.mu, lam=model.lam, effects=list(model.effects), joins=join_options
    )


def read_model(version: Version) -> EffectsModel:
    """Read the model in `version`. It does not reference the training data, so any later session can use it."""
    facts = version.facts
    lookups = {
        name: Lookup(version.table(name), **options, n_rows=version.n_rows(name))
        for name, options in facts["joins"].items()
    }
    groups = GroupAssignments(lookups.get("item_groups"), lookups.get("user_groups"))
    effects = {name: lookups[name] for name in facts["effects"]}
    return EffectsModel(
        facts["mu"],
        facts["lam"],
        effects,
        groups,
        version.name,
        lookups.get("user_side"),
    )


def save_model(
    spark: SparkSession, model: EffectsModel, folder: str, **facts: Any
) -> Version:
    """Atomically replace the model in `folder`."""
    draft = VersionedOutput(spark, folder).draft()
    write_model(draft, model)
    draft.facts.update(facts)
    return draft.commit()


def load_model(spark: SparkSession, folder: str) -> EffectsModel:
    return read_model(VersionedOutput(spark, folder).current())


def publish_joint_model(
    ratings: DataFrame, folder: str, lam: float = DEFAULT_LAM
) -> Version:
    """Fit item and user effects jointly, save the model, and record whether the fit `converged`."""
    fit_result = fit_jointly(ratings, lam)
    convergence_stats = {
        "converged": fit_result.converged,
        "iterations": fit_result.iterations,
        "error_bound": fit_result.error_bound,
    }
    return save_model(
        ratings.sparkSession, fit_result.model, folder, **convergence_stats
    )


def publish_stacked_model(
    dev: DataFrame,
    validation: DataFrame,
    groups: GroupAssignments,
    folder: str,
    n_folds: int = DEFAULT_FOLDS,
) -> Version:
    """Fit the full model on `dev` with out-of-fold effect weights, and save it with its `gains` on `validation`."""
    stacked_fit = fit_stacked_model(dev, Step.FULL, groups=groups, n_folds=n_folds)
    draft = VersionedOutput(dev.sparkSession, folder).draft()
    write_model(draft, stacked_fit.model())
    draft.write("gains", stacked_fit.gains(validation))
    draft.facts.update(weights=stacked_fit.weights, n_folds=n_folds)
    return draft.commit()


def predict_ratings(model: EffectsModel, ratings: DataFrame) -> DataFrame:
    """Return each rating with its group assignments, if the model has any, and its prediction in `pred`."""
    group_cols = [name for lookup in model.groups.lookups for name in lookup.values]
    return model.score(ratings).select(*RATING_COLUMNS, *group_cols, "pred")


def write_predictions(draft: DraftVersion, predictions: DataFrame) -> None:
    """Write `predictions` to `draft`, recording the `rmse` of scored rows and the unscored row count as metadata."""
    metrics = {
        "n_unscored": "count_if(pred IS NULL)",
        "rmse": "sqrt(avg(pow(rating - pred, 2)))",
    }
    draft.write("predictions", predictions, **metrics)


def score_with_stored_model(
    model_folder: str, ratings: DataFrame, folder: str
) -> Version:
    """Publish `predictions` for `ratings` from a saved model, without reading any training data."""
    spark = ratings.sparkSession
    draft = VersionedOutput(spark, folder).draft()
    write_predictions(draft, predict_ratings(load_model(spark, model_folder), ratings))
    return draft.commit()


def evaluate_stored(model_folder: str, ratings: DataFrame) -> DataFrame:
    """Evaluate a saved model on `ratings`, returning one row with the total count, scored count and `rmse`.

    Both RMSEs cover only scored rows. `baseline_rmse` uses just the same model's mean, item and user terms.
    """
    model = load_model(ratings.sparkSession, model_folder)
    baseline_expr = " + ".join(
        ["mu", *(name for name in ("b_i", "b_u") if name in model.effects)]
    )
    return model.score(ratings).selectExpr(
        "count(*) AS n_rows",
        "count(pred) AS n_scored",
        "sqrt(avg(pow(rating - pred, 2))) AS rmse",
        f"sqrt(avg(pow(rating - ({baseline_expr}), 2)) FILTER (WHERE pred IS NOT NULL)) AS baseline_rmse",
    )


def refit_and_score(
    dev: DataFrame,
    validation: DataFrame,
    groups: GroupAssignments,
    folder: str,
    lam: float = DEFAULT_LAM,
) -> Version:
    """Store the full model of `dev` under `folder/model`, then score `validation` into `folder/predictions`.

    The two steps share nothing but the stored model, so validation ratings cannot reach the fit.
    """
    save_model(
        dev.sparkSession,
        fit_effects_model(dev, Step.FULL, lam, groups),
        f"{folder}/model",
    )
    return score_with_stored_model(
        f"{folder}/model", validation, f"{folder}/predictions"
    )


def publish_recommendations(
    model: EffectsModel, ratings: DataFrame, folder: str, top_n: int = 10
) -> Version:
    """Publish each user's top `top_n` unrated items as `recommendations`."""
    return VersionedOutput(ratings.sparkSession, folder).publish(
        {"recommendations": recommend(model, ratings, top_n)}
    )
