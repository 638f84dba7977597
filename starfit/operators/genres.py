"""Per-genre effects, fitted jointly so that rare genre combinations share information with common ones.

Per-user genre preferences are fitted the same way, on the residuals of the global genre model.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    explode,
    expr,
    inline,
    split,
    transform,
    translate,
    trim,
)

from starfit.functions.measures import to_aliased_columns
from starfit.operators.effects import DEFAULT_LAM, EffectsModel, Step, fit_effects_model
from starfit.operators.lookup import Lookup, join_lookups
from starfit.operators.per_key import build_aggregate_lookup
from starfit.operators.ridge import fit_ridge_effects, fit_ridge_effects_by_key
from starfit.sources.scratch import checkpoint

# Users have few ratings per genre and each rating has several genres, so preferences are
# regularised more strongly than the global effects.
DEFAULT_PREFERENCE_LAM = 12.0


def split_genres() -> Column:
    """Split the pipe-delimited `genres` column into distinct, trimmed, non-empty values, lower-casing ASCII only."""
    parts = split(translate("genres", ascii_uppercase, ascii_lowercase), r"\|")
    return array_distinct(array_remove(transform(parts, lambda part: trim(part)), ""))


@dataclass(frozen=True)
class GenreModel:
    """A `base` model plus per-genre `effects`, keyed by label and fitted on its residuals."""

    base: EffectsModel
    effects: Lookup

    def score(self, df: DataFrame) -> DataFrame:
        """Score with the base model and add `b_g`, the sum of the fitted effects of the row's genres.

        Each distinct genre string is split once, so unseen genre combinations can also be scored.
        """
        labels_df = (
            df.select("genres")
            .distinct()
            .select("genres", explode(split_genres()).alias("label"))
        )
        effect_sums = build_aggregate_lookup(
            join_lookups(labels_df, self.effects, how="inner"),
            ["genres"],
            {"b_g": "sum(effect)"},
            default=0.0,
        )
        return join_lookups(self.base.score(df), effect_sums, like=df).withColumn(
            "pred", expr("pred + b_g")
        )

    def gains(self, test: DataFrame) -> DataFrame:
        """Return each fitted `genre`, its `effect`, and the RMSE of its scored test rows without and with all genre effects."""
        squared_error_aggs = to_aliased_columns(
            n="count(*)",
            before="sum(pow(rating - pred + b_g, 2))",
            after="sum(pow(rating - pred, 2))",
        )
        combination_errors_df = (
            self.score(test)
            .where("pred IS NOT NULL")
            .groupBy("genres")
            .agg(*squared_error_aggs)
        )
        rmse_aggs = to_aliased_columns(
            n_test="sum(n)",
            rmse_without="sqrt(sum(before) / sum(n))",
            rmse_with="sqrt(sum(after) / sum(n))",
        )
        metrics_df = (
            combination_errors_df.withColumn("genre", explode(split_genres()))
            .groupBy("genre")
            .agg(*rmse_aggs)
        )
        effects_df = self.effects.table.toDF("genre", "n_train", "effect")
        return effects_df.join(metrics_df, "genre", "left").fillna({"n_test": 0})


def fit_genre_model(
    train: DataFrame, lam: float = DEFAULT_LAM, base: EffectsModel | None = None
) -> GenreModel:
    """Fit ridge genre effects on the residuals of `base`, a model fitted on `train` (default: the item-user model)."""
    base = base or fit_effects_model(train, Step.ITEM_USER, lam)
    residual_sums_df = (
        base.residuals(train)
        .groupBy("genres")
        .agg(*to_aliased_columns(n="count(*)", total="sum(residual)"))
    )
    return GenreModel(
        base,
        fit_ridge_effects(residual_sums_df.withColumn("labels", split_genres()), lam),
    )


@dataclass(frozen=True)
class GenrePreferenceModel:
    """A global genre model (`common`) plus each user's genre preferences (`tastes`), as a list of `(label, n, effect)`."""

    common: GenreModel
    tastes: Lookup

    def table(self) -> DataFrame:
        """Return one `(user_id, genre, n, taste)` row for each genre that a user has rated."""
        return (
            self.tastes.stored()
            .table.select("user_id", inline("effects"))
            .toDF("user_id", "genre", "n", "taste")
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Score with the global model and add `b_ug`, the sum of the user's preferences for the row's genres."""
        df = join_lookups(self.common.score(df), self.tastes, like=df).withColumn(
            "labels", split_genres()
        )
        matching_effects = (
            "filter(effects, taste -> array_contains(labels, taste.label))"
        )
        df = df.withColumn(
            "b_ug",
            expr(
                f"coalesce(aggregate({matching_effects}, 0D, (b, taste) -> b + taste.effect), 0D)"
            ),
        )
        return df.withColumn("pred", expr("pred + b_ug")).drop("effects", "labels")


def fit_genre_preference_model(
    train: DataFrame,
    lam: float = DEFAULT_PREFERENCE_LAM,
    genre_model: GenreModel | None = None,
) -> GenrePreferenceModel:
    """Fit one ridge regression per user on the residuals of `genre_model`, a model fitted on `train`."""
    genre_model = genre_model or fit_genre_model(train)
    residual_sums_df = (
        genre_model.score(train)
        .groupBy("user_id", "genres")
        .agg(*to_aliased_columns(n="count(*)", total="sum(rating - pred)"))
    )
    residual_sums_df, _ = checkpoint(residual_sums_df)
    labels_df = (
        residual_sums_df.select("genres")
        .distinct()
        .withColumn("labels", split_genres())
    )
    residual_sums_df = join_lookups(
        residual_sums_df, Lookup(labels_df, ["genres"], ["labels"]), how="inner"
    )
    return GenrePreferenceModel(
        genre_model,
        Lookup(
            fit_ridge_effects_by_key(residual_sums_df, "user_id", lam),
            ["user_id"],
            ["effects"],
        ),
    )
