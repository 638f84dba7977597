"""Features for the time since an item's or a user's first rating, and a model term for item age.

The first rating is a proxy for the release or sign-up date, which the data does not include.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starfit.functions.ratings import days_between, clip_non_negative
from starfit.operators.effects import DEFAULT_LAM, EffectsModel, Step, fit_effects_model
from starfit.operators.lookup import Lookup, join_lookups, store_all
from starfit.operators.smoothing import DEFAULT_LOESS_SPAN, Loess


def get_first_timestamps(ratings: DataFrame, key: str) -> Lookup:
    """Return the earliest timestamp per key as `first_ts`, which is null if all of the key's timestamps are null."""
    return Lookup(
        ratings.groupBy(key).agg(expr("min(ts) AS first_ts")), [key], ["first_ts"]
    )


def get_first_timestamps_by_kind(ratings: DataFrame) -> DataFrame:
    """Return `(kind, id, first_ts)` for every 'item' and every 'user', computed in one pass."""
    unpivoted_df = ratings.selectExpr(
        "stack(2, 'item', item_id, 'user', user_id) AS (kind, id)", "ts"
    )
    return unpivoted_df.groupBy("kind", "id").agg(expr("min(ts) AS first_ts"))


def with_days_since_first(
    df: DataFrame, first_timestamps: Lookup, output_col: str = "days"
) -> DataFrame:
    """Add the days since the key's first timestamp: negative for earlier rows, null if either timestamp is missing."""
    return (
        join_lookups(df, first_timestamps)
        .withColumn(output_col, days_between("first_ts", "ts"))
        .drop("first_ts")
    )


def with_age_and_tenure(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add `item_days` and `user_days`, the days since the item's and the user's first rating in `history`, clipped at 0."""
    lookups = store_all(
        [
            get_first_timestamps(history, "item_id"),
            get_first_timestamps(history, "user_id"),
        ]
    )
    for output_col, first_timestamps in zip(("item_days", "user_days"), lookups):
        df = with_days_since_first(df, first_timestamps, output_col).withColumn(
            output_col, clip_non_negative(col(output_col))
        )
    return df


def compute_daily_mean_residuals(
    residuals: DataFrame, first_timestamps: Lookup, output_col: str = "mean_residual"
) -> DataFrame:
    """Return the row count `n` and unregularised mean `residual` per day since the first rating, skipping null days."""
    days_df = with_days_since_first(residuals, first_timestamps).where(
        "days IS NOT NULL"
    )
    return days_df.groupBy("days").agg(
        expr("count(*) AS n"), expr(f"avg(residual) AS {output_col}")
    )


@dataclass(frozen=True)
class TimeModel:
    """Item and user effects plus `b_ti`, a smooth function of the item's age in days."""

    base: EffectsModel
    firsts: Lookup
    curve: Loess

    def score(self, df: DataFrame) -> DataFrame:
        """Add `days`, `b_ti`, `base_pred` and `pred`, which is null for a missing timestamp or an unseen user or item.

        The curve is evaluated once per distinct day and joined back.
        """
        days_df = with_days_since_first(df, self.firsts)
        effects_df = self.curve.evaluate(
            days_df.select("days").where("days IS NOT NULL").distinct(), "b_ti"
        )
        scored_df = self.base.score(
            join_lookups(days_df, Lookup(effects_df, ["days"], ["b_ti"]))
        )
        return scored_df.withColumnRenamed("pred", "base_pred").selectExpr(
            "*", "base_pred + b_ti AS pred"
        )

    def effect_by_day(self, ratings: DataFrame) -> DataFrame:
        """Return `(days, b_ti)` for every day from 0 to the maximum item age in `ratings`."""
        max_days = (
            with_days_since_first(ratings, self.firsts).agg(F.max("days")).first()[0]
        )
        return self.curve.evaluate(
            ratings.sparkSession.range(0 if max_days is None else max_days + 1).toDF(
                "days"
            ),
            "b_ti",
        )


def fit_time_model(
    train: DataFrame,
    history: DataFrame,
    lam: float = DEFAULT_LAM,
    span: float = DEFAULT_LOESS_SPAN,
) -> TimeModel:
    """Fit item and user effects on `train`, then fit a LOESS curve to their daily mean residuals.

    `history` only supplies each item's first timestamp; its rating values are never read.
    """
    return add_time_effect(
        fit_effects_model(train, Step.ITEM, lam), train, history, span
    )


def add_time_effect(
    item_model: EffectsModel,
    train: DataFrame,
    history: DataFrame,
    span: float = DEFAULT_LOESS_SPAN,
) -> TimeModel:
    """Like `fit_time_model`, but reuse an item model already fitted on `train`, along with its penalty."""
    base_model = item_model.extended(train, "b_u", ["user_id"])
    first_timestamps = get_first_timestamps(history, "item_id")
    store_all([base_model.effects["b_u"], first_timestamps])
    return TimeModel(
        base_model,
        first_timestamps,
        Loess.through(
            compute_daily_mean_residuals(base_model.residuals(train), first_timestamps),
            "mean_residual",
            span,
        ),
    )
