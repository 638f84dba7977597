"""Streaming jobs that apply, monitor and extend a fitted model without modifying it.

Jobs that accumulate residuals fail if restarted with a different model. Each micro-batch is joined
only to the model rows that it needs, so a small batch never shuffles a large table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starfit.functions.measures import (
    double_literal,
    to_aliased_columns,
    regularised_mean,
)
from starfit.functions.ratings import epoch_day
from starfit.operators.effects import EffectsModel
from starfit.operators.lookup import join_lookups, build_key_lookup
from starfit.operators.revisions import filter_valid_ratings
from starfit.streaming.sinks import Destination, StreamJob


def score_arrivals(feed: DataFrame, model: EffectsModel, to: Destination) -> StreamJob:
    """Append a row to `predictions` for every feed record; `pred` is null for an unknown user or item."""

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return (
            model.cut_to(batch_df)
            .score(batch_df)
            .select("arrival_no", "user_id", "item_id", "pred")
        )

    return to.append_batches("predictions", feed, score_batch)


def keep_daily_error(
    feed: DataFrame, model: EffectsModel, to: Destination
) -> StreamJob:
    """Maintain model coverage and RMSE per event date in `daily_error`. Late rows update the day they belong to."""
    _pin_model(to, "daily_error", feed, model)

    def aggregate_by_day(batch_df: DataFrame) -> DataFrame:
        grouped_by_day = (
            model.cut_to(batch_df)
            .score(batch_df)
            .groupBy(epoch_day("ts").alias("epoch_day"))
        )
        return grouped_by_day.agg(
            *to_aliased_columns(
                n_rows="count(*)",
                n_scored="count(pred)",
                squares="sum(pow(rating - pred, 2))",
            )
        )

    timestamped_df = filter_valid_ratings(feed).where("ts IS NOT NULL")
    job = to.accumulate(
        "daily_error",
        ["epoch_day"],
        timestamped_df,
        aggregate_by_day,
        rmse="sqrt(try_divide(squares, n_scored))",
    )
    return job.without("squares")


def keep_item_effects(
    feed: DataFrame, model: EffectsModel, to: Destination
) -> StreamJob:
    """Maintain `item_effects` as if refitted on the training ratings plus the `n_new` streamed ones, with `mu` fixed."""
    _pin_model(to, "item_effects", feed, model)
    model = EffectsModel(model.mu, model.lam, {"b_i": model.effects["b_i"].stored()})

    def merge_with_fitted_effects(batch_df: DataFrame) -> DataFrame:
        count_expr = "n_new + coalesce(n, 0)"
        total_expr = f"new_total + coalesce(b_i * (n + {double_literal(model.lam)}), 0)"
        joined_df = batch_df.join(
            model.cut_to(batch_df).table("b_i"), "item_id", "left"
        )
        return joined_df.selectExpr(
            "item_id",
            f"{count_expr} AS n",
            "n_new",
            f"{regularised_mean(total_expr, count_expr, model.lam)} AS b_i",
        )

    new_item_stats = filter_valid_ratings(feed).groupBy("item_id")
    new_item_stats = new_item_stats.agg(
        expr("count(*) AS n_new"),
        expr(f"sum(rating - {double_literal(model.mu)}) AS new_total"),
    )
    initial_df = model.table("b_i").selectExpr("item_id", "n", "0L AS n_new", "b_i")
    return to.upsert(
        "item_effects",
        ["item_id"],
        new_item_stats,
        merge_with_fitted_effects,
        initial_df,
    )


def keep_new_user_effects(
    feed: DataFrame, model: EffectsModel, to: Destination
) -> StreamJob:
    """Maintain `b_u` in `new_user_effects` for users not in the model, based on their ratings of known items."""
    _pin_model(to, "new_user_effects", feed, model)
    item_model = EffectsModel(model.mu, model.lam, {"b_i": model.effects["b_i"]})
    user_effects = model.effects["b_u"].stored()

    def aggregate_new_user_residuals(batch_df: DataFrame) -> DataFrame:
        residuals_df = (
            item_model.cut_to(batch_df)
            .residuals(batch_df)
            .where("residual IS NOT NULL")
        )
        user_totals_df = residuals_df.groupBy("user_id").agg(
            *to_aliased_columns(n="count(*)", total="sum(residual)")
        )
        return join_lookups(
            user_totals_df,
            user_effects.among(build_key_lookup(batch_df, "user_id")),
            how="left_anti",
            skewed=False,
        )

    effect_expr = regularised_mean("total", "n", model.lam)
    return to.accumulate(
        "new_user_effects",
        ["user_id"],
        filter_valid_ratings(feed),
        aggregate_new_user_residuals,
        b_u=effect_expr,
    ).without("total")


def _pin_model(
    to: Destination, table_name: str, feed: DataFrame, model: EffectsModel
) -> None:
    to.pin(
        feed.sparkSession,
        table_name,
        mu=model.mu,
        lam=model.lam,
        effects=list(model.effects),
        version=model.version,
    )
