"""Model diagnostics: the source tables for the residual charts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from starfit.functions.measures import (
    double_literal,
    to_aliased_columns,
    rmse,
    regularised_mean,
    support_label,
)
from starfit.operators.effects import (
    DEFAULT_LAM,
    Step,
    fit_effects_model,
    compute_item_totals,
)
from starfit.operators.groups import GroupAssignments
from starfit.operators.lookup import Lookup, join_lookups, build_key_lookup
from starfit.operators.per_key import build_aggregate_lookup
from starfit.operators.smoothing import Loess
from starfit.operators.sweep import PenaltySweep
from starfit.operators.temporal import (
    TimeModel,
    compute_daily_mean_residuals,
    get_first_timestamps,
)
from starfit.operators.tuning import select_item_model_penalty
from starfit.session import run_concurrently
from starfit.sources.tables import union_with_label, create_small_table, union_all

# Labels for the three genre size buckets in the residuals-by-genre chart.
GENRE_SIZE_LABELS = ("less than 20 reviews", "less than 100 reviews", "100+ reviews")

# Maps each time axis to its key column. Elapsed time is measured from the key's first rating.
TIME_AXIS_KEYS = {"item_age": "item_id", "user_tenure": "user_id"}


def evaluate_mean_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return one row with the training size and mean, and that mean's RMSE on test rows with a known user and item."""
    users = build_key_lookup(train, "user_id")
    items = compute_item_totals(train, [users])
    scored = join_lookups(
        test,
        Lookup(items.table, ["item_id"], n_rows=items.n_keys),
        users,
        how="left_semi",
    )
    errors = scored.agg(
        expr("count(*) AS n_scored"), rmse(double_literal(items.mu)).alias("rmse")
    )
    return errors.selectExpr(
        f"{items.n_ratings}L AS n_train", f"{double_literal(items.mu)} AS mu", "*"
    )


def compute_tuned_item_residuals(sweep: PenaltySweep, test: DataFrame) -> DataFrame:
    """Return the item model's residuals on the covered test rows, using the best penalty from an item-level `sweep`."""
    model = sweep.items.model("b_i", select_item_model_penalty(sweep))
    return model.residuals(
        join_lookups(test, sweep.known_users, how="left_semi")
    ).where("residual IS NOT NULL")


def compute_residual_drift(
    residuals: DataFrame, history: DataFrame, time_axis: str
) -> DataFrame:
    """Return `(days, n, mean_residual)` along one of `TIME_AXIS_KEYS`, measured from each key's first rating in `history`."""
    return compute_daily_mean_residuals(
        residuals, get_first_timestamps(history, TIME_AXIS_KEYS[time_axis])
    )


def residual_trends(residuals: DataFrame, history: DataFrame) -> DataFrame:
    """Return the residual drift along both time axes, labelled by `series`, each with a LOESS `trend`."""

    def compute_trend(time_axis: str) -> DataFrame:
        curve = Loess.through(
            compute_residual_drift(residuals, history, time_axis), "mean_residual"
        )
        return curve.evaluate(curve.points.table, "trend").selectExpr(
            f"'{time_axis}' AS series", "*"
        )

    return union_all(
        run_concurrently(
            residuals.sparkSession,
            [partial(compute_trend, time_axis) for time_axis in TIME_AXIS_KEYS],
        )
    )


def residuals_by_genre(model: TimeModel, test: DataFrame) -> DataFrame:
    """For each raw genre string, return the number of covered test rows and the mean residual of those with a timestamp."""
    genres = model.score(test).where("base_pred IS NOT NULL").groupBy("genres")
    genres = genres.agg(
        expr("count(*) AS n"), expr("avg(rating - pred) AS mean_residual")
    )
    return genres.withColumn("num_reviews", support_label("n", GENRE_SIZE_LABELS))


def evaluate_time_effect(model: TimeModel, holdouts: dict[str, DataFrame]) -> DataFrame:
    """Return each holdout's RMSE with and without the time effect, over the rows that both models can score."""
    scored = model.score(union_with_label("holdout", holdouts)).where(
        "pred IS NOT NULL"
    )
    errors = scored.groupBy("holdout").agg(
        expr("count(*) AS n_scored"),
        rmse("base_pred").alias("rmse_without"),
        rmse().alias("rmse_with"),
    )
    holdout_rows = [(name, model.base.lam) for name in holdouts]
    all_holdouts = create_small_table(
        scored.sparkSession, holdout_rows, "holdout string, lam double"
    )
    return all_holdouts.join(errors, "holdout", "left").fillna({"n_scored": 0})


def evaluate_genre_effect(
    train: DataFrame, test: DataFrame, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Fit a third effect `b_g` per genre string, including null, and return each genre's test RMSE with and without it."""
    model = fit_effects_model(train, Step.ITEM_USER, lam).extended(
        train, "b_g", ["genres"], match_nulls=True
    )
    measures = {
        "n_test": count("*"),
        "rmse_without": rmse("pred - b_g"),
        "rmse_with": rmse(),
    }
    errors = model.score(test).where("pred IS NOT NULL").groupBy("genres")
    errors = errors.agg(*[measure.alias(name) for name, measure in measures.items()])
    genre_effects = model.table("b_g").withColumnRenamed("n", "n_train")
    return join_lookups(
        genre_effects,
        Lookup(errors, ["genres"], measures, match_nulls=True),
        skewed=False,
    ).fillna({"n_test": 0})


def compute_error_by_support(
    train: DataFrame, test: DataFrame, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Return the test RMSE with and without regularisation, bucketed by user and item training rating counts.

    Both models are fitted in the same two passes over `train`.
    """
    totals = compute_item_totals(train)
    mu = double_literal(totals.mu)
    item_exprs = {"item_n": "n"}
    user_exprs = {"user_n": "count(*)"}
    rmse_cols = []
    for name, penalty in {"plain": 0.0, "shrunk": lam}.items():
        item_exprs[f"b_i_{name}"] = regularised_mean(f"total - n * {mu}", "n", penalty)
        user_exprs[f"b_u_{name}"] = regularised_mean(
            f"sum(rating - {mu} - b_i_{name})", "count(*)", penalty
        )
        rmse_cols.append(rmse(f"{mu} + b_i_{name} + b_u_{name}").alias(f"rmse_{name}"))
    items = Lookup(
        totals.table.select("item_id", *to_aliased_columns(item_exprs)),
        ["item_id"],
        item_exprs,
        n_rows=totals.n_keys,
    )
    users = build_aggregate_lookup(join_lookups(train, items), ["user_id"], user_exprs)
    buckets = [
        support_label(f"{kind}_n").alias(f"{kind}_bucket") for kind in ("user", "item")
    ]
    return (
        join_lookups(test, items, users, how="inner")
        .groupBy(*buckets)
        .agg(expr("count(*) AS n"), *rmse_cols)
    )


def compute_group_affinity(
    train: DataFrame, groups: GroupAssignments, lam: float = DEFAULT_LAM
) -> DataFrame:
    """For each user group and item group, return the mean residual after item and user effects, and its support."""
    # `b_ui` is the sum of these residuals divided by (n + lam), so the sum can be recovered from it.
    user_affinities = join_lookups(
        fit_effects_model(train, Step.ITEM_GROUP, lam, groups).table("b_ui"),
        groups.users,
        skewed=False,
    )
    return user_affinities.groupBy("user_group", "item_group").agg(
        *to_aliased_columns(
            n="sum(n)",
            n_users="count(*)",
            mean_residual=f"sum(b_ui * (n + {double_literal(lam)})) / sum(n)",
        )
    )
