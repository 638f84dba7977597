"""Ranking metrics for top-N recommendations, measured against held-out items that users rated highly."""

from __future__ import annotations

import math
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, least, lit

from starfit.functions.measures import to_aliased_columns
from starfit.operators.effects import EffectsModel
from starfit.operators.groups import GroupAssignments
from starfit.operators.lookup import Lookup, join_lookups, build_key_lookup
from starfit.operators.per_key import build_aggregate_lookup
from starfit.operators.recommend import recommend
from starfit.session import run_concurrently
from starfit.sources.schemas import USER_ITEM_KEY
from starfit.sources.scratch import checkpoint, checkpoint_columnar
from starfit.sources.tables import union_all


def compare_ranking_metrics(
    model: EffectsModel,
    train: DataFrame,
    test: DataFrame,
    top_n: int = 10,
    relevance_threshold: float = 4.0,
) -> DataFrame:
    """Compute precision, recall and nDCG for a FULL `model`'s recommendations and for a popularity baseline.

    A user is evaluated if they have a relevant item: one that they rated at least `relevance_threshold`
    in `test`, and that appears in `train` but was not rated by them there.
    """
    relevant_df = (
        test.where(col("rating") >= relevance_threshold)
        .select(*USER_ITEM_KEY)
        .distinct()
    )
    rated_df = _get_rated_pairs(build_key_lookup(relevant_df, "user_id"), train)
    relevant_df = join_lookups(
        relevant_df, model.effects["b_i"], model.effects["b_u"], how="left_semi"
    )
    relevant_df, _ = checkpoint(relevant_df.join(rated_df, USER_ITEM_KEY, "left_anti"))
    eval_users = build_aggregate_lookup(
        relevant_df, ["user_id"], {"n_liked": "count(*)"}
    )
    model = model.with_effect("b_u", model.effects["b_u"].among(eval_users).stored())

    def compute_metrics(method: str, ranker: EffectsModel) -> DataFrame:
        recommendations_df, _ = checkpoint(recommend(ranker, rated_df, top_n))
        hits_df = (
            recommendations_df.join(relevant_df, USER_ITEM_KEY)
            .groupBy("user_id")
            .agg(*to_aliased_columns(hits="count(*)", gain="sum(1 / log2(place + 1))"))
        )
        ideal_dcg_by_rank = lit(
            list(accumulate(1 / math.log2(rank + 2) for rank in range(top_n)))
        )
        ideal_dcg = element_at(
            ideal_dcg_by_rank, least("n_liked", lit(top_n)).cast("int")
        )
        user_metrics_df = (
            eval_users.table.join(hits_df, "user_id", "left")
            .fillna(0)
            .withColumn("best_gain", ideal_dcg)
        )
        return user_metrics_df.selectExpr(
            f"'{method}' AS method",
            "count(*) AS n_users",
            "coalesce(sum(hits), 0) AS n_hits",
            f"{recommendations_df.select('item_id').distinct().count()}L AS n_items",
            f"avg(hits / {top_n}) AS mean_precision",
            "avg(hits / n_liked) AS mean_recall",
            "avg(gain / best_gain) AS mean_ndcg",
        )

    methods = {"model": model, "popular": _build_popularity_model(model)}
    return union_all(
        run_concurrently(
            train.sparkSession,
            [partial(compute_metrics, *method) for method in methods.items()],
        )
    )


def _get_rated_pairs(users: Lookup, ratings: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs rated by `users`, checkpointed so later steps never shuffle other users' ratings."""
    pairs_df = join_lookups(
        ratings.select(*USER_ITEM_KEY), users, how="left_semi"
    ).distinct()
    return checkpoint_columnar(pairs_df.sortWithinPartitions("user_id"))[0]


def _build_popularity_model(model: EffectsModel) -> EffectsModel:
    """Build a baseline over the same users and items that scores each item by its rating count, regardless of user."""

    def to_empty_lookup(lookup: Lookup) -> Lookup:
        return Lookup(
            lookup.table.limit(0),
            lookup.keys,
            lookup.values,
            default=lookup.default,
            n_rows=0,
        )

    effects = {
        name: to_empty_lookup(lookup) for name, lookup in model.effects.items()
    } | {
        "b_i": Lookup(
            model.table("b_i").selectExpr("item_id", "double(n) AS b_i"),
            ["item_id"],
            ["b_i"],
        ),
        "b_u": Lookup(
            model.table("b_u").selectExpr("user_id", "0D AS b_u"), ["user_id"], ["b_u"]
        ),
    }
    return EffectsModel(
        0.0,
        model.lam,
        effects,
        GroupAssignments(*map(to_empty_lookup, model.groups.lookups)),
    )
