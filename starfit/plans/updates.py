"""Incrementally update stored tables and models with a batch of new ratings. All jobs are idempotent."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, xxhash64

from starfit.functions.measures import regularised_mean
from starfit.operators import revisions
from starfit.operators.effects import DEFAULT_LAM, EffectsModel, RatingTotals
from starfit.operators.lookup import Lookup
from starfit.plans.models import write_model
from starfit.sources.keyed import KeyedTable
from starfit.sources.outputs import DraftVersion, VersionedOutput, Version
from starfit.sources.schemas import USER_ITEM_KEY, RATING_COLUMNS

log = logging.getLogger(__name__)


def get_current_ratings_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/ratings", USER_ITEM_KEY)


def store_current_ratings(ratings: DataFrame, folder: str) -> KeyedTable:
    """Overwrite the `folder/ratings` table with the latest rating for each user-item pair."""
    table = get_current_ratings_table(ratings.sparkSession, folder)
    table.replace(revisions.get_latest_ratings(ratings).select(*RATING_COLUMNS))
    return table


def merge_feed(feed: DataFrame, folder: str) -> Version:
    """Upsert `feed` into `folder/ratings`. A stored rating is replaced only by a more recent one.

    Returns the merge log version in `folder/merges`, with its `changes` and `quarantine` tables.
    """
    spark = feed.sparkSession
    table = get_current_ratings_table(spark, folder)
    merge_log = VersionedOutput(spark, f"{folder}/merges").draft()
    merge_log.write_all(
        {
            "changes": revisions.detect_changes(
                table.read(), revisions.filter_valid_ratings(feed)
            ),
            "quarantine": revisions.filter_invalid_ratings(feed),
        }
    )
    if merge_log.n_rows("changes"):
        table.upsert(merge_log.table("changes").select(*RATING_COLUMNS))
    return merge_log.commit()


def store_refreshable_model(
    ratings: DataFrame, folder: str, lam: float = DEFAULT_LAM
) -> Version:
    """Fit and save an item and user effects model, along with the aggregates that `refresh_model` needs."""
    draft = VersionedOutput(ratings.sparkSession, folder).draft()
    draft.write("pair_totals", _compute_pair_totals(ratings))
    _write_effects(draft, RatingTotals.of(ratings, "item_id"), lam, batches=[])
    return draft.commit()


def refresh_model(feed: DataFrame, folder: str, batch_id: str | None = None) -> Version:
    """Incrementally update the saved model to match a full refit on its ratings plus `feed`.

    Item totals are additive. A new global mean shifts every item effect and therefore every user
    effect, so the stored pair totals are rescanned; they are appended to, not rewritten. Replaying
    a `batch_id` is a no-op. `batch_id` defaults to a checksum of the feed's rows.
    """
    output = VersionedOutput(feed.sparkSession, folder)
    previous = output.current()
    batch_id = batch_id or _compute_checksum(feed)
    if batch_id in previous.facts["batches"]:
        log.info("batch %s is already part of the model", batch_id)
        return previous

    valid_ratings = revisions.filter_valid_ratings(feed)
    draft = output.draft()
    draft.keep(previous, "pair_totals")
    draft.write("pair_totals", _compute_pair_totals(valid_ratings))
    partial_totals = previous.table("item_totals").unionByName(
        valid_ratings.selectExpr("item_id", "1L AS n", "rating AS total")
    )
    item_totals = RatingTotals.of_sums(partial_totals, "item_id")
    _write_effects(
        draft,
        item_totals,
        previous.facts["lam"],
        [*previous.facts["batches"], batch_id],
    )
    return draft.commit()


def _compute_pair_totals(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy(*USER_ITEM_KEY).agg(
        expr("count(*) AS n_rows"), expr("sum(rating) AS total")
    )


def _write_effects(
    draft: DraftVersion, item_totals: RatingTotals, lam: float, batches: list[str]
) -> None:
    item_model = item_totals.model("b_i", lam)
    user_effect_expr = regularised_mean(
        "sum(total - n_rows * pred)", "sum(n_rows)", lam
    )
    user_effects = item_model.score(draft.table("pair_totals")).groupBy("user_id")
    user_effects = user_effects.agg(
        expr("sum(n_rows) AS n"), expr(f"{user_effect_expr} AS b_u")
    )
    write_model(
        draft,
        EffectsModel(
            item_totals.mu,
            lam,
            {**item_model.effects, "b_u": Lookup(user_effects, ["user_id"], ["b_u"])},
        ),
    )
    draft.write("item_totals", item_totals.table)
    draft.facts["batches"] = batches


def _compute_checksum(df: DataFrame) -> str:
    """Return an order-independent checksum of `df`. Uses a sum because duplicate rows would cancel out under XOR."""
    hash_sum = F.sum(xxhash64(*sorted(df.columns)).cast("decimal(38, 0)"))
    return "{}-rows-{}".format(*df.agg(count("*"), hash_sum).first())
