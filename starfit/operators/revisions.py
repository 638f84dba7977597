"""Resolve the current rating of each user-item pair from duplicate, revised and late-arriving records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from starfit.functions.measures import floor_div
from starfit.functions.ratings import (
    SECONDS_PER_DAY,
    is_valid_rating_row,
    recency_sort_key,
)
from starfit.operators.lookup import Lookup, join_lookups
from starfit.sources.schemas import USER_ITEM_KEY, RATING_COLUMNS

REVISION_SPAN = 7 * SECONDS_PER_DAY


def filter_valid_ratings(feed: DataFrame) -> DataFrame:
    """Return the rows of an unvalidated feed that have a user id, an item id and a rating on the rating scale."""
    return feed.where(is_valid_rating_row())


def filter_invalid_ratings(feed: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with the name of the first invalid column as `reason`."""
    reason_sql = "CASE WHEN user_id IS NULL THEN 'user_id' WHEN item_id IS NULL THEN 'item_id' ELSE 'rating' END"
    return feed.where(~is_valid_rating_row()).selectExpr("*", f"{reason_sql} AS reason")


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating for each user-item pair, with the pair's row count as `n_rows`. Supports streaming."""
    pairs = ratings.groupBy(*USER_ITEM_KEY).agg(
        F.max(recency_sort_key()).alias("current"), expr("count(*) AS n_rows")
    )
    return pairs.select(*USER_ITEM_KEY, "current.rating", "current.ts", "n_rows")


def detect_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming ratings to upsert into a table of current ratings, marked 'inserted' or 'updated'.

    The existing table is first filtered to the incoming keys, so a small feed does not shuffle all of it.
    """
    latest = Lookup(get_latest_ratings(incoming), USER_ITEM_KEY).stored()
    matched = join_lookups(existing, latest, how="left_semi", skewed=False).select(
        *USER_ITEM_KEY, recency_sort_key().alias("stored")
    )
    joined = latest.table.join(matched, USER_ITEM_KEY, "left")
    upserts = joined.where(isnull("stored") | (recency_sort_key() > col("stored")))
    return upserts.selectExpr(
        *USER_ITEM_KEY,
        "rating",
        "ts",
        "IF(stored IS NULL, 'inserted', 'updated') AS outcome",
    )


def find_revisions(ratings: DataFrame, span: int = REVISION_SPAN) -> DataFrame:
    """Return all pairs of versions for the same user and item that differ in rating and are at most `span` seconds apart.

    A version is a distinct rating and timestamp. If the timestamps tie, the higher rating is the revision.
    """
    versions = ratings.select(*RATING_COLUMNS).distinct()
    return filter_changed_ratings(join_later_versions(versions, versions, span))


def join_later_versions(
    earlier: DataFrame, later: DataFrame, span: int, condition: Column | None = None
) -> DataFrame:
    """Join each `earlier` version to `later` versions for the same user and item that equal it or follow within `span`.

    Columns from `later` are prefixed with `revised_`. The join key includes a time bin, so a user-item
    pair with a long history is spread over tasks and only versions close in time are compared.
    Supports streaming, given a `condition` that bounds the join state.
    """
    if span < 0:
        raise ValueError("the span cannot be negative")
    ts_bin, last_bin = (
        floor_div(ts, span + 1)
        for ts in ("ts", f"coalesce(try_add(ts, {span}), {2**63 - 1})")
    )
    earlier = earlier.selectExpr("*", f"explode(sequence({ts_bin}, {last_bin})) AS bin")
    later = later.selectExpr(
        *[f"{name} AS revised_{name}" for name in later.columns],
        f"{ts_bin} AS revised_bin",
    )
    conditions = [expr(f"{name} = revised_{name}") for name in (*USER_ITEM_KEY, "bin")]
    conditions.append(
        expr(
            f"revised_ts - ts BETWEEN 1 AND {span} OR revised_ts = ts AND revised_rating >= rating"
        )
    )
    joined = earlier.join(
        later, conditions if condition is None else [*conditions, condition]
    )
    return joined.drop("bin", "revised_bin", "revised_user_id", "revised_item_id")


def filter_changed_ratings(version_pairs: DataFrame) -> DataFrame:
    """Keep the rows from `join_later_versions` where the rating changed, and add the `rating_change`."""
    changed = version_pairs.where("revised_rating != rating").select(
        *USER_ITEM_KEY, "ts", "rating", "revised_ts", "revised_rating"
    )
    return changed.selectExpr("*", "revised_rating - rating AS rating_change")
