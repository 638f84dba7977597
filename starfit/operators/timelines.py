"""Time-window aggregations over ratings: trailing means, user sessions and release cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starfit.functions.measures import to_aliased_columns
from starfit.functions.ratings import SECONDS_PER_DAY
from starfit.operators.effects import EffectsModel
from starfit.operators.frames import RangeFrame, with_range_sums
from starfit.operators.sessions import sessionize
from starfit.sources.scratch import checkpoint

DEFAULT_SPAN = 30 * SECONDS_PER_DAY
DEFAULT_SESSION_GAP = 1800


def with_trailing_means(
    ratings: DataFrame, key: str = "item_id", span: int = DEFAULT_SPAN
) -> DataFrame:
    """Add `n_recent` and `recent_mean` over the key's ratings from 1 to `span` seconds before each row.

    Ratings from the same second or later are excluded, so both can be used as features without leakage.
    """
    sum_exprs = {"n_recent": "1L", "recent_total": "rating"}
    windowed_df = with_range_sums(
        ratings, [key], "ts", RangeFrame(-span, -1), sum_exprs
    )
    return windowed_df.selectExpr(
        "* EXCEPT (recent_total)", "try_divide(recent_total, n_recent) AS recent_mean"
    )


def summarize_user_sessions(
    ratings: DataFrame, model: EffectsModel, gap: int = DEFAULT_SESSION_GAP
) -> DataFrame:
    """Sessionize each user's ratings, with the distinct item count `n_items` and `mean_residual` against `model`."""
    agg_exprs = {"n_items": "count(DISTINCT item_id)", "mean_residual": "avg(residual)"}
    return sessionize(model.residuals(ratings), "user_id", gap, agg_exprs, like=ratings)


def compare_to_release_cohort(
    ratings: DataFrame, span: int = DEFAULT_SPAN
) -> DataFrame:
    """Compare each item's rating count `n` and `mean_rating` with those of items released around the same time.

    An item's first rating is a proxy for its release, and its peers are the other items released
    within `span` seconds of it. Items without a timestamp are dropped. `place` is the item's rank:
    1 plus the number of peers with a greater `n`.

    The rank is computed without a self-join, since the highest differing bit decides which of two
    counts is greater. For each bit, items are partitioned by their higher bits, and an item with the
    bit unset counts the items in its window frame that have it set. The top bit's partition
    contains every item.
    """
    items_df = ratings.groupBy("item_id").agg(
        *to_aliased_columns(first_ts="min(ts)", n="count(*)", mean_rating="avg(rating)")
    )
    items_df, metrics = checkpoint(
        items_df.where("first_ts IS NOT NULL"), most="coalesce(max(n), 1)"
    )
    bits_df = items_df.selectExpr(
        "*", f"explode(sequence(0, {metrics['most'].bit_length() - 1})) AS bit"
    )
    bits_df = bits_df.selectExpr("*", "shiftright(n, bit + 1) AS higher_bits")
    sum_exprs = {
        "n_near": "1L",
        "near_total": "mean_rating",
        "n_with_bit": "bigint(bit_get(n, bit))",
    }
    windowed_df = with_range_sums(
        bits_df, ["bit", "higher_bits"], "first_ts", RangeFrame(-span, span), sum_exprs
    )
    cohort_aggs = to_aliased_columns(
        n_peers="max(n_near) - 1",
        peer_mean="try_divide(max_by(near_total, bit) - mean_rating, max(n_near) - 1)",
        place="1 + sum(IF(bit_get(n, bit) = 0, n_with_bit, 0))",
    )
    return windowed_df.groupBy(*items_df.columns).agg(*cohort_aggs)
