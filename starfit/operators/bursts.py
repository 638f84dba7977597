"""Detect bursts: periods when an item's rating rate far exceeds its recent baseline, such as a release or campaign.

A single shuffle computes, for every rating, its item's rating counts in a short window and in a longer
preceding window. Short windows that meet the criteria are merged where they overlap, and a range join
then assigns ratings to bursts. Each step splits hot items to handle skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starfit.functions.measures import double_literal, to_aliased_columns
from starfit.functions.ratings import SECONDS_PER_DAY
from starfit.operators.frames import RangeFrame, with_multi_range_sums
from starfit.operators.lookup import join_lookups
from starfit.operators.per_key import build_aggregate_lookup
from starfit.operators.ranges import range_join
from starfit.operators.sessions import merge_intervals
from starfit.sources.schemas import RATING_COLUMNS
from starfit.sources.scratch import checkpoint

_EARLIEST_TS = -(2**63)


@dataclass(frozen=True)
class BurstCriteria:
    """Burst thresholds: at least `min_ratings` in `span` seconds, at `factor` or more times the rate of the prior `history` seconds."""

    span: int = SECONDS_PER_DAY
    history: int = 30 * SECONDS_PER_DAY
    factor: float = 4.0
    min_ratings: int = 5

    def __post_init__(self) -> None:
        if self.span < 1 or self.history < 1:
            raise ValueError(
                f"{self} needs a span and a history of at least one second"
            )


def find_burst_intervals(
    ratings: DataFrame, criteria: BurstCriteria = BurstCriteria()
) -> DataFrame:
    """Return `(item_id, first_ts, last_ts)` for windows that end at a rating and meet `criteria`, merging overlaps."""
    frames = {
        RangeFrame(1 - criteria.span, 0): {"n_recent": "1L"},
        RangeFrame(1 - criteria.span - criteria.history, -criteria.span): {
            "n_earlier": "1L"
        },
    }
    window_counts = with_multi_range_sums(
        ratings.select("item_id", "ts").dropna(), ["item_id"], "ts", frames
    )
    is_rate_spike = f"n_recent * {double_literal(criteria.history)} >= n_earlier * {double_literal(criteria.factor * criteria.span)}"
    bounds = to_aliased_columns(
        first_ts=f"coalesce(try_subtract(ts, {criteria.span - 1}), {_EARLIEST_TS}L)",
        last_ts="ts",
    )
    intervals, _ = checkpoint(
        window_counts.where(
            f"n_recent >= {criteria.min_ratings} AND {is_rate_spike}"
        ).select("item_id", *bounds)
    )
    return merge_intervals(intervals, "item_id", gap=0)


def get_ratings_in_bursts(
    ratings: DataFrame, criteria: BurstCriteria = BurstCriteria()
) -> DataFrame:
    """Return the ratings within a burst of their item, with its `first_ts` and `last_ts`. Null timestamps never match."""
    return range_join(
        ratings.drop("first_ts", "last_ts"),
        find_burst_intervals(ratings, criteria),
        ["item_id"],
    )


def describe_bursts(
    ratings: DataFrame, criteria: BurstCriteria = BurstCriteria()
) -> DataFrame:
    """Summarise each burst: first and last rating timestamps, rating count `n`, `n_users` and `mean_rating`.

    `usual_mean` is the mean of the item's other ratings, or null if there are none. Few users, or a mean far
    from `usual_mean`, suggests a campaign rather than organic interest. Rows are not deduplicated.
    """
    ratings = ratings.select(*RATING_COLUMNS)
    burst_ratings = get_ratings_in_bursts(ratings, criteria).withColumnRenamed(
        "first_ts", "burst"
    )
    aggregates = to_aliased_columns(
        first_ts="min(ts)",
        last_ts="max(ts)",
        n="count(*)",
        n_users="count(DISTINCT user_id)",
    )
    bursts = burst_ratings.groupBy("item_id", "burst").agg(
        *aggregates, *to_aliased_columns(total="sum(rating)")
    )
    item_totals = build_aggregate_lookup(
        ratings, ["item_id"], {"item_n": "count(*)", "item_total": "sum(rating)"}
    )
    means = to_aliased_columns(
        mean_rating="total / n", usual_mean="try_divide(item_total - total, item_n - n)"
    )
    return join_lookups(bursts, item_totals, skewed=False).select(
        "item_id", "first_ts", "last_ts", "n", "n_users", *means
    )
