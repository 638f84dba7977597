"""Incremental sessionization of an unbounded feed in which ratings may arrive arbitrarily late.

A late rating can extend a stored session at either end, or merge two sessions. Spark's
`session_window` would drop it, and would process a hot user in a single task. Instead, the stored
table is the only state: each micro-batch is aggregated into time buckets, merged with nearby stored
sessions, and upserted. The table is sorted by `last_ts`, so a batch of recent ratings skips older data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starfit.functions.measures import floor_div, to_aliased_columns
from starfit.operators.lookup import join_lookups
from starfit.operators.per_key import build_aggregate_lookup
from starfit.operators.revisions import filter_valid_ratings
from starfit.operators.sessions import merge_intervals
from starfit.operators.timelines import DEFAULT_SESSION_GAP
from starfit.sources.keyed import KeyedTable
from starfit.sources.scratch import checkpoint
from starfit.sources.tables import create_small_table
from starfit.streaming.sinks import Destination, StreamJob

_KEY_COLUMNS = ["last_ts", "user_id"]
_SESSION_SCHEMA = (
    "user_id bigint, first_ts bigint, last_ts bigint, n bigint, total double"
)


def keep_sessions(
    feed: DataFrame, to: Destination, gap: int = DEFAULT_SESSION_GAP
) -> StreamJob:
    """Maintain `sessions` from each user's valid, timestamped ratings, splitting on inactivity over `gap` seconds.

    Sessions are read as `(user_id, first_ts, last_ts, n, mean_rating)`. Redelivered and revised rows are
    counted each time. The result is independent of batch boundaries, arrival order and restarts.
    """
    if gap < 0:
        raise ValueError("the gap between sessions cannot be negative")
    spark = feed.sparkSession
    to.pin(spark, "sessions", gap=gap)
    sessions_table = KeyedTable(
        spark, f"{to.folder}/sessions", _KEY_COLUMNS, is_sorted=True, deletes="n = 0"
    )

    def read_state() -> DataFrame:
        return (
            sessions_table.read()
            if sessions_table.exists()
            else create_small_table(spark, [], _SESSION_SCHEMA)
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > sessions_table.facts().get("batch_id", -1):
            sessions_table.upsert(
                _compute_session_updates(read_state(), batch_df, gap), batch_id=batch_id
            )

    def read_sessions() -> DataFrame:
        return read_state().selectExpr(
            "user_id", "first_ts", "last_ts", "n", "total / n AS mean_rating"
        )

    ratings_df = (
        filter_valid_ratings(feed)
        .where("ts IS NOT NULL")
        .select("user_id", "rating", "ts")
    )
    return StreamJob(
        [to.each_batch("sessions", ratings_df, write_batch)], read_sessions
    )


def _compute_session_updates(
    sessions_df: DataFrame, ratings_df: DataFrame, gap: int
) -> DataFrame:
    """Return the sessions to upsert for these ratings, plus tombstones (`n = 0`) for those merged into another."""
    agg_columns = to_aliased_columns(
        first_ts="min(ts)", last_ts="max(ts)", n="count(*)", total="sum(rating)"
    )
    buckets_df = (
        ratings_df.groupBy(
            "user_id", *to_aliased_columns(slot=floor_div("ts", gap + 1))
        )
        .agg(*agg_columns)
        .drop("slot")
    )
    buckets_df, metrics = checkpoint(buckets_df, earliest="min(first_ts)")

    # A bound that overflows is null and is treated as unbounded.
    bound_exprs = {
        "reach_from": f"try_subtract(min(first_ts), {gap})",
        "reach_to": f"try_add(max(last_ts), {gap})",
    }
    recent_df = sessions_df.where(f"last_ts >= {metrics['earliest'] - gap}")
    candidates_df = join_lookups(
        recent_df,
        build_aggregate_lookup(buckets_df, ["user_id"], bound_exprs),
        how="inner",
    )
    candidates_df = candidates_df.where(
        "(last_ts < reach_from OR first_ts > reach_to) IS NOT TRUE"
    )
    candidates_df, _ = checkpoint(candidates_df.select(*buckets_df.columns))

    merged_df = merge_intervals(
        buckets_df.union(candidates_df), "user_id", gap, ["n", "total"]
    )
    tombstones_df = candidates_df.withColumns({"n": lit(0), "total": lit(0.0)})
    agg_columns = to_aliased_columns(
        first_ts="min(first_ts)", n="sum(n)", total="sum(total)"
    )
    return merged_df.unionByName(tombstones_df).groupBy(*_KEY_COLUMNS).agg(*agg_columns)
