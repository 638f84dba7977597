"""Sessionization: group each key's rows into sessions separated by an inactivity gap.

Rows of a regular key are shuffled once, then numbered and aggregated within their partition. This needs
many times their shuffle size in memory, so the partition count scales with the row count. A hot key,
one with more rows than a task should hold, is first pre-aggregated into time buckets too short to contain
a session boundary. The buckets are merged by gap across range partitions and joined back, so neither
a hot key nor one very long session of it ever ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starfit.functions.measures import floor_div, to_aliased_columns, sum_expressions
from starfit.operators.lookup import Lookup, join_lookups
from starfit.operators.per_key import split_hot_keys
from starfit.operators.running import with_preceding_max, with_preceding_sum
from starfit.session import estimate_partitions
from starfit.sources.tables import union_all


def sessionize(
    df: DataFrame,
    key: str,
    gap: int,
    aggregates: Mapping[str, str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Return `first_ts`, `last_ts`, the row count `n` and the SQL `aggregates` per `key` and 1-based `session_no`.

    A pause of exactly `gap` seconds does not end a session, and rows with a null `ts` are dropped. If
    `df` is expensive to compute, pass `like`, a table with the same keys to count instead.
    """
    if gap < 0:
        raise ValueError("the gap between sessions cannot be negative")
    regular_df, hot_df = split_hot_keys(df.where("ts IS NOT NULL"), [key], like=like)
    n_partitions = estimate_partitions(
        df.sparkSession, (df if like is None else like).count()
    )
    parts = [
        _assign_sessions_by_window(regular_df.repartition(n_partitions, key), key, gap)
    ]
    if hot_df is not None:
        parts.append(_assign_sessions_by_time_bucket(hot_df, key, gap))
    agg_cols = to_aliased_columns(
        {"first_ts": "min(ts)", "last_ts": "max(ts)", "n": "count(*)", **aggregates}
    )
    return union_all(part.groupBy(key, "session_no").agg(*agg_cols) for part in parts)


def merge_intervals(
    intervals: DataFrame, key: str, gap: int, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge each `key`'s intervals `(first_ts, last_ts)` that overlap or are at most `gap` apart, summing `sum_cols`.

    Merging the sessions of two tables yields the sessions of their union. `intervals` is read more than once.
    """
    start_flag = expr(
        f"IF(first_ts <= _reached, 0, {_session_start_sql('first_ts', '_reached', gap)})"
    )
    agg_cols = to_aliased_columns(
        {
            "last_ts": "max(last_ts)",
            **sum_expressions({name: name for name in sum_cols}),
        }
    )
    regular_df, hot_df = split_hot_keys(intervals, [key])

    window = Window.partitionBy(key).orderBy("first_ts")
    max_preceding_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    parts = [
        regular_df.withColumn("_reached", max_preceding_end).withColumn(
            "_run", F.sum(start_flag).over(window)
        )
    ]
    if hot_df is not None:
        starts = hot_df.groupBy(key, "first_ts").agg(*agg_cols)
        starts = with_preceding_max(
            starts, "_reached", col("last_ts"), ["first_ts"], key
        )
        starts = with_preceding_sum(starts, "_n_earlier", start_flag, ["first_ts"], key)
        parts.append(starts.withColumn("_run", col("_n_earlier") + start_flag))
    merged_parts = (
        part.groupBy(key, "_run").agg(F.min("first_ts").alias("first_ts"), *agg_cols)
        for part in parts
    )
    return union_all(merged_parts).drop("_run")


def _assign_sessions_by_window(df: DataFrame, key: str, gap: int) -> DataFrame:
    window_sql = f"OVER (PARTITION BY {key} ORDER BY ts)"
    flagged_df = df.selectExpr(
        "*", f"{_session_start_sql('ts', f'lag(ts) {window_sql}', gap)} AS _opens"
    )
    return flagged_df.selectExpr("*", f"sum(_opens) {window_sql} AS session_no")


def _assign_sessions_by_time_bucket(df: DataFrame, key: str, gap: int) -> DataFrame:
    df = df.withColumn("_slot", expr(floor_div("ts", gap + 1)))
    buckets = df.groupBy(key, "_slot").agg(
        *to_aliased_columns(first_ts="min(ts)", last_ts="max(ts)")
    )
    buckets = with_preceding_max(buckets, "previous_ts", col("last_ts"), ["_slot"], key)
    buckets = buckets.selectExpr(
        key, "_slot", f"{_session_start_sql('first_ts', 'previous_ts', gap)} AS opens"
    )
    buckets = with_preceding_sum(buckets, "n_earlier", col("opens"), ["_slot"], key)
    buckets = buckets.selectExpr(key, "_slot", "n_earlier + opens AS session_no")
    return join_lookups(
        df, Lookup(buckets, [key, "_slot"], ["session_no"], match_nulls=True)
    )


def _session_start_sql(ts: str, previous_ts: str, gap: int) -> str:
    """Return SQL that is 1 at a session start: there is no previous row, or the pause exceeds `gap` or overflows."""
    return f"IF(try_subtract({ts}, {previous_ts}) <= {gap}, 0, 1)"
