"""Per-item rating count and mean over sliding windows of days, with bounded state and no loss of late ratings.

Open windows are aggregated in Spark's state store and evicted by a watermark. Spark would silently
drop rows for a closed window, so each micro-batch also includes the raw events. If the aggregation
emits no update for an event's window, that window is closed and is corrected in the stored table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_seconds

from starfit.functions.measures import to_aliased_columns
from starfit.functions.ratings import EPOCH_SECONDS_RANGE, SECONDS_PER_DAY, epoch_day
from starfit.operators.lookup import Lookup, join_lookups, build_key_lookup
from starfit.operators.revisions import filter_valid_ratings
from starfit.sources.keyed import KeyedTable
from starfit.sources.tables import create_small_table, union_all
from starfit.streaming.sinks import BatchPartitionedTable, Destination, StreamJob

WINDOW_DAYS = 7
ALLOWED_LATENESS_DAYS = 30

_KEY_COLUMNS = ["start_day", "item_id"]
_TRENDS_SCHEMA = "start_day bigint, item_id bigint, n bigint, mean_rating double"

# Maximum number of days pushed down as an IN filter, so the scan for corrections skips the rest of the history.
_MAX_FILTER_DAYS = 1000


def keep_item_trends(
    feed: DataFrame,
    to: Destination,
    window_days: int = WINDOW_DAYS,
    lateness_days: int = ALLOWED_LATENESS_DAYS,
) -> StreamJob:
    """Maintain `(start_day, item_id, n, mean_rating)` in `item_trends`, for windows that slide by one day.

    Ratings more than `lateness_days` behind the latest are also written to `late_ratings`. The allowed lateness
    trades state size against corrections without affecting window values, so it may change between restarts.
    """
    if window_days < 1 or lateness_days < 0:
        raise ValueError(
            "a window needs at least one day, and the lateness cannot be negative"
        )
    spark = feed.sparkSession
    to.pin(spark, "item_trends", window_days=window_days)
    table = KeyedTable(spark, f"{to.folder}/item_trends", _KEY_COLUMNS, is_sorted=True)
    late_ratings = BatchPartitionedTable(spark, f"{to.folder}/late_ratings")

    def explode_windows(df: DataFrame) -> DataFrame:
        start_day_expr = (
            f"explode(sequence(start_day, start_day + {window_days - 1})) AS start_day"
        )
        return df.selectExpr(start_day_expr, "item_id", "1L AS n", "rating AS total")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.facts().get("batch_id", -1):
            return
        windows = batch_df.where("n IS NOT NULL").select(*_KEY_COLUMNS, "n", "total")
        batch_events = batch_df.where("n IS NULL")
        open_days = build_key_lookup(windows, "start_day")
        corrections = Lookup(
            _sum_partial_aggregates(
                join_lookups(explode_windows(batch_events), open_days, how="left_anti")
            ),
            _KEY_COLUMNS,
        )
        if corrections.n_rows:
            late_events = join_lookups(batch_events, open_days, how="left_anti").select(
                *feed.columns
            )
            late_ratings.add(late_events.hint("rebalance"), batch_id)
            windows = windows.union(
                _sum_partial_aggregates(
                    _read_stored_windows(table, corrections).union(corrections.table)
                )
            )
        table.upsert(
            windows.selectExpr("*", "total / n AS mean_rating"), batch_id=batch_id
        )

    def read() -> DataFrame:
        return (
            table.read().drop("total")
            if table.exists()
            else create_small_table(spark, [], _TRENDS_SCHEMA)
        )

    # Tag each event with the start of its earliest window, which is the first to close.
    events = (
        filter_valid_ratings(feed)
        .where("ts IS NOT NULL")
        .withColumn("start_day", epoch_day("ts") - (window_days - 1))
    )
    updates = _open_windows(explode_windows(events), window_days + lateness_days)
    updates_and_events = union_all([updates, events], fill_missing=True)
    return StreamJob(
        [to.each_batch("item_trends", updates_and_events, write_batch, mode="update")],
        read,
    )


def _open_windows(partials: DataFrame, watermark_days: int) -> DataFrame:
    """Aggregate open windows, excluding out-of-range ones so a timestamp in milliseconds cannot advance the watermark."""
    valid_df = partials.where(
        col("start_day").between(0, EPOCH_SECONDS_RANGE[1] // SECONDS_PER_DAY)
    )
    valid_df = valid_df.withColumn(
        "start", timestamp_seconds(col("start_day") * SECONDS_PER_DAY)
    )
    return _sum_partial_aggregates(
        valid_df.withWatermark("start", f"{watermark_days} days"), "start"
    ).drop("start")


def _sum_partial_aggregates(partials: DataFrame, *extra_keys: str) -> DataFrame:
    return partials.groupBy(*extra_keys, *_KEY_COLUMNS).agg(
        *to_aliased_columns(n="sum(n)", total="sum(total)")
    )


def _read_stored_windows(table: KeyedTable, lookup: Lookup) -> DataFrame:
    stored_df = (
        table.read().drop("mean_rating") if table.exists() else lookup.table.limit(0)
    )
    days = [
        row.start_day
        for row in lookup.table.select("start_day")
        .distinct()
        .take(_MAX_FILTER_DAYS + 1)
    ]
    if len(days) <= _MAX_FILTER_DAYS:
        stored_df = stored_df.where(col("start_day").isin(days))
    return join_lookups(stored_df, lookup, how="left_semi", skewed=False)
