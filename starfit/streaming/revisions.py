"""Match ratings to their revisions in an unbounded feed, with bounded state and no matches lost to late data.

On-time versions are matched by a time-bounded stream-stream self-join, with a watermark to evict
state. Each on-time version also matches itself, which tells the micro-batch which rows the join
accepted. All versions are written to a time-partitioned archive. Matches where either version was
too late for the join are recovered from that archive, and each micro-batch reads only the
partitions near its own rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, timestamp_seconds

from starfit.functions.measures import floor_div, to_aliased_columns
from starfit.functions.ratings import EPOCH_SECONDS_RANGE, SECONDS_PER_DAY
from starfit.operators.lookup import Lookup, join_lookups
from starfit.operators.revisions import (
    REVISION_SPAN,
    filter_changed_ratings,
    join_later_versions,
    find_revisions,
    filter_valid_ratings,
)
from starfit.session import run_concurrently
from starfit.sources import schemas
from starfit.sources.files import Files
from starfit.sources.schemas import USER_ITEM_KEY, RATING_COLUMNS
from starfit.sources.scratch import checkpoint
from starfit.sources.tables import create_small_table, union_all
from starfit.streaming.ratings import deduplicate_within_partitions
from starfit.streaming.sinks import BatchPartitionedTable, Destination, StreamJob

ALLOWED_LATENESS = 30 * SECONDS_PER_DAY

# Length of an archive period, in spans. Periods are assigned round-robin to a fixed number of partitions.
_SPANS_PER_PERIOD = 4
_N_FOLDERS = 64


def keep_revisions(
    feed: DataFrame,
    to: Destination,
    span: int = REVISION_SPAN,
    lateness: int = ALLOWED_LATENESS,
) -> StreamJob:
    """Append each match to `revisions` exactly once, so the table equals `find_revisions` over the feed so far.

    A version stays in state for `span + lateness` seconds. Versions more than `lateness` behind the latest
    event time go to `late_versions`. `lateness` does not affect the matches and may change between restarts.
    """
    spark = feed.sparkSession
    within_span = expr(f"revised_time BETWEEN time AND time + INTERVAL {span} SECONDS")
    # Build each side separately: if the same plan is used twice, Spark does not evict the second side's state.
    joined_df = join_later_versions(
        _apply_watermark(feed, lateness),
        _apply_watermark(feed, lateness),
        span,
        within_span,
    )
    combined_df = union_all(
        [joined_df.drop("time", "revised_time"), _get_rating_versions(feed)],
        fill_missing=True,
    )
    to.pin(spark, "revisions", span=span)
    revisions_table = BatchPartitionedTable(spark, f"{to.folder}/revisions")
    on_time_archive, late_archive = (
        _VersionArchive(f"{to.folder}/{name}_versions", span)
        for name in ("timely", "late")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if revisions_table.has(batch_id):
            return
        is_self_match = "ts <=> revised_ts AND rating <=> revised_rating"
        incoming = batch_df.where(f"revised_ts IS NULL OR {is_self_match}").groupBy(
            *RATING_COLUMNS
        )
        incoming, _ = checkpoint(
            incoming.agg(*to_aliased_columns(is_late=f"NOT bool_or({is_self_match})"))
        )
        # The join skips redelivered versions just like late ones, so check the archives to tell them apart.
        known_versions = [
            incoming.selectExpr("*", "true AS is_new"),
            late_archive.around(incoming, batch_id).selectExpr(
                "*", "true AS is_late", "false AS is_new"
            ),
            on_time_archive.around(incoming.where("is_late"), batch_id).selectExpr(
                "*", "false AS is_late", "false AS is_new"
            ),
        ]
        flag_aggs = to_aliased_columns(
            is_late="bool_and(is_late)", is_new="bool_and(is_new)"
        )
        known_versions, _ = checkpoint(
            union_all(known_versions).groupBy(*RATING_COLUMNS).agg(*flag_aggs)
        )
        new_versions_by_archive = {
            on_time_archive: known_versions.where("is_new AND NOT is_late"),
            late_archive: known_versions.where("is_new AND is_late"),
        }
        run_concurrently(
            spark,
            [
                partial(archive.add, df, batch_id)
                for archive, df in new_versions_by_archive.items()
            ],
        )

        late_matches_df = join_later_versions(
            known_versions, known_versions, span
        ).where("(is_late OR revised_is_late) AND (is_new OR revised_is_new)")
        revisions_table.add(
            filter_changed_ratings(batch_df)
            .union(filter_changed_ratings(late_matches_df))
            .hint("rebalance"),
            batch_id,
        )

    empty_df = find_revisions(create_small_table(spark, [], schemas.FEED), span)
    return StreamJob(
        [to.each_batch("revisions", combined_df, write_batch)],
        partial(revisions_table.read, empty_df),
    )


def _get_rating_versions(feed: DataFrame) -> DataFrame:
    return deduplicate_within_partitions(
        filter_valid_ratings(feed).where("ts IS NOT NULL").select(*RATING_COLUMNS)
    )


def _apply_watermark(feed: DataFrame, lateness: int) -> DataFrame:
    """Watermark and deduplicate. Drop out-of-range `ts` first, so one in milliseconds cannot make all other rows late."""
    in_range_df = _get_rating_versions(feed).where(
        col("ts").between(0, EPOCH_SECONDS_RANGE[1])
    )
    event_time_df = in_range_df.withColumn("time", timestamp_seconds("ts"))
    return event_time_df.withWatermark("time", f"{lateness} seconds").dropDuplicates()


@dataclass(frozen=True)
class _VersionArchive:
    """Rating versions stored in `path/period=<n>`. A retried batch may append duplicates, so rows carry a `batch_id`."""

    path: str
    span: int

    def add(self, versions_df: DataFrame, batch_id: int) -> None:
        output_df = versions_df.select(
            *RATING_COLUMNS,
            expr(f"{batch_id}L AS batch_id"),
            self._period(0).alias("period"),
        )
        output_df.hint("rebalance", "period").write.parquet(
            self.path, mode="append", partitionBy="period"
        )

    def around(self, versions_df: DataFrame, batch_id: int) -> DataFrame:
        """Read earlier batches' rows for the user-item pairs in `versions_df`, from partitions within one span of them."""
        spark, paths = versions_df.sparkSession, []
        if existing_partitions := {
            name
            for name in Files(spark, self.path).names_in(self.path)
            if name.startswith("period=")
        }:
            periods_df = versions_df.select(
                explode(array(*map(self._period, (-self.span, 0, self.span))))
            ).distinct()
            paths = [
                f"{self.path}/{name}"
                for name in existing_partitions
                & {f"period={row[0]}" for row in periods_df.collect()}
            ]
        if not paths:
            return versions_df.select(*RATING_COLUMNS).limit(0)
        archived_df = spark.read.schema(
            schemas.RATINGS[:4].add("batch_id", "long")
        ).parquet(*paths)
        archived_df = archived_df.where(col("batch_id") < batch_id).select(
            *RATING_COLUMNS
        )
        return join_lookups(
            archived_df,
            Lookup(versions_df.select(*USER_ITEM_KEY).distinct(), USER_ITEM_KEY),
            how="left_semi",
        )

    def _period(self, offset_seconds: int) -> Column:
        period_expr = floor_div(
            f"try_add(ts, {offset_seconds})",
            _SPANS_PER_PERIOD * max(self.span, SECONDS_PER_DAY),
        )
        return expr(f"pmod({period_expr}, {_N_FOLDERS})")
