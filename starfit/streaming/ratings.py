"""Streaming jobs that ingest ratings and maintain the rating tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starfit.operators import parsing, revisions
from starfit.operators.lookup import Lookup, join_lookups
from starfit.operators.temporal import get_first_timestamps_by_kind
from starfit.sources.schemas import USER_ITEM_KEY, RATING_COLUMNS
from starfit.sources.scratch import checkpoint
from starfit.sources.text import read_batch_lines
from starfit.streaming.sinks import Destination, StreamJob


def ingest_lines(
    lines_df: DataFrame, catalog_df: DataFrame, to: Destination
) -> StreamJob:
    """Append valid lines to the six-column `ratings` table and rejected lines to `line_quarantine`."""
    catalog_df, _ = checkpoint(catalog_df)

    def parse_valid_lines(batch_df: DataFrame) -> DataFrame:
        return parsing.enrich_with_catalog(
            parsing.parse_ratings(read_batch_lines(batch_df)), catalog_df
        )

    def get_rejected_lines(batch_df: DataFrame) -> DataFrame:
        return parsing.get_rejected_ratings(read_batch_lines(batch_df))

    return to.append_batches("ratings", lines_df, parse_valid_lines).along_with(
        to.append_batches("line_quarantine", lines_df, get_rejected_lines)
    )


def keep_latest_ratings(feed: DataFrame, to: Destination) -> StreamJob:
    """Upsert the latest rating per user-item pair into `current_ratings`; append invalid rows to `feed_quarantine`.

    `n_versions` counts a pair's distinct (rating, timestamp) values, so redelivered rows have no effect.
    """
    versions_df = deduplicate_within_partitions(
        revisions.filter_valid_ratings(feed).select(*RATING_COLUMNS)
    )
    latest_df = revisions.get_latest_ratings(
        versions_df.dropDuplicates()
    ).withColumnRenamed("n_rows", "n_versions")
    job = to.upsert("current_ratings", USER_ITEM_KEY, latest_df)
    return job.along_with(
        to.append("feed_quarantine", revisions.filter_invalid_ratings(feed))
    )


def keep_first_rating_times(
    feed: DataFrame, history: DataFrame, to: Destination
) -> StreamJob:
    """Maintain the earliest timestamp per item and per user in `first_ratings`, with a `from_feed` source flag."""
    key_columns = ["kind", "id"]
    history_first_ts_df, _ = checkpoint(
        get_first_timestamps_by_kind(history.where("ts IS NOT NULL"))
    )

    def filter_earlier_than_history(batch_df: DataFrame) -> DataFrame:
        matched_history_df = join_lookups(
            history_first_ts_df,
            Lookup(batch_df, key_columns),
            how="left_semi",
            skewed=False,
        )
        joined_df = batch_df.join(
            matched_history_df.withColumnRenamed("first_ts", "known_ts"),
            key_columns,
            "left",
        )
        return joined_df.where("known_ts IS NULL OR first_ts < known_ts").selectExpr(
            *batch_df.columns, "true AS from_feed"
        )

    feed_first_ts_df = get_first_timestamps_by_kind(
        revisions.filter_valid_ratings(feed).where("ts IS NOT NULL")
    )
    return to.upsert(
        "first_ratings",
        key_columns,
        feed_first_ts_df,
        filter_earlier_than_history,
        history_first_ts_df.withColumn("from_feed", lit(False)),
    )


def deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch map-side, since streaming `dropDuplicates` shuffles all copies of a row to one task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
