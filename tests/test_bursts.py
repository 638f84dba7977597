"""Tests for interval merging, range joins, and the burst detection built on them."""

import random
from statistics import fmean

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from starfit.operators.bursts import BurstCriteria, describe_bursts
from starfit.operators.lookup import BROADCAST_SETTING
from starfit.operators.per_key import ROWS_PER_KEY_SETTING
from starfit.operators.ranges import range_join
from starfit.operators.sessions import merge_intervals
from starfit.queries import timelines, timelines_sql
from starfit.sources.tables import create_small_table
from tests.support import (
    DAY,
    assert_matches_sql,
    assert_rows,
    make_ratings_table,
    settings,
)

FIRST, LAST = -(2**63), 2**63 - 1
INTERVAL_SCHEMA = "key int, first_ts bigint, last_ts bigint, n bigint"

LARGE_DATA_SETTINGS = {
    ROWS_PER_KEY_SETTING: 15,
    BROADCAST_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
parametrize_data_size = pytest.mark.parametrize(
    "limits", [{}, LARGE_DATA_SETTINGS], ids=["small", "as if large"]
)


@parametrize_data_size
def test_merging_nested_tied_and_unbounded_intervals_matches_sequential_scan(
    spark, limits
):
    rng = random.Random(0)
    starts = [
        (rng.choice([0, 0, 0, 1, 2]), rng.randrange(-300, 300)) for _ in range(150)
    ]
    rows = [
        (key, start, start + rng.choice([0, 0, 1, 3, 25]), 1) for key, start in starts
    ] + [(0, 5, 6, 2)] * 40
    rows += [
        (0, FIRST, FIRST, 1),
        (0, LAST, LAST, 1),
        (3, FIRST, LAST, 1),
        (3, -5, -4, 1),
        (3, 90, 90, 1),
    ]
    merged = []
    for key, first_ts, last_ts, n in sorted(rows):
        if not merged or merged[-1][0] != key or first_ts - merged[-1][2] > 2:
            merged.append([key, first_ts, last_ts, 0])
        merged[-1][2:] = max(merged[-1][2], last_ts), merged[-1][3] + n
    with settings(spark, limits):
        intervals_df = create_small_table(spark, rows, INTERVAL_SCHEMA).withColumn(
            "key", expr("nullif(key, 0)")
        )
        assert_rows(
            merge_intervals(intervals_df, "key", 2, ["n"]),
            [(key or None, *rest) for key, *rest in merged],
        )


@parametrize_data_size
def test_range_join_emits_each_match_once_for_any_interval_length(
    spark, plan_log, limits
):
    rng = random.Random(1)
    starts = [rng.randrange(-400, 400) for _ in range(60)]
    spans = [
        (start, start + rng.choice([0, 15, 16, 17, 255, 256, 272, 2**33]))
        for start in starts
    ]
    spans += [
        (FIRST, LAST),
        (FIRST, FIRST),
        (LAST - 20, LAST),
        (9, 3),
        (None, 5),
        (5, None),
        *spans[:3],
    ]
    intervals = [
        (rng.choice([1, 1, 2, None]), *span, n) for n, span in enumerate(spans * 2)
    ]
    timestamps = [*(bound for span in spans for bound in span), *range(-450, 700, 7)]
    rows = [(key, ts) for key in (1, 2, 3, None) for ts in timestamps]
    expected = [
        (key, ts, first_ts, last_ts, n)
        for key, ts in rows
        for interval_key, first_ts, last_ts, n in intervals
        if None not in (key, ts, first_ts, last_ts)
        and key == interval_key
        and first_ts <= ts <= last_ts
    ]
    rows, intervals = create_small_table(
        spark, rows, "key int, ts bigint"
    ), create_small_table(spark, intervals, INTERVAL_SCHEMA)
    with settings(spark, limits):
        assert_rows(range_join(rows, intervals, ["key"]), expected)
        assert_rows(range_join(rows, intervals.where("n < 0"), ["key"]), [])
    plan_log.assert_scalable()


def test_range_join_spreads_skewed_key_and_timestamp_across_partitions(spark):
    skewed_df = spark.range(0, 40_000, 1, 16).selectExpr(
        "int(id DIV 40000) AS key", "id DIV 40000 AS ts"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        joined_df = range_join(
            skewed_df,
            create_small_table(spark, [(0, -9, 900, 1)], INTERVAL_SCHEMA),
            ["key"],
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 40_000 > 2 * max(partition_sizes)


@parametrize_data_size
def test_detects_campaign_and_release_bursts_but_not_steady_activity(spark, limits):
    steady = [(n, 1, 4, n * DAY // 2) for n in range(200)]
    campaign = [(900 + n % 3, 1, 0.5, 60 * DAY + 100 + n) for n in range(40)]
    release = [(n, 2, 5, FIRST + n) for n in range(5)]
    below_threshold = [(n, 3, 2, n * DAY // 4) for n in range(5)]
    # The burst also includes the two steady ratings on each side that fall within a day of the campaign.
    burst_ratings = [4] * 4 + [0.5] * 40
    expected = [
        (1, 119 * DAY // 2, 61 * DAY, 44, 7, fmean(burst_ratings), 4.0),
        (2, FIRST, FIRST + 4, 5, 5, 5.0, None),
    ]
    with settings(spark, limits):
        ratings_df = make_ratings_table(
            spark, [*steady, *campaign, *release, *below_threshold, (1, 1, 4)]
        )
        assert_rows(describe_bursts(ratings_df), expected)


def test_empty_input_has_no_bursts_and_zero_span_is_rejected(spark):
    assert_rows(describe_bursts(make_ratings_table(spark, [])), [])
    with pytest.raises(ValueError, match="at least one second"):
        BurstCriteria(span=0)


def test_rating_bursts_match_sql_on_sample_tables(spark, medium_dir):
    actual_df = timelines.rating_bursts(spark, medium_dir)
    assert_matches_sql(actual_df, timelines_sql.RATING_BURSTS, medium_dir)
    assert not actual_df.isEmpty()
