import random
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import count, spark_partition_id

from starfit.operators.frames import RangeFrame, with_range_sums, with_multi_range_sums
from starfit.operators.per_key import ROWS_PER_KEY_SETTING
from starfit.operators.sessions import sessionize
from starfit.operators.timelines import compare_to_release_cohort, with_trailing_means
from starfit.sources.tables import create_small_table
from tests.support import DAY, assert_rows, make_ratings_table, settings

EXTREME_TIMESTAMPS = [-(2**63), 1 - 2**63, 2**63 - 2, 2**63 - 1]
EVENT_SCHEMA = "key int, ts bigint, value double"

# No key exceeds the first limit; under the second, the hot key and the null key are treated as skewed.
parametrize_row_limit = pytest.mark.parametrize(
    "limit", [1000, 15], ids=["ordinary", "crowded"]
)


def make_edge_case_events():
    rng = random.Random(0)
    timestamps = [*range(-150, 150), *EXTREME_TIMESTAMPS * 3, *[None] * 10]
    keys = [*[1] * 10, *[None] * 5, *range(2, 32)]
    rows = [
        (rng.choice(keys), rng.choice(timestamps), rng.choice([None, 0.5, 0.1, 4.0]))
        for _ in range(400)
    ]
    return (
        rows
        + [(1, 7, 2.0)] * 200
        + [(None, None, 1.0)] * 30
        + [(40, ts, 1.0) for ts in EXTREME_TIMESTAMPS]
    )


@parametrize_row_limit
@pytest.mark.parametrize(
    "frame",
    [RangeFrame(-30, -1), RangeFrame(-4, 4), RangeFrame(-1, -1), RangeFrame(25, 31)],
    ids=str,
)
def test_range_sums_match_brute_force(spark, plan_log, frame, limit):
    rows = make_edge_case_events()

    def compute_expected_sums(key, ts):
        timestamped_rows = [
            row for row in rows if row[0] == key and None not in (ts, row[1])
        ]
        values = [
            value or 0.0
            for _, other_ts, value in timestamped_rows
            if frame.first <= other_ts - ts <= frame.last
        ]
        return len(values), float(sum(values))

    with settings(
        spark,
        {
            ROWS_PER_KEY_SETTING: limit,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        result_df = with_range_sums(
            create_small_table(spark, rows, EVENT_SCHEMA),
            ["key"],
            "ts",
            frame,
            {"n": "1L", "total": "value"},
        )
        assert_rows(
            result_df, [(*row, *compute_expected_sums(*row[:2])) for row in rows]
        )
    assert any("_carried_range" in plan for plan in plan_log.plans()) == (limit == 15)


@parametrize_row_limit
def test_multiple_frames_share_one_shuffle(spark, plan_log, limit):
    rows = make_edge_case_events()
    frames = [
        RangeFrame(-2, 0),
        RangeFrame(-40, -3),
        RangeFrame(-40, 0),
        RangeFrame(9, 11),
    ]

    def compute_expected_counts(key, ts):
        offsets = [
            other_ts - ts
            for other_key, other_ts, _ in rows
            if other_key == key and None not in (ts, other_ts)
        ]
        return [
            sum(frame.first <= offset <= frame.last for offset in offsets)
            for frame in frames
        ]

    sums_by_frame = {frame: {f"n_{index}": "1L"} for index, frame in enumerate(frames)}
    with settings(
        spark,
        {
            ROWS_PER_KEY_SETTING: limit,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        result_df = with_multi_range_sums(
            create_small_table(spark, rows, EVENT_SCHEMA), ["key"], "ts", sums_by_frame
        )
        plan_log.plans()
        assert_rows(
            result_df, [(*row, *compute_expected_counts(*row[:2])) for row in rows]
        )
    assert limit == 15 or len(plan_log.shuffles()) == 1


@pytest.mark.parametrize(
    "ts",
    [f"id * {DAY} DIV 20", "id", "5L"],
    ids=["over years", "in a day", "in a second"],
)
def test_hot_item_is_distributed_across_partitions(spark, ts):
    ratings_df = spark.range(0, 40_000, 1, 16).selectExpr(
        "1L AS item_id", "3D AS rating", f"{ts} AS ts"
    )
    conf = {ROWS_PER_KEY_SETTING: 5000, "spark.sql.shuffle.partitions": 32}
    with settings(
        spark, {**conf, "spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        partition_counts = (
            with_trailing_means(ratings_df)
            .groupBy(spark_partition_id())
            .agg(count("n_recent"))
            .collect()
        )
    assert (
        sum(n for _, n in partition_counts)
        == 40_000
        > 2 * max(n for _, n in partition_counts)
    )


@parametrize_row_limit
@pytest.mark.parametrize("gap", [0, 6])
def test_sessions_match_brute_force(spark, plan_log, gap, limit):
    rows = make_edge_case_events()
    sessions_by_key = defaultdict(list)
    for key, ts, value in sorted(
        (row for row in rows if row[1] is not None), key=lambda row: row[1]
    ):
        if not sessions_by_key[key] or ts - sessions_by_key[key][-1][-1][0] > gap:
            sessions_by_key[key].append([])
        sessions_by_key[key][-1].append((ts, value))
    expected = [
        (
            key,
            session_number,
            session[0][0],
            session[-1][0],
            len(session),
            len({value for _, value in session} - {None}),
        )
        for key in sessions_by_key
        for session_number, session in enumerate(sessions_by_key[key], 1)
    ]
    with settings(
        spark,
        {
            ROWS_PER_KEY_SETTING: limit,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        result_df = sessionize(
            create_small_table(spark, rows, EVENT_SCHEMA),
            "key",
            gap,
            {"n_values": "count(DISTINCT value)"},
        )
        plan_log.plans()
        assert_rows(result_df, expected)
    assert (len(plan_log.shuffles()) == 1) == (limit == 1000)


@parametrize_row_limit
def test_release_cohort_when_a_third_of_items_share_a_timestamp(spark, plan_log, limit):
    rng = random.Random(1)
    timestamps = (
        [0] * 60
        + [rng.randrange(-200, 200) for _ in range(120)]
        + [1000, 1020, 1041, *EXTREME_TIMESTAMPS]
    )
    rating_counts = [1, 1, 2, 3, 4, 7, 8, 9, 31, 32]
    items = [
        (item, ts, rng.choice(rating_counts), rng.randint(1, 10) / 2)
        for item, ts in enumerate(timestamps)
    ]
    ratings = [
        (user, item, rating, None if user else ts)
        for item, ts, n, rating in items
        for user in range(n)
    ]

    def compute_cohort_stats(item, ts, n, _rating):
        peers = [peer for peer in items if peer[0] != item and abs(peer[1] - ts) <= 20]
        return (
            len(peers),
            fmean(peer[3] for peer in peers) if peers else None,
            1 + sum(peer[2] > n for peer in peers),
        )

    with settings(spark, {ROWS_PER_KEY_SETTING: limit}):
        result_df = compare_to_release_cohort(
            make_ratings_table(spark, [*ratings, (1, -1, 3)]), span=20
        )
        assert_rows(
            result_df, [(*item, *compute_cohort_stats(*item)) for item in items]
        )
    plan_log.assert_scalable()


def test_empty_input_returns_no_rows(spark):
    empty_df = make_ratings_table(spark, [])
    for result_df in (
        with_trailing_means(empty_df),
        compare_to_release_cohort(empty_df),
        sessionize(empty_df, "user_id", 5, {}),
    ):
        assert_rows(result_df, [])


def test_sessionize_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr("starfit.session.ROWS_PER_TASK", 500)
    for n_rows in (5000, 20_000):
        events_df = spark.range(n_rows).selectExpr("id DIV 2 AS key", "id AS ts")
        task_sizes_df = (
            sessionize(events_df, "key", 5, {})
            .selectExpr("spark_partition_id() AS task", "n")
            .groupBy("task")
            .sum("n")
        )
        sizes = [size for _, size in task_sizes_df.collect()]
        assert sum(sizes) == n_rows and max(sizes) < 700
