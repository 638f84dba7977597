"""Streams that evict state still account for every row, regardless of late arrivals or restarts."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from starfit.operators.per_key import ROWS_PER_KEY_SETTING
from starfit.operators.revisions import find_revisions, filter_valid_ratings
from starfit.queries import streams_sql
from starfit.session import with_partitions
from starfit.sources import schemas
from starfit.sources.keyed import KeyedTable
from starfit.sources.streams import stream_feed
from starfit.streaming.revisions import keep_revisions
from starfit.streaming.sessions import keep_sessions
from starfit.streaming.sinks import BatchPartitionedTable, Destination
from starfit.streaming.trends import keep_item_trends
from tests import odd_tables
from tests.support import DAY, assert_matches_sql, assert_rows, collect_sorted_rows

START_TS = 20_000 * DAY


def trends(feed, to, lateness_days):
    return keep_item_trends(feed, to, lateness_days=lateness_days)


def revisions(feed, to, lateness_days):
    return keep_revisions(feed, to, lateness=lateness_days * DAY)


# Maps each job to the SQL for its expected output, its late-data table, and the method that commits a batch.
JOBS = {
    trends: (streams_sql.ITEM_TRENDS, "late_ratings", (KeyedTable, "upsert")),
    revisions: (
        streams_sql.RATING_REVISIONS,
        "late_versions",
        (BatchPartitionedTable, "add"),
    ),
}
parametrize_jobs = pytest.mark.parametrize("job", JOBS)


class LandingZone:
    """A file source that is read one file per micro-batch, in the order the files were added."""

    def __init__(self, spark, folder):
        self.spark = with_partitions(spark, 2)
        self.folder = folder
        self.n_files = 0
        self.path = folder / "rating_feed.parquet"
        self.path.mkdir()

    def add(self, rows):
        self.n_files += 1
        file_path = self.path / f"{self.n_files}.parquet"
        odd_tables.write_table(
            file_path,
            [(1000 * self.n_files + n, *row) for n, row in enumerate(rows)],
            schemas.FEED,
        )
        os.utime(file_path, (START_TS + self.n_files,) * 2)

    def start(self, job, *args, **kwargs):
        feed = stream_feed(self.spark, str(self.path), files_per_batch=1)
        return job(feed, Destination(str(self.folder / "out")), *args, **kwargs)


def make_out_of_order_batches():
    """Yield batches of ratings for a few (user, item) pairs, arriving up to three weeks late.

    Ratings fall on whole days so that timestamps tie or lie exactly one span apart.
    """
    rng, emitted_rows = random.Random(0), []
    for current_day in range(0, 42, 6):
        days = [
            current_day - rng.choice([0, 0, 0, 1, 2, 3, 7, 8, 9, 14, 21])
            for _ in range(25)
        ]
        rows = [
            (
                rng.randrange(3),
                rng.randrange(2),
                rng.randint(1, 4),
                START_TS + day * DAY,
            )
            for day in days
        ]
        rows += [
            (9, 9, 1 + current_day % 4, ts)
            for ts in (
                START_TS - 3000 * DAY + current_day,
                -current_day,
                2**63 - 1 - current_day,
            )
        ]
        emitted_rows += rows
        yield rows + rng.sample(emitted_rows, 8) + [
            (1, 1, 9.0, START_TS),
            (1, 1, 3.0, None),
            (9, 9, 2.0, 1000 * START_TS),
        ]


@parametrize_jobs
def test_handles_late_rows_restarts_and_crashes_before_and_after_commit(
    spark, tmp_path, monkeypatch, job
):
    (expected_sql, late_table, commit_method), landing = JOBS[job], LandingZone(
        spark, tmp_path
    )
    original_commit = getattr(*commit_method)
    batches = make_out_of_order_batches()

    def crash(*args, **kwargs):
        raise InterruptedError

    def commit_then_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        crash()

    for _ in range(4):
        landing.add(next(batches))
    assert_matches_sql(landing.start(job, 2).finish(), expected_sql, str(tmp_path))
    for rows in batches:
        landing.add(rows)
    for failing_commit in (crash, commit_then_crash):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(*commit_method, failing_commit)
            landing.start(job, 2).finish()
    assert_matches_sql(landing.start(job, 12).finish(), expected_sql, str(tmp_path))

    late_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / late_table)).select("ts")
    )
    assert (START_TS - 3000 * DAY + 36,) in late_rows and (
        START_TS + 36 * DAY,
    ) not in late_rows


@parametrize_jobs
def test_state_size_stays_bounded_as_output_grows(spark, tmp_path, job):
    landing = LandingZone(spark, tmp_path)
    for first_day in range(0, 45, 5):
        days = range(first_day, first_day + 5)
        landing.add(
            [
                (1, item, 1 + day % 3, START_TS + day * DAY)
                for day in days
                for item in range(4)
            ]
        )
    running_job = landing.start(job, 1)
    assert_matches_sql(running_job.finish(), JOBS[job][0], str(tmp_path))
    batches = [
        batch for batch in running_job.queries[0].recentProgress if batch.numInputRows
    ]
    state_row_counts = [
        sum(state.numRowsTotal for state in batch.stateOperators) for batch in batches
    ]
    assert (
        len(state_row_counts) == 9
        and 0 < max(state_row_counts[5:]) <= state_row_counts[3]
    )
    assert not list((tmp_path / "out" / JOBS[job][1]).rglob("*.parquet"))


@pytest.mark.parametrize(
    "job, other",
    [(keep_item_trends, {"window_days": 3}), (keep_revisions, {"span": DAY})],
)
def test_stream_starts_empty_and_rejects_restart_with_different_window(
    spark, tmp_path, job, other
):
    landing = LandingZone(spark, tmp_path)
    assert_rows(landing.start(job).finish(), [])
    with pytest.raises(ValueError, match="was started with"):
        landing.start(job, **other)


def test_batch_revisions_match_streaming_revisions(spark, tmp_path):
    landing = LandingZone(spark, tmp_path)
    landing.add(sum(make_out_of_order_batches(), []))
    result_df = find_revisions(
        filter_valid_ratings(spark.read.parquet(str(landing.path)))
    )
    assert_matches_sql(result_df, streams_sql.RATING_REVISIONS, str(tmp_path))


def test_late_ratings_extend_and_merge_stored_sessions_across_crash(
    spark, tmp_path, monkeypatch, plan_log
):
    landing = LandingZone(spark, tmp_path)
    rng = random.Random(2)
    original_upsert = KeyedTable.upsert

    def make_random_ratings(n_rows):
        """Generate ratings on 15-minute boundaries so that timestamps tie or lie exactly one session gap apart."""
        timestamps = [START_TS + 900 * rng.randrange(40) for _ in range(n_rows)]
        return [(rng.randrange(3), 1, rng.randint(1, 5), ts) for ts in timestamps]

    def upsert_then_crash(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise InterruptedError

    assert_rows(landing.start(keep_sessions).finish(), [])
    edge_case_rows = [
        (1, 1, 9.0, START_TS),
        (1, 1, 3.0, None),
        (None, 1, 3.0, START_TS),
        (9, 1, 2.0, -(2**63)),
        (9, 1, 2.0, 2**63 - 1),
    ]
    landing.add(
        [(100 + n, 1, 3, START_TS) for n in range(120)]
        + [(7, 1, 1, 0), (7, 1, 2, 3600)]
        + make_random_ratings(20)
        + edge_case_rows
    )
    landing.add([(7, 1, 3, 1800), (7, 1, 4, 5401)] + make_random_ratings(10))
    result_df = landing.start(keep_sessions).finish()
    assert_matches_sql(result_df, streams_sql.FEED_SESSIONS, str(tmp_path))
    sessions_table = KeyedTable(
        spark, str(tmp_path / "out" / "sessions"), ["last_ts", "user_id"]
    )
    assert sessions_table.facts()["upserts"] == 1
    user_sessions_df = (
        sessions_table.read().where("user_id = 7").select("first_ts", "last_ts", "n")
    )
    assert_rows(user_sessions_df, [(0, 3600, 3), (5401, 5401, 1)])
    assert any("GreaterThanOrEqual(last_ts,0)" in plan for plan in plan_log.plans())

    landing.add(make_random_ratings(30) + edge_case_rows)
    landing.add(make_random_ratings(30) + edge_case_rows)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_crash)
        landing.start(keep_sessions).finish()
    landing.spark.conf.set(ROWS_PER_KEY_SETTING, "5")
    assert_matches_sql(
        landing.start(keep_sessions).finish(), streams_sql.FEED_SESSIONS, str(tmp_path)
    )
    with pytest.raises(ValueError, match="was started with"):
        landing.start(keep_sessions, gap=60)
