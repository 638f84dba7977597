"""However a feed is cut into files, and wherever a stream stops, its table ends up the same."""

import os
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from starfit.operators.effects import Step, fit_effects_model
from starfit.operators.lookup import BROADCAST_SETTING
from starfit.operators.parsing import parse_catalog
from starfit.queries import loading_sql, streams, streams_sql
from starfit.queries.models import fit_on_train
from starfit.session import PARTITIONS_SETTING, with_partitions
from starfit.sources import schemas
from starfit.sources.files import Files
from starfit.sources.keyed import KeyedTable
from starfit.sources.streams import stream_feed, stream_lines
from starfit.sources.tables import Inputs
from starfit.streaming import models, ratings
from starfit.streaming.sinks import Destination
from tests import odd_tables
from tests.support import DAY, assert_matches_sql, assert_rows, settings

# Each job, what it needs besides the feed, and the table it should end with.
JOBS = {
    ratings.keep_latest_ratings: (lambda inputs: [], streams_sql.LATEST_RATINGS),
    ratings.keep_first_rating_times: (
        lambda inputs: [inputs.dev],
        streams_sql.CORRECTED_FIRST_RATING_TIMES,
    ),
    models.keep_item_effects: (
        lambda inputs: [fit_on_train(inputs, Step.ITEM)],
        streams_sql.CURRENT_ITEM_EFFECTS,
    ),
    models.keep_new_user_effects: (
        lambda inputs: [fit_on_train(inputs, Step.ITEM_USER)],
        streams_sql.NEW_USER_EFFECTS,
    ),
    models.keep_daily_error: (
        lambda inputs: [fit_on_train(inputs, Step.ITEM_USER)],
        streams_sql.DAILY_ERROR,
    ),
    models.score_arrivals: (
        lambda inputs: [fit_on_train(inputs, Step.FULL)],
        streams_sql.FEED_PREDICTIONS,
    ),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_batches_restarts_and_a_crash_after_writing(
    spark, odd_dir, tmp_path, folder, monkeypatch, job
):
    needs, expected = JOBS[job]
    given = needs(Inputs(spark, odd_dir))
    rows = odd_tables.read_table(odd_dir, "rating_feed")[::-1]
    landing = tmp_path / "landing"

    def land(piece):
        odd_tables.write_table(
            landing / f"{piece}.parquet", rows[piece::3], schemas.FEED
        )

    def work_off():
        return job(
            stream_feed(spark, str(landing), files_per_batch=1),
            *given,
            Destination(folder),
        ).finish()

    def upsert_then_crash(table, changes, upsert=KeyedTable.upsert, **facts):
        upsert(table, changes, **facts)
        raise InterruptedError

    def reveal_then_crash(files, pending, path, reveal=Files.reveal):
        reveal(files, pending, path)
        if "batch=" in path:
            raise InterruptedError

    land(0)
    work_off()
    land(1)
    land(2)
    long_ago = time.time() - 400 * DAY
    os.utime(landing / "2.parquet", (long_ago, long_ago))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_crash)
        patch.setattr(Files, "reveal", reveal_then_crash)
        work_off()
    assert_matches_sql(work_off(), expected, odd_dir)
    assert not spark.streams.active


@pytest.mark.parametrize(
    "job",
    [models.keep_item_effects, models.keep_new_user_effects, models.keep_daily_error],
)
def test_sums_cannot_be_resumed_with_another_model(spark, odd_dir, folder, job):
    inputs = Inputs(spark, odd_dir)
    feed = stream_feed(spark, inputs.path("rating_feed"))
    model = fit_on_train(inputs, Step.ITEM_USER)
    job(feed, model, Destination(folder)).finish()
    for other in (
        replace(model, mu=model.mu + 0.1),
        replace(model, version="000002-00000000"),
    ):
        with pytest.raises(ValueError, match="was started with"):
            job(feed, other, Destination(folder))


@pytest.mark.parametrize("chosen, expected", [(None, 11), (3, 3)])
def test_state_has_the_sessions_partitions_unless_others_are_chosen(
    spark, odd_dir, folder, chosen, expected
):
    with settings(spark, {PARTITIONS_SETTING: 11}):
        feed = stream_feed(
            with_partitions(spark, chosen), Inputs(spark, odd_dir).path("rating_feed")
        )
        job = ratings.keep_latest_ratings(feed, Destination(folder))
        job.finish()
        assert spark.conf.get(PARTITIONS_SETTING) == "11"
    assert {
        state.numShufflePartitions
        for state in job.queries[0].lastProgress.stateOperators
    } == {expected}


def test_a_file_is_read_however_late_it_lands(spark, tmp_path, folder):
    landing = tmp_path / "landing"
    landing.mkdir()
    for age in (0, 20, 400):
        (landing / f"{age}.txt").write_text(f"{age}\n")
        os.utime(landing / f"{age}.txt", (time.time() - age * DAY,) * 2)
        lines = (
            Destination(folder)
            .append("lines", stream_lines(spark, str(landing)))
            .finish()
        )
    assert_rows(lines.selectExpr("int(line)"), zip([0, 20, 400]))


def test_a_batch_that_is_replayed_is_appended_once(spark, odd_dir, tmp_path):
    catalog = parse_catalog(Inputs(spark, odd_dir).table("movie_lines"))
    landing = tmp_path / "landing"
    folder = tmp_path / "tables"
    landing.mkdir()
    marked = "\ufeff1::10::5::100"

    def land_and_work_off(piece):
        lines = [marked, *odd_tables.RATING_LINES[piece::2]]
        (landing / f"[{piece}] 5%.txt").write_text(
            "".join(f"{line}\n" for line in lines)
        )
        return ratings.ingest_lines(
            stream_lines(spark, str(landing)), catalog, Destination(str(folder))
        ).finish()

    land_and_work_off(0)
    # Without these records the streams believe that they stopped between writing and noting it.
    for record in folder.glob("_progress/*/commits/*"):
        record.unlink()
    assert_matches_sql(land_and_work_off(1), loading_sql.RATINGS_TABLE, odd_dir)
    quarantine = spark.read.parquet(str(folder / "line_quarantine"))
    assert_rows(
        quarantine.select("line"), zip([marked, marked, *odd_tables.RATING_LINES[6:]])
    )


def test_a_hot_user_is_salted_when_the_model_is_too_large_to_broadcast(
    spark, tmp_path, plan_log
):
    data_dir = odd_tables.write(tmp_path / "input")
    burst = [(10**6 + n, 2, 10 * (1 + n % 9), 4.0, n * 100) for n in range(6000)]
    feed = odd_tables.read_table(data_dir, "rating_feed") + burst
    odd_tables.write_table(
        tmp_path / "input" / "rating_feed.parquet", feed, schemas.FEED
    )
    with settings(spark, {BROADCAST_SETTING: 0}):
        assert_matches_sql(
            streams.stream_daily_rmse(spark, data_dir),
            streams_sql.DAILY_ERROR,
            data_dir,
        )
        plan_log.plans()
        assert_matches_sql(
            streams.stream_score_ratings(spark, data_dir),
            streams_sql.FEED_PREDICTIONS,
            data_dir,
        )
    assert [
        plan for plan in plan_log.plans() if "arrival_no" in plan and "_salt" in plan
    ]


def test_a_stream_that_starts_empty_handles_each_batch_by_its_size_and_skew(
    spark, tmp_path, folder, plan_log
):
    train = spark.range(3000).selectExpr(
        "id AS user_id", "1L AS item_id", "3D AS rating"
    )
    model = fit_effects_model(train, Step.ITEM_USER)
    landing = tmp_path / "landing"
    model.effects["b_u"].stored()
    landing.mkdir()

    def shuffles_for(users):
        plan_log.plans()
        odd_tables.write_table(
            tmp_path / "new.parquet",
            [(0, user, 1, None, None) for user in users],
            schemas.FEED,
        )
        (tmp_path / "new.parquet").rename(landing / f"{len(users)}.parquet")
        job.queries[0].processAllAvailable()
        return plan_log.shuffles()

    with settings(
        spark, {BROADCAST_SETTING: 5000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        job = models.score_arrivals(
            stream_feed(spark, str(landing)),
            model,
            Destination(folder, "100 milliseconds"),
        )
        try:
            assert_rows(job.read(), [])
            assert not [
                columns
                for columns in shuffles_for([1, 2, 3])
                if {"b_u", "arrival_no"} & columns
            ]
            assert any(
                {"arrival_no", "_salt"} <= columns
                for columns in shuffles_for([*range(3000), *[2] * 6000])
            )
        finally:
            job.queries[0].stop()
    assert_rows(job.read().groupBy("pred").count(), [(3.0, 9003)])


def test_a_row_that_is_resent_thousands_of_times_is_thinned_before_the_shuffle(
    spark, tmp_path, plan_log
):
    data_dir = odd_tables.write(tmp_path / "input")
    feed = odd_tables.read_table(data_dir, "rating_feed") + [
        (10**6 + n, 2, 10, 4.0, None) for n in range(6000)
    ]
    odd_tables.write_table(
        tmp_path / "input" / "rating_feed.parquet", feed, schemas.FEED
    )
    assert_matches_sql(
        streams.stream_latest_ratings(spark, data_dir),
        streams_sql.LATEST_RATINGS,
        data_dir,
    )
    assert [plan for plan in plan_log.plans() if "MapInArrow" in plan]


def test_a_running_stream_picks_up_new_files_and_quarantines_unusable_rows(
    spark, tmp_path, folder
):
    landing = tmp_path / "landing"
    landing.mkdir()
    job = ratings.keep_latest_ratings(
        stream_feed(spark, str(landing)), Destination(folder, every="100 milliseconds")
    )
    try:
        assert_rows(job.read(), [])
        odd_tables.write_table(
            tmp_path / "new.parquet",
            [(1, 5, 6, 4.0, 9), (2, 5, 6, 40.0, 10)],
            schemas.FEED,
        )
        (tmp_path / "new.parquet").rename(landing / "new.parquet")
        for query in job.queries:
            query.processAllAvailable()
        assert_rows(job.read(), [(5, 6, 4.0, 9, 1)])
        assert_rows(
            spark.read.parquet(f"{folder}/feed_quarantine"),
            [(2, 5, 6, 40.0, 10, "rating")],
        )
    finally:
        for query in job.queries:
            query.stop()
