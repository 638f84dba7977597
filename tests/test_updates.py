import re

import pytest
from pyspark.sql.functions import lit

from starfit.operators.effects import get_main_effects
from starfit.plans import updates
from starfit.plans.models import load_model
from starfit.queries import loading_sql, models_sql
from starfit.sources.outputs import DraftVersion
from starfit.sources.tables import Inputs
from tests.support import assert_matches_sql, assert_rows, collect_sorted_rows, settings


def interrupt_before_commit(monkeypatch, job):
    def fail_commit(_draft):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DraftVersion, "commit", fail_commit)
        job()


def test_incremental_merge_is_atomic_and_idempotent(
    spark, odd_dir, folder, monkeypatch
):
    inputs = Inputs(spark, odd_dir)
    feed_df = inputs.table("rating_feed")
    table = updates.store_current_ratings(inputs.train, folder)
    original_rows = collect_sorted_rows(table.read())
    interrupt_before_commit(monkeypatch, lambda: updates.merge_feed(feed_df, folder))
    assert_rows(table.read(), original_rows)

    updates.merge_feed(feed_df.where("arrival_no >= 500"), folder)
    updates.merge_feed(feed_df.where("arrival_no < 500"), folder)
    replay_result = updates.merge_feed(feed_df, folder)
    assert replay_result.n_rows("changes") == 0
    assert_rows(
        replay_result.table("quarantine").groupBy("reason").count(),
        [("user_id", 2), ("item_id", 1), ("rating", 6)],
    )
    assert_matches_sql(
        table.read(),
        f"SELECT * EXCLUDE (outcome) FROM ({loading_sql.MERGED_RATINGS})",
        odd_dir,
    )


def test_small_merge_does_not_shuffle_target_table(spark, folder, plan_log):
    ratings_df = spark.range(5000).selectExpr(
        "id AS user_id", "1L AS item_id", "3D AS rating", "0L AS ts"
    )
    table = updates.store_current_ratings(ratings_df, folder)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        updates.merge_feed(
            ratings_df.where("user_id = 1").withColumn("ts", lit(1).cast("long")),
            folder,
        )
        plan_log.plans()
        updates.merge_feed(
            ratings_df.where("user_id < 3").withColumn("rating", lit(5.0)), folder
        )
    # Stored rows are filtered by a broadcast join on the feed's (user, item) keys before further processing.
    (plan,) = [plan for plan in plan_log.plans() if "LeftAnti" in plan]
    assert re.findall(r"(\w+) Left(?:Semi|Anti)", plan) == ["BroadcastHashJoin"] * 3
    assert_rows(table.read().where("rating = 5").select("user_id"), [(0,), (2,)])


def test_incremental_refresh_matches_full_refit_after_crash_and_replay(
    spark, odd_dir, folder, monkeypatch
):
    inputs = Inputs(spark, odd_dir)
    feed_df = inputs.table("rating_feed")
    first_batch_df = feed_df.where("arrival_no < 500")
    second_batch_df = feed_df.where("arrival_no >= 500")
    updates.store_refreshable_model(inputs.train, folder)
    interrupt_before_commit(
        monkeypatch, lambda: updates.refresh_model(first_batch_df, folder)
    )
    assert_matches_sql(
        load_model(spark, folder).table("b_u"), models_sql.USER_EFFECT, odd_dir
    )

    for batch_df in (
        first_batch_df,
        second_batch_df,
        first_batch_df.orderBy("ts").repartition(3),
    ):
        version = updates.refresh_model(batch_df, folder)
    assert len(version.facts["batches"]) == 2
    assert_matches_sql(
        get_main_effects(load_model(spark, folder)),
        models_sql.REFRESHED_EFFECTS,
        odd_dir,
    )
