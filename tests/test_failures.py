"""Tests that results are unchanged when tasks fail midway and are retried, or when cached partitions are lost."""

import pytest

from starfit.operators import splitting
from starfit.operators.effects import Step, fit_effects_model
from starfit.operators.lookup import BROADCAST_SETTING
from starfit.operators.sweep import open_sweep
from starfit.queries.models import load_predefined_groups
from starfit.sources.outputs import VersionedOutput
from starfit.sources.scratch import checkpoint
from starfit.sources.tables import Inputs
from tests.support import (
    assert_rows,
    collect_sorted_rows,
    settings,
    fail_first_attempt,
    with_hot_user,
)


def test_retried_task_output_is_written_and_counted_once(spark, folder):
    df = fail_first_attempt(spark.range(0, 1000, 1, 2))
    checkpointed_df, metrics = checkpoint(df, total="sum(id)")
    assert (checkpointed_df.count(), metrics) == (
        1000,
        {"n_rows": 1000, "total": 499_500},
    )
    version = VersionedOutput(spark, folder).publish({"rows": df})
    assert (version.table("rows").count(), version.n_rows("rows")) == (1000, 1000)


def test_holdout_sample_and_salted_join_fit_are_deterministic_under_retries(
    spark, odd_dir
):
    inputs = Inputs(spark, odd_dir)
    train = with_hot_user(inputs.train).coalesce(2)
    groups = load_predefined_groups(inputs)
    assert collect_sorted_rows(
        splitting.sample_stratified_holdout(fail_first_attempt(train))
    ) == collect_sorted_rows(splitting.sample_stratified_holdout(train))
    expected = collect_sorted_rows(
        fit_effects_model(train, Step.FULL, groups=groups).table("b_iu")
    )
    with settings(spark, {BROADCAST_SETTING: 0}):
        assert_rows(
            fit_effects_model(
                fail_first_attempt(train), Step.FULL, groups=groups
            ).table("b_iu"),
            expected,
        )


def test_sweep_recovers_from_cache_loss(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    with open_sweep(inputs.train, inputs.test, Step.ITEM_USER) as sweep:
        expected = sweep([(Step.ITEM_USER, 3.0)])
        spark.catalog.clearCache()
        assert sweep([(Step.ITEM_USER, 3.0 + 1e-12)]) == pytest.approx(
            expected, abs=1e-10
        )
