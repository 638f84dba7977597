import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from starfit.functions.measures import rmse
from starfit.operators import tuning
from starfit.operators.effects import Step, fit_effects_model
from starfit.operators.leaderboards import FINAL_STEPS
from starfit.operators.lookup import BROADCAST_SETTING
from starfit.operators.per_key import ROWS_PER_KEY_SETTING
from starfit.operators.search import (
    PENALTY_GRID,
    PenaltyScore,
    select_best_penalty,
    search_coarse_to_fine,
)
from starfit.operators.splitting import filter_covered
from starfit.operators.sweep import open_sweep
from starfit.queries import penalties, penalties_sql
from starfit.queries.models import load_predefined_groups
from starfit.sources.tables import Inputs
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_ratings_table,
    settings,
    with_hot_user,
)

TRIALS = [*zip(FINAL_STEPS, (0.0, 10.75, -0.75, 2.25, 0.0)), (Step.FULL, -0.5)]


def search(loss_fn):
    return search_coarse_to_fine(
        lambda trials: [loss_fn(lam) for _, lam in trials], ["model"]
    )["model"]


@pytest.mark.parametrize(
    "lowest_at, found", [(2.25, 2.25), (0, 0), (-5, -0.75), (20, 10.75)]
)
def test_search_converges_toward_minimum_in_eleven_trials(lowest_at, found):
    result = search(lambda lam: (lam - lowest_at) ** 2)
    assert result.best.lam == found
    assert [trial.level for trial in result.trials] == [1] * 5 + [2, 2, 3, 3, 4, 4]


def test_ties_resolve_to_first_trial_and_smallest_grid_value():
    assert search(lambda lam: 1 - lam * 1e-15).best.lam == 1
    assert select_best_penalty({lam: 1 - lam * 1e-15 for lam in PENALTY_GRID}).lam == 0


def test_unscored_trial_is_never_selected():
    assert search(lambda lam: None if lam < 5 else lam).best == PenaltyScore(5, 5)
    assert search(lambda lam: None).best == PenaltyScore(0, 9999)
    assert select_best_penalty(dict.fromkeys(PENALTY_GRID)) is None


@pytest.fixture(scope="module")
def hot_case(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    train_df = with_hot_user(inputs.train)
    groups = load_predefined_groups(inputs)
    covered_df = filter_covered(inputs.test, train_df)
    expected_rmses = [
        fit_effects_model(train_df, step, lam, groups)
        .score(covered_df)
        .agg(rmse())
        .first()[0]
        for step, lam in TRIALS
    ]
    return train_df, inputs.test, groups, covered_df.count(), expected_rmses


@pytest.mark.parametrize(
    "limits",
    [{}, {ROWS_PER_KEY_SETTING: 0}, {ROWS_PER_KEY_SETTING: 0, BROADCAST_SETTING: 0}],
)
def test_sweep_matches_separate_fits_for_each_skew_strategy(spark, hot_case, limits):
    train_df, test_df, groups, n_scored, expected_rmses = hot_case
    with settings(spark, limits), open_sweep(
        train_df, test_df, Step.FULL, groups
    ) as sweep:
        assert sweep(TRIALS) == pytest.approx(expected_rmses, abs=1e-10)
        assert sweep.n_scored == n_scored


def test_later_sweep_passes_do_not_shuffle_ratings(spark, small_dir, plan_log):
    inputs = Inputs(spark, small_dir)
    with open_sweep(
        inputs.train, inputs.test, Step.FULL, load_predefined_groups(inputs)
    ) as sweep:
        sweep([(Step.FULL, 1.0)])
        plan_log.plans()
        sweep([(Step.FULL, 2.0), (Step.ITEM_USER, 3.0), (Step.FULL, 1.0)])
    (plan,) = plan_log.plans()
    shuffles = [
        line
        for line in plan.splitlines()
        if "hashpartitioning" in line and "ENSURE_REQUIREMENTS" in line
    ]
    assert len(shuffles) == 1
    assert "user_group" in shuffles[0]


@pytest.mark.parametrize("deepest", [Step.ITEM, Step.ITEM_USER])
def test_no_best_penalty_without_covered_test_rows(spark, deepest):
    train_df = make_ratings_table(spark, [(1, 1, 3)])
    test_df = make_ratings_table(spark, [(2, 1, 3), (1, 2, 3)])
    with open_sweep(train_df, test_df, deepest) as sweep:
        assert_rows(
            tuning.build_grid_table(sweep, deepest),
            [(lam, 0, None, False) for lam in PENALTY_GRID],
        )
        trials_df = tuning.build_trials_table(sweep, deepest)
        assert_rows(
            trials_df.select("rmse", "best_lam", "best_rmse"),
            [(None, 0.0, 9999.0)] * 11,
        )


def test_trials_with_missing_predictions_are_not_selected(spark):
    train_df = make_ratings_table(spark, [(1, 1, 3), (2, 2, 3)])
    test_df = make_ratings_table(spark, [(1, 2, 4), (2, 1, 5), (3, 3, 0.5)])

    def predict_constant(_train_df, df, lam):
        return df.withColumn("pred", lit(lam))

    def predict_with_nulls(_train_df, df, lam):
        return df.withColumn("pred", when((col("user_id") == 2) | lit(lam >= 7), lam))

    def predict_with_dropped_rows(_train_df, df, lam):
        return predict_with_nulls(_train_df, df, lam).dropna(subset="pred")

    searches = tuning.tune_predictors(
        train_df,
        test_df,
        {
            "constant": predict_constant,
            "gaps": predict_with_nulls,
            "drops": predict_with_dropped_rows,
        },
    )
    assert {name: result.best.lam for name, result in searches.items()} == {
        "constant": 4.5,
        "gaps": 7,
        "drops": 7,
    }
    assert searches["drops"].trials[2].rmse is None


def test_duplicate_prediction_does_not_mask_dropped_row(spark):
    train_df = make_ratings_table(spark, [(1, 1, 3), (2, 2, 3)])
    test_df = make_ratings_table(spark, [(1, 2, 4), (2, 1, 5)])

    def predict_with_duplicates(_train_df, df, _lam):
        single_user_df = df.where("user_id = 1").withColumn("pred", lit(4.0))
        return single_user_df.union(single_user_df)

    assert {
        trial.rmse
        for trial in tuning.tune_predictors(
            train_df, test_df, {"swaps": predict_with_duplicates}
        )["swaps"].trials
    } == {None}


def test_user_first_model_trials_share_one_user_join(spark, odd_dir, plan_log):
    with settings(
        spark, {BROADCAST_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        tuned_df = penalties.tune_custom_predictor(spark, odd_dir)
    user_join_plans = [
        plan for plan in plan_log.plans() if "Left keys [1]: [user_id" in plan
    ]
    assert len(user_join_plans) == 3
    assert_matches_sql(tuned_df, penalties_sql.TUNED_USER_FIRST_MODELS, odd_dir)


def test_large_sweep_uses_more_partitions_than_session_default(spark, monkeypatch):
    monkeypatch.setattr("starfit.operators.by_user.MAX_ROWS_PER_PARTITION", 100)
    ratings_df = spark.range(2000).selectExpr(
        "id % 700 AS user_id", "id % 9 AS item_id", "1D + id % 5 AS rating"
    )
    with open_sweep(
        ratings_df, ratings_df.where("user_id < 9"), Step.ITEM_USER
    ) as sweep:
        assert sweep.cells.select(spark_partition_id()).distinct().count() == 20
