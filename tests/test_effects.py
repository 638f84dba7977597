import math

import numpy as np
import pytest

from starfit.functions.measures import rmse
from starfit.operators.effects import Step, fit_effects_model, get_main_effects
from starfit.operators.groups import GroupAssignments
from starfit.operators.joint import fit_jointly
from starfit.operators.lookup import BROADCAST_SETTING
from starfit.operators.per_key import ROWS_PER_KEY_SETTING
from starfit.plans.models import load_model, save_model
from starfit.queries import models
from starfit.sources import schemas
from starfit.sources.tables import Inputs, create_small_table
from tests.support import (
    assert_rows,
    make_ratings_table,
    collect_sorted_rows,
    settings,
    with_hot_user,
)

TRAIN = [
    (1, 10, 5),
    (1, 20, 3),
    (1, 30, 4),
    (2, 10, 4),
    (2, 20, 2),
    (3, 10, 4.5),
    (3, 30, 2.5),
    (4, 20, 3),
]
TEST = [(2, 30, 3), (3, 20, 2.5), (4, 10, 4.5)]


@pytest.fixture
def groups(spark):
    item_groups = create_small_table(spark, [(10, 1), (20, 1)], schemas.ITEM_GROUPS)
    return GroupAssignments.of(
        item_groups,
        create_small_table(
            spark, [(1, 1), (2, 1), (3, 2), (4, None)], schemas.USER_GROUPS
        ),
    )


def test_effects_match_hand_computed_values(spark, groups):
    model = fit_effects_model(make_ratings_table(spark, TRAIN), Step.FULL, 1, groups)
    assert model.mu == 3.5
    assert_rows(model.table("b_i"), [(10, 3, 3 / 4), (20, 3, -5 / 8), (30, 2, -1 / 6)])
    assert_rows(
        model.table("b_u"),
        [(1, 3, 37 / 96), (2, 2, -3 / 8), (3, 2, -7 / 36), (4, 1, 1 / 16)],
    )
    assert_rows(
        model.table("b_ui").drop("n"),
        [
            (1, 1, 5 / 144),
            (1, 99, 9 / 64),
            (2, 1, -1 / 8),
            (3, 1, 2 / 9),
            (3, 99, -23 / 72),
            (4, 1, 1 / 32),
        ],
    )
    assert_rows(
        model.table("b_iu").drop("n"),
        [(10, 1, 167 / 864), (10, 2, 1 / 9), (20, 1, -193 / 864), (20, 99, 1 / 64)]
        + [(30, 1, 9 / 128), (30, 2, -23 / 144)],
    )


@pytest.mark.parametrize(
    "step, expected",
    [
        (Step.MEAN, 0.866025),
        (Step.ITEM, 0.323644),
        (Step.ITEM_USER, 0.152198),
        (Step.ITEM_GROUP, 0.250586),
        (Step.FULL, 0.249976),
    ],
)
def test_rmse_matches_hand_computed_values(spark, groups, step, expected):
    scored = fit_effects_model(make_ratings_table(spark, TRAIN), step, 1, groups).score(
        make_ratings_table(spark, TEST)
    )
    assert scored.agg(rmse()).first()[0] == pytest.approx(expected, abs=1e-6)


def test_unregularized_effect_equals_mean_residual(spark):
    effects = fit_effects_model(make_ratings_table(spark, TRAIN), Step.ITEM, 0).table(
        "b_i"
    )
    assert_rows(effects.drop("n"), [(10, 1.0), (20, -5 / 6), (30, -0.25)])


def test_unseen_user_yields_null_prediction_and_rmse_unless_cold_start_is_enabled(
    spark,
):
    model = fit_effects_model(make_ratings_table(spark, TRAIN), Step.ITEM_USER, 1)
    test = make_ratings_table(spark, [*TEST, (9, 10, 3)])
    assert model.score(test).agg(rmse()).first()[0] is None
    assert_rows(
        model.score(test, cold_start=True).where("user_id = 9").select("b_u", "pred"),
        [(None, 4.25)],
    )


@pytest.mark.parametrize("lam", [-1, -2.5, math.nan, math.inf])
def test_rejects_negative_or_non_finite_penalty(spark, lam):
    with pytest.raises(ValueError, match="penalty"):
        fit_effects_model(make_ratings_table(spark, TRAIN), Step.ITEM, lam)


def test_rejects_null_item_id_or_rating(spark):
    ratings = create_small_table(
        spark,
        [(1, 1, 3.0), (1, None, 3.0), (1, 1, None)],
        "user_id long, item_id long, rating double",
    )
    with pytest.raises(ValueError, match="2 rows have no item_id or no rating"):
        fit_effects_model(ratings, Step.ITEM_USER)


def test_full_model_requires_user_groups(spark, groups):
    with pytest.raises(ValueError, match="user groups"):
        fit_effects_model(
            make_ratings_table(spark, TRAIN),
            Step.FULL,
            groups=GroupAssignments(groups.items),
        )


def test_saved_model_reproduces_predictions_without_reading_training_data(
    spark, odd_dir, folder
):
    inputs = Inputs(spark, odd_dir)
    model = models.fit_on_train(inputs, Step.FULL).extended(
        inputs.train, "b_g", ["genres"], match_nulls=True, default=0.0
    )
    save_model(spark, model, folder)
    scored = load_model(spark, folder).score(inputs.validation)
    assert_rows(scored, collect_sorted_rows(model.score(inputs.validation)))
    assert not [path for path in scored.inputFiles() if "train_ratings" in path]


def test_fit_prunes_string_columns(spark, small_dir, plan_log):
    models.predict_full(spark, small_dir).collect()
    read_schemas = [
        line
        for plan in plan_log.plans()
        for line in plan.splitlines()
        if line.startswith("ReadSchema")
    ]
    assert read_schemas
    assert not [line for line in read_schemas if "string" in line]


@pytest.mark.parametrize("has_hot_user", [False, True])
def test_scoring_with_large_user_tables_shuffles_ratings_once(
    spark, plan_log, has_hot_user
):
    columns = [
        "id % 700 AS user_id",
        "id % 9 AS item_id",
        "1D + id % 5 AS rating",
        "id AS ts",
    ]
    train = spark.range(2000).selectExpr(*columns, "'' AS title", "'' AS genres")
    item_groups = spark.range(8).selectExpr(
        "id AS item_id", "int(id % 4) AS item_group"
    )
    user_groups = spark.range(100, 900).selectExpr(
        "id AS user_id", "nullif(int(id % 3), 0) AS user_group"
    )
    test = train.withColumn("user_id", train.user_id + 50)
    test = with_hot_user(test) if has_hot_user else test
    expected = fit_effects_model(
        train, Step.FULL, groups=GroupAssignments.of(item_groups, user_groups)
    ).score(test)

    with settings(
        spark, {BROADCAST_SETTING: 5000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        scored = fit_effects_model(
            train, Step.FULL, groups=GroupAssignments.of(item_groups, user_groups)
        ).score(test)
        plan_log.plans()
        actual = collect_sorted_rows(scored.select(*expected.columns))
    (shuffled_columns,) = [
        columns for columns in plan_log.shuffles() if "rating" in columns
    ]
    assert ("_salt" in shuffled_columns) == has_hot_user
    assert_rows(expected, actual)


def test_saved_model_preaggregates_large_user_tables_for_single_join(
    spark, plan_log, folder
):
    train = spark.range(2000).selectExpr(
        "id % 700 AS user_id", "id % 9 AS item_id", "1D + id % 5 AS rating"
    )
    item_groups = spark.range(8).selectExpr(
        "id AS item_id", "int(id % 4) AS item_group"
    )
    columns = [*train.columns, "b_u", "b_ui", "pred"]
    with settings(spark, {BROADCAST_SETTING: 5000}):
        save_model(
            spark,
            fit_effects_model(
                train, Step.ITEM_GROUP, groups=GroupAssignments.of(item_groups)
            ),
            folder,
        )
        plan_log.plans()
        predictions = collect_sorted_rows(
            load_model(spark, folder).score(train).select(columns)
        )
        assert not [plan for plan in plan_log.plans() if "collect_list" in plan]
        subset = train.where("user_id < 3")
        pruned_model = load_model(spark, folder).cut_to(subset)
        assert_rows(
            pruned_model.score(subset).select(columns),
            [row for row in predictions if row[0] < 3],
        )
    for model in (
        load_model(spark, folder),
        fit_effects_model(
            train, Step.ITEM_GROUP, groups=GroupAssignments.of(item_groups)
        ),
    ):
        assert_rows(model.score(train).select(columns), predictions)


def exact_joint_effects(ratings, lam=3.0):
    """Return the exact item and user effects by solving the regularized normal equations with a dense solver."""
    ratings_pdf = ratings.select("user_id", "item_id", "rating").toPandas()
    items, item_indices = np.unique(ratings_pdf.item_id, return_inverse=True)
    users, user_indices = np.unique(ratings_pdf.user_id, return_inverse=True)
    effect_indices = (item_indices, user_indices + len(items))
    gram_matrix = np.zeros((len(items) + len(users),) * 2)
    for row_indices in effect_indices:
        for col_indices in effect_indices:
            np.add.at(gram_matrix, (row_indices, col_indices), 1)
    residual_sums = sum(
        np.bincount(
            indices, ratings_pdf.rating - ratings_pdf.rating.mean(), len(gram_matrix)
        )
        for indices in effect_indices
    )
    effects = np.linalg.solve(
        gram_matrix + lam * np.eye(len(gram_matrix)), residual_sums
    )
    keys = [("item", item_id) for item_id in items.tolist()] + [
        ("user", user_id) for user_id in users.tolist()
    ]
    return [
        (*key, int(n), effect)
        for key, n, effect in zip(keys, gram_matrix.diagonal(), effects.tolist())
    ]


def test_joint_fit_converges_to_exact_solution(spark, small_dir, plan_log):
    expected = exact_joint_effects(Inputs(spark, small_dir).train)
    assert_rows(models.converged_effects(spark, small_dir), expected, tolerance=5e-5)
    plan_log.assert_scalable()


@pytest.mark.parametrize("max_rows_per_key", [0, 1000])
def test_joint_fit_handles_hot_user_and_disconnected_components(
    spark, odd_dir, max_rows_per_key
):
    ratings = with_hot_user(Inputs(spark, odd_dir).train)
    with settings(spark, {ROWS_PER_KEY_SETTING: max_rows_per_key}):
        result = fit_jointly(ratings)
    assert result.converged
    assert_rows(
        get_main_effects(result.model),
        exact_joint_effects(ratings),
        tolerance=result.error_bound,
    )


def test_joint_fit_at_iteration_limit_reports_non_convergence_and_valid_error_bound(
    spark, odd_dir
):
    ratings = Inputs(spark, odd_dir).train
    result = fit_jointly(ratings, max_iterations=1)
    assert not result.converged
    assert_rows(
        get_main_effects(result.model),
        exact_joint_effects(ratings),
        tolerance=result.error_bound,
    )


def test_joint_fit_on_constant_ratings_converges_in_zero_iterations(spark):
    result = fit_jointly(make_ratings_table(spark, [(1, 1, 3), (1, 2, 3), (2, 1, 3)]))
    assert (result.iterations, result.converged) == (0, True)
