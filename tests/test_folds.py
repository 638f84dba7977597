import pytest

from starfit.functions.measures import rmse
from starfit.functions.ratings import utc_year
from starfit.operators import drift, user_runs
from starfit.operators.effects import Step, fit_effects_model
from starfit.operators.folds import fold_id_sql, open_folds, predict_out_of_fold
from starfit.operators.groups import GroupAssignments
from starfit.operators.lookup import BROADCAST_SETTING
from starfit.operators.per_key import ROWS_PER_KEY_SETTING
from starfit.plans.evaluation import publish_cross_validation
from starfit.queries.models import load_predefined_groups
from starfit.sources.tables import Inputs
from tests.support import (
    assert_rows,
    make_ratings_table,
    collect_sorted_rows,
    settings,
    with_hot_user,
)


def test_fold_rmse_matches_separate_refits_with_hot_user(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    ratings = with_hot_user(inputs.dev)
    groups = load_predefined_groups(inputs)
    expected = []
    for fold in (1, 2, 3):
        model = fit_effects_model(
            ratings.where(f"{fold_id_sql(3)} != {fold}"), Step.FULL, 1.5, groups
        )
        scored = model.score(ratings.where(f"{fold_id_sql(3)} = {fold}")).where(
            "pred IS NOT NULL"
        )
        expected.append(scored.agg(rmse()).first()[0])

    for max_rows_per_key in (1000, 0):
        with settings(spark, {ROWS_PER_KEY_SETTING: max_rows_per_key}):
            with open_folds(ratings, Step.FULL, groups, n_folds=3) as folds:
                (pooled_rmse,) = folds([(Step.FULL, 1.5)])
                assert [
                    sweep([(Step.FULL, 1.5)])[0] for sweep in folds.sweeps
                ] == pytest.approx(expected, abs=1e-10)
        assert min(expected) < pooled_rmse < max(expected)
        assert sum(folds.sizes) == ratings.count()


def test_yearly_backtest_matches_separate_refits_with_hot_user_and_multiple_shuffles(
    spark, monkeypatch
):
    columns = [
        "id % 41 AS user_id",
        "id % 7 AS item_id",
        "1D + id * id % 5 AS rating",
        "id % 4 * 64000000 AS ts",
    ]
    ratings = with_hot_user(
        spark.range(900).selectExpr(*columns, "'' AS title", "'' AS genres")
    )
    item_groups = spark.range(6).selectExpr(
        "id AS item_id", "int(id % 2) AS item_group"
    )
    groups = GroupAssignments.of(
        item_groups,
        spark.range(30).selectExpr("id AS user_id", "int(id % 3) AS user_group"),
    )
    year_col, expected = utc_year("ts"), []
    for (year,) in sorted(ratings.select(year_col).dropna().distinct().collect())[1:]:
        train = ratings.where(year_col < year)
        test = ratings.where(year_col == year)
        scored = (
            fit_effects_model(train, Step.FULL, groups=groups)
            .score(test)
            .where("pred IS NOT NULL")
        )
        expected.append(
            (year, train.count(), test.count(), scored.agg(rmse()).first()[0])
        )

    monkeypatch.setattr(drift, "YEARS_PER_SHUFFLE", 2)
    assert len(expected) > 2
    assert_rows(
        drift.backtest_by_year(ratings, groups).select(
            "year", "n_fitted", "n_rows", "final_rmse"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "step, max_rows_per_key", [(Step.FULL, 0), (Step.ITEM_USER, 1000)]
)
def test_out_of_fold_predictions_match_separate_refits_with_hot_user(
    spark, odd_dir, step, max_rows_per_key
):
    inputs = Inputs(spark, odd_dir)
    columns = ["user_id", "item_id", "rating", "ts", "genres", "pred"]
    ratings, groups, expected = (
        with_hot_user(inputs.dev),
        load_predefined_groups(inputs),
        [],
    )
    for fold in (1, 2, 3):
        model = fit_effects_model(
            ratings.where(f"{fold_id_sql(3)} != {fold}"), step, 1.5, groups
        )
        expected += collect_sorted_rows(
            model.score(ratings.where(f"{fold_id_sql(3)} = {fold}")).select(columns)
        )

    with settings(spark, {ROWS_PER_KEY_SETTING: max_rows_per_key}):
        predictions = predict_out_of_fold(
            ratings.selectExpr("*", "'own' AS fold", "'own' AS mu"),
            step,
            1.5,
            groups,
            3,
        )
    assert any(row[-1] is not None for row in expected)
    assert_rows(predictions.select(columns), expected)


def test_yearly_tuning_is_independent_of_years_per_shuffle(spark, monkeypatch):
    columns = [
        "id % 41 AS user_id",
        "id % 7 AS item_id",
        "1D + id * id % 5 AS rating",
        "id % 4 * 64000000 AS ts",
    ]
    ratings = spark.range(900).selectExpr(*columns)
    expected = collect_sorted_rows(
        drift.tune_by_year(ratings, GroupAssignments(), [Step.ITEM])
    )
    assert [year for _, year, *_ in expected] == [1972, 1974, 1976]

    monkeypatch.setattr(drift, "YEARS_PER_SHUFFLE", 2)
    assert_rows(drift.tune_by_year(ratings, GroupAssignments(), [Step.ITEM]), expected)
    assert_rows(
        drift.tune_by_year(ratings.where("ts = 0"), GroupAssignments(), [Step.ITEM]), []
    )


def test_yearly_tuning_uses_one_pass_per_search_level_for_all_years(
    spark, plan_log, monkeypatch
):
    id_columns = [
        "pmod(hash(id, 1), 150L) AS user_id",
        "pmod(hash(id, 2), 1 + id % 90) AS item_id",
    ]
    ratings = spark.range(900).selectExpr(
        *id_columns, "1D + id * id % 5 AS rating", "id % 3 * 64000000 AS ts"
    )
    item_groups = spark.range(60).selectExpr(
        "id AS item_id", "int(id % 2) AS item_group"
    )
    groups = GroupAssignments.of(
        item_groups,
        spark.range(100).selectExpr("id AS user_id", "int(id % 3) AS user_group"),
    )
    monkeypatch.setattr(user_runs, "ROWS_PER_CHUNK", 30)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        shared_pass_rows = collect_sorted_rows(drift.tune_by_year(ratings, groups))
    cache_scan_plans = [plan for plan in plan_log.plans() if "InMemoryRelation" in plan]
    assert len(cache_scan_plans) == 4 and "total_1#" not in "".join(cache_scan_plans)

    with settings(spark, {BROADCAST_SETTING: 2500}):
        assert_rows(drift.tune_by_year(ratings, groups), shared_pass_rows)
    assert "MapInArrow" not in "".join(plan_log.plans())


def test_fold_id_is_derived_from_id_sum_without_overflow(spark):
    pairs = [(2**63 - 1, 2**63 - 2), (-(2**63), -3), (-7, 2), (0, 0)]
    actual = make_ratings_table(spark, [(*pair, 3) for pair in pairs]).selectExpr(
        "user_id", "item_id", fold_id_sql(5)
    )
    assert_rows(actual, [(*pair, 1 + sum(pair) % 5) for pair in pairs])


@pytest.mark.parametrize(
    "rows",
    [[], [(1, 1, 4), (2, 2, 3), (1, 3, 5)]],
    ids=["no ratings", "all in one fold"],
)
def test_cross_validation_reports_null_rmse_and_penalty_without_scored_rows(
    spark, folder, rows
):
    version = publish_cross_validation(
        make_ratings_table(spark, rows),
        GroupAssignments(),
        folder,
        n_folds=2,
        steps=[Step.ITEM],
    )
    assert_rows(
        version.table("results"),
        [(1, 1, None, len(rows), 0, None, None), (1, 2, None, 0, 0, None, None)],
    )
    assert version.n_rows("trials") == 11


@pytest.mark.parametrize(
    "rows, n_folds, problem",
    [([(None, 1, 4)], 5, "lack an id"), ([(1, 1, 4)], 1, "two folds")],
)
def test_cross_validation_rejects_invalid_input(spark, folder, rows, n_folds, problem):
    with pytest.raises(ValueError, match=problem):
        publish_cross_validation(
            make_ratings_table(spark, rows),
            GroupAssignments(),
            folder,
            n_folds,
            [Step.ITEM],
        )
