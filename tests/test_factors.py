import numpy as np
import pytest

from starfit.operators import similarity
from starfit.operators.effects import Step, fit_effects_model
from starfit.operators.factors import FactorSettings, fit_factors
from starfit.operators.lookup import BROADCAST_SETTING
from starfit.plans.factors import load_factor_model, train_factor_model
from starfit.queries import models, models_sql, tastes, tastes_sql
from starfit.sources.tables import Inputs
from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    collect_sorted_rows,
    settings,
)

ERROR_METRICS_SQL = """WITH errors AS (
    SELECT rating - (SELECT avg(rating) FROM train_ratings) - i.effect - u.effect AS error,
           list_dot_product(i.factors, u.factors) AS product
    FROM test_ratings JOIN model i ON (i.kind, i.id) = ('item', item_id)
    JOIN model u ON (u.kind, u.id) = ('user', user_id))
SELECT sqrt(avg(error ^ 2)), sqrt(avg((error - product) ^ 2)) FROM errors"""


def compute_error_metrics(model_df, data_dir):
    connection = connect_duckdb(data_dir)
    connection.register("model", model_df.toArrow())
    return connection.execute(ERROR_METRICS_SQL).fetchone()


def test_latent_factors_reduce_test_rmse(spark, medium_dir, plan_log):
    model_df = models.train_factor_model(spark, medium_dir)
    plan_log.assert_scalable()
    baseline_rmse, factor_rmse = compute_error_metrics(model_df, medium_dir)
    assert factor_rmse <= 0.96 * baseline_rmse
    user_effects = model_df.where("kind = 'user' AND size(factors) = 10").selectExpr(
        "id AS user_id", "n", "effect AS b_u"
    )
    assert_matches_sql(user_effects, models_sql.USER_EFFECT, medium_dir)


def test_iterations_do_not_reshuffle_ratings_when_user_factors_are_large(
    spark, plan_log
):
    ratings = spark.range(3000).selectExpr(
        "id % 700 AS user_id", "id % 9 AS item_id", "1D + id % 5 AS rating"
    )
    factor_settings = FactorSettings(n_factors=2, n_iterations=3)
    with settings(
        spark, {BROADCAST_SETTING: 5000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        model = fit_factors(ratings, settings=factor_settings)
    shuffled_columns = set().union(*plan_log.shuffles())
    assert (
        "item_id" in shuffled_columns
        and "user_0" not in shuffled_columns
        and "total" not in shuffled_columns
    )
    assert_rows(
        model.items.table,
        collect_sorted_rows(fit_factors(ratings, settings=factor_settings).items.table),
    )


def test_factors_match_ridge_solution_regardless_of_partitioning(
    spark, odd_dir, folder
):
    inputs = Inputs(spark, odd_dir)
    factor_settings = FactorSettings(n_factors=3, n_iterations=2)
    metrics = train_factor_model(
        inputs.train, inputs.test, folder, settings=factor_settings
    ).facts
    model = load_factor_model(spark, f"{folder}/model")
    assert (metrics["rmse_without"], metrics["rmse_with"]) == pytest.approx(
        compute_error_metrics(model.table(), odd_dir)
    )

    user_rows = (
        model.base.residuals(inputs.train.where(f"user_id = {2**40}"))
        .join(model.items.table, "item_id")
        .toPandas()
    )
    item_factors = user_rows[model.items.values].to_numpy()
    expected_factors = np.linalg.solve(
        item_factors.T @ item_factors + (3 + 0.05 * len(user_rows)) * np.eye(3),
        item_factors.T @ user_rows.residual,
    )
    assert_rows(
        model.users.table.where(f"user_id = {2**40}"),
        [(2**40, *expected_factors.tolist())],
    )

    with settings(spark, {BROADCAST_SETTING: 0}):
        assert_rows(
            fit_factors(inputs.train.repartition(5), settings=factor_settings).table(),
            collect_sorted_rows(model.table()),
        )


def test_similar_items_are_independent_of_block_and_slice_size(
    spark, small_dir, monkeypatch, plan_log
):
    monkeypatch.setattr(similarity, "BLOCK_ITEMS", 25)
    monkeypatch.setattr(similarity, "USERS_PER_SLICE", 300)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        assert_matches_sql(
            tastes.similar_items(spark, small_dir), tastes_sql.SIMILAR_ITEMS, small_dir
        )
        assert "row_number(), 10, Partial" in "".join(plan_log.plans())
        predictions = tastes.predict_from_neighbours(spark, small_dir)
        assert_matches_sql(predictions, tastes_sql.NEIGHBOUR_PREDICTIONS, small_dir)
    assert all(
        "entries" in columns
        for columns in plan_log.shuffles()
        if "similarity" in columns
    )


def test_only_popular_item_tiles_are_replicated_across_slices(spark, monkeypatch):
    popular = spark.range(6000).selectExpr(
        "id DIV 3 AS user_id", "100 * (id % 4) AS item_id"
    )
    rare = spark.range(240).selectExpr(
        "id DIV 12 AS user_id", "1 + 30 * (id % 12) AS item_id"
    )
    ratings = popular.union(rare).selectExpr(
        "*", "1D + pmod(hash(user_id, item_id), 5) AS rating"
    )
    base_model = fit_effects_model(ratings, Step.ITEM_USER)
    ratings_to_score = ratings.where("user_id < 40")
    expected = collect_sorted_rows(
        similarity.Similarities.of(ratings).score(base_model, ratings_to_score)
    )

    monkeypatch.setattr(similarity, "BLOCK_ITEMS", 4)
    monkeypatch.setattr(similarity, "USERS_PER_SLICE", 200)
    monkeypatch.setattr(similarity.tiles, "ENTRIES_PER_PIECE", 3)
    similarities = similarity.Similarities.of(ratings)
    assert_rows(
        similarities.items.table.where("number < 4").select("item_id"),
        [(0,), (100,), (200,), (300,)],
    )
    tiles = spark.range(16).selectExpr("id DIV 4 AS first", "id % 4 AS second")
    hot_slice_count, *other_slice_counts = [
        n
        for *_, n in collect_sorted_rows(
            similarities.slicing.to_each(tiles).groupBy("first", "second").count()
        )
    ]
    assert hot_slice_count >= 10 and other_slice_counts == [1] * 15
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        assert_rows(similarities.score(base_model, ratings_to_score), expected)


def test_similar_items_center_and_pack_ratings_within_user_partitions(spark, plan_log):
    ratings = spark.range(3000).selectExpr(
        "id % 700 AS user_id", "id % 9 AS item_id", "1D + hash(id) % 3 AS rating"
    )
    with settings(
        spark, {BROADCAST_SETTING: 5000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        similarity.find_similar_items(ratings).collect()
    shuffles = plan_log.shuffles()
    assert "user_mean" not in set().union(*shuffles)
    assert all(
        columns == set(ratings.columns)
        for columns in shuffles
        if {"user_id", "item_id"} <= columns
    )


def test_replicated_cell_cardinality_is_bounded_by_distinct_ratings_per_user(
    spark, monkeypatch
):
    ratings = spark.range(1500).selectExpr(
        "id DIV 30 AS user_id", "id % 30 AS item_id", "3D + hash(id) % 2 AS rating"
    )
    captured_dfs, original_met = [], similarity._met
    monkeypatch.setattr(similarity, "BLOCK_ITEMS", 8)
    monkeypatch.setattr(similarity.tiles, "ENTRIES_PER_PIECE", 5)
    monkeypatch.setattr(
        similarity,
        "_met",
        lambda users, *args: captured_dfs.append(users) or original_met(users, *args),
    )
    actual = similarity.find_similar_items(ratings, top_n=1).select(
        "item_id", "similar_item_id", "similarity"
    )
    assert (
        captured_dfs[0]
        .selectExpr("max(size(array_distinct(flatten(strips.col2.values))))")
        .first()[0]
        <= 3
    )

    rating_matrix = np.array(
        [rating for *_, rating in collect_sorted_rows(ratings)]
    ).reshape(-1, 30)
    cosines = np.corrcoef(
        (rating_matrix - rating_matrix.mean(axis=1, keepdims=True)).T
    ) - 2 * np.eye(30)
    assert_rows(
        actual,
        [
            (item, int(row.argmax()), float(row.max()))
            for item, row in enumerate(cosines)
        ],
    )
