"""Compare every query that can be expressed in SQL with its reference SQL statement."""

import pytest

from starfit.operators.lookup import BROADCAST_SETTING
from starfit.queries import (
    loading,
    loading_sql,
    models,
    models_sql,
    overviews,
    overviews_sql,
    penalties,
    penalties_sql,
    residuals,
    residuals_sql,
    streams,
    streams_sql,
    tastes,
    tastes_sql,
    timelines,
    timelines_sql,
)
from tests.support import assert_matches_sql, settings

REFERENCE_SQL = {
    loading.ingest_catalog: loading_sql.TYPED_CATALOG,
    loading.build_ratings_table: loading_sql.RATINGS_TABLE,
    loading.rejected_rating_lines: loading_sql.REJECTED_RATING_LINES,
    loading.catalog_gaps: loading_sql.CATALOG_GAPS,
    loading.store_snapshots: loading_sql.SPLIT_SIZES,
    loading.covered_test_ratings: loading_sql.COVERED_TEST_RATINGS,
    loading.uncovered_test_ratings: loading_sql.UNCOVERED_TEST_RATINGS,
    loading.coverage_repair: loading_sql.REPAIRED_SPLIT,
    loading.split_audit: loading_sql.HOLDOUT_AUDIT,
    loading.repeated_pairs: loading_sql.REPEATED_PAIRS,
    loading.upsert_ratings: loading_sql.MERGED_RATINGS,
    models.mean_baseline: models_sql.MEAN_BASELINE,
    models.item_effect: models_sql.ITEM_EFFECT,
    models.user_effect: models_sql.USER_EFFECT,
    models.user_item_group_effect: models_sql.USER_ITEM_GROUP_EFFECT,
    models.item_user_group_effect: models_sql.ITEM_USER_GROUP_EFFECT,
    models.predict_mean: models_sql.MEAN_PREDICTIONS,
    models.predict_item: models_sql.ITEM_PREDICTIONS,
    models.predict_item_user: models_sql.ITEM_USER_PREDICTIONS,
    models.predict_item_group: models_sql.ITEM_GROUP_PREDICTIONS,
    models.predict_full: models_sql.FULL_PREDICTIONS,
    models.predict_cold_start: models_sql.COLD_START_PREDICTIONS,
    models.refit_and_score: models_sql.VALIDATION_PREDICTIONS,
    models.evaluate_stored_model: models_sql.STORED_MODEL_ERRORS,
    models.recommend_top_items: models_sql.RECOMMENDATIONS,
    models.evaluate_recommendations: models_sql.LIST_QUALITY,
    models.refresh_effects: models_sql.REFRESHED_EFFECTS,
    penalties.lambda_grid_search: penalties_sql.ITEM_MODEL_GRID,
    penalties.lambda_curves: penalties_sql.DEEPER_MODEL_CURVES,
    penalties.coarse_to_fine_search: penalties_sql.ITEM_USER_TRIALS,
    penalties.search_agreement: penalties_sql.SEARCH_AGREEMENT,
    penalties.tune_item_group_model: penalties_sql.TUNED_ITEM_GROUP_MODEL,
    penalties.tune_full_model: penalties_sql.TUNED_FULL_MODEL,
    penalties.tune_custom_predictor: penalties_sql.TUNED_USER_FIRST_MODELS,
    penalties.baseline_comparison: penalties_sql.BASELINE_COMPARISON,
    penalties.leaderboard_on_test: penalties_sql.LEADERBOARD_ON_TEST,
    penalties.leaderboard_on_validation: penalties_sql.LEADERBOARD_ON_VALIDATION,
    penalties.cross_validate_models: penalties_sql.CROSS_VALIDATED_MODELS,
    penalties.out_of_fold_predictions: penalties_sql.OUT_OF_FOLD_PREDICTIONS,
    penalties.tune_by_year: penalties_sql.MODELS_TUNED_BY_YEAR,
    residuals.first_rating_times: residuals_sql.FIRST_RATING_TIMES,
    residuals.elapsed_days: residuals_sql.ELAPSED_DAYS,
    residuals.daily_residual_series: residuals_sql.DAILY_RESIDUAL_SERIES,
    residuals.time_effect: residuals_sql.TIME_EFFECT,
    residuals.predict_time: residuals_sql.TIME_PREDICTIONS,
    residuals.time_effect_study: residuals_sql.TIME_EFFECT_GAIN,
    residuals.residual_by_item_age: residuals_sql.RESIDUALS_BY_ITEM_AGE,
    residuals.residual_by_user_tenure: residuals_sql.RESIDUALS_BY_USER_TENURE,
    residuals.residual_trend: residuals_sql.RESIDUAL_TRENDS,
    residuals.residual_by_genre: residuals_sql.RESIDUALS_BY_GENRE,
    residuals.genre_effect: residuals_sql.GENRE_EFFECT,
    residuals.user_drift: residuals_sql.USER_DRIFT,
    residuals.backtest_by_year: residuals_sql.YEARLY_BACKTEST,
    residuals.error_by_support: residuals_sql.ERROR_BY_SUPPORT,
    residuals.error_cube: residuals_sql.ERROR_CUBE,
    residuals.error_hotspots: residuals_sql.ERROR_HOTSPOTS,
    timelines.trailing_item_means: timelines_sql.TRAILING_ITEM_MEANS,
    timelines.rating_sessions: timelines_sql.RATING_SESSIONS,
    timelines.release_peers: timelines_sql.RELEASE_PEERS,
    timelines.rating_bursts: timelines_sql.RATING_BURSTS,
    tastes.top_users: tastes_sql.TOP_USERS,
    tastes.top_items: tastes_sql.TOP_ITEMS,
    tastes.dense_core_items: tastes_sql.ITEM_CORE_RATINGS,
    tastes.dense_core_users: tastes_sql.USER_CORE_RATINGS,
    tastes.core_coverage: tastes_sql.CORE_COVERAGE,
    tastes.core_threshold_trials: tastes_sql.CORE_SIZES,
    tastes.iterated_dense_core: tastes_sql.MUTUAL_CORE,
    tastes.rating_matrix_wide: tastes_sql.WIDE_RATING_MATRIX,
    tastes.centered_item_cells: tastes_sql.CENTERED_ITEM_CELLS,
    tastes.user_feature_vectors: tastes_sql.USER_FEATURE_VECTORS,
    tastes.group_cohesion: tastes_sql.GROUP_COHESION,
    tastes.assign_groups: tastes_sql.GROUPED_RATINGS,
    tastes.group_preview: tastes_sql.GROUP_PREVIEW,
    tastes.similar_items: tastes_sql.SIMILAR_ITEMS,
    tastes.predict_from_neighbours: tastes_sql.NEIGHBOUR_PREDICTIONS,
    tastes.group_affinity: tastes_sql.GROUP_AFFINITY,
    streams.stream_latest_ratings: streams_sql.LATEST_RATINGS,
    streams.stream_first_rating_times: streams_sql.CORRECTED_FIRST_RATING_TIMES,
    streams.stream_item_effect: streams_sql.CURRENT_ITEM_EFFECTS,
    streams.stream_user_effect: streams_sql.NEW_USER_EFFECTS,
    streams.stream_daily_rmse: streams_sql.DAILY_ERROR,
    streams.stream_score_ratings: streams_sql.FEED_PREDICTIONS,
    streams.stream_item_trends: streams_sql.ITEM_TRENDS,
    streams.stream_rating_revisions: streams_sql.RATING_REVISIONS,
    streams.stream_rating_sessions: streams_sql.FEED_SESSIONS,
    overviews.approx_top_items: overviews_sql.HEAVILY_RATED_ITEMS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, small_dir, plan_log, query):
    assert_matches_sql(query(spark, small_dir), REFERENCE_SQL[query], small_dir)
    plan_log.assert_scalable()


@parametrize_queries
def test_matches_sql_on_edge_case_tables_with_broadcast_disabled(spark, odd_dir, query):
    with settings(
        spark, {BROADCAST_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert_matches_sql(query(spark, odd_dir), REFERENCE_SQL[query], odd_dir)
