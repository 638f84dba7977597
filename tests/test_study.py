from dataclasses import replace
from pathlib import Path

import pytest

from starfit.operators.clustering import ITEM_CLUSTERING, USER_CLUSTERING
from starfit.operators.splitting import TEST_SEED
from starfit.plans import report, study
from starfit.plans.study import StudySettings
from starfit.queries import (
    models_sql,
    penalties_sql,
    residuals_sql,
    studies,
    tastes_sql,
)
from starfit.queries.loading_sql import DEV_CTE, SPLIT_SIZES
from starfit.sources import schemas
from starfit.sources.outputs import VersionedOutput
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    list_finished_stages,
    collect_sorted_rows,
)

FAST_STUDY_SETTINGS = StudySettings(
    item_grouping=replace(ITEM_CLUSTERING, k=3, n_starts=2, hartigan_iterations=1),
    user_grouping=replace(USER_CLUSTERING, k=2, n_starts=2, hartigan_iterations=1),
)


def write_learned_groups_as_inputs(spark, output_dir: str, data_dir: str) -> None:
    for stage, table_name, schema in (
        ("item_groups", "item_shelves", schemas.ITEM_GROUPS),
        ("user_groups", "user_segments", schemas.USER_GROUPS),
    ):
        groups = collect_sorted_rows(
            VersionedOutput(spark, f"{output_dir}/{stage}").current().table("groups")
        )
        odd_tables.write_table(Path(data_dir) / f"{table_name}.parquet", groups, schema)


def test_learned_groups_beat_item_user_baseline_on_validation_set(spark, medium_dir):
    results = {
        row.step: row for row in studies.run_full_analysis(spark, medium_dir).collect()
    }
    rmses = [results[step].validation_rmse for step in (0, 1, 2, 4, 5)]
    assert rmses == sorted(rmses, reverse=True)
    assert rmses[3] <= 0.99 * rmses[2]
    assert results[0].lam is None

    refit_ctes = models_sql.build_effects_ctes(
        "dev", "validation_ratings", f"SELECT {results[2].lam}"
    )
    sql = f"WITH {DEV_CTE}, {refit_ctes} SELECT count(*), sqrt(avg((rating - mu - b_i - b_u) ^ 2)) FROM scored WHERE covered"
    assert (results[2].n_scored, rmses[2]) == pytest.approx(
        connect_duckdb(medium_dir).execute(sql).fetchall()[0]
    )


def test_final_model_with_default_settings(spark, medium_dir):
    connection = connect_duckdb(medium_dir)
    connection.register("found", studies.train_final_model(spark, medium_dir).toArrow())

    def run_query(sql):
        return connection.execute(sql).fetchall()

    for entity, core_sql in (
        ("item", tastes_sql.ITEM_CORE_RATINGS),
        ("user", tastes_sql.USER_CORE_RATINGS),
    ):
        in_core = f"{entity}_id IN (SELECT {entity}_id FROM ({core_sql}))"
        groups = run_query(
            f"SELECT DISTINCT {entity}_group, {in_core} FROM found ORDER BY ALL"
        )
        assert groups == [(group, True) for group in range(1, 11)] + [(99, False)]

    refit_ctes = models_sql.build_effects_ctes(
        "dev", "validation_ratings", "SELECT lam FROM found"
    )
    baseline_sql = f"WITH {DEV_CTE}, {refit_ctes} SELECT rating, mu + b_i + b_u AS pred FROM scored"
    metrics_sql = "SELECT count(*), count(pred), sqrt(avg((rating - pred) ^ 2)) FROM"
    ((*counts, model_rmse),), ((*expected_counts, baseline_rmse),) = run_query(
        f"{metrics_sql} found"
    ), run_query(f"{metrics_sql} ({baseline_sql})")
    assert counts == expected_counts
    assert model_rmse <= 0.99 * baseline_rmse


def test_final_model_resumes_after_crash_and_matches_refit_on_learned_groups(
    spark, tmp_path, folder, monkeypatch
):
    data_dir = odd_tables.write(tmp_path / "input")

    def crash_after_partial_write(draft, model):
        draft.write("b_i", model.table("b_i"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study, "write_model", crash_after_partial_write)
        study.train_final_model(spark, data_dir, folder, FAST_STUDY_SETTINGS)
    assert list_finished_stages(folder) == [
        "item_groups",
        "settings",
        "tuning",
        "user_groups",
    ]
    predictions_df = study.train_final_model(
        spark, data_dir, folder, FAST_STUDY_SETTINGS
    ).table("predictions")
    assert list_finished_stages(folder) == [
        "item_groups",
        "model",
        "predictions",
        "settings",
        "tuning",
        "user_groups",
    ]

    write_learned_groups_as_inputs(spark, folder, data_dir)
    refit_ctes = models_sql.build_effects_ctes(
        "dev",
        "validation_ratings",
        f"SELECT lam FROM ({penalties_sql.TUNED_FULL_MODEL})",
    )
    columns = "user_id, item_id, rating, ts, item_group, user_group, mu + b_i + b_u + b_ui + b_iu AS pred, lam"
    assert_matches_sql(
        predictions_df,
        f"WITH {DEV_CTE}, {refit_ctes} SELECT {columns} FROM scored",
        data_dir,
    )


def test_validation_ratings_only_affect_validation_rmse(spark, tmp_path, folder):
    data_dir = odd_tables.write(tmp_path / "input")
    settings = replace(FAST_STUDY_SETTINGS, split_seed=TEST_SEED)
    original_df = study.run_full_analysis(spark, data_dir, folder, settings).table(
        "results"
    )
    stages = list_finished_stages(folder)
    assert stages == [
        "item_groups",
        "model",
        "results",
        "settings",
        "shares",
        "tuning",
        "user_groups",
    ]

    rows = odd_tables.read_table(data_dir, "validation_ratings")
    inverted_rows = [
        (user, item, 5.5 - rating, *rest) for user, item, rating, *rest in rows
    ]
    odd_tables.write_table(
        tmp_path / "input" / "validation_ratings.parquet",
        inverted_rows,
        schemas.RATINGS,
    )
    resumed_df = study.run_full_analysis(spark, data_dir, folder, settings).table(
        "results"
    )
    assert list_finished_stages(folder) == sorted([*stages, "results"])

    rebuilt_df = study.run_full_analysis(
        spark, data_dir, str(tmp_path / "afresh"), settings
    ).table("results")
    assert_rows(rebuilt_df, collect_sorted_rows(resumed_df))
    assert_rows(
        rebuilt_df.drop("validation_rmse"),
        collect_sorted_rows(original_df.drop("validation_rmse")),
    )
    assert collect_sorted_rows(rebuilt_df) != collect_sorted_rows(original_df)
    models = [
        VersionedOutput(spark, f"{root}/model").current()
        for root in (folder, tmp_path / "afresh")
    ]
    for name in models[0].entries:
        assert_rows(models[0].table(name), collect_sorted_rows(models[1].table(name)))


def test_report_publishes_expected_tables_and_rerun_is_noop(spark, tmp_path, folder):
    data_dir = odd_tables.write(tmp_path / "input")
    index = collect_sorted_rows(
        report.publish_report_tables(spark, data_dir, folder, FAST_STUDY_SETTINGS)
    )
    stages = list_finished_stages(folder)
    assert (
        collect_sorted_rows(
            report.publish_report_tables(spark, data_dir, folder, FAST_STUDY_SETTINGS)
        )
        == index
    )
    assert list_finished_stages(folder) == stages

    write_learned_groups_as_inputs(spark, folder, data_dir)
    expected_sql = {
        "split_sizes": SPLIT_SIZES,
        "penalty_curve": penalties_sql.ITEM_MODEL_GRID,
        "search_agreement": penalties_sql.SEARCH_AGREEMENT,
        "residual_trends": residuals_sql.RESIDUAL_TRENDS,
        "time_effect": f"WITH {residuals_sql.time_model_ctes(residuals_sql.BEST_ITEM_PENALTY)} "
        "SELECT days, fit AS b_ti FROM curve",
        "residuals_by_genre": residuals_sql.RESIDUALS_BY_GENRE,
        "core_coverage": tastes_sql.CORE_COVERAGE,
        "group_preview": tastes_sql.GROUP_PREVIEW,
        "test_leaderboard": penalties_sql.LEADERBOARD_ON_TEST,
        "validation_leaderboard": penalties_sql.LEADERBOARD_ON_VALIDATION,
        "baseline_comparison": penalties_sql.BASELINE_COMPARISON,
    }
    assert sorted(name for _, name, _, _ in index) == sorted(expected_sql)
    for _, name, n_rows, path in index:
        table_df = spark.read.parquet(path)
        assert table_df.count() == n_rows
        assert_matches_sql(table_df, expected_sql[name], data_dir)
