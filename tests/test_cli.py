import duckdb
import pytest

from starfit.cli import main
from starfit.functions.measures import rmse
from starfit.plans.exports import get_annotated_ratings, run_study_from_exports
from starfit.plans.ingest import prepare_dev_validation
from starfit.queries import models_sql, penalties_sql, streams_sql, tastes_sql
from starfit.queries.loading_sql import DEV_CTE
from starfit.sources import schemas
from starfit.sources.outputs import VersionedOutput
from starfit.sources.tables import create_small_table
from tests import odd_tables
from tests.support import assert_matches_sql, assert_rows, list_finished_stages


def run_cli(command, **options):
    main(
        [
            command,
            *[
                arg
                for name, value in options.items()
                for arg in (f"--{name.replace('_', '-')}", str(value))
            ],
        ]
    )


@pytest.fixture
def exports(odd_dir, tmp_path):
    rows = odd_tables.read_table(odd_dir, "train_ratings")
    lines_path = tmp_path / "ratings.txt"
    catalog_path = tmp_path / "items.txt"
    lines_path.write_text(
        "".join(
            f"{user}::{item}::{rating}::{abs(ts or 0)}\n"
            for user, item, rating, ts, _, _ in rows
        )
    )
    catalog_path.write_text("\n".join(odd_tables.CATALOG_LINES))
    return {"lines": lines_path, "catalog": catalog_path}


def test_end_to_end_from_text_files_to_recommendations_and_stream_scoring(
    spark, odd_dir, exports, tmp_path, capsys
):
    prepared_dir = tmp_path / "prepared"
    study_dir = str(tmp_path / "study")
    model_dir = tmp_path / "study" / "model"

    run_cli("ingest", **exports, output=prepared_dir)
    run_cli("analyse", input=prepared_dir, output=study_dir)
    assert "validation_rmse" in capsys.readouterr().out

    stages = list_finished_stages(study_dir)
    run_cli("train", input=prepared_dir, output=study_dir)
    run_cli("report", input=prepared_dir, output=study_dir)
    run_cli("study", **exports, output=study_dir, ingested=prepared_dir)
    assert [
        name for name in list_finished_stages(study_dir) if "report/" not in name
    ] == sorted([*stages, "predictions"])
    assert list_finished_stages(str(prepared_dir)) == ["."]
    final_step = (
        VersionedOutput(spark, f"{study_dir}/report/results")
        .current()
        .table("validation_leaderboard")
        .where("step = 5")
        .first()
    )
    assert (
        final_step.lam == VersionedOutput(spark, str(model_dir)).current().facts["lam"]
    )
    assert final_step.rmse == pytest.approx(
        VersionedOutput(spark, f"{study_dir}/predictions").current().facts["rmse"]
    )

    ratings_path = f"{odd_dir}/validation_ratings.parquet"
    run_cli("score", model=model_dir, ratings=ratings_path, output=tmp_path / "scores")
    run_cli("evaluate", model=model_dir, ratings=ratings_path, partitions=3)
    predictions_df = (
        VersionedOutput(spark, str(tmp_path / "scores")).current().table("predictions")
    )
    assert (
        capsys.readouterr().out.count(
            str(predictions_df.dropna(subset="pred").agg(rmse()).first()[0])[:10]
        )
        == 2
    )

    run_cli(
        "recommend",
        model=model_dir,
        input=prepared_dir,
        output=tmp_path / "picks",
        top_n=2,
    )
    recommendations = (
        VersionedOutput(spark, str(tmp_path / "picks"))
        .current()
        .table("recommendations")
        .collect()
    )
    assert {row.place for row in recommendations} == {1, 2}

    feed_path = f"{odd_dir}/rating_feed.parquet"
    run_cli(
        "stream-model",
        keep="predictions",
        model=model_dir,
        feed=feed_path,
        output=tmp_path / "live",
    )
    n_feed_rows = len(odd_tables.read_table(odd_dir, "rating_feed"))
    assert (
        spark.read.parquet(str(tmp_path / "live" / "predictions")).count()
        == n_feed_rows
    )


def test_study_persists_custom_settings(spark, odd_dir, exports, folder):
    run_cli(
        "study",
        **exports,
        output=folder,
        lam=2.5,
        item_groups=3,
        user_groups=2,
        split_seed=5,
        top_users=20,
    )
    stages = list_finished_stages(folder)
    study = run_study_from_exports(
        spark, str(exports["lines"]), str(exports["catalog"]), folder
    )
    assert list_finished_stages(folder) == stages
    assert (study.settings.split_seed, study.settings.item_grouping.core.top_n) == (
        5,
        20,
    )

    ratings_pdf = get_annotated_ratings(study).toPandas()
    assert len(ratings_pdf) == sum(
        user >= 0 for user, *_ in odd_tables.read_table(odd_dir, "train_ratings")
    )
    assert (
        set(ratings_pdf.lam),
        set(ratings_pdf.item_group),
        set(ratings_pdf.user_group),
    ) == ({2.5}, {1, 2, 3, 99}, {1, 2, 99})
    assert set(zip(ratings_pdf.split, ratings_pdf.pred.notna())) == {
        ("train", False),
        ("test", False),
        ("validation", True),
    }


def test_study_with_default_settings_resumes_from_prepared_snapshots(
    spark, exports, tmp_path, folder
):
    numbered_lines = (
        enumerate(path.read_text().removesuffix("\n").split("\n"), 50)
        for path in exports.values()
    )
    lines_df, catalog_df = (
        create_small_table(spark, rows, schemas.NUMBERED_TEXT)
        for rows in numbered_lines
    )
    prepared_dir = str(tmp_path / "prepared")
    prepare_dev_validation(lines_df, catalog_df, prepared_dir)
    ratings_df = get_annotated_ratings(
        run_study_from_exports(
            spark, *map(str, exports.values()), folder, snapshots=prepared_dir
        )
    )
    assert list_finished_stages(prepared_dir) == ["."]

    connection = duckdb.connect()
    columns = ", ".join(schemas.RATINGS.names)
    connection.register("found", ratings_df.toArrow())

    def run_sql(sql):
        return connection.execute(sql).fetchall()

    for split in ("train", "test", "validation"):
        run_sql(
            f"CREATE TABLE {split}_ratings AS SELECT {columns} FROM found WHERE split = '{split}'"
        )
    for entity, table in {"item": "item_shelves", "user": "user_segments"}.items():
        core_sql = getattr(tastes_sql, f"{entity.upper()}_CORE_RATINGS")
        run_sql(
            f"CREATE TABLE {table} AS SELECT DISTINCT {entity}_id, {entity}_group FROM found"
        )
        assert not run_sql(
            f"SELECT {entity}_id FROM {table} GROUP BY ALL HAVING count(*) > 1"
        )
        assert not run_sql(
            f"FROM {table} WHERE ({entity}_group = 99) = ({entity}_id IN (SELECT {entity}_id FROM ({core_sql})))"
        )
        assert not run_sql(
            f"FROM test_ratings ANTI JOIN train_ratings USING ({entity}_id)"
        )

    ((lam, _),) = run_sql(penalties_sql.TUNED_FULL_MODEL)
    refit_ctes = f"WITH {DEV_CTE}, {models_sql.build_effects_ctes('dev', 'validation_ratings', f'SELECT {lam}')}"
    expected = run_sql(
        f"{refit_ctes} SELECT user_id, item_id, lam, mu + b_i + b_u + b_ui + b_iu FROM scored WHERE covered"
    )
    assert_rows(
        ratings_df.where("split = 'validation'").select(
            "user_id", "item_id", "lam", "pred"
        ),
        expected,
    )

    prepare_dev_validation(lines_df.where("line_no > 50"), catalog_df, prepared_dir)
    assert list_finished_stages(prepared_dir) == [".", "."]


def test_different_streams_can_share_output_directory(spark, odd_dir, tmp_path, folder):
    lines_path = tmp_path / "ratings.txt"
    catalog_path = tmp_path / "items.txt"
    feed_path = f"{odd_dir}/rating_feed.parquet"
    lines_path.write_text("\n".join(odd_tables.RATING_LINES))
    catalog_path.write_text("\n".join(odd_tables.CATALOG_LINES))
    run_cli("stream-ingest", lines=lines_path, catalog=catalog_path, output=folder)
    for command in (
        "stream-latest",
        "stream-trends",
        "stream-revisions",
        "stream-sessions",
    ):
        run_cli(command, feed=feed_path, output=folder, partitions=2)
    assert_matches_sql(
        spark.read.parquet(f"{folder}/revisions").drop("batch"),
        streams_sql.RATING_REVISIONS,
        odd_dir,
    )
    expected_counts = {
        "ratings": 6,
        "line_quarantine": len(odd_tables.RATING_LINES) - 6,
        "feed_quarantine": 9,
    }
    assert {
        name: spark.read.parquet(f"{folder}/{name}").count() for name in expected_counts
    } == expected_counts


def test_cross_validate_honours_folds_option(spark, odd_dir, folder, capsys):
    run_cli("cross-validate", tables=odd_dir, output=folder, folds=2)
    assert VersionedOutput(spark, folder).current().n_rows("results") == 8
    assert "cv_rmse" in capsys.readouterr().out


def test_query_result_can_be_published_and_shown(spark, odd_dir, folder, capsys):
    run_cli("query", name="item_effect", tables=odd_dir, output=folder)
    assert_matches_sql(
        VersionedOutput(spark, folder).current().table("item_effect"),
        models_sql.ITEM_EFFECT,
        odd_dir,
    )
    run_cli("show", output=folder, table="item_effect")
    assert "b_i" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command, second_report", [("merge", "changes: 0 rows"), ("refresh", "/000002-")]
)
def test_update_command_initialises_table_and_can_be_rerun(
    spark, odd_dir, folder, capsys, command, second_report
):
    for _ in range(2):
        capsys.readouterr()
        run_cli(
            command, input=odd_dir, feed=f"{odd_dir}/rating_feed.parquet", output=folder
        )
    assert second_report in capsys.readouterr().out


def test_unknown_query_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        run_cli("query", name="no_such_query", tables="anywhere")
    assert "invalid choice" in capsys.readouterr().err
