"""Build the study's report tables. Each section is a resumable stage under `<output>/report/`."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starfit.operators import diagnostics, leaderboards, tuning
from starfit.operators.audit import split_sizes
from starfit.operators.cores import summarize_item_and_user_coverage
from starfit.operators.effects import Step
from starfit.operators.groups import preview_item_groups
from starfit.operators.sweep import open_sweep
from starfit.operators.temporal import fit_time_model
from starfit.plans.study import Study, StudySettings, read_model_scores
from starfit.session import run_concurrently
from starfit.sources.outputs import DraftVersion, Version
from starfit.sources.tables import union_with_label, create_small_table


def publish_report_tables(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    settings: StudySettings | None = None,
) -> DataFrame:
    """Write the report tables and return their index: `(section, table_name, n_rows, path)`.

    Reuses the settings and completed stages of a previous or interrupted run in `output_folder`.
    """
    return report_on(Study.open(spark, input_folder, output_folder, settings))


def report_on(study: Study) -> DataFrame:
    """Like `publish_report_tables`, but for an existing `Study` instance."""
    spark = study.spark
    section_publishers = {
        "data": _publish_data_section,
        "item_model": _publish_item_model_section,
        "time": _publish_time_section,
        "groups": _publish_groups_section,
        "results": _publish_results_section,
    }
    versions = run_concurrently(
        spark, [partial(publish, study) for publish in section_publishers.values()]
    )
    rows = [
        (section, table_name, version.n_rows(table_name), *version.paths(table_name))
        for section, version in zip(section_publishers, versions)
        for table_name in sorted(version.entries)
    ]
    return create_small_table(
        spark, rows, "section string, table_name string, n_rows bigint, path string"
    )


def _publish_data_section(study: Study) -> Version:
    """Publish the size of each split."""

    def build(draft: DraftVersion) -> None:
        splits = study.shares()
        dfs_by_split = {
            "train": splits.train,
            "test": splits.test,
            "validation": study.inputs.validation,
        }
        draft.write("split_sizes", split_sizes(union_with_label("split", dfs_by_split)))

    return study.stage(
        "report/data", build, shares=study.shares_id, validation=study.validation_id
    )


def _publish_item_model_section(study: Study) -> Version:
    """Publish the item model's error by regularisation penalty, and its residual trends over time."""

    def build(draft: DraftVersion) -> None:
        splits = study.shares()
        train, test = splits.train, splits.test
        with open_sweep(train, test, Step.ITEM) as sweep:
            draft.facts["standings"] = leaderboards.evaluate_grid_baselines(sweep)
            residuals = diagnostics.compute_tuned_item_residuals(sweep, test)
            tables = {
                "penalty_curve": tuning.build_grid_table(sweep, Step.ITEM),
                "search_agreement": tuning.build_agreement_table(sweep, Step.ITEM),
                "residual_trends": diagnostics.residual_trends(residuals, splits.dev),
            }
        draft.write_all(tables)

    return study.stage("report/item_model", build, shares=study.shares_id)


def _publish_time_section(study: Study) -> Version:
    """Publish the time effect and the time model's residuals by genre."""
    item_model_version = _publish_item_model_section(study)

    def build(draft: DraftVersion) -> None:
        splits = study.shares()
        model = fit_time_model(
            splits.train,
            splits.dev,
            read_model_scores(item_model_version)[Step.ITEM].lam,
        )
        draft.facts["standings"] = [
            leaderboards.evaluate_time_model(model, splits.test)
        ]
        draft.write("time_effect", model.effect_by_day(splits.dev))
        draft.write(
            "residuals_by_genre", diagnostics.residuals_by_genre(model, splits.test)
        )

    return study.stage("report/time", build, item_model=item_model_version.name)


def _publish_groups_section(study: Study) -> Version:
    """Publish the clustering coverage of items and users, and a preview of the item groups."""
    item_groups_version, user_groups_version = study.groupings()

    def build(draft: DraftVersion) -> None:
        train = study.shares().train
        settings = study.settings
        draft.write(
            "core_coverage",
            summarize_item_and_user_coverage(
                train, settings.item_grouping.core, settings.user_grouping.core
            ),
        )
        draft.write(
            "group_preview",
            preview_item_groups(train, item_groups_version.table("groups")),
        )

    return study.stage(
        "report/groups",
        build,
        groups=[item_groups_version.name, user_groups_version.name],
    )


def _publish_results_section(study: Study) -> Version:
    """Publish the test and validation leaderboards and the baseline comparison."""
    results_version = study.results()
    time_version = _publish_time_section(study)

    def build(draft: DraftVersion) -> None:
        test_scores = (
            read_model_scores(study.tuning())
            | read_model_scores(_publish_item_model_section(study))
            | read_model_scores(time_version)
        )
        validation_scores = read_model_scores(results_version)
        draft.write_all(
            {
                "test_leaderboard": leaderboards.build_leaderboard(
                    study.spark, sorted(test_scores.values())
                ),
                "validation_leaderboard": leaderboards.build_leaderboard(
                    study.spark, validation_scores.values()
                ),
                "baseline_comparison": leaderboards.compare_to_baseline(
                    study.spark,
                    validation_scores[Step.ITEM_USER],
                    validation_scores[Step.FULL],
                ),
            }
        )

    return study.stage(
        "report/results", build, results=results_version.name, time=time_version.name
    )
