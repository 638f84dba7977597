"""The end-to-end study as a pipeline of resumable stages: split, cluster, tune, refit, score.

Each stage is an output folder that records its dependencies. A later run reuses a stage if those
are unchanged, so an interrupted study resumes where it stopped, and new validation ratings do not
trigger clustering or tuning. The settings are also persisted and serve as the default for later
jobs, so all jobs in one folder work on the same study.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import partial
from threading import Lock
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from starfit import __version__
from starfit.operators.clustering import (
    ITEM_CLUSTERING,
    USER_CLUSTERING,
    ClusteringConfig,
)
from starfit.operators.cores import CoreSpec
from starfit.operators.effects import (
    Step,
    RatingTotals,
    fit_effects_model,
    compute_item_totals,
)
from starfit.operators.groups import GroupAssignments, build_group_lookup
from starfit.operators.leaderboards import (
    FINAL_STEPS,
    ModelScore,
    evaluate_refitted_models,
    evaluate_tuned_models,
)
from starfit.operators.splitting import TEST_SEED, VALIDATION_SEED, split_holdout
from starfit.plans.grouping import write_groups
from starfit.plans.models import (
    predict_ratings,
    read_model,
    write_model,
    write_predictions,
)
from starfit.plans.snapshots import StoredSnapshots, open_snapshots, write_snapshots
from starfit.session import run_concurrently
from starfit.sources.outputs import DraftVersion, VersionedOutput, Version
from starfit.sources.tables import Inputs, create_small_table


@dataclass(frozen=True)
class StudySettings:
    """Configuration that, together with the input data, determines a study's results.

    If `split_seed` is set, the dev ratings are re-split. Otherwise, the input's train and test splits
    are used when present. If `lam` is set, every model uses that penalty instead of a tuned one.
    `validation_seed` applies only to a study that starts from the raw exports.
    """

    split_seed: int | None = None
    item_grouping: ClusteringConfig = ITEM_CLUSTERING
    user_grouping: ClusteringConfig = USER_CLUSTERING
    lam: float | None = None
    validation_seed: int = VALIDATION_SEED

    @classmethod
    def stored_in(cls, spark: SparkSession, folder: str) -> StudySettings:
        """Load the study settings saved in `folder`, or return the defaults if there are none."""
        version = VersionedOutput(spark, f"{folder}/settings").latest()
        if version is None:
            return cls()
        stored_settings = version.facts["depends_on"]["settings"]
        for name in ("item_grouping", "user_grouping"):
            stored_settings[name] = ClusteringConfig(
                **stored_settings[name]
                | {"core": CoreSpec(**stored_settings[name]["core"])}
            )
        return cls(**stored_settings)

    def split_afresh(self) -> StudySettings:
        return replace(self, split_seed=TEST_SEED) if self.split_seed is None else self


class Study:
    """The pipeline stages under one output folder.

    Requesting a stage runs any of its dependencies that are incomplete, and is thread-safe.
    """

    def __init__(
        self, inputs: Inputs, folder: str, settings: StudySettings = StudySettings()
    ):
        self.inputs = inputs
        self.spark = inputs.spark
        self.folder = folder
        self.settings = settings if inputs.has_shares else settings.split_afresh()
        dev_id, self.validation_id = run_concurrently(
            self.spark,
            [partial(inputs.fingerprint, split) for split in ("dev", "validation")],
        )
        self.shares_id = [dev_id, self.settings.split_seed]
        self._finished: dict[str, Any] = {}
        self._locks: dict[str, Lock] = {}
        self.stage("settings", lambda _draft: None, settings=asdict(self.settings))

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        input_folder: str,
        folder: str,
        settings: StudySettings | None = None,
    ) -> Study:
        """Open a study of the snapshots in `input_folder`. `settings` defaults to those saved in `folder`."""
        return cls(
            open_snapshots(spark, input_folder),
            folder,
            settings or StudySettings.stored_in(spark, folder),
        )

    def stage(
        self, name: str, build: Callable[[DraftVersion], Any], **depends_on: Any
    ) -> Version:
        output = VersionedOutput(self.spark, f"{self.folder}/{name}")
        return self._once(
            name,
            partial(output.reuse_or_build, build, library=__version__, **depends_on),
        )

    def shares(self) -> Inputs:
        """Return the tables holding the train and test splits, re-splitting dev if `split_seed` is set."""
        seed = self.settings.split_seed
        split_names = ("train", "test")
        if seed is None:
            return self.inputs

        def build(draft: DraftVersion) -> None:
            write_snapshots(
                draft, split_holdout(self.inputs.dev, *split_names, seed), split_names
            )

        version = self.stage("shares", build, shares=self.shares_id)
        return StoredSnapshots(self.spark, version.output.folder, version)

    def groupings(self) -> list[Version]:
        """Return the item and user clustering stages, both fitted on the train split."""

        def run_clustering_stage(config: ClusteringConfig) -> Version:
            return self.stage(
                f"{config.core.member}_groups",
                lambda draft: write_groups(draft, self.shares().train, config),
                shares=self.shares_id,
                rule=asdict(config),
            )

        configs = self.settings.item_grouping, self.settings.user_grouping
        return run_concurrently(
            self.spark, [partial(run_clustering_stage, config) for config in configs]
        )

    def groups(self) -> GroupAssignments:
        item_groups_version, user_groups_version = self.groupings()
        return GroupAssignments(
            build_group_lookup(
                item_groups_version.table("groups"),
                "item",
                item_groups_version.n_rows("groups"),
            ),
            build_group_lookup(
                user_groups_version.table("groups"),
                "user",
                user_groups_version.n_rows("groups"),
            ),
        )

    def tuning(self) -> Version:
        """Return the stage that records each model's penalty and test RMSE."""
        lam = self.settings.lam

        def build(draft: DraftVersion) -> None:
            splits = self.shares()
            if lam is None:
                draft.facts["standings"] = evaluate_tuned_models(
                    splits.train, splits.test, self.groups()
                )
            else:
                fixed_penalties = [
                    ModelScore(step, None if step is Step.MEAN else lam, 0, None)
                    for step in FINAL_STEPS
                ]
                draft.facts["standings"] = evaluate_refitted_models(
                    splits.train, splits.test, self.groups(), fixed_penalties
                )

        return self.stage(
            "tuning",
            build,
            groups=[version.name for version in self.groupings()],
            lam=lam,
        )

    def model(self) -> Version:
        """Return the stage with the full model refitted on all dev ratings. Clustering is not rerun."""
        tuning_version = self.tuning()

        def build(draft: DraftVersion) -> None:
            lam = read_model_scores(tuning_version)[Step.FULL].lam
            write_model(
                draft,
                fit_effects_model(
                    self.inputs.dev, Step.FULL, lam, self.groups(), self._dev_totals()
                ),
            )

        return self.stage("model", build, tuning=tuning_version.name)

    def predictions(self) -> Version:
        """Return the stage with the validation predictions and their `rmse`, scored using only the saved model."""
        model_version = self.model()

        def build(draft: DraftVersion) -> None:
            model = read_model(model_version)
            predictions_df = predict_ratings(model, self.inputs.validation)
            write_predictions(draft, predictions_df.withColumn("lam", lit(model.lam)))

        return self.stage(
            "predictions",
            build,
            model=model_version.name,
            validation=self.validation_id,
        )

    def results(self) -> Version:
        """Return the stage with each model's test RMSE, and its validation RMSE after a refit on all dev ratings."""
        tuning_version = self.tuning()

        def build(draft: DraftVersion) -> None:
            inputs = self.inputs
            test_scores = read_model_scores(tuning_version).values()
            validation_scores = evaluate_refitted_models(
                inputs.dev,
                inputs.validation,
                self.groups(),
                test_scores,
                self._dev_totals(),
            )
            rows = [
                (
                    int(val_score.step),
                    val_score.lam,
                    test_score.rmse,
                    val_score.n_scored,
                    val_score.rmse,
                )
                for test_score, val_score in zip(test_scores, validation_scores)
            ]
            schema = "step int, lam double, test_rmse double, n_scored bigint, validation_rmse double"
            draft.write("results", create_small_table(self.spark, rows, schema))
            draft.facts["standings"] = validation_scores

        return self.stage(
            "results", build, tuning=tuning_version.name, validation=self.validation_id
        )

    def _dev_totals(self) -> RatingTotals:
        """Return the per-item totals of the dev ratings, computed once for both the model and results stages."""
        return self._once("dev_totals", lambda: compute_item_totals(self.inputs.dev))

    def _once(self, name: str, compute: Callable[[], Any]) -> Any:
        with self._locks.setdefault(name, Lock()):
            if name not in self._finished:
                self._finished[name] = compute()
            return self._finished[name]


def read_model_scores(version: Version) -> dict[Step, ModelScore]:
    return {
        Step(step): ModelScore(Step(step), *score_fields)
        for step, *score_fields in version.facts["standings"]
    }


def run_full_analysis(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    settings: StudySettings | None = None,
) -> Version:
    """Re-split the dev ratings, save the final model and return the `results` stage."""
    settings = settings or StudySettings.stored_in(spark, output_folder)
    study = Study.open(spark, input_folder, output_folder, settings.split_afresh())
    _, results_version = run_concurrently(spark, [study.model, study.results])
    return results_version


def train_final_model(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    settings: StudySettings | None = None,
) -> Version:
    """Run clustering and tuning, refit and save the final model, and return the `predictions` stage."""
    return Study.open(spark, input_folder, output_folder, settings).predictions()
