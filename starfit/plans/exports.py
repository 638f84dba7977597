"""Run a study end to end, from the two raw exports to the saved final model, validation predictions and report."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starfit.plans.ingest import prepare_exports
from starfit.plans.models import read_model
from starfit.plans.report import report_on
from starfit.plans.study import Study, StudySettings
from starfit.session import run_concurrently
from starfit.sources import schemas
from starfit.sources.tables import union_with_label, union_all


def run_study_from_exports(
    spark: SparkSession,
    ratings_path: str,
    catalog_path: str,
    output_dir: str,
    settings: StudySettings | None = None,
    snapshots: str | None = None,
) -> Study:
    """Run every stage that has not yet completed in `output_dir`.

    The snapshots and both quarantine tables are written to `output_dir/snapshots`, unless `snapshots`
    specifies another directory, such as one where `prepare_exports` has already run.
    """
    settings = settings or StudySettings.stored_in(spark, output_dir)
    snapshots = snapshots or f"{output_dir}/snapshots"
    prepare_exports(
        spark, ratings_path, catalog_path, snapshots, settings.validation_seed
    )
    study = Study.open(spark, snapshots, output_dir, settings)
    run_concurrently(spark, [study.predictions, partial(report_on, study)])
    return study


def get_annotated_ratings(study: Study) -> DataFrame:
    """Return every rating with its `split`, its groups, the model's `lam` and, for validation rows, its `pred`."""
    model = read_model(study.model())
    splits = study.shares()
    dev_df = model.groups.assign(
        union_with_label("split", {"train": splits.train, "test": splits.test})
    )
    scored_df = model.score(
        union_with_label("split", {"validation": study.inputs.validation})
    )
    annotated_df = union_all([dev_df, scored_df], fill_missing=True).withColumn(
        "lam", lit(float(model.lam))
    )
    return annotated_df.select(
        *schemas.RATINGS.names, "split", "item_group", "user_group", "lam", "pred"
    )
