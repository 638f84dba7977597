"""Queries that run the long-running pipelines end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfit.plans import report, study
from starfit.sources.schemas import RATING_COLUMNS
from starfit.sources.scratch import new_scratch_path


def run_full_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, cluster, tune and refit, then compare the selected models on held-out validation ratings."""
    return study.run_full_analysis(
        spark, data_dir, new_scratch_path(spark, "analysis")
    ).table("results")


def train_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the full model with learned groups and a tuned penalty, and return its validation predictions."""
    predictions = study.train_final_model(
        spark, data_dir, new_scratch_path(spark, "training")
    ).table("predictions")
    return predictions.select(
        *RATING_COLUMNS, "item_group", "user_group", "lam", "pred"
    )


def publish_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all tables used by the study's report and list them with their sizes."""
    return report.publish_report_tables(
        spark, data_dir, new_scratch_path(spark, "report")
    ).drop("path")
