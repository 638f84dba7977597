"""Time-window queries: trailing item means, user sessions, release cohorts and rating bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfit.operators import bursts, timelines
from starfit.operators.effects import Step
from starfit.queries.models import fit_on_train
from starfit.sources.schemas import RATING_COLUMNS
from starfit.sources.tables import Inputs


def trailing_item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the item's rating count and mean over the preceding 30 days to each training rating."""
    return timelines.with_trailing_means(
        Inputs(spark, data_dir).train.select(*RATING_COLUMNS)
    )


def rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's ratings, splitting on gaps over 30 minutes, and report each session's mean residual."""
    inputs = Inputs(spark, data_dir)
    return timelines.summarize_user_sessions(
        inputs.train, fit_on_train(inputs, Step.ITEM_USER)
    )


def release_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's rating count and mean with those of items first rated within 30 days of it."""
    return timelines.compare_to_release_cohort(Inputs(spark, data_dir).dev)


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of at least 4x an item's rating rate in the prior 30 days, with user counts and mean ratings."""
    return bursts.describe_bursts(Inputs(spark, data_dir).dev)
