"""Fast approximate statistics for profiling large rating tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfit.operators import sketches
from starfit.operators.effects import Step
from starfit.queries.models import fit_on_train
from starfit.sources.tables import Inputs


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct user and item counts per genre string, across all snapshots."""
    return sketches.reach(Inputs(spark, data_dir).snapshots, "genres")


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items with at least 0.1% of the training ratings, to detect data skew."""
    return sketches.find_heavy_hitters(
        Inputs(spark, data_dir).train, "item_id"
    ).withColumnRenamed("n", "approx_n")


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the rating counts per user and per item."""
    return sketches.compute_activity_quantiles(Inputs(spark, data_dir).train)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the item and user model's test error for each rating value."""
    inputs = Inputs(spark, data_dir)
    return sketches.compute_error_quantiles(
        fit_on_train(inputs, Step.ITEM_USER).residuals(inputs.test)
    )
