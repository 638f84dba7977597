"""Queries that run a streaming job over the entire feed and return its final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfit.operators.effects import Step
from starfit.plans.models import load_model, save_model
from starfit.queries.models import fit_on_train
from starfit.sources.scratch import new_scratch_path
from starfit.sources.streams import stream_feed
from starfit.sources.tables import Inputs
from starfit.streaming import models, ratings, revisions, sessions, trends
from starfit.streaming.sinks import Destination


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating per user and item from a feed with duplicate, updated and late-arriving rows."""
    _, feed, destination = _open(spark, data_dir)
    return ratings.keep_latest_ratings(feed, destination).finish()


def stream_first_rating_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rating time of each item and user, corrected for late-arriving older ratings."""
    inputs, feed, destination = _open(spark, data_dir)
    return ratings.keep_first_rating_times(feed, inputs.dev, destination).finish()


def stream_item_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit item effects on the training ratings and update them incrementally from the feed."""
    inputs, feed, destination = _open(spark, data_dir)
    return models.keep_item_effects(
        feed, fit_on_train(inputs, Step.ITEM), destination
    ).finish()


def stream_user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate effects for users who first appear in the feed, without refitting the model."""
    inputs, feed, destination = _open(spark, data_dir)
    return models.keep_new_user_effects(
        feed, fit_on_train(inputs, Step.ITEM_USER), destination
    ).finish()


def stream_daily_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily RMSE and coverage of the item and user effects model on the feed."""
    inputs, feed, destination = _open(spark, data_dir)
    return models.keep_daily_error(
        feed, fit_on_train(inputs, Step.ITEM_USER), destination
    ).finish()


def stream_score_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every incoming record with the saved full model."""
    inputs, feed, destination = _open(spark, data_dir)
    model_dir = new_scratch_path(spark, "model")
    save_model(spark, fit_on_train(inputs, Step.FULL), model_dir)
    return models.score_arrivals(
        feed, load_model(spark, model_dir), destination
    ).finish()


def stream_item_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's rating count and mean over seven-day sliding windows of the feed."""
    _, feed, destination = _open(spark, data_dir)
    return trends.keep_item_trends(feed, destination).finish()


def stream_rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each rating in the feed with every revision made to it within seven days."""
    _, feed, destination = _open(spark, data_dir)
    return revisions.keep_revisions(feed, destination).finish()


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the feed by user, extending and merging sessions as late ratings arrive."""
    _, feed, destination = _open(spark, data_dir)
    return sessions.keep_sessions(feed, destination).finish()


def _open(spark: SparkSession, data_dir: str) -> tuple[Inputs, DataFrame, Destination]:
    inputs = Inputs(spark, data_dir)
    return (
        inputs,
        stream_feed(spark, inputs.path("rating_feed")),
        Destination(new_scratch_path(spark, "stream")),
    )
