"""Queries for dense cores of the training ratings and for grouping items and users by rating similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfit.operators import clustering, cores, diagnostics, groups, similarity
from starfit.operators.clustering import ITEM_CLUSTERING, USER_CLUSTERING
from starfit.operators.cores import ITEM_CORE, USER_CORE
from starfit.operators.effects import Step
from starfit.operators.matrix import RatingMatrix
from starfit.plans import grouping
from starfit.queries.models import fit_on_train, load_predefined_groups
from starfit.sources.schemas import RATING_COLUMNS
from starfit.sources.scratch import new_scratch_path
from starfit.sources.tables import Inputs


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most active users, including ties."""
    return cores.top_n_with_ties(
        cores.count_by_key(Inputs(spark, data_dir).train, "user_id"), ITEM_CORE.top_n
    )


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most rated items with their titles, including ties."""
    return cores.top_n_with_ties(
        groups.get_item_titles(Inputs(spark, data_dir).train), USER_CORE.top_n
    )


def dense_core_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense subset of ratings used to cluster items."""
    return cores.filter_to_core(Inputs(spark, data_dir).train, ITEM_CORE)


def dense_core_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense subset of ratings used to cluster users."""
    return cores.filter_to_core(Inputs(spark, data_dir).train, USER_CORE)


def core_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items and users before and after filtering to their dense cores."""
    return cores.summarize_item_and_user_coverage(Inputs(spark, data_dir).train)


def core_threshold_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare item core sizes under stricter thresholds, to evaluate them before the expensive clustering step."""
    return cores.compare_core_thresholds(
        Inputs(spark, data_dir).train, ITEM_CORE, top_ns=(500, 1000), min_rows=(10, 20)
    )


def iterated_dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and items in the k-core, the largest subset in which each has at least ten ratings."""
    return cores.compute_k_core(Inputs(spark, data_dir).train)


def rating_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the item core to one array of ratings per item and save the index-to-user mapping."""
    return grouping.publish_matrix_columns(
        Inputs(spark, data_dir).train, ITEM_CORE, new_scratch_path(spark, "matrix")
    ).wide()


def centered_item_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item core's matrix cells with user and item means subtracted."""
    return RatingMatrix.of(Inputs(spark, data_dir).train, ITEM_CORE).centered()


def user_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each core user's centered rating vector over the most rated items and save the index-to-item mapping."""
    matrix = grouping.publish_matrix_columns(
        Inputs(spark, data_dir).train, USER_CORE, new_scratch_path(spark, "matrix")
    )
    return matrix.feature_vectors()


def cluster_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items into ten groups based on ratings from the most active users."""
    train = Inputs(spark, data_dir).train
    return grouping.publish_groups(
        train, ITEM_CLUSTERING, new_scratch_path(spark, "groups")
    ).table("groups")


def cluster_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into ten groups based on their ratings of the most popular items."""
    train = Inputs(spark, data_dir).train
    return grouping.publish_groups(
        train, USER_CLUSTERING, new_scratch_path(spark, "groups")
    ).table("groups")


def cluster_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten titles in each learned item group, to check whether they share a theme."""
    train = Inputs(spark, data_dir).train
    return groups.preview_item_groups(
        train, clustering.fit_clusters(train, ITEM_CLUSTERING).table
    )


def cluster_count_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items into 5, 10, 15 and 20 groups and report which count best predicts the test ratings."""
    inputs = Inputs(spark, data_dir)
    return clustering.compare_group_counts(inputs.train, inputs.test)


def refine_item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the predefined item groups with k-means, preserving their group IDs."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "groups")
    return grouping.publish_refined_groups(
        inputs.train, ITEM_CORE, load_predefined_groups(inputs).items, output_dir
    ).table("groups")


def group_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each user segment's cohesion by within-cluster sum of squares, the k-means objective."""
    inputs = Inputs(spark, data_dir)
    cohesion = RatingMatrix.of(inputs.train, USER_CORE).cohesion(
        load_predefined_groups(inputs).users
    )
    return cohesion.withColumnRenamed("n_members", "n_users")


def assign_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the predefined item group and user segment to each training rating."""
    inputs = Inputs(spark, data_dir)
    return (
        load_predefined_groups(inputs)
        .assign(inputs.train)
        .select(*RATING_COLUMNS, "item_group", "user_group")
    )


def group_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rated titles in each predefined item group."""
    inputs = Inputs(spark, data_dir)
    return groups.preview_item_groups(inputs.train, inputs.table("item_shelves"))


def group_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean residual per user segment and item group after removing item and user effects."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.compute_group_affinity(
        inputs.train, load_predefined_groups(inputs)
    )


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's ten nearest neighbours by rating similarity."""
    return similarity.find_similar_items(Inputs(spark, data_dir).train)


def predict_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test ratings from item and user effects plus the user's residuals on similar items."""
    inputs = Inputs(spark, data_dir)
    scored = similarity.Similarities.of(inputs.train).score(
        fit_on_train(inputs, Step.ITEM_USER), inputs.test
    )
    return scored.select(*RATING_COLUMNS, "n_neighbours", "b_near", "pred")
