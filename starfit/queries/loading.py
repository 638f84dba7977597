"""Queries for ingesting raw exports and for creating and auditing holdout splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfit.operators import audit, parsing, splitting
from starfit.plans import ingest, snapshots, updates
from starfit.sources.schemas import USER_ITEM_KEY, RATING_COLUMNS
from starfit.sources.scratch import new_scratch_path
from starfit.sources.tables import Inputs


def ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw catalog into a table with one row per item, quarantining invalid lines."""
    catalog_lines = Inputs(spark, data_dir).table("movie_lines")
    return ingest.ingest_catalog(
        catalog_lines, new_scratch_path(spark, "catalog")
    ).table("catalog")


def build_ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the six-column ratings table from both raw exports."""
    return ingest.build_ratings_table(
        *_load_raw_exports(spark, data_dir), new_scratch_path(spark, "ratings")
    ).table("ratings")


def prepare_dev_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the dev and validation snapshots from both raw exports."""
    return ingest.prepare_dev_validation(
        *_load_raw_exports(spark, data_dir), new_scratch_path(spark, "prepared")
    ).table("snapshots")


def rejected_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed rating line with its rejection reason, so that it can be fixed upstream."""
    return parsing.get_rejected_ratings(Inputs(spark, data_dir).table("rating_lines"))


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated items missing from the catalog, and catalog items with no ratings."""
    rating_lines, catalog_lines = _load_raw_exports(spark, data_dir)
    return parsing.find_catalog_gaps(
        parsing.parse_ratings(rating_lines), parsing.parse_catalog(catalog_lines)
    )


def store_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store the three snapshots, and return each split's size from the stored copy."""
    version = snapshots.store_snapshots(
        Inputs(spark, data_dir), new_scratch_path(spark, "snapshots")
    )
    return audit.split_sizes(version.table("snapshots"))


def nested_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all ratings, re-split them into train, test and validation, and store the result."""
    all_ratings = Inputs(spark, data_dir).snapshots.drop("split")
    return snapshots.split_and_store(
        all_ratings, new_scratch_path(spark, "split")
    ).table("snapshots")


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dev ratings with a deterministic 10% sample of each rating stratum flagged as `held_out`."""
    dev = Inputs(spark, data_dir).dev.select(*RATING_COLUMNS)
    return splitting.sample_stratified_holdout(dev).withColumnRenamed(
        "drawn", "held_out"
    )


def covered_test_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test ratings whose user and item both occur in train. Every test RMSE uses these rows."""
    inputs = Inputs(spark, data_dir)
    return splitting.filter_covered(inputs.test, inputs.train)


def uncovered_test_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cold-start test ratings excluded from RMSE, and whether the user, item or both are unseen."""
    inputs = Inputs(spark, data_dir)
    return splitting.filter_cold_start(inputs.test, inputs.train)


def coverage_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test after moving test rows with an unseen user or item to train."""
    inputs = Inputs(spark, data_dir)
    return splitting.move_cold_start_to_train(inputs.train, inputs.test)


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cold-start and leaked rows in each holdout, relative to its training data."""
    return audit.audit_holdouts(Inputs(spark, data_dir).snapshots)


def repeated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-item pairs rated more than once across the snapshots."""
    return audit.find_duplicate_pairs(Inputs(spark, data_dir).snapshots)


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the deduplicated training ratings, and return each pair with its merge `outcome`."""
    inputs = Inputs(spark, data_dir)
    folder = new_scratch_path(spark, "current")
    table = updates.store_current_ratings(inputs.train, folder)
    outcomes = (
        updates.merge_feed(inputs.table("rating_feed"), folder)
        .table("changes")
        .select(*USER_ITEM_KEY, "outcome")
    )
    return (
        table.read().join(outcomes, USER_ITEM_KEY, "left").fillna({"outcome": "kept"})
    )


def _load_raw_exports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.table("rating_lines"), inputs.table("movie_lines")
