"""Publish cluster assignments and the column index of the rating matrices they are fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starfit.operators.clustering import ClusteringConfig, fit_clusters, refine_clusters
from starfit.operators.cores import CoreSpec
from starfit.operators.lookup import Lookup
from starfit.operators.matrix import RatingMatrix
from starfit.sources.outputs import DraftVersion, VersionedOutput, Version


def write_groups(
    draft: DraftVersion, ratings: DataFrame, config: ClusteringConfig
) -> None:
    """Fit clusters and write them to `draft` as `groups`, with the selected run's sums of squares and `converged` as metadata."""
    clustering = fit_clusters(ratings, config)
    draft.write("groups", clustering.table)
    draft.facts.update(clustering.report)


def publish_groups(
    ratings: DataFrame, config: ClusteringConfig, output_dir: str
) -> Version:
    draft = VersionedOutput(ratings.sparkSession, output_dir).draft()
    write_groups(draft, ratings, config)
    return draft.commit()


def publish_refined_groups(
    ratings: DataFrame, core_spec: CoreSpec, initial_groups: Lookup, output_dir: str
) -> Version:
    """Like `publish_groups`, but start from `initial_groups` and preserve its group IDs."""
    clustering = refine_clusters(ratings, core_spec, initial_groups)
    return VersionedOutput(ratings.sparkSession, output_dir).publish(
        {"groups": clustering.table}, **clustering.report
    )


def publish_matrix_columns(
    ratings: DataFrame, core_spec: CoreSpec, output_dir: str
) -> RatingMatrix:
    """Build the rating matrix for `core_spec` and publish its `columns` table, which is needed to interpret its vectors."""
    matrix = RatingMatrix.of(ratings, core_spec)
    VersionedOutput(ratings.sparkSession, output_dir).publish(
        {"columns": matrix.columns()}
    )
    return matrix
