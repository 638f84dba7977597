"""K-means clustering of items and users by rating similarity."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from starfit.functions.measures import double_literal, rmse
from starfit.operators.cores import ITEM_CORE, USER_CORE, CoreSpec
from starfit.operators.effects import DEFAULT_LAM, Step, fit_effects_model
from starfit.operators.groups import DEFAULT_GROUP_ID, GroupAssignments
from starfit.operators.kmeans import fit_kmeans
from starfit.operators.kmeans.rules import Clustering, IterationSettings
from starfit.operators.lookup import Lookup, join_lookups
from starfit.operators.matrix import RatingMatrix
from starfit.operators.running import with_row_number
from starfit.operators.search import select_best_penalty
from starfit.session import run_concurrently
from starfit.sources.scratch import checkpoint
from starfit.sources.tables import union_all

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ClusteringConfig:
    """Settings for one clustering. `tolerance` is the fraction of members that may still be reassignable at convergence."""

    core: CoreSpec
    seed: int
    max_iterations: int
    k: int = 10
    n_starts: int = 10
    tolerance: float = 0.005
    hartigan_iterations: int = 8


# Default seeds and iteration limits for item and user clustering.
ITEM_CLUSTERING = ClusteringConfig(ITEM_CORE, seed=4334, max_iterations=100)
USER_CLUSTERING = ClusteringConfig(USER_CORE, seed=4217, max_iterations=1000)


@dataclass(frozen=True)
class ClusteringResult:
    """A `table` of cluster assignments and a `report` of the sums of squares and convergence status."""

    table: DataFrame
    report: dict[str, Any]


def fit_clusters(ratings: DataFrame, config: ClusteringConfig) -> ClusteringResult:
    """Assign each member of `config.core` to a cluster from 1 to k, in the `item_group` or `user_group` column."""
    return fit_clusters_for_ks(ratings, config, [config.k])[config.k]


def fit_clusters_for_ks(
    ratings: DataFrame, config: ClusteringConfig, ks: Sequence[int]
) -> dict[int, ClusteringResult]:
    """Run `fit_clusters` for several values of k in shared passes. Each restart initialises labels from a seeded hash."""
    if not all(1 <= k < DEFAULT_GROUP_ID for k in ks):
        raise ValueError(
            f"k must be from 1 to {DEFAULT_GROUP_ID - 1}, since group {DEFAULT_GROUP_ID} holds the ungrouped"
        )
    member = config.core.member
    matrix = RatingMatrix.of(ratings, config.core)
    restarts = list(product(ks, range(config.n_starts)))
    initial_labels = ", ".join(
        f"CAST(pmod(xxhash64({config.seed}L, {restart}, id), {k}) AS int)"
        for k, restart in restarts
    )
    vectors = matrix.sparse_vectors().selectExpr(
        "*", f"array({initial_labels}) AS starts"
    )
    settings = IterationSettings(
        config.max_iterations, config.tolerance, config.hartigan_iterations, refill=True
    )
    columns = f"id AS {member}_id", f"label + 1 AS {member}_group"
    return {
        k: ClusteringResult(
            clustering.labels().selectExpr(*columns),
            _build_clustering_report(member, clustering),
        )
        for k, clustering in fit_kmeans(
            vectors,
            matrix.n_columns,
            matrix.n_cells,
            [k for k, _ in restarts],
            settings,
        ).items()
    }


def refine_clusters(
    ratings: DataFrame, core: CoreSpec, assignments: Lookup, max_iterations: int = 100
) -> ClusteringResult:
    """Warm-start k-means from `assignments` and iterate until no member is reassigned, preserving group IDs.

    The result table has each core member's `start_group` and its final group.
    """
    member_col, (group_col,) = core.member_id, assignments.values
    matrix = RatingMatrix.of(ratings, core)
    vectors = join_lookups(
        matrix.sparse_vectors().withColumn(member_col, col("id")),
        assignments,
        skewed=False,
    )
    vectors, metrics = checkpoint(vectors)
    initial_df = vectors.selectExpr(member_col, f"{group_col} AS start_group")
    if not metrics["n_rows"]:
        return ClusteringResult(
            initial_df.withColumn(group_col, col("start_group")),
            {"iterations": 0, "converged": True},
        )

    indexed_groups = with_row_number(
        vectors.select(group_col).distinct(), "label", [group_col]
    )
    labels = Lookup(
        indexed_groups.withColumn("label", col("label").cast("int")),
        [group_col],
        ["label"],
    )
    k = labels.n_rows
    vectors = join_lookups(vectors, labels).withColumn("starts", array("label"))
    clustering = fit_kmeans(
        vectors,
        matrix.n_columns,
        matrix.n_cells,
        [k],
        IterationSettings(max_iterations),
    )[k]
    final_df = join_lookups(
        clustering.labels().withColumnRenamed("id", member_col),
        Lookup(labels.table, ["label"], [group_col], n_rows=k),
    )
    return ClusteringResult(
        initial_df.join(final_df.drop("label"), member_col),
        _build_clustering_report(core.member, clustering),
    )


def compare_group_counts(
    train: DataFrame,
    test: DataFrame,
    ks: Sequence[int] = (5, 10, 15, 20),
    config: ClusteringConfig = ITEM_CLUSTERING,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Return the item groups for each k, with the item group model's `test_rmse` and an `is_best` flag."""
    clusterings = fit_clusters_for_ks(train, config, ks)

    def evaluate_k(k: int) -> tuple[DataFrame, float | None]:
        groups = GroupAssignments.of(items=clusterings[k].table)
        scored = fit_effects_model(train, Step.ITEM_GROUP, lam, groups).score(test)
        return (
            groups.items.table,
            scored.where("pred IS NOT NULL").agg(rmse()).first()[0],
        )

    results = dict(
        zip(
            ks,
            run_concurrently(train.sparkSession, [partial(evaluate_k, k) for k in ks]),
        )
    )
    best_k, _ = select_best_penalty(
        {k: test_rmse for k, (_, test_rmse) in results.items()}
    ) or (None, None)
    return union_all(
        table.selectExpr(
            f"{k} AS k",
            "*",
            f"{double_literal(test_rmse)} AS test_rmse",
            f"{k == best_k} AS is_best",
        )
        for k, (table, test_rmse) in results.items()
    )


def _build_clustering_report(member: str, clustering: Clustering) -> dict[str, Any]:
    report = {
        name: value for name, value in vars(clustering).items() if name != "labels"
    }
    log.log(
        logging.INFO if clustering.converged else logging.WARNING,
        "%s groups: %s",
        member,
        report,
    )
    return report
