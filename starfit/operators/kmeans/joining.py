"""Join-based k-means for high-dimensional vectors whose centroids are too large to broadcast.

Centroids are stored as a table with one row per position and one value per cluster. Each iteration joins
the non-zero entries to their labels to compute the centroids, then to the centroids to reassign labels.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starfit.functions.measures import double_literal
from starfit.operators.kmeans.rules import (
    TIE_TOLERANCE,
    TIE_DECIMALS,
    Clustering,
    IterationSettings,
    VectorTable,
)
from starfit.operators.lookup import Lookup, join_lookups
from starfit.sources.scratch import checkpoint


def run(
    vectors: VectorTable, start: int, k: int, schedule: IterationSettings
) -> Clustering:
    entries_df = vectors.table.selectExpr(
        "id", "squares", "inline(arrays_zip(positions, values)) AS (position, value)"
    )
    initial_labels_df = vectors.table.selectExpr(
        "id", f"starts[{start}] AS label", "false AS moved", "0D AS distance"
    )
    labels, stats = _summarize_labels(initial_labels_df, k)

    def needs_refill(stats: dict[str, Any]) -> bool:
        return schedule.refill and stats["distance"] > 0 and 0 in stats["sizes"]

    iterations, converged = 0, False
    while not converged:
        sizes = list(stats["sizes"])
        cluster_predicates = [f"label = {cluster}" for cluster in range(k)]
        if needs_refill(stats):
            cluster_predicates[sizes.index(0)] = f"id = {stats['outlier']}L"
            sizes[sizes.index(0)] = 1
        labelled_df = join_lookups(entries_df, labels)
        centroids, squared_norms, total_squared_norm = _compute_centroids(
            labelled_df, cluster_predicates, sizes
        )
        explained_ss = sum(
            size * squared_norm
            for size, squared_norm in zip(stats["sizes"], squared_norms)
        )
        if iterations == schedule.max_iterations:
            break
        use_hartigan = iterations < schedule.hartigan_iterations
        next_labels, next_stats = _summarize_labels(
            _reassign_labels(
                join_lookups(labelled_df, centroids), sizes, squared_norms, use_hartigan
            ),
            k,
        )
        iterations += 1
        within_tolerance = next_stats["n_moved"] <= schedule.tolerance * labels.n_rows
        converged = within_tolerance and not (
            use_hartigan or needs_refill(stats) or needs_refill(next_stats)
        )
        if not converged:
            labels, stats = next_labels, next_stats
    return Clustering(
        lambda: labels.table.select("id", "label"),
        max(vectors.squares - explained_ss, 0.0),
        explained_ss - total_squared_norm / labels.n_rows,
        iterations,
        converged,
        next_stats["n_moved"] if converged else None,
    )


def _summarize_labels(labels_df: DataFrame, k: int) -> tuple[Lookup, dict[str, Any]]:
    checkpointed_df, stats = checkpoint(
        labels_df,
        sizes=_array_sql(
            f"count(IF(label = {cluster}, 1, NULL))" for cluster in range(k)
        ),
        n_moved="count(IF(moved, 1, NULL))",
        distance=f"max(round(distance, {TIE_DECIMALS}))",
        outlier=f"min_by(id, struct(-round(distance, {TIE_DECIMALS}), id))",
    )
    return Lookup(checkpointed_df, ["id"], ["label"], n_rows=stats["n_rows"]), stats


def _compute_centroids(
    labelled_df: DataFrame, cluster_predicates: list[str], sizes: list[int]
) -> tuple[Lookup, list[float], float]:
    """Return the centroids, their squared norms, and the squared norm of the sum of all vectors."""
    centroid_sql = _array_sql(
        f"sum(IF({predicate}, value, 0)) / {max(size, 1)}"
        for predicate, size in zip(cluster_predicates, sizes)
    )
    centroids_df, metrics = checkpoint(
        labelled_df.groupBy("position").agg(
            expr(f"{centroid_sql} AS centre"), expr("sum(value) AS total")
        ),
        lengths=_array_sql(
            f"sum(centre[{cluster}] * centre[{cluster}])"
            for cluster in range(len(sizes))
        ),
        total_length="sum(total * total)",
    )
    centroids = Lookup(centroids_df, ["position"], ["centre"], n_rows=metrics["n_rows"])
    return centroids, metrics["lengths"], metrics["total_length"]


def _reassign_labels(
    entries_df: DataFrame, sizes: list[int], lengths: list[float], use_hartigan: bool
) -> DataFrame:
    def build_cost_sql(cluster: int, size: int) -> str:
        if size == 0:
            return "CAST(NULL AS double)"
        member_weight, non_member_weight = (
            (size / max(size - 1, 1), size / (size + 1)) if use_hartigan else (1, 1)
        )
        return f"distances[{cluster}] * IF(label = {cluster}, {double_literal(member_weight)}, {double_literal(non_member_weight)})"

    distances_sql = _array_sql(
        f"squares - 2 * sum(value * centre[{i}]) + {double_literal(squared_norm)}"
        for i, squared_norm in enumerate(lengths)
    )
    argmin_sql = f"array_position(transform(costs, cost -> cost <= array_min(costs) + {double_literal(TIE_TOLERANCE)}), true) - 1"
    return (
        entries_df.groupBy("id", "label", "squares")
        .agg(expr(f"{distances_sql} AS distances"))
        .selectExpr(
            "*",
            f"{_array_sql(build_cost_sql(*cluster) for cluster in enumerate(sizes))} AS costs",
        )
        .selectExpr("*", f"CAST({argmin_sql} AS int) AS chosen")
        .selectExpr(
            "id",
            "chosen AS label",
            "chosen != label AS moved",
            "distances[chosen] AS distance",
        )
    )


def _array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"
