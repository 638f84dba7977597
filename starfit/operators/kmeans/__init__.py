"""Distributed multi-start k-means on sparse vectors.

MLlib's KMeans is not used because it has no restarts, cannot be initialised from given assignments
in Python, and produces different clusters when the same data is partitioned differently.

The first iterations may use Hartigan's method, which compares a vector to its own cluster's centroid
computed without that vector. In sparse data each vector influences its own centroid so strongly that
nearest-centroid assignment alone barely changes the initial labels (Telgarsky and Vattani,
"Hartigan's Method: k-means Clustering without Voronoi", 2010). The remaining iterations use Lloyd's algorithm.

Two implementations run the same iterations: `broadcasting` when the centroids are small enough to
broadcast, and `joining` when the vectors have too many dimensions for that.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from starfit.operators.kmeans import broadcasting, joining
from starfit.operators.kmeans.rules import (
    TIE_TOLERANCE,
    Clustering,
    IterationSettings,
    VectorTable,
)
from starfit.operators.lookup import broadcast_limit
from starfit.session import run_concurrently
from starfit.sources.scratch import checkpoint

# Every task returns a full set of cluster sums, so it needs this many non-zero entries to justify the overhead.
_MIN_CELLS_PER_TASK = 30_000
_MAX_CELLS_PER_TASK = 4_000_000


def fit_kmeans(
    df: DataFrame,
    width: int,
    n_nonzeros: int,
    ks: Sequence[int],
    settings: IterationSettings,
) -> dict[int, Clustering]:
    """For each cluster count in `ks`, return the run with the lowest within-cluster sum of squares.

    `df` has an `id`, the `positions` (below `width`) and `values` of each vector's non-zero entries,
    about `n_nonzeros` in total, and `starts`, an array with the vector's initial label for each run.
    Run `s` has `ks[s]` clusters.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        2,
        min(n_cores, n_nonzeros // _MIN_CELLS_PER_TASK),
        n_nonzeros // _MAX_CELLS_PER_TASK,
    )
    squared_norm_sql = (
        "aggregate(values, 0D, (so_far, value) -> so_far + value * value) AS squares"
    )
    df = df.repartition(n_tasks, "id").selectExpr(
        "id", "positions", "values", "starts", squared_norm_sql
    )
    df, metrics = checkpoint(df, squares="sum(squares)")
    if metrics["n_rows"] < max(ks):
        raise ValueError(f"cannot make {max(ks)} groups of {metrics['n_rows']} vectors")

    vectors = VectorTable(df, width, n_tasks, metrics["squares"])
    bytes_per_run = 8 * width * max(ks) * (settings.hartigan_iterations + 2)
    runs_per_pass = broadcast_limit(df.sparkSession) // bytes_per_run
    if runs_per_pass:
        results = broadcasting.run_kmeans(vectors, ks, settings, runs_per_pass)
    else:
        runs = [
            partial(joining.run, vectors, start, k, settings)
            for start, k in enumerate(ks)
        ]
        results = run_concurrently(df.sparkSession, runs)

    best_by_k: dict[int, Clustering] = {}
    for k, result in zip(ks, results):
        if (
            k not in best_by_k
            or result.within_ss
            < best_by_k[k].within_ss - TIE_TOLERANCE * vectors.squares
        ):
            best_by_k[k] = result
    return best_by_k
