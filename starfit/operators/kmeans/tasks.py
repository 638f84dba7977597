"""Executor-side part of a k-means iteration, applied to one Arrow batch of vectors at a time.

Labels are not stored between iterations. A task recomputes them by replaying a run's assignment
steps, each a tuple `(centroids, sizes, use_hartigan)`, from the run's initial labels.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from starfit.operators.kmeans.rules import TIE_TOLERANCE, TIE_DECIMALS

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TALLY_SCHEMA = "start int, tally binary"

# Maximum number of values gathered per chunk of the sparse product, so that it fits in the CPU cache.
_VALUES_PER_STEP = 100_000

# Maximum number of vector-centroid dot products that a task holds in memory at once.
_PRODUCTS_PER_SLICE = 10_000_000


def slice_batches(
    batches: Iterable[pa.RecordBatch], n_centroids: int
) -> Iterator[pa.RecordBatch]:
    """Slice the batches to bound memory use, with fewer rows per slice as `n_centroids` grows."""
    n_rows = max(1, _PRODUCTS_PER_SLICE // max(n_centroids, 1))
    return (
        batch.slice(offset, n_rows)
        for batch in batches
        for offset in range(0, len(batch), n_rows)
    )


def compute_cluster_stats(
    batch: pa.RecordBatch, width: int, starts: dict[int, tuple[int, list]]
) -> Iterator[tuple[int, tuple]]:
    """For each run, given as `(k, steps)`, yield its id and `(n_moved, sizes, sums, outlier)` after its last step.

    The outlier is the vector farthest from its centroid, as `(distance, -id, positions, values)`.
    """
    counts, positions, values = _to_sparse_arrays(batch)
    for start, previous_labels, labels, distances in _replay_assignments(
        batch, {start: steps for start, (_, steps) in starts.items()}
    ):
        k, _ = starts[start]
        sums = np.bincount(
            np.repeat(labels * width, counts) + positions, values, k * width
        ).reshape(k, width)
        sizes = np.bincount(labels, minlength=k)
        yield start, (
            np.count_nonzero(previous_labels != labels),
            sizes,
            sums,
            _find_farthest_vector(batch, distances),
        )


def assign_labels(batch: pa.RecordBatch, start: int, steps: list) -> pa.RecordBatch:
    ((_, _, labels, _),) = _replay_assignments(batch, {start: steps})
    return pa.record_batch({"id": batch["id"], "label": labels.astype(np.int32)})


def merge_cluster_stats(parts: Iterable[tuple[int, tuple]]) -> dict[int, tuple]:
    """Merge partial statistics per run, adding the counts and sums and keeping the farthest outlier."""
    totals: dict[int, tuple] = {}
    for start, (*partial_sums, outlier) in parts:
        *running_sums, farthest = totals.get(start, (0, 0, 0, outlier))
        totals[start] = (
            *[acc + x for acc, x in zip(running_sums, partial_sums)],
            max(farthest, outlier),
        )
    return totals


def packed(totals: dict[int, tuple]) -> pa.RecordBatch:
    blobs = pa.array(map(pickle.dumps, totals.values()), pa.binary())
    return pa.record_batch(
        {"start": pa.array(list(totals), pa.int32()), "tally": blobs}
    )


def deserialize_cluster_stats(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, tuple]]:
    for batch in batches:
        yield from zip(
            batch["start"].to_pylist(), map(pickle.loads, batch["tally"].to_pylist())
        )


def _replay_assignments(
    batch: pa.RecordBatch, steps_by_run: dict[int, list]
) -> Iterator[tuple]:
    """Yield each run's id, its labels before and after the last step, and the squared distances to the assigned centroids."""
    centroid_sets = [
        centroids for steps in steps_by_run.values() for centroids, _, _ in steps
    ]
    dot_products = iter(_compute_dot_products(batch, centroid_sets))
    squared_norms = batch["squares"].to_numpy()
    row_indices = np.arange(len(batch))
    initial_labels = (
        batch["starts"].flatten().to_numpy().reshape(len(batch), -1).astype(np.int64)
    )
    for start, steps in steps_by_run.items():
        previous_labels = labels = initial_labels[:, start]
        assigned_distances = np.zeros(len(batch))
        for centroids, sizes, use_hartigan in steps:
            costs = distances = (
                squared_norms
                - 2 * next(dot_products)
                + (centroids * centroids).sum(axis=1)[:, None]
            )
            if use_hartigan:
                costs = distances * (sizes / (sizes + 1))[:, None]
                costs[labels, row_indices] = (
                    distances[labels, row_indices]
                    * (sizes / np.maximum(sizes - 1, 1))[labels]
                )
            costs[sizes == 0] = np.inf
            previous_labels = labels
            labels = (costs <= costs.min(axis=0) + TIE_TOLERANCE).argmax(axis=0)
            assigned_distances = distances[labels, row_indices]
        yield start, previous_labels, labels, assigned_distances


def _compute_dot_products(
    batch: pa.RecordBatch, centroid_sets: list[np.ndarray]
) -> list[np.ndarray]:
    """Compute each centroid set's dot products with the vectors, in time proportional to the non-zero entries.

    Vectors with the same number of non-zero entries are processed together in a batched matrix multiplication.
    """
    if not centroid_sets:
        return []
    counts, positions, values = _to_sparse_arrays(batch)
    centroids_by_position = np.ascontiguousarray(np.concatenate(centroid_sets).T)
    row_offsets = np.cumsum(counts) - counts
    dot_products = np.zeros((len(batch), centroids_by_position.shape[1]))
    for count in np.unique(counts[counts > 0]).tolist():
        matching_rows = np.flatnonzero(counts == count)
        chunk_size = max(
            1, _VALUES_PER_STEP // (count * centroids_by_position.shape[1])
        )
        for offset in range(0, len(matching_rows), chunk_size):
            rows = matching_rows[offset : offset + chunk_size]
            entry_indices = row_offsets[rows, None] + np.arange(count)
            dot_products[rows] = (
                values[entry_indices][:, None, :]
                @ centroids_by_position.take(positions[entry_indices], axis=0)
            )[:, 0]
    end_offsets = np.cumsum([len(centroids) for centroids in centroid_sets])
    return np.split(np.ascontiguousarray(dot_products.T), end_offsets[:-1])


def _to_sparse_arrays(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of non-zero entries per vector, and the flattened positions and values."""
    positions = batch["positions"]
    return (
        positions.value_lengths().to_numpy(),
        positions.flatten().to_numpy(),
        batch["values"].flatten().to_numpy(),
    )


def _find_farthest_vector(batch: pa.RecordBatch, distances: np.ndarray) -> tuple:
    distances = distances.round(TIE_DECIMALS)
    ids = batch["id"].to_numpy()
    farthest_rows = np.flatnonzero(distances == distances.max())
    row = int(farthest_rows[ids[farthest_rows].argmin()])
    sparse_vector = [
        batch[column][row].values.to_numpy() for column in ("positions", "values")
    ]
    return float(distances[row]), -int(ids[row]), *sparse_vector
