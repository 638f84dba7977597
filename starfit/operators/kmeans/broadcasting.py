"""K-means with broadcast centroids, where multiple runs share each pass over the vectors.

Each iteration is one Spark job: every task labels its vectors and computes partial sums per cluster,
and a tree aggregation of small shuffles merges them into the next centroids. The vectors are never
shuffled or collected. Broadcast and collected data scales with the centroids, not the number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from starfit.operators.kmeans import tasks
from starfit.operators.kmeans.rules import Clustering, IterationSettings, VectorTable

# Maximum number of partial aggregates that one task, or the driver, has to merge.
FAN_IN = 16

# Partial aggregates up to this total size are collected unmerged, as a shuffle would cost more than it saves.
MAX_UNMERGED_BYTES = 2**20


@dataclass
class _RunState:
    number: int
    k: int
    moves: list[tuple] = field(default_factory=list)
    iterations: int = 0
    refilled: bool = False
    converged: bool = False
    n_unsettled: int | None = None
    finished: bool = False
    explained: float = 0.0
    between_ss: float = 0.0

    @property
    def n_centres(self) -> int:
        return self.k * len(self.moves)

    def advance(self, tally: tuple, settings: IterationSettings) -> None:
        """Process the latest cluster statistics, then either finish the run or append the next assignment step."""
        n_moved, sizes, sums, (distance, _, positions, values) = tally
        is_lloyd_step = self.iterations > settings.hartigan_iterations
        needs_refill = settings.refill and distance > 0 and not sizes.all()
        if (
            is_lloyd_step
            and not (needs_refill or self.refilled)
            and n_moved <= settings.tolerance * sizes.sum()
        ):
            # n_moved shows that the labels before this step were stable, so keep those and discard the step.
            self.moves.pop()
            self.converged = self.finished = True
            self.n_unsettled = int(n_moved)
            return

        centroids = sums / np.maximum(sizes, 1)[:, None]
        self.explained = float((centroids * sums).sum())
        self.between_ss = self.explained - float(
            (sums.sum(axis=0) ** 2).sum() / sizes.sum()
        )
        if self.iterations == settings.max_iterations:
            self.finished = True
            return
        self.refilled = needs_refill
        if needs_refill:
            empty_cluster = sizes.argmin()
            sizes[empty_cluster], centroids[empty_cluster, positions] = 1, values
        if is_lloyd_step:
            # Nearest-centroid assignment does not depend on previous labels, so earlier steps can be dropped.
            del self.moves[:-1]
        self.moves.append(
            (centroids, sizes, self.iterations < settings.hartigan_iterations)
        )
        self.iterations += 1


def run_kmeans(
    vectors: VectorTable,
    ks: Sequence[int],
    settings: IterationSettings,
    runs_per_pass: int,
) -> list[Clustering]:
    starts = [_RunState(run_id, k) for run_id, k in enumerate(ks)]
    # Caching only avoids re-reading the checkpoint; a lost executor's partitions are recovered from it.
    vectors.table.persist()
    try:
        while active_starts := [start for start in starts if not start.finished][
            :runs_per_pass
        ]:
            stats_by_run = _collect_cluster_stats(vectors, active_starts)
            for start in active_starts:
                start.advance(stats_by_run[start.number], settings)
    finally:
        vectors.table.unpersist()
    return [_build_clustering(vectors, start) for start in starts]


def _collect_cluster_stats(
    vectors: VectorTable, starts: list[_RunState]
) -> dict[int, tuple]:
    broadcast_state = vectors.table.sparkSession.sparkContext.broadcast(
        {s.number: (s.k, s.moves) for s in starts}
    )
    width = vectors.width
    n_partials = vectors.n_tasks
    n_centroids = sum(start.n_centres for start in starts)
    bytes_per_partial = 8 * width * sum(start.k for start in starts)
    max_collected_partials = max(
        1, min(FAN_IN, MAX_UNMERGED_BYTES // bytes_per_partial)
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = tasks.slice_batches(batches, n_centroids)
        batch_stats = (
            stats
            for batch in batches
            for stats in tasks.compute_cluster_stats(
                batch, width, broadcast_state.value
            )
        )
        yield tasks.packed(tasks.merge_cluster_stats(batch_stats))

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield tasks.packed(
            tasks.merge_cluster_stats(tasks.deserialize_cluster_stats(batches))
        )

    try:
        partials_df = vectors.table.mapInArrow(aggregate_partition, tasks.TALLY_SCHEMA)
        while n_partials > max_collected_partials:
            n_partials = math.ceil(n_partials / FAN_IN)
            partials_df = partials_df.withColumn(
                "part", spark_partition_id() % n_partials
            )
            n_merge_tasks = max(n_partials, min(len(starts), vectors.n_tasks), 2)
            partials_df = partials_df.repartition(
                n_merge_tasks, "start", "part"
            ).mapInArrow(merge_partials, tasks.TALLY_SCHEMA)
        return tasks.merge_cluster_stats(
            tasks.deserialize_cluster_stats(partials_df.toArrow().to_batches())
        )
    finally:
        broadcast_state.destroy()


def _build_clustering(vectors: VectorTable, start: _RunState) -> Clustering:
    run_id = start.number
    steps = start.moves
    n_centroids = start.n_centres

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            tasks.assign_labels(batch, run_id, steps)
            for batch in tasks.slice_batches(batches, n_centroids)
        )

    return Clustering(
        lambda: vectors.table.mapInArrow(label_partition, "id bigint, label int"),
        max(vectors.squares - start.explained, 0.0),
        start.between_ss,
        start.iterations,
        start.converged,
        start.n_unsettled,
    )
