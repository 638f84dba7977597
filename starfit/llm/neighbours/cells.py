"""Shard vectors by direction and route queries to the shards they need to search.

Each vector is assigned to the cell whose axis gives it the largest projection. The axes are fitted
on a sample, but each cell's bounding cone is computed from all its vectors: the maximum angle to
the axis and the minimum and maximum norm. This bounds any query's inner products within the cell
(Ram and Gray, "Maximum Inner-Product Search Using Cone Trees", 2012). Cells are ordered so that
similar ones are adjacent, then range-partitioned into equal-sized shards. Within a cell, vectors
are distributed by a hash of their id, so identical vectors cannot skew a shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, size, xxhash64
from pyspark.sql.types import StructType

from starfit.functions.measures import to_aliased_columns
from starfit.llm.arrays import sizes_to_offsets, concat_ranges, mix64
from starfit.llm.neighbours.collisions import (
    CollisionSearchConfig,
    to_unit_vectors_and_norms,
)
from starfit.sources.scratch import checkpoint

# Limits on the number of cells. Once they are reached, cells grow and span multiple shards.
_MAX_CELLS = 4096
_SAMPLES_PER_CELL = 16

_CENTRING_PASSES = 2
_ROWS_PER_CHUNK = 1024

# Cones are widened by this angle, which exceeds any floating-point rounding error.
_EPSILON = 1e-6


class CellLayout(NamedTuple):
    """The cells for vectors of one dimension: their bounding cones and their offsets (`bounds`) in cell order."""

    numbers: np.ndarray
    axes: np.ndarray
    angles: np.ndarray
    least_norms: np.ndarray
    greatest_norms: np.ndarray
    bounds: np.ndarray
    first_shard: int
    n_shards: int

    def shards_of(self, cells: np.ndarray, ids: np.ndarray) -> np.ndarray:
        id_hashes = mix64(ids.view(np.uint64)).view(np.int64)
        return self._shards_at(
            self.bounds[cells] + id_hashes % np.diff(self.bounds)[cells]
        )

    def homes(self, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return self.shards_of(np.argmax(queries @ self.axes.T, axis=1), ids)

    def within_reach(
        self, queries: np.ndarray, min_scores: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield, for each query, the shards with a cell whose inner product upper bound reaches its minimum score."""
        unit_vectors, norms = to_unit_vectors_and_norms(queries)
        cosines = np.cos(
            np.maximum(
                np.arccos(np.clip(unit_vectors @ self.axes.T, -1, 1))
                - self.angles
                - _EPSILON,
                0,
            )
        )
        upper_bounds = (
            np.maximum(cosines * self.least_norms, cosines * self.greatest_norms)
            + _EPSILON * self.greatest_norms
        )
        first_shards = self._shards_at(self.bounds[:-1])
        last_shards = self._shards_at(self.bounds[1:] - 1)
        for is_candidate in upper_bounds >= (min_scores / norms)[:, None]:
            yield np.unique(
                concat_ranges(
                    first_shards[is_candidate],
                    (last_shards - first_shards + 1)[is_candidate],
                )
            )

    def _shards_at(self, places: np.ndarray) -> np.ndarray:
        return self.first_shard + places // math.ceil(self.bounds[-1] / self.n_shards)


@dataclass(frozen=True)
class ShardedVectors:
    """`vectors` with a `shard` column, and `lines`, a broadcast of the `CellLayout` for each dimension.

    The layouts hold at most one sixteenth as many vectors as the sample.
    """

    vectors: DataFrame
    lines: Broadcast

    def homes(self, queries: DataFrame) -> DataFrame:
        """Add `home`, the shard that each query would be assigned to as a vector."""

        def assign_home_shards(batch: pa.RecordBatch, layout: CellLayout) -> list:
            return [
                layout.homes(
                    embeddings_to_matrix(batch["embedding"]), batch["vec_id"].to_numpy()
                )
            ]

        return _with_derived_columns(
            queries, self.lines, assign_home_shards, "home bigint"
        )

    def within_reach(self, queries: DataFrame) -> DataFrame:
        """Add `shards`, the shards other than `home` that may contain a score of at least the query's `floor`."""

        def find_candidate_shards(batch: pa.RecordBatch, layout: CellLayout) -> list:
            shards = layout.within_reach(
                embeddings_to_matrix(batch["embedding"]), batch["floor"].to_numpy()
            )
            return [pa.array(shards, pa.list_(pa.int64()))]

        routed = _with_derived_columns(
            queries, self.lines, find_candidate_shards, "shards array<bigint>"
        )
        return routed.withColumn("shards", expr("array_remove(shards, home)"))


def shard_by_direction(
    vectors: DataFrame, search: CollisionSearchConfig
) -> ShardedVectors:
    """Partition `(vec_id, embedding)` rows into shards by direction. Vectors must be valid and ids unique."""

    def assign_cells(batch: pa.RecordBatch, axes: np.ndarray) -> list:
        unit_vectors, norms = to_unit_vectors_and_norms(
            embeddings_to_matrix(batch["embedding"])
        )
        projections = unit_vectors @ axes.T
        return [
            projections.argmax(axis=1),
            np.arccos(np.clip(projections.max(axis=1), -1, 1)),
            norms,
        ]

    def assign_shards(batch: pa.RecordBatch, layout: CellLayout) -> list:
        return [
            layout.shards_of(
                np.searchsorted(layout.numbers, batch["cell"].to_numpy()),
                batch["vec_id"].to_numpy(),
            )
        ]

    broadcast = vectors.sparkSession.sparkContext.broadcast
    aggregations = {
        "lengths": "collect_set(size(embedding))",
        "n_components": "coalesce(sum(size(embedding)), 1)",
    }
    vectors, metrics = checkpoint(vectors, **aggregations)
    axes = _fit_axes(
        vectors,
        metrics["lengths"],
        min(search.sample_components / metrics["n_components"], 1),
        search,
    )
    assigned, _ = checkpoint(
        _with_derived_columns(
            vectors,
            broadcast(axes),
            assign_cells,
            "cell bigint, angle double, norm double",
        )
    )

    aggregations = to_aliased_columns(
        n="count(*)", angle="max(angle)", least="min(norm)", greatest="max(norm)"
    )
    cones = (
        assigned.groupBy(size("embedding").alias("length"), "cell")
        .agg(*aggregations)
        .toArrow()
        .sort_by("cell")
    )
    layouts, first_shard = {}, 0
    for length in sorted(axes):
        _, cells, sizes, *cone_stats = (
            column.to_numpy()
            for column in cones.filter(pc.field("length") == length).columns
        )
        n_shards = math.ceil(sizes.sum() / search.shard_vectors)
        layouts[length] = CellLayout(
            cells,
            axes[length][cells],
            *cone_stats,
            sizes_to_offsets(sizes),
            first_shard,
            n_shards,
        )
        first_shard += n_shards
    layouts = broadcast(layouts)
    return ShardedVectors(
        _with_derived_columns(
            assigned.select("vec_id", "embedding", "cell"),
            layouts,
            assign_shards,
            "shard bigint",
        ),
        layouts,
    )


def embeddings_to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def _fit_axes(
    vectors: DataFrame,
    lengths: list[int],
    fraction: float,
    search: CollisionSearchConfig,
) -> dict[int, np.ndarray]:
    """Fit axes for each vector length on a sampled `fraction`. A length missing from the sample gets a single cell."""
    axes = {length: np.eye(1, length) for length in lengths}
    sample = (
        vectors.where(pmod(xxhash64("vec_id"), lit(2**40)) < fraction * 2**40)
        .toArrow()
        .sort_by("vec_id")
    )
    sample = sample["embedding"].combine_chunks()
    for length in pc.list_value_length(sample).unique().to_pylist():
        unit_vectors, _ = to_unit_vectors_and_norms(
            embeddings_to_matrix(
                sample.filter(pc.equal(pc.list_value_length(sample), length))
            )
        )
        n_target_cells = (
            search.cells_per_shard * len(unit_vectors) / fraction / search.shard_vectors
        )
        n_axes = math.ceil(
            min(n_target_cells, len(unit_vectors) / _SAMPLES_PER_CELL, _MAX_CELLS)
        )
        axes[length] = _select_farthest_first_axes(
            unit_vectors.astype(np.float32), n_axes
        )
    return axes


def _select_farthest_first_axes(unit_vectors: np.ndarray, n_axes: int) -> np.ndarray:
    """Select axes by farthest-first traversal, inserting each new axis next to its nearest existing axis.

    This keeps the maximum cone angle small (Gonzalez, 1985). The axes are then moved to their cell centroids.
    """
    selected = [0]
    nearest = np.zeros(len(unit_vectors), int)
    cosines = unit_vectors @ unit_vectors[0]
    while len(selected) < n_axes and cosines.min() < 1 - _EPSILON:
        farthest = int(cosines.argmin())
        selected.insert(selected.index(nearest[farthest]) + 1, farthest)
        new_cosines = unit_vectors @ unit_vectors[farthest]
        nearest[new_cosines > cosines], cosines = farthest, np.maximum(
            cosines, new_cosines
        )
    axes = unit_vectors[selected].astype(np.float64)
    for _ in range(_CENTRING_PASSES):
        sums = _EPSILON * axes
        for chunk in np.array_split(
            unit_vectors, math.ceil(len(unit_vectors) / _ROWS_PER_CHUNK)
        ):
            np.add.at(sums, np.argmax(chunk @ axes.T, axis=1), chunk)
        axes, _ = to_unit_vectors_and_norms(sums)
    return axes


def _with_derived_columns(
    df: DataFrame, by_length: Broadcast, columns_of: Callable, new_columns_ddl: str
) -> DataFrame:
    """Append the columns that `columns_of` computes from each batch and the `by_length` entry for its vector length.

    Rows whose vector length is not in `by_length` are dropped.
    """
    schema = StructType([*df.schema, *StructType.fromDDL(new_columns_ddl)]).toNullable()
    return df.mapInArrow(
        partial(
            _append_batch_columns,
            by_length=by_length,
            columns_of=columns_of,
            names=schema.names,
        ),
        schema,
    )


def _append_batch_columns(
    batches: Iterator[pa.RecordBatch],
    by_length: Broadcast,
    columns_of: Callable,
    names: list[str],
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[start : start + _ROWS_PER_CHUNK]
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_CHUNK)
    ):
        lengths = pc.list_value_length(chunk["embedding"])
        for length in sorted(by_length.value.keys() & lengths.unique().to_pylist()):
            matching_rows = chunk.filter(pc.equal(lengths, length))
            yield pa.record_batch(
                [
                    *matching_rows.columns,
                    *columns_of(matching_rows, by_length.value[length]),
                ],
                names,
            )
