"""Executor-side operations on a tile: the item pairs between two blocks of `size` items, held as one dense array.

A user block is a sparse vector of one user's values in one item block, indexed by `places`. Tiles are
shuffled in chunks, each a row with some of the non-empty `entries`, which are flat indices `row * size + column`.
Partial tiles are numerous, so their entries are delta-encoded, which compresses better.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE = "first bigint, second bigint, entries array<int>, n_common array<bigint>, similarity array<double>"
VOTES = "user_id bigint, item_id bigint, n bigint, weight double, total double"

# Norms and similarities up to this tolerance count as zero, and similarities are compared at this precision.
NEGLIGIBLE = 1e-9

ENTRIES_PER_PIECE = 65_536


@dataclass(frozen=True)
class Tiling:
    size: int
    min_common: int

    def multiply(
        self, key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a partial `TILE` of the products of `left` and `right` user blocks, for the upper triangle only.

        The first row holds only the `scales` of both blocks, which center and normalize the item vectors.
        Diagonal tiles have no `right` block: each element is paired with the later elements of its own block.
        """
        sums = np.zeros(self.size**2)
        counts = np.zeros(self.size**2, np.int64)
        right_col = "left" if key[0] == key[1] else "right"
        first_batch = next(batches)
        scales = first_batch["scales"][0]
        for batch in chain([first_batch[1:]], batches):
            left_values, right_values = (
                _normalize_values(batch[side], scale)
                for side, scale in zip(("left", right_col), scales)
            )
            for left_idx, right_idx, entries in self._walk(batch, right_col):
                np.add.at(
                    sums, entries, left_values[left_idx] * right_values[right_idx]
                )
                np.add.at(counts, entries, 1)
        yield from _pieces(
            *key[:2], np.flatnonzero(counts), counts, sums, as_steps=True
        )

    def add_up(
        self, key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sum the partial tiles and yield the candidate pairs as a `TILE` for each direction."""
        sums = np.zeros(self.size**2)
        counts = np.zeros(self.size**2, np.int64)
        for batch in batches:
            for chunk in zip(*batch.columns[2:]):
                deltas, n_common, similarity = (
                    array.values.to_numpy() for array in chunk
                )
                entries = deltas.cumsum()
                sums[entries] += similarity
                counts[entries] += n_common
        sums = sums.reshape(self.size, -1)
        counts = counts.reshape(self.size, -1)
        off_diagonal_tiles = [(key, counts, sums), (key[::-1], counts.T, sums.T)]
        for blocks, n, total in (
            [(key, counts + counts.T, sums + sums.T)]
            if key[0] == key[1]
            else off_diagonal_tiles
        ):
            if len(
                candidates := np.flatnonzero(
                    (n >= self.min_common) & (total > NEGLIGIBLE)
                )
            ):
                yield from _pieces(*blocks, candidates, n.ravel(), total.ravel())

    def vote(
        self, _key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield similarity-weighted sums of the `right` residuals per `left` item as `VOTES`. Tile rows must come first."""
        weights = np.zeros(self.size**2)
        for batch in batches:
            n_chunks = batch["user_id"].null_count
            tile, user_blocks = batch[:n_chunks], batch[n_chunks:]
            weights[tile["entries"].flatten().to_numpy()] = (
                tile["similarity"].flatten().to_numpy()
            )
            items, residuals = (
                _flatten_field(user_blocks[side], "values")
                for side in ("left", "right")
            )
            n = np.zeros(len(items), np.int64)
            weight = np.zeros(len(items))
            total = np.zeros(len(items))
            for left_idx, right_idx, entries in self._walk(user_blocks, "right"):
                similarity = weights[entries]
                n[left_idx] += similarity > 0
                weight[left_idx] += similarity
                total[left_idx] += similarity * residuals[right_idx]
            users = (
                user_blocks["user_id"]
                .to_numpy()
                .repeat(_get_block_lengths(user_blocks["left"]))
            )
            partial_sums = pa.record_batch(
                {
                    "user_id": users,
                    "item_id": items,
                    "n": n,
                    "weight": weight,
                    "total": total,
                }
            )
            yield partial_sums.filter(n > 0)

    def _walk(
        self, batch: pa.RecordBatch, right_col: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pair each user's `left` and `right_col` elements in vectorized steps, yielding both indices and the tile entries."""
        row_offsets, columns = (
            _flatten_field(batch[side], "places").astype(np.intp)
            for side in ("left", right_col)
        )
        row_offsets *= self.size
        n_left = _get_block_lengths(batch["left"])
        n_right = _get_block_lengths(batch[right_col])
        left_idx = np.arange(len(row_offsets))
        ends = n_right.cumsum().repeat(n_left)
        right_idx = (
            left_idx + 1 if right_col == "left" else ends - n_right.repeat(n_left)
        )
        while (in_bounds := right_idx < ends).any():
            left_idx = left_idx[in_bounds]
            right_idx = right_idx[in_bounds]
            ends = ends[in_bounds]
            yield left_idx, right_idx, row_offsets[left_idx] + columns[right_idx]
            right_idx = right_idx + 1


def as_grouped_map_function(method: Callable) -> Callable:
    """Wrap a `Tiling` method in the plain function that `applyInArrow` needs to stream a group batch by batch."""

    def apply(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return method(key, batches)

    return apply


def _flatten_field(user_blocks: pa.StructArray, name: str) -> np.ndarray:
    return user_blocks.field(name).flatten().to_numpy()


def _normalize_values(
    user_blocks: pa.StructArray, scale: pa.StructScalar
) -> np.ndarray:
    indices = _flatten_field(user_blocks, "places")
    item_mean, norm = (
        scale[name].values.to_numpy()[indices] for name in ("item_mean", "length")
    )
    return (_flatten_field(user_blocks, "values") - item_mean) / norm


def _get_block_lengths(user_blocks: pa.StructArray) -> np.ndarray:
    return user_blocks.field("places").value_lengths().to_numpy()


def _pieces(
    first: pa.Scalar,
    second: pa.Scalar,
    indices: np.ndarray,
    n: np.ndarray,
    total: np.ndarray,
    as_steps: bool = False,
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(indices), ENTRIES_PER_PIECE):
        chunk = indices[start : start + ENTRIES_PER_PIECE].astype(np.int32)
        entries = np.ediff1d(chunk, to_begin=chunk[0]) if as_steps else chunk
        row = {
            "first": first,
            "second": second,
            "entries": entries,
            "n_common": n[chunk],
            "similarity": total[chunk],
        }
        yield pa.record_batch({name: [value] for name, value in row.items()})
