"""LSH collision counting within one shard (Huang et al., "Query-Aware Locality-Sensitive Hashing", 2015).

Each random projection orders the vectors in a sorted array. A vector collides with a query in that
array if it falls in a window centred on the query's projection, and is scored exactly once its
collision count reaches a threshold. Windows widen with the search radius (virtual rehashing, with no
index rebuild) until the nearest scored vectors all lie within that radius.

An extra coordinate maps all vectors onto a sphere, which reduces maximum inner product search to
nearest neighbour search (Neyshabur and Srebro, 2015).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Window half-width as a multiple of the radius. Collisions are most informative about distance near this value.
_HALF_WIDTH = 1.4
_LEAST_GROWTH = 1.1
_LEAST_RADIUS = 1e-4
_CALIBRATION_DIRECTIONS = 2000

# Approximate fraction of queries for which the initial radius is too small and must be widened.
_SHARE_REHASHED = 0.2

# Windows cover whole pages of a sorted array, and a page number must fit in one byte.
_PAGES_PER_ARRAY = 255

# Cost of counting one entry during an array scan, relative to one page number comparison.
_COST_OF_WALKING = 16


@dataclass(frozen=True)
class CollisionSearchConfig:
    """Search settings. `recall` is the probability of finding a vector at exactly the radius; it is higher for closer ones.

    Each task indexes one shard of vectors and answers one block of queries. Shards consist of cells,
    which are fitted on a sample of about `sample_components` vector components. The initial radius is
    estimated from `n_probes` vectors of the shard. Both samples are only performance optimisations.
    """

    k: int = 20
    n_projections: int = 128
    recall: float = 0.97
    shard_vectors: int = 8192
    block_queries: int = 8192
    cells_per_shard: int = 16
    sample_components: int = 2**22
    n_probes: int = 32
    seed: int = 0


class CollisionIndex:
    """LSH index of one shard: sorted arrays (`entries`) and each vector's page numbers (`pages`). `ids` must be ascending."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, config: CollisionSearchConfig
    ):
        self.ids = ids
        self.vectors = vectors
        self.k = config.k
        unit_vectors, norms = to_unit_vectors_and_norms(vectors)
        self.scale = norms.max()
        scaled_norms = norms[:, None] / self.scale
        self.points = np.hstack(
            [unit_vectors * scaled_norms, np.sqrt(1 - np.square(scaled_norms))]
        )
        self.directions, self.threshold = _build_projections(
            self.points.shape[1], config
        )

        projected = self.directions @ self.points.T
        order = np.argsort(projected, axis=1)
        self.page_size = math.ceil(len(ids) / _PAGES_PER_ARRAY)
        self.entries = order.astype(np.min_scalar_type(len(ids)))
        self.pages = np.empty(order.shape, np.uint8)
        np.put_along_axis(
            self.pages, order, np.arange(len(ids)) // self.page_size, axis=1
        )

        # Offset and concatenate all page start values, so one binary search call locates a query in every array.
        page_starts = np.take_along_axis(projected, order[:, :: self.page_size], axis=1)
        self.reach = math.sqrt(self.points.shape[1]) + 1
        self.origins = 2 * self.reach * np.arange(config.n_projections)
        self.line = (page_starts + self.origins[:, None]).ravel()
        self.firsts = page_starts.shape[1] * np.arange(config.n_projections)

        probes = unit_vectors[:: math.ceil(len(ids) / config.n_probes)]
        kth_products = np.sort(probes @ self.points[:, :-1].T, axis=1)[
            :, max(len(ids) - 1 - self.k, 0)
        ]
        self.first_radius = _inner_product_to_distance(
            np.quantile(kth_products, _SHARE_REHASHED)
        )

    def nearest(
        self, query: np.ndarray, exclude_id: int, min_score: float = -math.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and inner products of the approximate top k, best first, ignoring scores below `min_score`."""
        unit_query, norm = to_unit_vectors_and_norms(query)
        windows = QueryWindows(self, self.directions[:, :-1] @ unit_query)
        is_unvisited = self.ids != exclude_id
        k = min(self.k, np.count_nonzero(is_unvisited))
        top_indices = np.empty(0, int)
        scores = np.empty(0)
        radius = self.first_radius
        while k and windows.radius < (
            required_radius := _inner_product_to_distance(min_score / norm / self.scale)
        ):
            collisions = windows.widen(min(radius, required_radius))
            candidates = np.flatnonzero((collisions >= self.threshold) & is_unvisited)
            is_unvisited[candidates] = False
            products = np.einsum("ij,j->i", self.vectors[candidates], query)
            top_indices = np.append(top_indices, candidates[products >= min_score])
            scores = np.append(scores, products[products >= min_score])
            order = np.lexsort([top_indices, -scores])[:k]
            top_indices = top_indices[order]
            scores = scores[order]
            min_score = scores[-1] if len(top_indices) == k else min_score
            if min_score > -math.inf:
                radius = math.inf
            else:
                # Collision counts grow no faster than the windows, so this does not overshoot the required radius.
                kth_largest_count = np.partition(collisions.astype(np.int32), -k)[-k]
                radius *= max(self.threshold / (kth_largest_count + 1), _LEAST_GROWTH)
        return self.ids[top_indices], scores


class QueryWindows:
    """A query's search window in each sorted array of an index, centred on its projections (`centres`)."""

    def __init__(self, index: CollisionIndex, centres: np.ndarray):
        self.index = index
        self.centres = centres
        self.radius = 0.0
        self.lows = self.highs = self._pages_within(0)[0]
        self.collisions = np.zeros(len(index.ids), np.min_scalar_type(len(centres)))

    def widen(self, radius: float) -> np.ndarray:
        """Widen the windows to `radius` and return each vector's collision count.

        Counts are updated incrementally by scanning the newly covered pages. When there are many, it is
        faster to compare every vector's page numbers with the window bounds, which gives the same counts.
        """
        lows, highs = self._pages_within(radius)
        n_new_entries = (
            (highs - lows).sum() - (self.highs - self.lows).sum()
        ) * self.index.page_size
        if n_new_entries * _COST_OF_WALKING <= self.index.entries.size:
            self.collisions = (
                self.collisions
                + self._walk(lows, self.lows)
                + self._walk(self.highs, highs)
            )
        else:
            # Pages below a window wrap around to large uint8 values, so one comparison checks both bounds.
            in_window = (
                self.index.pages - lows.astype(np.uint8)[:, None]
                < (highs - lows).astype(np.uint8)[:, None]
            )
            self.collisions = in_window.view(np.uint8).sum(
                axis=0, dtype=np.min_scalar_type(len(lows))
            )
        self.lows, self.highs, self.radius = lows, highs, radius
        return self.collisions

    def _pages_within(self, radius: float) -> np.ndarray:
        index = self.index
        bounds = np.clip(
            self.centres + _HALF_WIDTH * radius * np.array([[-1], [1]]),
            -index.reach,
            index.reach,
        )
        return np.maximum(
            np.searchsorted(index.line, bounds + index.origins)
            - index.firsts
            - [[1], [0]],
            0,
        )

    def _walk(self, start_pages: np.ndarray, end_pages: np.ndarray) -> np.ndarray:
        slices = map(
            slice, *(np.array([start_pages, end_pages]) * self.index.page_size).tolist()
        )
        hits = np.concatenate(
            [
                array[entry_slice]
                for array, entry_slice in zip(self.index.entries, slices)
            ]
        )
        return np.bincount(hits, minlength=len(self.collisions))


def to_unit_vectors_and_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms, rescaling first so that squaring cannot overflow."""
    max_abs = np.abs(vectors).max(axis=-1, keepdims=True)
    norms = np.linalg.norm(vectors / max_abs, axis=-1, keepdims=True) * max_abs
    return vectors / norms, norms[..., 0]


def _inner_product_to_distance(inner_product: float) -> float:
    """Return the Euclidean distance between two unit vectors with the given inner product."""
    return math.sqrt(max(2 - 2 * inner_product, _LEAST_RADIUS**2))


def _build_projections(
    length: int, config: CollisionSearchConfig
) -> tuple[np.ndarray, int]:
    """Return the projection directions and the collision threshold that achieves `recall` at the search radius.

    Directions are drawn in orthogonal blocks, which gives lower count variance than independent draws.
    """
    rng = np.random.default_rng(config.seed)
    block_size = min(length, config.n_projections)
    blocks = np.linalg.qr(
        rng.normal(
            size=(math.ceil(config.n_projections / block_size), length, block_size)
        )
    ).Q
    directions = math.sqrt(length) * np.hstack(blocks).T[: config.n_projections]
    offsets = rng.normal(size=(length, _CALIBRATION_DIRECTIONS))
    collisions = (
        np.abs(directions @ offsets) <= _HALF_WIDTH * np.linalg.norm(offsets, axis=0)
    ).sum(axis=0)
    return directions, max(
        int(np.quantile(collisions, 1 - config.recall, method="lower")), 1
    )
