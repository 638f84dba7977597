"""Vantage-point trees over fingerprints (Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search", 1993).

Each split partitions a node's *residents* (the points assigned to it) by Hamming distance from a
vantage point. By the triangle inequality, that distance differs by at most `reach` for two
fingerprints within `reach` of each other. A fingerprint is therefore replicated across a split, as a
*visitor* (a query-only point), only if it lies that close to the boundary. Residents are replicated
only from the inner to the outer child, so each pair is compared in at most one leaf.

The root is node 1, and node `n` has the inner child `2n` and the outer child `2n + 1`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from starfit.llm.simhash.fingerprints import N_BITS

_MAX_LEAF_SIZE = 96
_N_VANTAGE_CANDIDATES = 3
_QUERIES_PER_CHUNK = 4096

# Weight of the imbalance penalty. Among splits that prune about equally, an even one keeps the tree shallow.
_BALANCE_FACTOR = 0.1


class HammingMetric(NamedTuple):
    """Hamming distance over the bit range `[low, high)`, with search radius `reach`."""

    low: int
    high: int
    reach: int

    def distances(self, points: np.ndarray, vantage: int | np.ndarray) -> np.ndarray:
        return np.bitwise_count(
            (points ^ vantage).view(np.uint64) & (2**self.high - 2**self.low)
        ).astype(np.int16)


class VantageSplit(NamedTuple):
    """A tree split that sends fingerprints at most `limit` from the `vantage` point to the inner child."""

    vantage: int
    limit: int
    metric: HammingMetric


def find_best_split(
    points: np.ndarray, metrics: Sequence[HammingMetric]
) -> VantageSplit:
    """Return the candidate split that leaves the fewest pairs to compare. Requires at least two distinct `points`."""
    vantages = points[
        np.arange(_N_VANTAGE_CANDIDATES) * len(points) // _N_VANTAGE_CANDIDATES
    ]
    limits, scored_splits = np.arange(N_BITS + 1), []
    for metric in metrics:
        counts = [
            np.bincount(row, minlength=len(limits))
            for row in metric.distances(points, vantages[:, None])
        ]
        cdf = np.cumsum(counts, axis=1) / len(points)
        inner_query_rate = cdf[:, np.minimum(limits + metric.reach, N_BITS)]
        outer_query_rate = 1 - cdf[:, np.maximum(limits - metric.reach, 0)] * (
            limits >= metric.reach
        )
        costs = (
            cdf * inner_query_rate
            + (1 - cdf) * outer_query_rate
            + _BALANCE_FACTOR * np.abs(cdf - 0.5)
        )
        costs[(cdf == 0) | (cdf == 1)] = np.inf
        candidate, limit = divmod(int(costs.argmin()), len(limits))
        scored_splits.append(
            (
                costs[candidate, limit],
                VantageSplit(int(vantages[candidate]), limit, metric),
            )
        )
    return min(scored_splits)[1]


def partition_into_leaves(
    points: np.ndarray,
    is_resident: np.ndarray,
    get_split: Callable[[int, np.ndarray], VantageSplit | None],
    mutual: bool = True,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each leaf's node id, with the indices into `points` of its residents and of its visitors.

    `get_split` takes a node id and its residents and returns the node's split, or None for a leaf. If
    `mutual` is false, residents are not replicated for comparison with each other.
    """
    stack = [(1, np.flatnonzero(is_resident), np.flatnonzero(~is_resident))]
    while stack:
        node, residents, visitors = stack.pop()
        split = get_split(node, points[residents])
        if split is None:
            yield node, residents, visitors
            continue
        radius = split.metric.reach
        resident_margin, visitor_margin = (
            split.metric.distances(points[rows], split.vantage) - split.limit
            for rows in (residents, visitors)
        )
        replicated = residents[
            (resident_margin <= 0) & (resident_margin > -radius) & mutual
        ]
        stack.append(
            (
                2 * node,
                residents[resident_margin <= 0],
                visitors[visitor_margin <= radius],
            )
        )
        stack.append(
            (
                2 * node + 1,
                residents[resident_margin > 0],
                np.append(visitors[visitor_margin > -radius], replicated),
            )
        )


def find_close_pairs(
    points: np.ndarray,
    is_resident: np.ndarray,
    metrics: Sequence[HammingMetric],
    max_distance: int,
    mutual: bool = True,
) -> Iterator[np.ndarray]:
    """Yield index pairs within `max_distance` that include at least one resident, in chunks of shape `(2, n)`."""

    def get_split(_node: int, residents: np.ndarray) -> VantageSplit | None:
        return (
            find_best_split(residents, metrics)
            if len(residents) > _MAX_LEAF_SIZE
            else None
        )

    for _, residents, visitors in partition_into_leaves(
        points, is_resident, get_split, mutual
    ):
        queries = np.append(visitors, residents) if mutual else visitors
        for offset in range(0, len(queries), _QUERIES_PER_CHUNK):
            query_chunk = queries[offset : offset + _QUERIES_PER_CHUNK]
            is_close = (
                np.bitwise_count(
                    (points[query_chunk, None] ^ points[residents]).view(np.uint64)
                )
                <= max_distance
            )
            rows, columns = np.divmod(np.flatnonzero(is_close), max(len(residents), 1))
            pairs = np.array([query_chunk[rows], residents[columns]])
            yield pairs[:, pairs[0] != pairs[1]]
