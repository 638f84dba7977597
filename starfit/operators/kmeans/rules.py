"""Input, settings and result types shared by both k-means implementations."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Squared distances within this tolerance are tied. Ties go to the lowest label, so rounding never reassigns a vector.
TIE_DECIMALS = 9
TIE_TOLERANCE = 10.0**-TIE_DECIMALS


@dataclass(frozen=True)
class VectorTable:
    """A checkpointed table of vectors. The `squares` column holds their squared norms; the `squares` field is its sum."""

    table: DataFrame
    width: int
    n_tasks: int
    squares: float


@dataclass(frozen=True)
class IterationSettings:
    """Iteration and convergence settings for a k-means run.

    A run converges once at most a `tolerance` fraction of vectors is closer to another centroid than
    to its own. An empty cluster is dropped, unless `refill` is set, which reinitialises it at the
    vector that was farthest from its centroid.
    """

    max_iterations: int
    tolerance: float = 0.0
    hartigan_iterations: int = 0
    refill: bool = False


@dataclass(frozen=True)
class Clustering:
    """Result of a k-means run. `labels()` returns an `(id, label)` DataFrame with zero-based labels.

    `n_unsettled` counts the vectors closer to another centroid than to their own, and never exceeds
    what the tolerance allows. It is None if the run did not converge.
    """

    labels: Callable[[], DataFrame]
    within_ss: float
    between_ss: float
    iterations: int
    converged: bool
    n_unsettled: int | None
