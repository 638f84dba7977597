"""Local regression for a series small enough to broadcast. The targets are partitioned across tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WEIGHTS_PER_STEP = 50_000


def with_fits(targets: DataFrame, points: DataFrame, n_nearest: int) -> DataFrame:
    """Add `fit`, the local regression of the points `(x, y)` evaluated at each row's `target`."""
    sc = targets.sparkSession.sparkContext
    broadcast_series = sc.broadcast(
        [column.to_numpy().astype(float) for column in points.toArrow().sort_by("x")]
    )
    chunk_size = max(1, _WEIGHTS_PER_STEP // n_nearest)

    def add_fits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            target_x = batch["target"].to_numpy().astype(float)
            fits = np.empty(len(target_x))
            for start in range(0, len(target_x), chunk_size):
                fits[start : start + chunk_size] = _fit_local_quadratics(
                    *broadcast_series.value,
                    n_nearest,
                    target_x[start : start + chunk_size],
                )
            yield batch.append_column("fit", pa.array(fits, mask=np.isnan(fits)))

    # Target rows are small but expensive to fit, so Spark must not choose the partition count by data size.
    repartitioned_df = targets.repartition(sc.defaultParallelism, "days")
    return repartitioned_df.mapInArrow(
        add_fits, StructType([*targets.schema, StructField("fit", DoubleType())])
    )


def _fit_local_quadratics(
    x: np.ndarray, y: np.ndarray, n_nearest: int, target_x: np.ndarray
) -> np.ndarray:
    """Fit a tricube-weighted quadratic to each target's nearest points and evaluate it at that target.

    In a sorted series, the nearest points form a contiguous window. The quadratic is built from polynomials
    that are orthogonal under the weights, which is numerically stable even when all points lie to one side.
    """
    window_starts = np.searchsorted(
        x[: len(x) - n_nearest] + x[n_nearest:], 2 * target_x
    )
    z = (
        np.lib.stride_tricks.sliding_window_view(x, n_nearest)[window_starts]
        - target_x[:, None]
    )
    window_y = np.lib.stride_tricks.sliding_window_view(y, n_nearest)[window_starts]
    z /= np.maximum(-z[:, :1], z[:, -1:])
    tricube_base = 1 - np.abs(z * z * z)
    weights = tricube_base * tricube_base * tricube_base

    def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", left, right)[:, None]

    with np.errstate(divide="ignore", invalid="ignore"):
        weights /= weights.sum(axis=1, keepdims=True)
        mean = dot(weights, z)
        linear = z - mean
        weighted_linear = weights * linear
        square = linear * linear
        variance = dot(weights, square)
        skew = dot(weighted_linear, square) / variance
        quadratic = square - skew * linear - variance
        weighted_quadratic = weights * quadratic
        slope = dot(weighted_linear, window_y) / variance
        curvature = dot(weighted_quadratic, window_y) / dot(
            weighted_quadratic, quadratic
        )
        fits = (
            dot(weights, window_y)
            - slope * mean
            + curvature * (mean * mean + skew * mean - variance)
        )
    return np.where(np.count_nonzero(tricube_base, axis=1) >= 3, fits[:, 0], np.nan)
