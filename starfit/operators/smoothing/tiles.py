"""Local regression for a series too large to broadcast. No task holds more than one tile of it.

A target's nearest points form a contiguous window of the sorted series. Targets whose windows start in the
same tile are grouped and joined to every tile that those windows overlap, and the partial weighted sums are
then aggregated. The quadratic is built from the same orthogonal polynomials as in `broadcasting`. Each
polynomial depends on sums over the previous one, so there are three passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull

from starfit.functions.measures import to_aliased_columns, sum_expressions
from starfit.operators.lookup import Lookup, join_lookups
from starfit.operators.per_key import build_aggregate_lookup
from starfit.operators.running import with_row_number, with_preceding_sum
from starfit.sources.scratch import checkpoint

TILE_SIZE = 1024

# With w a point's weight, z its scaled distance from the target and p the polynomial of the current pass:
# the number of points with nonzero weight, sum(w p^2), sum(w p^2 (z - mean)) and sum(w p y).
_SUMS = ["n_weighted", "norm", "moment", "projection"]

# For each pass: the polynomial's value at the target, and the coefficients derived from its sums for later passes.
_PASSES = [
    ("1", {"mean": "try_divide(moment, norm)", "weight": "norm"}),
    (
        "-mean",
        {"skew": "try_divide(moment, norm)", "variance": "try_divide(norm, weight)"},
    ),
    ("mean * mean + skew * mean - variance", {}),
]


def with_fits(targets: DataFrame, points: DataFrame, n_nearest: int) -> DataFrame:
    """Add `fit`, the local regression of the points `(x, y)` evaluated at each row's `target`."""
    ranked_points, _ = checkpoint(with_row_number(points, "rank", ["x"]))
    point_tiles = build_aggregate_lookup(
        ranked_points.selectExpr("*", f"rank div {TILE_SIZE} AS tile"),
        ["tile"],
        {"points": "collect_list(struct(x, y))"},
    )
    fits = _find_neighbor_windows(
        targets.select("target").distinct(), ranked_points, n_nearest
    )
    fits = fits.select(
        "*",
        *to_aliased_columns(dict.fromkeys(["mean", "skew", "variance", "fit"], "0D")),
    )
    for degree, (basis_at_target, updates) in enumerate(_PASSES):
        fits, _ = checkpoint(fits)
        sums = _compute_weighted_sums(
            join_lookups(
                _build_target_tiles(fits, n_nearest),
                point_tiles,
                how="inner",
                skewed=False,
            ),
            degree,
        )
        sums = (
            sums.groupBy("target")
            .agg(*to_aliased_columns(sum_expressions({name: name for name in _SUMS})))
            .where("n_weighted >= 3")
        )
        updates = {
            **updates,
            "fit": f"fit + try_divide(projection, norm) * ({basis_at_target})",
        }
        fits = (
            fits.join(sums, "target")
            .withColumns({name: expr(sql) for name, sql in updates.items()})
            .drop(*_SUMS)
        )
    return join_lookups(targets, Lookup(fits, ["target"], ["fit"]))


def _find_neighbor_windows(
    targets: DataFrame, ranked_points: DataFrame, n_nearest: int
) -> DataFrame:
    """Return each target's window: the rank of its `first` point and the distance (`width`) to its furthest point.

    The window slides by one point whenever the target passes the midpoint between the outgoing and
    incoming points, so its first rank is the number of such midpoints below the target.
    """

    def select_x_at_offset(offset: int, alias: str) -> DataFrame:
        return ranked_points.selectExpr(f"rank - {offset} AS first", f"x AS {alias}")

    midpoints = (
        select_x_at_offset(0, "lost")
        .join(select_x_at_offset(n_nearest, "gained"), "first")
        .selectExpr("lost + gained AS doubled")
    )
    combined_df = targets.selectExpr("target", "2 * target AS doubled").unionByName(
        midpoints, allowMissingColumns=True
    )
    is_midpoint = isnull("target")
    window_starts = with_preceding_sum(
        combined_df, "first", is_midpoint.cast("int"), ["doubled", is_midpoint]
    ).where(~is_midpoint)
    window_bounds = Lookup(
        select_x_at_offset(0, "low").join(
            select_x_at_offset(n_nearest - 1, "high"), "first"
        ),
        ["first"],
        ["low", "high"],
    )
    return join_lookups(window_starts, window_bounds).selectExpr(
        "target", "first", "greatest(target - low, high - target) AS width"
    )


def _build_target_tiles(fits: DataFrame, n_nearest: int) -> DataFrame:
    """Group `targets` into tiles and replicate each one for every `tile` of points that its windows overlap."""
    targets_sql = "collect_list(struct(target, width, mean, skew, variance))"
    return (
        fits.groupBy(
            *to_aliased_columns(
                first_tile=f"first div {TILE_SIZE}", stretch=f"target div {TILE_SIZE}"
            )
        )
        .agg(
            *to_aliased_columns(
                targets=targets_sql, last=f"max(first) + {n_nearest - 1}"
            )
        )
        .selectExpr(
            "targets", f"explode(sequence(first_tile, last div {TILE_SIZE})) AS tile"
        )
    )


def _compute_weighted_sums(tile_pairs: DataFrame, degree: int) -> DataFrame:
    """Compute each target's partial weighted sums for every joined pair of a `targets` tile and a `points` tile."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for targets, points in zip(batch["targets"], batch["points"]):
                target_x, width, mean, skew, variance = (
                    column.to_numpy()[:, None] for column in targets.values.flatten()
                )
                x, y = (column.to_numpy() for column in points.values.flatten())
                z = (x - target_x) / width
                weights = np.maximum(1 - np.abs(z * z * z), 0) ** 3
                linear = z - mean
                polynomial = (1, linear, linear * linear - skew * linear - variance)[
                    degree
                ]
                weighted = weights * polynomial
                terms = (
                    np.sign(weights),
                    weighted * polynomial,
                    weighted * polynomial * linear,
                    weighted * y,
                )
                yield pa.record_batch(
                    [target_x[:, 0], *[term.sum(axis=1) for term in terms]],
                    ["target", *_SUMS],
                )

    return tile_pairs.mapInArrow(
        compute_partial_sums,
        ", ".join(["target bigint", *[f"{name} double" for name in _SUMS]]),
    )
