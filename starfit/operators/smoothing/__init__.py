"""Local quadratic regression over a daily series (Cleveland and Devlin, "Locally Weighted Regression", 1988).

The smoothed value for a day comes from a quadratic fitted to the nearest points with tricube weights
`(1 - (d / h)^3)^3`, where `d` is a point's distance and `h` is the distance to the furthest of them.

Ratings are first aggregated to one point per day, so the size of a series depends on the date range
and not on the data volume: a century takes under a megabyte. The size is still checked. A series within
the broadcast limit is sent whole to every task (`broadcasting`); a larger one is split into `tiles`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starfit.operators.lookup import Lookup
from starfit.operators.smoothing import broadcasting, tiles
from starfit.sources.scratch import checkpoint

# The fraction of all points used in each local fit.
DEFAULT_LOESS_SPAN = 0.75


@dataclass(frozen=True)
class Loess:
    """A LOESS curve fitted to `points`, a checkpointed table of `days` and one value column."""

    points: Lookup
    first_day: int | None
    last_day: int | None
    n_nearest: int

    @classmethod
    def through(
        cls, series: DataFrame, value: str, span: float = DEFAULT_LOESS_SPAN
    ) -> Loess:
        """Build a curve from a table of distinct `days` and a `value` column, both non-null. Points are weighted equally."""
        if not 0 < span <= 1:
            raise ValueError(f"the span must be above 0 and at most 1, not {span}")
        table, metrics = checkpoint(
            series.select("days", value), first_day="min(days)", last_day="max(days)"
        )
        points = Lookup(table, ["days"], [value], n_rows=metrics["n_rows"])
        return cls(
            points,
            metrics["first_day"],
            metrics["last_day"],
            math.floor(span * points.n_rows),
        )

    def evaluate(self, targets: DataFrame, output_col: str) -> DataFrame:
        """Add the smoothed value at each row's `days`, or null where fewer than three points have nonzero weight.

        Days outside the range of the points are clamped to the nearest endpoint.
        """
        if self.n_nearest <= 3:
            return targets.selectExpr("*", f"CAST(NULL AS double) AS {output_col}")
        clamped = targets.selectExpr(
            "*", f"greatest({self.first_day}L, least({self.last_day}L, days)) AS target"
        )
        strategy = broadcasting if self.points.fits_broadcast else tiles
        fitted = strategy.with_fits(
            clamped, self.points.table.toDF("x", "y"), self.n_nearest
        )
        return fitted.selectExpr(*targets.columns, f"fit AS {output_col}")
