"""Multidimensional model error analysis: a cube of subtotals and detection of high-error slices."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from starfit.functions.measures import (
    double_literal,
    to_aliased_columns,
    sum_expressions,
)
from starfit.operators.lookup import Lookup, join_lookups
from starfit.sources.scratch import checkpoint

# Squared errors are too skewed for the z-score of the mean to be reliable in smaller slices.
MIN_HOTSPOT_ROWS = 30

# Approximate upper bound on the probability of flagging any hotspot when errors are independent of the dimensions.
_SIGNIFICANCE_LEVEL = 0.05

# A variance below this is rounding noise.
_MIN_VARIANCE = 1e-9

_ERROR_AGGREGATES = {
    "n": "count(*)",
    "scored": "count(pred)",
    "total": "sum(rating - pred)",
    "squares": "sum(pow(rating - pred, 2))",
}


def build_error_cube(
    scored: DataFrame, dimensions: Sequence[str], baseline: str = "mu + b_i + b_u"
) -> DataFrame:
    """Aggregate the errors of `pred` and `baseline` for each observed combination of values in every subset of `dimensions`.

    A rolled-up dimension is null and sets its bit in the grouping ID `totalled` (the last dimension is the
    lowest bit), which distinguishes subtotals from null values. Rows with a null `pred` count only in `n_rows`.

    The input is scanned once and pre-aggregated at the finest grain, so the cube expands only those aggregates.
    """
    baseline_squares = (
        f"sum(pow(rating - ({baseline}), 2)) FILTER (WHERE pred IS NOT NULL)"
    )
    cells = scored.groupBy(*dimensions).agg(
        *to_aliased_columns(_ERROR_AGGREGATES, baseline_squares=baseline_squares)
    )
    measures = {
        "n_rows": "sum(n)",
        "n_scored": "sum(scored)",
        "mean_residual": "try_divide(sum(total), sum(scored))",
        "rmse": "sqrt(try_divide(sum(squares), sum(scored)))",
        "baseline_rmse": "sqrt(try_divide(sum(baseline_squares), sum(scored)))",
    }
    cube_df = cells.cube(*dimensions).agg(
        *to_aliased_columns(measures, totalled="int(grouping_id())")
    )
    return cube_df.select("totalled", *dimensions, *measures)


def compute_error_slices(
    scored: DataFrame, dimensions: Sequence[str], depth: int = 2
) -> DataFrame:
    """Return `n_scored`, `rmse` and `is_hotspot` for every slice defined by one to `depth` of the dimensions.

    A slice has one parent per grouping dimension, obtained by rolling up that dimension. `z` is the
    number of standard errors by which the slice's mean squared error exceeds that of an equally sized
    sample from a parent, minimised over its parents. A slice that only inherits its parent's error is
    therefore not flagged (Chung et al., "Slice Finder", 2019). `z` is null if the slice covers an entire
    parent or a parent's squared errors have no variance. The hotspot threshold rises with the number
    of slices to correct for multiple comparisons.

    `totalled` is as in `build_error_cube`, and rows with a null `pred` are excluded. The input is scanned
    once and only the required grouping sets are computed, so this supports more dimensions than a full cube.
    """
    moments = {
        "n": "1L",
        "squares": "pow(rating - pred, 2)",
        "fourths": "pow(rating - pred, 4)",
    }
    cells = (
        scored.where("pred IS NOT NULL")
        .groupBy(*dimensions)
        .agg(*to_aliased_columns(sum_expressions(moments)))
    )
    grouping_sets = [
        list(subset)
        for size in range(depth + 1)
        for subset in combinations(dimensions, size)
    ]
    sums = to_aliased_columns(
        sum_expressions({name: name for name in moments}), totalled="int(grouping_id())"
    )
    slices, metrics = checkpoint(
        cells.groupingSets(grouping_sets, *dimensions).agg(*sums)
    )

    variance = (
        "(parent_fourths - parent_squares * parent_squares / parent_n) / (parent_n - 1)"
    )
    z_score = f"(squares / n - parent_squares / parent_n) / sqrt({variance} * (1 / n - 1 / parent_n))"
    joined_df = _join_parent_slices(
        slices, metrics["n_rows"], dimensions, list(moments)
    )
    joined_df = joined_df.selectExpr(
        "*",
        f"IF(n < parent_n, IF({variance} > {_MIN_VARIANCE}, {z_score}, NULL), NULL) AS z",
    )
    slice_aggs = to_aliased_columns(
        n_scored="max(n)",
        rmse="sqrt(max(squares / n))",
        z="IF(count(z) = count(*), min(z), NULL)",
    )
    z_threshold = math.sqrt(
        2 * math.log(max(metrics["n_rows"], 1) / _SIGNIFICANCE_LEVEL)
    )
    is_hotspot = f"coalesce(n_scored >= {MIN_HOTSPOT_ROWS} AND z > {double_literal(z_threshold)}, false) AS is_hotspot"
    return (
        joined_df.groupBy("totalled", *dimensions)
        .agg(*slice_aggs)
        .selectExpr("*", is_hotspot)
    )


def _join_parent_slices(
    slices: DataFrame, n_slices: int, dimensions: Sequence[str], sum_cols: list[str]
) -> DataFrame:
    """Return one row per (slice, parent) pair, with the parent's columns prefixed by `parent_`."""
    bitmasks = {name: 2**position for position, name in enumerate(reversed(dimensions))}
    join_keys = {
        f"parent_{name}": f"IF(opened = {mask}, NULL, {name})"
        for name, mask in bitmasks.items()
    }
    join_keys["parent_totalled"] = "totalled | opened"
    children = slices.selectExpr(
        "*", f"explode(array({', '.join(map(str, bitmasks.values()))})) AS opened"
    )
    children = children.where("totalled & opened = 0").select(
        "*", *to_aliased_columns(join_keys)
    )
    parents = slices.toDF(*[f"parent_{name}" for name in slices.columns])
    value_cols = [f"parent_{name}" for name in sum_cols]
    return join_lookups(
        children,
        Lookup(parents, list(join_keys), value_cols, match_nulls=True, n_rows=n_slices),
        how="inner",
    )
