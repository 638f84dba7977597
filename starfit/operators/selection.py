"""Exact order statistics of a column without sorting it."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, expr, lit

from starfit.sources.tables import create_small_table

N_BUCKETS = 1024


class _SearchRange(NamedTuple):
    group: int
    low: float
    high: float


def find_values_at_ranks(
    df: DataFrame,
    get_ranks: Callable[[int], Iterable[int]],
    expected_range: tuple[float, float],
    n_buckets: int = N_BUCKETS,
) -> dict[int, dict[int, float]]:
    """Return the `value` at each 0-based rank in `get_ranks(group size)`, per `group` (a low-cardinality integer).

    Each pass builds an equal-width histogram, and the next refines only the buckets that contain a
    requested rank. Uniformly distributed values take about four passes for a trillion rows, and a few
    distinct values take one. Only bucket counts are shuffled, so skew does not matter. `expected_range`
    is an estimate of the value range; a wrong estimate only costs an extra pass.
    """
    initial_range_cols = {
        "part": col("group"),
        "low": lit(float(expected_range[0])),
        "high": lit(float(expected_range[1])),
    }
    histograms = _compute_histograms(df.withColumns(initial_range_cols), n_buckets)
    pending = [
        (group, rank, rank, buckets)
        for group, buckets in histograms.items()
        for rank in set(get_ranks(sum(bucket.n for bucket in buckets)))
    ]
    results: dict[int, dict[int, float]] = {group: {} for group in histograms}
    while True:
        unresolved = []
        for group, rank, offset, buckets in pending:
            bucket, offset = _locate_bucket(buckets, offset)
            if offset == 0 or bucket.low == bucket.high:
                results[group][rank] = bucket.low
            elif offset == bucket.n - 1:
                results[group][rank] = bucket.high
            else:
                unresolved.append(
                    (rank, offset, _SearchRange(group, bucket.low, bucket.high))
                )
        if not unresolved:
            return results
        ranges = sorted({search_range for _, _, search_range in unresolved})
        histograms = _compute_histograms(_filter_to_ranges(df, ranges), n_buckets)
        pending = [
            (search_range.group, rank, offset, histograms[ranges.index(search_range)])
            for rank, offset, search_range in unresolved
        ]


def _locate_bucket(buckets: list[Row], offset: int) -> tuple[Row, int]:
    """Return the bucket that contains the value at `offset`, and the value's offset within that bucket."""
    for bucket in buckets:
        if 0 <= offset < bucket.n:
            return bucket, offset
        offset -= bucket.n
    raise ValueError("a rank lies outside its group")


def _compute_histograms(df: DataFrame, n_buckets: int) -> dict[int, list[Row]]:
    """Return each `part`'s non-empty buckets between `low` and `high`, in order, with their min and max values."""
    bucket = expr(
        f"floor(greatest(0D, least(1D, (value - low) / (high - low))) * {n_buckets}) AS bucket"
    )
    counts = df.groupBy("part", bucket).agg(
        expr("count(*) AS n"), expr("min(value) AS low"), expr("max(value) AS high")
    )
    histograms = defaultdict(list)
    for row in sorted(counts.collect()):
        histograms[row.part].append(row)
    return histograms


def _filter_to_ranges(df: DataFrame, ranges: list[_SearchRange]) -> DataFrame:
    """Keep the rows within `ranges` (at most one range per requested rank), adding the range's index as `part`."""
    value_type = dict(df.dtypes)["value"]
    indexed_ranges = [(part, *search_range) for part, search_range in enumerate(ranges)]
    ranges_df = create_small_table(
        df.sparkSession,
        indexed_ranges,
        f"part int, group int, low {value_type}, high {value_type}",
    )
    return df.join(broadcast(ranges_df), "group").where("value BETWEEN low AND high")
