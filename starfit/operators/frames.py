"""Time-range window sums that scale to keys of any size and avoid a range join.

A plain `RANGE BETWEEN` frame puts a whole key in one task and recomputes the sum for every row. Here
time is split into bins as wide as the frame. Each row is replicated to the neighbouring bin whose
frames include it, so every (key, bin) partition is independent and a frame sum is the difference of
two cumulative sums. Multiple frames share one shuffle, using bins wide enough to span all of them.

A hot key, with more rows in one bin than a task should hold, uses a sweep-line algorithm instead.
Each row emits an enter event and an exit event per frame, and the events are summed cumulatively
over sorted, evenly sized range partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, zeroifnull

from starfit.functions.measures import floor_div, to_aliased_columns
from starfit.operators.per_key import split_hot_keys
from starfit.operators.running import with_preceding_sums


@dataclass(frozen=True)
class RangeFrame:
    """Inclusive time offsets from `first` to `last`, relative to the current row. Negative offsets precede it."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"{self} holds no time")

    @property
    def width(self) -> int:
        return self.last - self.first + 1


def with_range_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    frame: RangeFrame,
    sums: dict[str, str],
) -> DataFrame:
    """Add the `sums` of SQL expressions over rows with the same `keys` whose `time_col` is within the row's frame.

    Nulls are ignored, and an empty frame sums to 0. A row with a null time is excluded from all
    frames, and its own frame is empty.
    """
    return with_multi_range_sums(df, keys, time_col, {frame: sums})


def with_multi_range_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sums: Mapping[RangeFrame, Mapping[str, str]],
) -> DataFrame:
    """Like `with_range_sums`, but for multiple frames, each with its own sum expressions."""
    frames = {name: frame for frame in sums for name in sums[frame]}
    value_exprs = {
        name: f"IF({time_col} IS NULL, 0, coalesce({sums[frame][name]}, 0))"
        for name, frame in frames.items()
    }
    prepared_df = df.select(
        *keys,
        struct("*").alias("_row"),
        *to_aliased_columns(value_exprs, _time=f"bigint({time_col})"),
    )
    bounding_frame = RangeFrame(
        min(frame.first for frame in sums), max(frame.last for frame in sums)
    )
    regular_df, hot_df = split_hot_keys(
        prepared_df, keys, within=expr(floor_div("_time", bounding_frame.width))
    )
    summed_df = _sum_by_bins(regular_df, keys, frames, bounding_frame)
    return (
        summed_df
        if hot_df is None
        else summed_df.union(_sum_by_sweep_line(hot_df, keys, frames))
    )


def _sum_by_bins(
    df: DataFrame,
    keys: Sequence[str],
    frames: dict[str, RangeFrame],
    bounding_frame: RangeFrame,
) -> DataFrame:
    width = bounding_frame.width
    offset = f"pmod(_time, {width})"
    bin_shifts = ", ".join(
        floor_div(f"{offset} - ({bound})", width)
        for bound in (bounding_frame.first, bounding_frame.last)
    )
    replicated_df = df.selectExpr(
        "*",
        f"explode(array_distinct(array_compact(array(0L, {bin_shifts})))) AS _shift",
    ).selectExpr(
        *keys,
        *frames,
        "IF(_shift = 0, _row, NULL) AS _row",
        f"try_add({floor_div('_time', width)}, _shift) AS _bin",
        f"{offset} - _shift * {width} AS _offset",
    )
    bin_window = Window.partitionBy(*keys, "_bin").orderBy("_offset")

    def cumulative_sum(name: str, bound: int) -> Column:
        return zeroifnull(
            F.sum(name).over(bin_window.rangeBetween(Window.unboundedPreceding, bound))
        )

    sums = {
        name: cumulative_sum(name, frame.last) - cumulative_sum(name, frame.first - 1)
        for name, frame in frames.items()
    }
    return (
        replicated_df.withColumns(sums)
        .where("_row IS NOT NULL")
        .select("_row.*", *frames)
    )


def _sum_by_sweep_line(
    df: DataFrame, keys: Sequence[str], frames: dict[str, RangeFrame]
) -> DataFrame:
    """Compute frame sums from enter and exit events. Event times are decimals because they can overflow a bigint."""
    event_delays = {
        name: (-frame.last, 1 - frame.first) for name, frame in frames.items()
    }
    delays_sql = ", ".join(
        f"{delay}L"
        for delay in sorted({delay for pair in event_delays.values() for delay in pair})
    )
    signs = {
        name: f"int(_delay <=> {enter_delay}) - int(_delay <=> {exit_delay})"
        for name, (enter_delay, exit_delay) in event_delays.items()
    }
    # A null delay marks the query event, which carries the original row and receives its sums.
    events_df = df.selectExpr(
        "*", f"explode(array(NULL, {delays_sql})) AS _delay"
    ).select(
        struct(*keys).alias("_key"),
        *to_aliased_columns(
            {name: f"({sign}) * {name}" for name, sign in signs.items()}
        ),
        *to_aliased_columns(_at="CAST(_time AS decimal(20)) + coalesce(_delay, 0)"),
        *to_aliased_columns(
            _reads="_delay IS NULL", _row="IF(_delay IS NULL, _row, NULL)"
        ),
    )
    cumulative_df = with_preceding_sums(
        events_df, {f"_{name}": col(name) for name in frames}, ["_at", "_reads"], "_key"
    )
    return cumulative_df.where("_reads").select(
        "_row.*", *[col(f"_{name}").alias(name) for name in frames]
    )
