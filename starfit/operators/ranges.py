"""Point-in-interval range join that avoids a nested loop over each key's rows.

Time is binned at multiple levels, each 16 times coarser than the previous one. An interval is
exploded into the bins it overlaps, at the finest level where it overlaps only a few, and a row probes
one bin at each level in use. There is no bin width to tune, an interval of years costs no more than
one of minutes, and a row is compared only with intervals that are at most their own length away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from starfit.operators.lookup import Lookup, join_lookups
from starfit.sources.scratch import checkpoint

# A level is the number of low bits dropped from a timestamp to get its bin.
_BIN_LEVELS = range(0, 64, 4)
_MAX_EXTRA_BINS = 2**_BIN_LEVELS.step


def range_join(
    df: DataFrame, intervals: DataFrame, keys: Sequence[str], time_col: str = "ts"
) -> DataFrame:
    """Inner join each row to every interval with the same `keys` where `first_ts <= time_col <= last_ts`.

    Intervals may overlap. Null keys or timestamps on either side never match, nor does an interval
    that ends before it starts. The two DataFrames must have no columns in common other than `keys`.
    """
    when_template = "WHEN try_subtract(shiftright(last_ts, {0}), shiftright(first_ts, {0})) <= {1} THEN {0}"
    level_sql = f"CASE {' '.join(when_template.format(level, _MAX_EXTRA_BINS) for level in _BIN_LEVELS)} END AS _level"
    bins_sql = "explode(sequence(shiftright(bigint(first_ts), _level), shiftright(bigint(last_ts), _level))) AS _bin"
    binned = (
        intervals.where("first_ts <= last_ts")
        .selectExpr("*", level_sql)
        .selectExpr("*", bins_sql)
    )
    binned, metrics = checkpoint(
        binned, levels="coalesce(bit_or(shiftleft(1L, _level)), 1)"
    )

    used_levels = [level for level in _BIN_LEVELS if metrics["levels"] >> level & 1]
    probe_df = df.withColumn("_level", explode(lit(used_levels)))
    probe_df = probe_df.withColumn(
        "_bin", expr(f"shiftright(bigint({time_col}), _level)")
    )
    value_cols = [name for name in intervals.columns if name not in keys]
    # A bin may hold several intervals, so these lookup keys are not unique. That is safe for an inner join.
    bin_lookup = Lookup(
        binned, [*keys, "_level", "_bin"], value_cols, n_rows=metrics["n_rows"]
    )
    joined = join_lookups(probe_df, bin_lookup, how="inner").where(
        f"{time_col} BETWEEN first_ts AND last_ts"
    )
    return joined.select(*df.columns, *value_cols)
