"""Add per-key aggregates to rows, without assuming that all rows of a key fit in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from starfit.functions.measures import to_aliased_columns
from starfit.operators.lookup import Lookup, join_lookups

ROWS_PER_KEY_SETTING = "spark.starfit.maxRowsPerKey"
DEFAULT_MAX_ROWS_PER_KEY = 1_000_000

# The sample for hot key detection is sized so that a key at the row limit appears about this many times.
_EXPECTED_SAMPLES_AT_LIMIT = 1000


def max_rows_per_key(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_KEY_SETTING, str(DEFAULT_MAX_ROWS_PER_KEY)))


def fits_one_task(spark: SparkSession, n_rows: int) -> bool:
    """Return whether one task may process `n_rows` rows of a single key under the configured limit."""
    return n_rows <= max_rows_per_key(spark)


def split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    within: Column | None = None,
    like: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into the rows of keys that fit in one task and the rows of hot keys (None if there are none).

    With `within`, the limit applies to a key's rows for each value of that column. Counts are estimated by
    sampling `df`, or the cheaper DataFrame `like`. They only affect how a key is processed, never its result.
    """
    limit = max_rows_per_key(df.sparkSession)
    fraction = _EXPECTED_SAMPLES_AT_LIMIT / max(limit, _EXPECTED_SAMPLES_AT_LIMIT)
    key_rows = (df if like is None else like).select(
        *keys, lit(0 if within is None else within).alias("_within")
    )
    counts = (
        key_rows.sample(fraction, seed=0)
        .groupBy(*key_rows.columns)
        .agg(count("*").alias("_n"))
    )
    hot_keys = Lookup(
        counts.where(col("_n") > fraction * limit).select(*keys).distinct(),
        keys,
        match_nulls=True,
    )
    if not hot_keys.n_rows:
        return df, None
    return join_lookups(df, hot_keys, how="left_anti", like=like), join_lookups(
        df, hot_keys, how="left_semi", like=like
    )


def build_aggregate_lookup(
    df: DataFrame, keys: Sequence[str], aggregates: dict[str, str], **options
) -> Lookup:
    """Build a lookup of SQL aggregates grouped by `keys`. `options` are passed to `Lookup`."""
    return Lookup(
        df.groupBy(*keys).agg(*to_aliased_columns(aggregates)),
        keys,
        aggregates,
        **options,
    )


def with_aggregates(
    df: DataFrame, key: str, aggregates: dict[str, str], most_rows: int
) -> DataFrame:
    """Add per-key SQL aggregates to each row. `most_rows` is an upper bound on the number of rows per key.

    If that many rows fit in one task, use a window, which needs one shuffle. Otherwise aggregate
    separately and join the result back, so that a hot key never has to fit in a single partition.
    """
    if fits_one_task(df.sparkSession, most_rows):
        return df.select(
            "*",
            *to_aliased_columns(
                {
                    name: f"{sql} OVER (PARTITION BY {key})"
                    for name, sql in aggregates.items()
                }
            ),
        )
    return join_lookups(df, build_aggregate_lookup(df, [key], aggregates))
