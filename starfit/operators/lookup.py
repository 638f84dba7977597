"""Many-to-one joins that handle any table size and any amount of key skew.

Nearly every join in this library enriches ratings from a lookup table with one row per key. The
lookup table's size is estimated first. A small table is broadcast, so the ratings are not shuffled.
A large table needs a shuffle join, in which hot keys are salted to spread them over several tasks.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Sequence
from functools import cache, cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, count, desc, lit, struct
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from starfit.session import get_shuffle_partitions, run_concurrently
from starfit.sources.scratch import checkpoint
from starfit.sources.tables import create_small_table

BROADCAST_SETTING = "spark.starfit.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Use a shuffle hash join up to this size per task. Above it, use a sort-merge join, which can spill to disk.
_HASHED_BYTES_PER_TASK = 64 * 2**20

# Fraction of rows sampled to detect hot keys. It only affects partitioning, never the join result.
_SKEW_SAMPLE_FRACTION = 0.01
_MIN_HOT_KEY_SAMPLES = 20

# Several salt buckets of a hot key can hash to the same partition, so keep each well below the partition size.
_SALT_BUCKETS_PER_PARTITION = 8


class Lookup:
    """A lookup table with at most one row per key, for many-to-one joins.

    `values` are the columns that a join adds, and `default` fills them where they are unmatched
    or null. With `match_nulls`, keys are compared with null-safe equality.

    Pass `n_rows` if the table is already materialized. Otherwise the first join that uses the table
    computes, counts and checkpoints it, so that it is never recomputed.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        values: Iterable[str] = (),
        *,
        default: float | bool | None = None,
        match_nulls: bool = False,
        n_rows: int | None = None,
    ):
        self.table = table
        self.keys = list(keys)
        self.values = list(values)
        self.default = default
        self.match_nulls = match_nulls
        self._n_rows = n_rows

    @property
    def is_stored(self) -> bool:
        return self._n_rows is not None

    def stored(self) -> Lookup:
        """Checkpoint the table unless it is already materialized, and return this lookup."""
        if not self.is_stored:
            self.table, metrics = checkpoint(self.table)
            self._n_rows = metrics["n_rows"]
        return self

    @property
    def n_rows(self) -> int:
        return self.stored()._n_rows

    @cached_property
    def n_bytes(self) -> int:
        """Estimated in-memory size of the key and value columns: eight bytes per field, plus variable-length data."""
        fields = [self.table.schema[name] for name in self.keys + self.values]
        n_bytes = self.n_rows * 8 * (len(fields) + 1)
        if size_exprs := [
            f"coalesce(sum({sql}), 0)" for sql in map(_extra_bytes_sql, fields) if sql
        ]:
            n_bytes += sum(self.table.selectExpr(*size_exprs).first())
        return n_bytes

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= broadcast_limit(self.table.sparkSession)

    def among(self, keys: Lookup) -> Lookup:
        """Filter this lookup to `keys` with a semi join. If `keys` can be broadcast, the table is not shuffled."""
        filtered = join_lookups(self.table, keys, how="left_semi", skewed=False)
        return Lookup(
            filtered,
            self.keys,
            self.values,
            default=self.default,
            match_nulls=self.match_nulls,
        )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a single broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def build_key_lookup(rows: DataFrame, key: str, flag_col: str | None = None) -> Lookup:
    """Build a lookup of the distinct values of `key`. With `flag_col`, a join adds that column to mark matches."""
    keys = rows.select(key).distinct()
    if flag_col is None:
        return Lookup(keys, [key])
    return Lookup(
        keys.withColumn(flag_col, lit(True)), [key], [flag_col], default=False
    )


def store_all(lookups: Sequence[Lookup]) -> Sequence[Lookup]:
    """Concurrently checkpoint any of `lookups` that are not yet materialized."""
    if pending := [lookup for lookup in lookups if not lookup.is_stored]:
        run_concurrently(
            pending[0].table.sparkSession, [lookup.stored for lookup in pending]
        )
    return lookups


def join_lookups(
    rows: DataFrame,
    *lookups: Lookup,
    how: str = "left",
    skewed: bool = True,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join `lookups` to `rows` in order. A lookup's join key may be a column added by an earlier one.

    `how` is 'left', 'inner', 'left_semi' or 'left_anti'. Pass `skewed=False` to skip hot key detection
    when each key is known to occur only a few times. If `rows` is expensive to compute, pass a
    DataFrame with a similar key distribution as `like` to sample that instead.
    """
    sample_source = rows if like is None else like
    get_salt_counts = cache(partial(hot_key_spread, sample_source))
    joined = rows
    for lookup in store_all(lookups):
        table = lookup.table.select(*lookup.keys, *lookup.values)
        if lookup.fits_broadcast:
            joined = _join_on_keys(
                joined, broadcast(table), lookup.keys, how, lookup.match_nulls
            )
        else:
            # Skip keys added by an earlier lookup, so that hot key detection does not recompute any join.
            source_keys = [key for key in lookup.keys if key in sample_source.columns]
            salt_counts = (
                get_salt_counts(*source_keys) if skewed and source_keys else None
            )
            fits_hash_join = (
                lookup.n_bytes
                <= _HASHED_BYTES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
            )
            join_hint = "shuffle_hash" if fits_hash_join else "merge"
            joined = _shuffle_join(
                joined,
                table,
                lookup.keys,
                how,
                lookup.match_nulls,
                salt_counts,
                join_hint,
            )
        if lookup.default is not None:
            joined = joined.withColumns(
                {name: coalesce(name, lit(lookup.default)) for name in lookup.values}
            )
    return joined


def join_large_table(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like `join_lookups`, but skip checkpointing and size estimation for a table that is always large."""
    return _shuffle_join(
        rows, table, list(keys), how, False, hot_key_spread(rows, *keys), "merge"
    )


def hot_key_spread(rows: DataFrame, *keys: str) -> DataFrame | None:
    """Return the number of salt buckets (`_n_salts`) for each hot key, or None if there are no hot keys.

    A key is hot if its rows alone would fill more than half of an average shuffle partition, so the
    result has fewer rows than twice the number of partitions.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    sampled = rows.select(*keys).sample(_SKEW_SAMPLE_FRACTION, seed=0)
    counts = (
        sampled.select(struct(*keys).alias("key"))
        .rollup("key")
        .agg(count("*").alias("n"))
    )
    # The rollup's grand total is the only row with a null key, and it sorts first.
    total, *top_keys = counts.orderBy(desc("n"), "key").take(2 * n_partitions) or [None]
    hot_keys = [
        (
            *row.key,
            math.ceil(_SALT_BUCKETS_PER_PARTITION * n_partitions * row.n / total.n),
        )
        for row in top_keys
        if row.n >= _MIN_HOT_KEY_SAMPLES and 2 * n_partitions * row.n > total.n
    ]
    schema = StructType([*sampled.schema, StructField("_n_salts", IntegerType())])
    return create_small_table(rows.sparkSession, hot_keys, schema) if hot_keys else None


def _shuffle_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    match_nulls: bool,
    salt_counts: DataFrame | None,
    join_hint: str,
) -> DataFrame:
    if salt_counts is not None:
        # Salt by partition id, which separates even identical rows and is stable across task retries.
        rows = _with_salt(
            rows, salt_counts, "spark_partition_id() % coalesce(_n_salts, 1)"
        )
        table = _with_salt(
            table, salt_counts, "explode(sequence(0, coalesce(_n_salts, 1) - 1))"
        )
        keys = [*keys, "_salt"]
    return _join_on_keys(rows, table.hint(join_hint), keys, how, match_nulls).drop(
        "_salt"
    )


def _with_salt(df: DataFrame, salt_counts: DataFrame, salt_sql: str) -> DataFrame:
    df = _join_on_keys(
        df, broadcast(salt_counts), salt_counts.columns[:-1], "left", match_nulls=True
    )
    return df.selectExpr("*", f"{salt_sql} AS _salt").drop("_n_salts")


def _join_on_keys(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, match_nulls: bool
) -> DataFrame:
    if not match_nulls:
        return rows.join(table, keys, how)
    aliases = {key: f"_their_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()],
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _extra_bytes_sql(field: StructField) -> str | None:
    """Return SQL for a value's size beyond its fixed eight bytes. Nested types get a high estimate from string length."""
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"octet_length({field.name})"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"3 * octet_length(CAST({field.name} AS string))"
    return None
