"""Ratings partitioned by user, for iterative algorithms that scan them many times."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starfit.functions.measures import to_aliased_columns, sum_expressions
from starfit.operators.effects import RatingTotals
from starfit.operators.lookup import Lookup, join_lookups, hot_key_spread, store_all
from starfit.operators.per_key import build_aggregate_lookup, fits_one_task
from starfit.session import get_shuffle_partitions
from starfit.sources.schemas import USER_ITEM_KEY

_MIN_ROWS_PER_PARTITION = 500_000

# Above this size, sorting a partition or aggregating it by user would spill to disk.
MAX_ROWS_PER_PARTITION = 2_000_000


class UserPartitionedTable:
    """A table optimised for per-user aggregation, cached for the duration of a `with` block.

    The table is repartitioned by user once, so later passes do not shuffle it. The input is first
    checked for skew. If any user is a hot key, rows are pre-aggregated by user-item pair, leaving
    each user at most one row per item. If the catalogue is so large that this still exceeds one task,
    the table is not partitioned by user, and per-user sums are aggregated and joined back on every pass.

    Caching preserves lineage, so losing an executor only requires recomputing its partitions.
    """

    def __init__(
        self,
        df: DataFrame,
        items: RatingTotals,
        lookups: Sequence[Lookup] = (),
        part: str | None = None,
        non_additive_columns: Mapping[str, int] | None = None,
    ):
        """Partition `df`, which has `user_id`, `item_id` and additive columns, and join `lookups` onto it.

        `items` provides the rating and item counts. `part` is a secondary grouping column within each user.
        `non_additive_columns` maps each column that cannot be summed to its maximum cardinality per user-item pair.
        """
        self._part = part
        non_additive_columns = non_additive_columns or {}
        self._together = hot_key_spread(df, "user_id") is None
        if not self._together:
            keys = [*USER_ITEM_KEY, *non_additive_columns]
            sums = {name: f"sum({name})" for name in df.columns if name not in keys}
            df = df.groupBy(keys).agg(*to_aliased_columns(sums))
            self._together = fits_one_task(
                df.sparkSession, items.n_keys * math.prod(non_additive_columns.values())
            )
        if self._together:
            self.rows = self._partitioned(df, items.n_ratings, lookups)
        else:
            self.rows = join_lookups(df, *lookups)

    def __enter__(self) -> UserPartitionedTable:
        self.rows.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self.rows.unpersist()

    @property
    def in_runs(self) -> bool:
        """Whether each user's rows are guaranteed to be contiguous within one partition and sorted by `part`."""
        return self._together and self.rows.is_cached

    def with_values(self, lookup: Lookup) -> DataFrame:
        """Join `lookup` onto the rows. A user-keyed lookup of any size reuses the existing partitioning by user."""
        return join_lookups(
            self.rows,
            lookup,
            skewed=not (self._together and lookup.keys == ["user_id"]),
        )

    def with_sums(
        self,
        df: DataFrame,
        per_user: dict[str, str],
        per_part: dict[str, str] | None = None,
    ) -> DataFrame:
        """Add sums of SQL expressions per user and per (user, `part`) to `df`, which must derive from `self.rows`."""
        if not self._together:
            levels = [(["user_id"], per_user), (["user_id", self._part], per_part)]
            return join_lookups(
                df,
                *[
                    build_aggregate_lookup(df, keys, sum_expressions(exprs))
                    for keys, exprs in levels
                    if exprs
                ],
            )
        if not per_part:
            return df.select(
                "*",
                *to_aliased_columns(
                    sum_expressions(per_user, "OVER (PARTITION BY user_id)")
                ),
            )
        # Two frames with the same ordering share one Window operator; two different partition specs would need two.
        window_prefix = f"PARTITION BY user_id ORDER BY {self._part} RANGE BETWEEN"
        user_sums = sum_expressions(
            per_user,
            f"OVER ({window_prefix} UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
        )
        part_sums = sum_expressions(
            per_part, f"OVER ({window_prefix} CURRENT ROW AND CURRENT ROW)"
        )
        return df.select("*", *to_aliased_columns(user_sums | part_sums))

    def _partitioned(
        self, df: DataFrame, n_rows: int, lookups: Sequence[Lookup]
    ) -> DataFrame:
        """Repartition and sort by user. Joins that preserve partitioning run after the shuffle, so it moves fewer columns."""
        post_shuffle_lookups = [
            lookup
            for lookup in store_all(lookups)
            if lookup.keys == ["user_id"] or lookup.fits_broadcast
        ]
        df = join_lookups(
            df, *[lookup for lookup in lookups if lookup not in post_shuffle_lookups]
        )
        # Spark does not coalesce the small partitions of a cached table, so use fewer partitions for small inputs.
        spark = df.sparkSession
        target_partitions = max(
            spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_PARTITION
        )
        n_partitions = max(
            min(target_partitions, get_shuffle_partitions(spark)),
            math.ceil(n_rows / MAX_ROWS_PER_PARTITION),
        )
        df = join_lookups(
            df.repartition(n_partitions, "user_id"), *post_shuffle_lookups, skewed=False
        )
        return df.sortWithinPartitions(
            ["user_id", self._part] if self._part else ["user_id"]
        )
