"""Sparse rating matrix for a core, with one row per member and one column per axis entity."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starfit.functions.measures import to_aliased_columns
from starfit.operators.cores import CoreSpec, build_axis_lookup
from starfit.operators.lookup import Lookup, join_lookups, hot_key_spread
from starfit.operators.per_key import (
    build_aggregate_lookup,
    fits_one_task,
    with_aggregates,
)
from starfit.operators.running import with_row_number
from starfit.sources.scratch import checkpoint


@dataclass(frozen=True)
class RatingMatrix:
    """A sparse matrix in coordinate format. `cells` holds the member id, axis id and mean `rating` of each rated pair.

    A member has at most one cell per column, which bounds the size of every per-member array.
    """

    core: CoreSpec
    cells: DataFrame
    n_cells: int

    @classmethod
    def of(cls, ratings: DataFrame, core: CoreSpec) -> RatingMatrix:
        axis = build_axis_lookup(ratings, core)
        filtered = join_lookups(
            ratings.select(core.member_id, core.axis_id, "rating"),
            axis,
            how="left_semi",
        )
        if (
            fits_one_task(ratings.sparkSession, axis.n_rows)
            and hot_key_spread(ratings, core.member_id) is None
        ):
            # Partition by member so that the per-pair and per-member aggregations share one shuffle.
            filtered = filtered.repartition(core.member_id)
        pairs = filtered.groupBy(core.member_id, core.axis_id).agg(
            *to_aliased_columns(n="count(*)", rating="avg(rating)")
        )
        with_counts = with_aggregates(
            pairs, core.member_id, {"member_rows": "sum(n)"}, most_rows=axis.n_rows
        )
        cells, metrics = checkpoint(
            with_counts.where(f"member_rows >= {core.min_rows}").drop(
                "n", "member_rows"
            )
        )
        return cls(core, cells, metrics["n_rows"])

    @cached_property
    def _column_means(self) -> Lookup:
        return build_aggregate_lookup(
            self.cells, [self.core.axis_id], {"column_mean": "avg(rating)"}
        )

    @property
    def n_columns(self) -> int:
        return self._column_means.n_rows

    @cached_property
    def _positions(self) -> Lookup:
        axis_id = self.core.axis_id
        indexed = with_row_number(
            self._column_means.table.select(axis_id),
            "position",
            [axis_id],
            self.n_columns,
        )
        table = indexed.select(col("position").cast("int"), axis_id)
        return Lookup(table, [axis_id], ["position"], n_rows=self.n_columns)

    def columns(self) -> DataFrame:
        """Return the axis id for each 0-based vector `position`. Positions are assigned in ascending id order."""
        return self._positions.table

    def centered(self, **member_aggs: str) -> DataFrame:
        """Return each cell's double-centered `value`: subtract the column mean, then the member's mean residual.

        Both means cover non-empty cells only. Removing member and column bias leaves only preference.
        `member_aggs` are extra SQL aggregates over each member's cells to add as columns.
        """
        member_id = self.core.member_id
        axis_id = self.core.axis_id
        cells = join_lookups(self.cells, self._column_means).selectExpr(
            member_id, axis_id, "rating - column_mean AS value"
        )
        cells = with_aggregates(
            cells,
            member_id,
            {"member_mean": "avg(value)", **member_aggs},
            most_rows=self.n_columns,
        )
        return cells.selectExpr(
            member_id, axis_id, "value - member_mean AS value", *member_aggs
        )

    def sparse_vectors(self) -> DataFrame:
        """Return a sparse vector per member `id`, as ascending `positions` and their centered `values`."""
        packed = self._packed(self.centered())
        return packed.selectExpr(
            f"{self.core.member_id} AS id",
            "cells.position AS positions",
            "cells.value AS values",
        )

    def wide(self) -> DataFrame:
        """Return each member's `n_filled` and dense `ratings` array, with null for empty cells."""
        return self._dense(
            self.cells.withColumnRenamed("rating", "value"),
            "CAST(NULL AS double)",
            "ratings",
        )

    def feature_vectors(self) -> DataFrame:
        """Return each member's `n_filled` and dense, centered `features` array, with 0 for empty cells."""
        return self._dense(self.centered(), "0D", "features")

    def cohesion(self, group_lookup: Lookup) -> DataFrame:
        """Return each group's `n_members` and its contribution to the within- and between-group sums of squares.

        If S is the sum of a group's vectors and T is the sum over all N members, the contributions are
        `sum(value^2) - |S|^2 / n` and `n |S/n - T/N|^2`, so empty cells never need to be materialized.
        """
        member_id, axis_id, (group_col,) = (
            self.core.member_id,
            self.core.axis_id,
            group_lookup.values,
        )
        cells = join_lookups(
            self.centered(first_column=f"min({axis_id})"), group_lookup, like=self.cells
        )
        sums = cells.groupBy(group_col, axis_id).agg(
            *to_aliased_columns(
                n=f"count_if({axis_id} = first_column)",
                s="sum(value)",
                squares="sum(value * value)",
            )
        )
        # Each window partition holds only one row per group.
        sums = sums.selectExpr("*", f"sum(s) OVER (PARTITION BY {axis_id}) AS t")
        group_aggs = to_aliased_columns(
            n="sum(n)",
            squares="sum(squares)",
            s_dot_s="sum(s * s)",
            s_dot_t="sum(s * t)",
        )
        group_stats, _ = checkpoint(sums.groupBy(group_col).agg(*group_aggs))
        overall = group_stats.selectExpr(
            "struct(sum(n) AS n, sum(s_dot_t) AS t_dot_t)"
        ).scalar()
        between_ss_sql = "s_dot_s / n - 2 * s_dot_t / overall.n + n * overall.t_dot_t / overall.n / overall.n"
        return group_stats.withColumn("overall", overall).selectExpr(
            group_col,
            "n AS n_members",
            "greatest(0D, squares - s_dot_s / n) AS within_ss",
            f"greatest(0D, {between_ss_sql}) AS between_ss",
        )

    def _packed(self, cells: DataFrame) -> DataFrame:
        by_member = join_lookups(cells, self._positions).groupBy(self.core.member_id)
        return by_member.agg(
            expr("sort_array(collect_list(struct(position, value))) AS cells")
        )

    def _dense(self, cells: DataFrame, fill_sql: str, output_col: str) -> DataFrame:
        """Build dense arrays in linear time by padding the gap before each cell and after the last one."""
        gap_sql = "cell.position - coalesce(get(cells, i - 1).position, -1) - 1"
        body_sql = f"flatten(transform(cells, (cell, i) -> concat(array_repeat({fill_sql}, {gap_sql}), array(cell.value))))"
        tail_sql = f"array_repeat({fill_sql}, {self.n_columns - 1} - element_at(cells, -1).position)"
        return self._packed(cells).selectExpr(
            self.core.member_id,
            "CAST(size(cells) AS bigint) AS n_filled",
            f"concat({body_sql}, {tail_sql}) AS {output_col}",
        )
