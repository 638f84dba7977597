"""Cores: submatrices of a sparse rating matrix that are dense enough to cluster."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, desc, explode, expr, lit

from starfit.operators.by_user import UserPartitionedTable
from starfit.operators.effects import compute_item_totals
from starfit.operators.lookup import Lookup, join_lookups
from starfit.operators.per_key import build_aggregate_lookup
from starfit.sources.scratch import checkpoint
from starfit.sources.tables import create_small_table


@dataclass(frozen=True)
class CoreSpec:
    """Selects the ratings of the `top_n` most frequent `axis` entities, for members with at least `min_rows` of them.

    One of `member` and `axis` is 'item' and the other is 'user'. The filter is applied once, not
    iteratively, and duplicate rows count toward both thresholds.
    """

    member: str
    axis: str
    top_n: int
    min_rows: int

    @property
    def member_id(self) -> str:
        return f"{self.member}_id"

    @property
    def axis_id(self) -> str:
        return f"{self.axis}_id"


# Items are compared on ratings from the 1,000 most active users, and users on the 500 most rated items.
ITEM_CORE = CoreSpec(member="item", axis="user", top_n=1000, min_rows=10)
USER_CORE = CoreSpec(member="user", axis="item", top_n=500, min_rows=10)


def count_by_key(ratings: DataFrame, key: str) -> DataFrame:
    """Return the row count `n` for each key."""
    return ratings.groupBy(key).agg(expr("count(*) AS n"))


def top_n_with_ties(counts: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` rows by `n`, including ties at the cutoff, with their rank as `place`.

    The rank is the first position of a count in the sorted `top_n` largest counts. Only those counts
    are gathered in one task, whereas a ranking window would move the whole table to a single partition.
    """
    top_counts = (
        counts.select("n")
        .orderBy(desc("n"))
        .limit(top_n)
        .selectExpr("sort_array(collect_list(n), false)")
    )
    top_rows = counts.withColumn("greatest", top_counts.scalar()).where(
        "n >= try_element_at(greatest, -1)"
    )
    return top_rows.selectExpr(
        "* EXCEPT (greatest)", "array_position(greatest, n) AS place"
    )


def build_axis_lookup(ratings: DataFrame, core: CoreSpec) -> Lookup:
    """Build a lookup of the core's most frequent axis entities. Ties at the cutoff make its size unbounded."""
    return Lookup(
        top_n_with_ties(count_by_key(ratings, core.axis_id), core.top_n), [core.axis_id]
    )


def filter_to_core(ratings: DataFrame, core: CoreSpec) -> DataFrame:
    """Return the core's `(member id, axis id, rating)` rows, keeping duplicates."""
    axis_ratings = join_lookups(
        ratings, build_axis_lookup(ratings, core), how="left_semi"
    )
    core_ratings = join_lookups(
        axis_ratings,
        Lookup(_get_eligible_members(axis_ratings, core), [core.member_id]),
        how="left_semi",
    )
    return core_ratings.select(core.member_id, core.axis_id, "rating")


def summarize_core_coverage(ratings: DataFrame, core: CoreSpec, kind: str) -> DataFrame:
    """Return one row with the member counts before and after the core filter, and a display label."""
    axis_lookup = Lookup(
        build_axis_lookup(ratings, core).table.withColumn("on_axis", lit(True)),
        [core.axis_id],
        ["on_axis"],
    )
    members = join_lookups(
        ratings.select(core.member_id, core.axis_id), axis_lookup
    ).groupBy(core.member_id)
    members = members.agg(expr("count(on_axis) AS n"))
    counts = members.selectExpr(
        "count(*) AS n_before", f"count_if(n > 0 AND n >= {core.min_rows}) AS n_after"
    )
    label = concat(
        lit(f"Number of {kind} after filtering: "), col("n_after").cast("string")
    )
    return counts.select(
        lit(kind).alias("kind"), "n_before", "n_after", label.alias("label")
    )


def summarize_item_and_user_coverage(
    ratings: DataFrame, item_core: CoreSpec = ITEM_CORE, user_core: CoreSpec = USER_CORE
) -> DataFrame:
    """Union the `summarize_core_coverage` rows for the item core ('movies') and the user core ('users')."""
    return summarize_core_coverage(ratings, item_core, "movies").unionByName(
        summarize_core_coverage(ratings, user_core, "users")
    )


def compare_core_thresholds(
    ratings: DataFrame, core: CoreSpec, top_ns: Sequence[int], min_rows: Sequence[int]
) -> DataFrame:
    """Compute the size of `core` for every combination of `top_ns` and `min_rows`, in one pass over the ratings."""
    member_col = core.member_id
    axis_col = core.axis_id
    axis_ranks = Lookup(
        top_n_with_ties(count_by_key(ratings, axis_col), max(top_ns)),
        [axis_col],
        ["place"],
    )
    pairs = (
        join_lookups(ratings, axis_ranks, how="inner")
        .groupBy(member_col, axis_col, "place")
        .agg(expr("count(*) AS n"))
    )
    pairs, _ = checkpoint(
        pairs.withColumn("top_n", explode(lit(list(top_ns)))).where("place <= top_n")
    )
    cells = (
        join_lookups(
            pairs,
            build_aggregate_lookup(
                pairs, [member_col, "top_n"], {"member_rows": "sum(n)"}
            ),
        )
        .withColumn("min_rows", explode(lit(list(min_rows))))
        .where("member_rows >= min_rows")
    )
    # Add a null placeholder row per combination. The aggregates ignore it, and an empty core is reported as zeros.
    threshold_grid = create_small_table(
        ratings.sparkSession, product(top_ns, min_rows), "top_n int, min_rows int"
    )
    return (
        cells.unionByName(threshold_grid, allowMissingColumns=True)
        .groupBy("top_n", "min_rows")
        .agg(
            expr("coalesce(sum(n), 0) AS n_rows"),
            expr("count(DISTINCT item_id) AS n_items"),
            expr("count(DISTINCT user_id) AS n_users"),
            expr("count(n) AS n_cells"),
        )
    )


def compute_k_core(ratings: DataFrame, min_rows: int = 10) -> DataFrame:
    """Return the largest subset in which every user and item has at least `min_rows` rows, as `(kind, id, n)`.

    The remaining items determine the remaining users, so the item set is the only state carried
    between iterations. It can only shrink, and the algorithm has converged once its size is unchanged.
    """
    min_rows_filter = f"n >= {min_rows}"
    totals = compute_item_totals(ratings)
    items = Lookup(totals.table.where(min_rows_filter), ["item_id"])
    with UserPartitionedTable(
        ratings.selectExpr("user_id", "item_id", "1L AS n"), totals
    ) as by_user:
        while True:
            core_df = by_user.with_sums(
                join_lookups(by_user.rows, items, how="left_semi"), {"user_n": "n"}
            )
            core_df = core_df.where(f"user_n >= {min_rows}")
            prev_n_items = items.n_rows
            items = Lookup(
                core_df.groupBy("item_id")
                .agg(expr("sum(n) AS n"))
                .where(min_rows_filter),
                ["item_id"],
            )
            if items.n_rows == prev_n_items:
                break
        users, _ = checkpoint(core_df.groupBy("user_id").agg(expr("sum(n) AS n")))
    return users.selectExpr("'user' AS kind", "user_id AS id", "n").unionByName(
        items.table.selectExpr("'item' AS kind", "item_id AS id", "n")
    )


def _get_eligible_members(ratings: DataFrame, core: CoreSpec) -> DataFrame:
    return count_by_key(ratings, core.member_id).where(f"n >= {core.min_rows}")
