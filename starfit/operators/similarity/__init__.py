"""Item-item similarity: exact cosines of the mean-centered rating matrix, computed as a block matrix product.

Items are split into blocks in descending order of rating count, so that most users touch few blocks. Each
task accumulates the products of two blocks over a slice of the users in a dense tile, and the partial
tiles are summed as packed arrays. No shuffle therefore has a row per rating pair or item pair. A tile's
slice count is proportional to its share of the work, so only tiles with hot items are spread across tasks.

A user's ratings are replicated to every tile that the user touches. They are shuffled centered on the user
mean only, which leaves few distinct values and compresses well; the tile's task then centers them on the item mean.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, desc, expr, isnull

from starfit.functions.measures import to_aliased_columns, regularised_mean
from starfit.operators.effects import EffectsModel
from starfit.operators.lookup import Lookup, join_lookups, hot_key_spread
from starfit.operators.per_key import build_aggregate_lookup
from starfit.operators.running import with_row_number
from starfit.operators.similarity.tiles import (
    NEGLIGIBLE,
    TILE,
    VOTES,
    Tiling,
    as_grouped_map_function,
)
from starfit.session import estimate_partitions
from starfit.sources.schemas import USER_ITEM_KEY
from starfit.sources.scratch import checkpoint
from starfit.sources.tables import union_all

BLOCK_ITEMS = 2048
USERS_PER_SLICE = 500_000

# Slices shrink to keep all cores busy, but not so far that their tiles are larger than their input ratings.
_MIN_USERS_PER_SLICE = 50_000

_BLOCKS = ["first", "second"]
_TASK = [*_BLOCKS, "slice"]


@dataclass(frozen=True)
class SliceAllocation:
    """Allocation of `n_slices` user slices across tiles, based on each block's `share` of the user-item pairs."""

    shares: Lookup
    n_slices: int
    n_partitions: int

    def of_users(self, block_pairs: DataFrame) -> DataFrame:
        """Assign each (tile, user) row to a `slice` by hashing the user ID."""
        return self._counted(block_pairs).selectExpr(
            *block_pairs.columns, "pmod(xxhash64(user_id), n_slices) AS slice"
        )

    def to_each(self, tiles: DataFrame) -> DataFrame:
        """Replicate each tile's rows to every `slice` of that tile."""
        return self._counted(tiles).selectExpr(
            *tiles.columns, "explode(sequence(0L, n_slices - 1)) AS slice"
        )

    def _counted(self, rows: DataFrame) -> DataFrame:
        # Safe to broadcast: there is only one share per block.
        for side in _BLOCKS:
            rows = rows.join(
                broadcast(self.shares.table.toDF(side, f"{side}_share")), side
            )
        n_slices_sql = f"ceil({self.n_slices} * first_share * second_share * IF(first = second, 1, 2))"
        return rows.withColumn("n_slices", expr(n_slices_sql))


@dataclass(frozen=True)
class Similarities:
    """Candidate neighbors as packed `tiles`, with the per-pair mean `ratings` (`cells`) and the item index (`items`)."""

    ratings: DataFrame
    cells: DataFrame
    items: Lookup
    tiles: DataFrame
    tiling: Tiling
    slicing: SliceAllocation

    @classmethod
    def of(cls, ratings: DataFrame, min_common: int = 10) -> Similarities:
        """Compute similarities, keeping item pairs with at least `min_common` common raters and a positive cosine.

        Each user-item pair's mean rating is centered on the user mean and then on the item mean.
        """
        spark = ratings.sparkSession
        tiling = Tiling(BLOCK_ITEMS, min_common)
        n_partitions = estimate_partitions(spark, ratings.count())
        pair_means = _compute_pair_means(ratings, n_partitions)
        user_window = "OVER (PARTITION BY user_id)"
        centered = pair_means.select(
            *USER_ITEM_KEY,
            *to_aliased_columns(
                value=f"rating - avg(rating) {user_window}",
                user_n=f"count(*) {user_window}",
            ),
        )
        item_aggs = {
            "n": "count(*)",
            "item_mean": "avg(value)",
            "length": "sqrt(count(*) * var_pop(value))",
        }
        items = centered.groupBy("item_id").agg(
            *to_aliased_columns(item_aggs, n_users="sum(1 / user_n)")
        )
        items, metrics = checkpoint(
            items, n_cells="coalesce(sum(n), 1)", n_users="coalesce(sum(n_users), 1)"
        )
        items = items.where(f"n >= {min_common} AND length >= {NEGLIGIBLE}")
        items = with_row_number(items, "number", [desc("n"), "item_id"])
        items = Lookup(items, ["item_id"], [*item_aggs, "number"]).stored()

        blocks = items.table.selectExpr(f"number DIV {tiling.size} AS block", "n")
        shares = build_aggregate_lookup(
            blocks, ["block"], {"share": f"sum(n) / {metrics['n_cells']}"}
        ).stored()
        min_slices = min(
            2 * spark.sparkContext.defaultParallelism,
            metrics["n_users"] / _MIN_USERS_PER_SLICE,
        )
        allocation = SliceAllocation(
            shares,
            math.ceil(max(metrics["n_users"] / USERS_PER_SLICE, min_slices)),
            n_partitions,
        )

        user_blocks = _build_user_blocks(
            join_lookups(centered, items, how="inner", like=ratings), "value", tiling
        )
        block_pairs = _met(user_blocks, "strips", "strips").where("first <= second")
        block_pairs = allocation.of_users(
            block_pairs.withColumn("right", expr("IF(first < second, right, NULL)"))
        ).drop("user_id")
        task_inputs = union_all(
            [allocation.to_each(_build_tile_scales(items, tiling)), block_pairs],
            fill_missing=True,
        )
        task_inputs = task_inputs.repartition(
            n_partitions, *_TASK
        ).sortWithinPartitions(*_TASK, isnull("scales"))
        partial_tiles = task_inputs.groupBy(*_TASK).applyInArrow(
            as_grouped_map_function(tiling.multiply), TILE
        )
        tiles, _ = checkpoint(
            partial_tiles.groupBy(*_BLOCKS).applyInArrow(
                as_grouped_map_function(tiling.add_up), TILE
            )
        )
        return cls(ratings, pair_means, items, tiles, tiling, allocation)

    def best(self, top_n: int = 10) -> DataFrame:
        """Return the `top_n` neighbors as `(item_id, place, similar_item_id, n_common, similarity)`. Ties go to the lower ID."""
        size = self.tiling.size
        pairs = self.tiles.selectExpr(
            *_BLOCKS, "inline(arrays_zip(entries, n_common, similarity))"
        ).selectExpr(
            f"first * {size} + entries DIV {size} AS number",
            f"second * {size} + entries % {size} AS other",
            "n_common",
            "similarity",
        )

        def build_id_lookup(index_col: str, id_col: str) -> Lookup:
            table = self.items.table.select("number", "item_id").toDF(index_col, id_col)
            return Lookup(table, [index_col], [id_col], n_rows=self.items.n_rows)

        # Filtering on row_number() lets Spark apply the top-N limit before the shuffle.
        order_by = f"rint(similarity / {NEGLIGIBLE}) DESC, similar_item_id"
        rank_sql = (
            f"row_number() OVER (PARTITION BY number ORDER BY {order_by}) AS place"
        )
        pairs = join_lookups(pairs, build_id_lookup("other", "similar_item_id"))
        top_pairs, _ = checkpoint(
            pairs.selectExpr("*", rank_sql).where(f"place <= {top_n}")
        )
        top_pairs = join_lookups(top_pairs, build_id_lookup("number", "item_id"))
        return top_pairs.select(
            "item_id", "place", "similar_item_id", "n_common", "similarity"
        )

    def score(self, base: EffectsModel, rows: DataFrame) -> DataFrame:
        """Score `rows` with `base`, a model fitted to the same ratings, and add the neighborhood term `b_near` to `pred`.

        `b_near` is the user's mean residual over the item's `n_neighbours` candidates that they rated, weighted
        by similarity and shrunk by the model's penalty. User blocks are shuffled to the tiles, as for the cosines.
        """
        targets = join_lookups(
            rows.select(*USER_ITEM_KEY).distinct(), self.items, how="inner", like=rows
        )
        targets = _build_user_blocks(
            targets.repartition(self.slicing.n_partitions, "user_id"),
            "item_id",
            self.tiling,
        )
        residuals = join_lookups(
            base.residuals(self.cells, like=self.ratings),
            self.items,
            how="inner",
            like=self.ratings,
        )
        user_blocks = _build_user_blocks(residuals, "residual", self.tiling).join(
            targets.toDF("user_id", "wanted"), "user_id"
        )
        nonempty_tiles = Lookup(self.tiles.select(*_BLOCKS).distinct(), _BLOCKS)
        block_pairs = join_lookups(
            _met(user_blocks, "wanted", "strips"), nonempty_tiles, how="left_semi"
        )
        task_inputs = [
            self.slicing.to_each(self.tiles.drop("n_common")),
            self.slicing.of_users(block_pairs),
        ]
        task_inputs = union_all(task_inputs, fill_missing=True).repartition(
            self.slicing.n_partitions, *_TASK
        )
        # Tile rows have a null user_id, so they sort before the user blocks.
        task_inputs = task_inputs.sortWithinPartitions(*_TASK, "user_id")
        partial_sums = task_inputs.groupBy(*_TASK).applyInArrow(
            as_grouped_map_function(self.tiling.vote), VOTES
        )
        neighbor_aggs = {
            "n_neighbours": "sum(n)",
            "b_near": regularised_mean(
                "sum(n) * sum(total) / sum(weight)", "sum(n)", base.lam
            ),
        }
        scored = join_lookups(
            base.score(rows),
            build_aggregate_lookup(
                partial_sums, USER_ITEM_KEY, neighbor_aggs, default=0
            ),
            like=rows,
        )
        return scored.withColumn("pred", expr("pred + b_near"))


def find_similar_items(
    ratings: DataFrame, top_n: int = 10, min_common: int = 10
) -> DataFrame:
    """Return the `top_n` most similar items for each item, in the format of `Similarities.best`."""
    return Similarities.of(ratings, min_common).best(top_n)


def _compute_pair_means(ratings: DataFrame, n_partitions: int) -> DataFrame:
    """Return the mean `rating` per user-item pair, partitioned by user. With hot users, aggregate before repartitioning."""
    df = ratings.select(*USER_ITEM_KEY, "rating")
    mean_rating = avg("rating").alias("rating")
    if hot_key_spread(df, "user_id") is None:
        return (
            df.repartition(n_partitions, "user_id")
            .groupBy(*USER_ITEM_KEY)
            .agg(mean_rating)
        )
    return (
        df.groupBy(*USER_ITEM_KEY).agg(mean_rating).repartition(n_partitions, "user_id")
    )


def _build_tile_scales(items: Lookup, tiling: Tiling) -> DataFrame:
    """Return the `scales` of each tile's two blocks: every item's `item_mean` and norm (`length`), in index order."""
    blocks = items.table.groupBy(expr(f"number DIV {tiling.size} AS block"))
    blocks = blocks.agg(
        expr("sort_array(collect_list(struct(number, item_mean, length))) AS items")
    )
    blocks = blocks.selectExpr(
        "block", "struct(items.item_mean AS item_mean, items.length AS length) AS scale"
    )
    second_blocks = blocks.selectExpr(
        "explode(sequence(0L, block)) AS first", "block AS second", "scale AS other"
    )
    return second_blocks.join(blocks.toDF("first", "scale"), "first").selectExpr(
        *_BLOCKS, "array(scale, other) AS scales"
    )


def _build_user_blocks(df: DataFrame, value: str, tiling: Tiling) -> DataFrame:
    """Group each user's rows by item `number` into `strips`: per block, the sorted indices (`places`) and `values`."""
    user_blocks = df.where("user_id IS NOT NULL").groupBy(
        "user_id", expr(f"number DIV {tiling.size} AS block")
    )
    element_sql = f"struct(smallint(number % {tiling.size}) AS place, {value} AS value)"
    user_blocks = user_blocks.agg(
        expr(f"sort_array(collect_list({element_sql})) AS cells")
    )
    vector_sql = "struct(cells.place AS places, cells.value AS values)"
    return user_blocks.groupBy("user_id").agg(
        expr(f"collect_list(struct(block, {vector_sql})) AS strips")
    )


def _met(users: DataFrame, left: str, right: str) -> DataFrame:
    """Return the per-user cross product of the blocks in the `left` and `right` columns."""
    left_exploded = users.selectExpr(
        "user_id", f"inline({left}) AS (first, left)", right
    )
    return left_exploded.selectExpr(
        "user_id", "first", "left", f"inline({right}) AS (second, right)"
    )
