"""Nearest neighbour search by collision counting, over vectors sharded by direction.

Similarity is the inner product in double precision. Each query first searches its home shard, the
one it would be assigned to as a vector. The k-th best score found there is a lower bound (`floor`),
and the query is then routed only to shards that can reach that bound. On clustered data, the
fraction searched therefore shrinks as the table grows. Pruning a shard never loses a neighbour.
No shards can be pruned for uniformly distributed high-dimensional vectors.

Edge cases: a row is ignored if its id is null, or its vector is null, empty or zero or has a null
or non-finite component. Rows that share an id are deduplicated to the minimum vector. Only vectors
of the same dimension are compared. Ties are broken by the smaller id. Other columns are not read,
and the output is empty if there are no vectors or no queries.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, row_number

from starfit.llm.neighbours.cells import (
    ShardedVectors,
    embeddings_to_matrix,
    shard_by_direction,
)
from starfit.llm.neighbours.collisions import CollisionIndex, CollisionSearchConfig
from starfit.operators.lookup import Lookup, join_lookups
from starfit.sources.scratch import checkpoint

_FOUND = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    search: CollisionSearchConfig = CollisionSearchConfig(),
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for the top `k` neighbours found per query, excluding its own id.

    Both inputs must have `vec_id` and `embedding` columns.
    """
    shards = shard_by_direction(_get_valid_vectors(vectors), search)
    queries, _ = checkpoint(shards.homes(_get_valid_vectors(queries)))
    home_queries = queries.selectExpr(
        "*", "array(home) AS shards", "double('-inf') AS floor"
    )
    home_results, _ = checkpoint(_search(shards, home_queries, search))

    min_scores = home_results.selectExpr(
        "query_id AS vec_id",
        f"coalesce(get(scores, {search.k - 1}), double('-inf')) AS floor",
    )
    routed, _ = checkpoint(
        shards.within_reach(queries.join(min_scores.hint("merge"), "vec_id"))
    )
    candidates = home_results.union(_search(shards, routed, search))

    candidates = candidates.selectExpr(
        "query_id", "inline(arrays_zip(vec_ids, scores)) AS (vec_id, score)"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= search.k
    )


def _get_valid_vectors(rows: DataFrame) -> DataFrame:
    is_valid = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false)) AND exists(embedding, x -> x != 0)"
    rows = rows.select(col("vec_id").cast("long"), "embedding").where(
        f"vec_id IS NOT NULL AND {is_valid}"
    )
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _search(
    shards: ShardedVectors, routed: DataFrame, search: CollisionSearchConfig
) -> DataFrame:
    """Run each query against each of its `shards`. Queries for a hot shard are split into blocks to limit skew."""
    shard_queries = routed.selectExpr(
        "vec_id", "embedding", "floor", "explode(shards) AS shard"
    )
    block_counts = shard_queries.groupBy("shard").agg(
        ceil(count("*") / search.block_queries).alias("n_blocks")
    )
    block_counts = Lookup(block_counts, ["shard"], ["n_blocks"])
    shard_queries = join_lookups(shard_queries, block_counts).selectExpr(
        "*", "pmod(xxhash64(vec_id, shard), n_blocks) AS block"
    )
    replicated_vectors = join_lookups(
        shards.vectors, block_counts, how="inner"
    ).selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS block")
    cogrouped = replicated_vectors.groupBy("shard", "block").cogroup(
        shard_queries.groupBy("shard", "block")
    )
    schema = "query_id bigint, vec_ids array<bigint>, scores array<double>"
    return cogrouped.applyInArrow(
        lambda shard, query_block: _search_shard(
            shard.sort_by("vec_id"), query_block, search
        ),
        schema,
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, search: CollisionSearchConfig
) -> pa.Table:
    query_ids = query_block["vec_id"].to_numpy()
    if not len(shard) or not len(query_block):
        return pa.table(
            [query_ids, [[]] * len(query_block), [[]] * len(query_block)], _FOUND
        )
    index = CollisionIndex(
        shard["vec_id"].to_numpy(),
        embeddings_to_matrix(shard["embedding"].combine_chunks()),
        search,
    )
    queries = embeddings_to_matrix(query_block["embedding"].combine_chunks())
    min_scores = query_block["floor"].to_numpy()
    vec_ids, scores = zip(*map(index.nearest, queries, query_ids, min_scores))
    return pa.table([query_ids, vec_ids, scores], _FOUND)
