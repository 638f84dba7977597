"""Connected components using union-find on bounded-size partitions of the edges."""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, pmod, xxhash64

from starfit.operators.lookup import join_large_table
from starfit.sources.scratch import checkpoint

EDGE_SCHEMA = "id bigint, root bigint"
LINKS_PER_TASK = 1_000_000


def find_connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return `(id, root)` for each non-root id, where `root` is the minimum id in its component.

    `links` holds edges between arbitrary ids, in `EDGE_SCHEMA`. Each iteration hash-partitions the
    edges by their larger endpoint, contracts each partition to star graphs with union-find, and
    then points each edge at its root's root. This keeps a component of any size distributed across
    partitions. Iteration stops when every component is a star.
    """
    links, metrics = checkpoint(
        links.selectExpr("greatest(id, root) AS id", "least(id, root) AS root")
    )
    for iteration in count():
        n_partitions = math.ceil(metrics["n_rows"] / links_per_task)
        if n_partitions == 0 or metrics.get("n_unsettled") == 0:
            break
        partitioned = links.select(
            "id",
            "root",
            pmod(xxhash64("id", lit(iteration)), lit(n_partitions)).alias("share"),
        )
        links, _ = checkpoint(
            partitioned.groupBy("share").applyInArrow(stars, EDGE_SCHEMA)
        )
        if n_partitions == 1:
            break
        links, metrics = checkpoint(
            _compress_paths(links), n_unsettled="count_if(unsettled)"
        )
    return links.select("id", "root")


def _compress_paths(links: DataFrame) -> DataFrame:
    """Point each edge at its root's root, flagging it as `unsettled` if it changed or its id has multiple roots."""
    roots = links.groupBy("id").agg(
        F.min("root").alias("least"), F.max("root").alias("greatest")
    )
    grandparents = roots.selectExpr("id AS root", "least AS above")
    joined = join_large_table(links, grandparents, ["root"]).join(roots, "id")
    is_unconverged = expr("bool_or(above IS NOT NULL OR least < greatest) AS unsettled")
    return joined.groupBy("id", coalesce("above", "root").alias("root")).agg(
        is_unconverged
    )


def stars(links: pa.Table) -> pa.Table:
    """Return an `EDGE_SCHEMA` edge from each non-root id to its component's minimum id. `links` must fit in one task."""
    ids, endpoints = np.unique(
        np.concatenate([links["id"].to_numpy(), links["root"].to_numpy()]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parents != np.arange(len(ids))
    return pa.table({"id": ids[is_leaf], "root": ids[parents[is_leaf]]})
