"""Exact distributed Hamming search, using the upper levels of vantage-point trees to partition the table into shards.

In each tree, a fingerprint is assigned to one shard as a *resident* and replicated as a *visitor* to
shards whose boundary is within its search radius. A shard with too many residents is split further,
using a sample that affects only how balanced the parts are. Within a shard, a task builds the rest
of the tree down to small leaves.

Distances over all 64 bits concentrate around 32, so more than half the fingerprints lie within three
bits of any useful boundary. Several trees are therefore used, each measuring one bit range: a pair
that differs in three bits differs in at most one bit in one of the halves, and only a quarter of the
fingerprints lie that close to a boundary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr, xxhash64

from starfit.llm.near_duplicates.components import EDGE_SCHEMA, LINKS_PER_TASK, stars
from starfit.llm.simhash.fingerprints import N_BITS
from starfit.llm.simhash.vantage import (
    VantageSplit,
    HammingMetric,
    find_best_split,
    find_close_pairs,
    partition_into_leaves,
)
from starfit.operators.lookup import Lookup, join_lookups
from starfit.session import get_shuffle_partitions
from starfit.sources.scratch import checkpoint

_SHARD = ["tree", "shard"]
_SEAT = [*_SHARD, "id", "fingerprint", "is_resident"]
_FORKS = "tree int, shard bigint, node bigint, vantage bigint, boundary bigint, metric bigint"
_ROUTED = "tree int, shard bigint, id bigint, fingerprint bigint, is_resident boolean, node bigint"
_MATCHES = "fingerprint bigint, distance int, match_id bigint"

# Maximum split depth and approximate resident sample size for one shard in one pass.
_LEVELS_PER_PASS = 10
_SAMPLED_RESIDENTS = 2**16

# Small tables use smaller shards so that every partition has work, down to this shard size limit.
_MIN_SHARD_SIZE = 2048

# Target this fraction of the shard size limit, so that sampling error rarely forces another pass.
_HEADROOM = 0.75


@dataclass(frozen=True)
class HammingSearch:
    """Finds fingerprints that differ in at most `max_distance` bits. The other settings do not affect the result.

    A task holds up to `max_shard_size` residents and about as many visitors.
    """

    max_distance: int = 3
    n_trees: int = 2
    max_shard_size: int = 2**20

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_distance <= N_BITS
            and 1 <= self.n_trees <= N_BITS
            and self.max_shard_size >= 1
        ):
            raise ValueError(f"{self} is out of range")

    def links(self, points: DataFrame, n_points: int) -> DataFrame:
        """Return `EDGE_SCHEMA` edges with the same connected components as the graph of pairs within `max_distance`.

        `points` must hold distinct `(id, fingerprint)` rows.
        """
        return self._pieces(points, n_points).applyInArrow(
            lambda piece: self._search(piece), EDGE_SCHEMA
        )

    def nearest(
        self, points: DataFrame, n_points: int, queries: DataFrame
    ) -> DataFrame:
        """Return the nearest point within `max_distance`, if any, for each query fingerprint. Ties go to the smallest id.

        Queries are routed only as visitors. They are not compared with each other, and neither are the points.
        """
        pieces = self._pieces(
            points, n_points, queries.select("fingerprint").distinct()
        )
        matches = pieces.applyInArrow(lambda piece: self._match(piece), _MATCHES)
        best = matches.groupBy("fingerprint").agg(
            expr("min(struct(distance, match_id)) AS best")
        )
        return best.select("fingerprint", "best.*")

    def seats(
        self, points: DataFrame, shard_size: int, queries: DataFrame | None = None
    ) -> DataFrame:
        """Return shard assignments: a row per `tree` and `shard` where a point is a resident or a visitor.

        Each row includes the shard's resident and visitor counts. If `queries` is given, they are the only visitors.
        """
        root_exprs = f"explode(sequence(0, {self.n_trees - 1})) AS tree", "0L AS shard"
        assignments = points.selectExpr(
            *root_exprs, "id", "fingerprint", "true AS is_resident"
        )
        if queries is not None:
            assignments = assignments.union(
                queries.selectExpr(
                    *root_exprs,
                    "fingerprint AS id",
                    "fingerprint",
                    "false AS is_resident",
                )
            )
        while True:
            counts = expr("count_if(is_resident) AS n_residents"), expr(
                "count_if(NOT is_resident) AS n_visitors"
            )
            sizes, stats = checkpoint(
                assignments.groupBy(*_SHARD).agg(*counts),
                largest="coalesce(max(n_residents), 0)",
            )
            with_sizes = join_lookups(
                assignments,
                Lookup(
                    sizes, _SHARD, ["n_residents", "n_visitors"], n_rows=stats["n_rows"]
                ),
            )
            if stats["largest"] <= shard_size:
                return with_sizes
            is_oversized = col("n_residents") > shard_size
            reassigned = self._forked(
                with_sizes.where(is_oversized),
                sizes,
                shard_size,
                mutual=queries is None,
            )
            assignments, _ = checkpoint(
                with_sizes.where(~is_oversized)
                .select(*reassigned.columns)
                .union(reassigned)
            )

    def _pieces(
        self, points: DataFrame, n_points: int, queries: DataFrame | None = None
    ) -> GroupedData:
        """Group assignments by shard, salting those with many visitors into pieces that each get all the residents."""
        rows_per_partition = (
            n_points * self.n_trees // get_shuffle_partitions(points.sparkSession)
        )
        assignments = self.seats(
            points,
            min(max(rows_per_partition, _MIN_SHARD_SIZE), self.max_shard_size),
            queries,
        )
        n_pieces = f"(1 + n_visitors DIV {self.max_shard_size})"
        piece_ids = f"if(is_resident, sequence(0L, {n_pieces} - 1), array(pmod(xxhash64(id), {n_pieces})))"
        return assignments.selectExpr(*_SEAT, f"explode({piece_ids}) AS piece").groupBy(
            *_SHARD, "piece"
        )

    def _forked(
        self, assignments: DataFrame, sizes: DataFrame, shard_size: int, mutual: bool
    ) -> DataFrame:
        """Fit splits for each shard and route its points through them, salted so that no task holds the whole shard."""
        sample = assignments.where(
            f"is_resident AND pmod(xxhash64(fingerprint, shard), n_residents) < {_SAMPLED_RESIDENTS}"
        )
        splits = sample.groupBy(*_SHARD).applyInArrow(
            lambda shard_sample: self._fit(shard_sample, shard_size), _FORKS
        )
        n_pieces = f"(1 + (n_residents + n_visitors) DIV {shard_size})"
        splits, _ = checkpoint(splits.join(sizes, _SHARD))
        splits = splits.selectExpr(
            "*", f"explode(sequence(0L, {n_pieces} - 1)) AS piece"
        )
        assignments = assignments.selectExpr(
            *_SEAT, f"pmod(xxhash64(id), {n_pieces}) AS piece"
        )
        pieces = assignments.groupBy(*_SHARD, "piece").cogroup(
            splits.groupBy(*_SHARD, "piece")
        )
        routed = pieces.applyInArrow(
            lambda piece, shard_splits: self._route(piece, shard_splits, mutual),
            _ROUTED,
        )
        return routed.withColumn("shard", xxhash64("shard", "node")).drop("node")

    def _metrics(self, rows: pa.Table) -> list[HammingMetric]:
        """Return the metric for this tree's bit range, and a full-width fallback for fingerprints equal in that range."""
        tree = rows["tree"][0].as_py()
        low, high = (N_BITS * index // self.n_trees for index in (tree, tree + 1))
        return [
            HammingMetric(low, high, self.max_distance // self.n_trees),
            HammingMetric(0, N_BITS, self.max_distance),
        ]

    def _fit(self, sample: pa.Table, shard_size: int) -> pa.Table:
        points = np.sort(sample["fingerprint"].to_numpy())
        metrics = self._metrics(sample)
        splits = []
        leaf_size = max(
            _HEADROOM * shard_size * len(points) / sample["n_residents"][0].as_py(), 1
        )

        def fit_split(node: int, residents: np.ndarray) -> VantageSplit | None:
            if len(residents) <= leaf_size or node >= 2**_LEVELS_PER_PASS:
                return None
            split = find_best_split(residents, metrics)
            splits.append(
                (node, split.vantage, split.limit, metrics.index(split.metric))
            )
            return split

        list(
            partition_into_leaves(
                points, np.ones(len(points), bool), fit_split, mutual=False
            )
        )
        shard_keys = sample.select(_SHARD).take(np.zeros(len(splits), int))
        split_columns = np.array(splits, np.int64).reshape(-1, 4).T
        return pa.table(
            [*shard_keys.columns, *split_columns],
            [*_SHARD, "node", "vantage", "boundary", "metric"],
        )

    def _route(self, assignments: pa.Table, splits: pa.Table, mutual: bool) -> pa.Table:
        metrics = self._metrics(splits)
        rows = splits.to_pylist()
        split_by_node = {
            row["node"]: VantageSplit(
                row["vantage"], row["boundary"], metrics[row["metric"]]
            )
            for row in rows
        }
        points = assignments["fingerprint"].to_numpy()
        is_resident = assignments["is_resident"].to_numpy()
        nodes, residents, visitors = zip(
            *partition_into_leaves(
                points, is_resident, lambda node, _: split_by_node.get(node), mutual
            )
        )
        sizes = list(map(len, residents + visitors))
        routed = assignments.select([*_SHARD, "id", "fingerprint"]).take(
            np.concatenate(residents + visitors)
        )
        routed = routed.append_column(
            "is_resident",
            pa.array(np.arange(len(routed)) < np.count_nonzero(is_resident)),
        )
        return routed.append_column("node", pa.array(np.repeat(nodes + nodes, sizes)))

    def _search(self, piece: pa.Table) -> pa.Table:
        """Find the edges in one piece, contracting them incrementally so that a dense cluster yields one per member."""
        ids, points, is_resident = (
            piece[name].to_numpy() for name in ("id", "fingerprint", "is_resident")
        )
        mutual = piece["piece"][0].as_py() == 0
        edges, n_pending = [np.empty((2, 0), np.int64)], 0
        for pairs in find_close_pairs(
            points, is_resident, self._metrics(piece), self.max_distance, mutual
        ):
            edges.append(ids[pairs])
            n_pending += pairs.shape[1]
            if n_pending > LINKS_PER_TASK:
                edges = [np.array(_contract_edges(edges).columns)]
                n_pending = 0
        return _contract_edges(edges)

    def _match(self, piece: pa.Table) -> pa.Table:
        """Find each visitor's nearest resident. Rows are sorted by id, so one integer key orders by distance, then id."""
        piece = piece.sort_by("id")
        ids, points, is_resident = (
            piece[name].to_numpy() for name in ("id", "fingerprint", "is_resident")
        )
        best_keys = np.full(len(ids), (self.max_distance + 1) * len(ids))
        for query_rows, match_rows in find_close_pairs(
            points, is_resident, self._metrics(piece), self.max_distance, mutual=False
        ):
            distances = np.bitwise_count(
                (points[query_rows] ^ points[match_rows]).view(np.uint64)
            ).astype(np.int64)
            np.minimum.at(best_keys, query_rows, distances * len(ids) + match_rows)
        distances, match_rows = np.divmod(best_keys, len(ids))
        matches = pa.table(
            {
                "fingerprint": points,
                "distance": distances.astype(np.int32),
                "match_id": ids[match_rows],
            }
        )
        return matches.filter(distances <= self.max_distance)


def _contract_edges(edges: list[np.ndarray]) -> pa.Table:
    return stars(pa.table(list(np.hstack(edges)), ["id", "root"]))
