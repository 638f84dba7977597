"""Find which members of a group are connected under a similarity test, without materializing all pairs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, expr, inline, struct

from starfit.functions.measures import to_aliased_columns
from starfit.llm.arrays import rebatch_by_bytes, rebatch_by_group
from starfit.llm.near_duplicates.components import (
    EDGE_SCHEMA,
    find_connected_components,
)
from starfit.operators.lookup import Lookup, join_lookups
from starfit.operators.per_key import build_aggregate_lookup
from starfit.sources.scratch import checkpoint
from starfit.sources.tables import union_all

# Takes a tile's rows and returns a function that maps a row index to a mask of the later rows similar to it.
SimilarityTest = Callable[[pa.RecordBatch], Callable[[int], np.ndarray]]

_TILE = ["group", "low", "high"]
_VISITORS_PER_BLOCK = 32

# Maps each side of an unresolved group to the sides it is compared with. "Stray" members are outside the main
# component, and "guests" are non-hosts. Main-main pairs are already connected, and guest-guest pairs need no test.
_MEETS = {
    "stray_hosts": ("stray_hosts", "stray_guests", "main_hosts", "main_guests"),
    "stray_guests": ("stray_hosts", "main_hosts"),
    "main_hosts": ("stray_hosts", "stray_guests"),
    "main_guests": ("stray_hosts",),
}


@dataclass(frozen=True)
class SimilarityLinker:
    """Link similar members of candidate groups into connected components.

    `evidence` has one row per `id` with the columns that `test` reads. `bulk` names the large
    column, which is used to size batches.

    `regroup` takes ids and returns smaller groups `(group, id, is_host)` such that any two similar
    ids share a group in which at least one of them has `is_host` set.
    """

    evidence: DataFrame
    bulk: str
    test: SimilarityTest
    regroup: Callable[[DataFrame], DataFrame]
    max_stray_blocks: float

    def connect(self, members: DataFrame) -> DataFrame:
        """Return the connected components of the similar pairs in `(group, id, size, load, is_host)`.

        Groups are split into blocks with a total `load` of about 1, and each block is linked
        independently. A few members of each block are replicated to a second block, and the group's
        smallest member to all blocks. This resolves any number of near-identical documents, or pages
        built from one template, in linear time. Members left outside their group's main component
        are then compared with every block that could contain a match, so no link is missed. That
        step is quadratic in the number of hosts outside the main component, so a group in which
        they exceed `max_stray_blocks` blocks is regrouped first.
        """
        group_stats = build_aggregate_lookup(
            members,
            ["group"],
            {"n_blocks": "ceil(sum(load))", "smallest": "min(struct(size, id)).id"},
        )
        members, metrics = checkpoint(
            join_lookups(members, group_stats), n_divided="count_if(n_blocks > 1)"
        )
        primary = "pmod(xxhash64(id), n_blocks)"
        secondary = "pmod(xxhash64(id, 1), n_blocks)"
        is_replicated = f"{primary} != {secondary} AND abs(xxhash64(id, 2) / pow(2, 63)) < {_VISITORS_PER_BLOCK} * load"
        block_ids = f"if(id = smallest, sequence(0, n_blocks - 1), if({is_replicated}, array({primary}, {secondary}), array({primary})))"
        blocks = members.selectExpr("group", "id", f"explode({block_ids})")
        components = find_connected_components(
            self._links(
                blocks.selectExpr(
                    "group", "col AS low", "col AS high", "id", "id AS root"
                )
            )
        )
        if not metrics["n_divided"]:
            return components

        is_oversized = col("n_stray_hosts") > self.max_stray_blocks
        members = _get_unresolved_members(
            members.where("n_blocks > 1"), components
        ).withColumn("is_crowd", is_oversized)
        members, metrics = checkpoint(members, n_crowded="count_if(is_crowd)")
        extra_edges = []
        if metrics["n_crowded"] < metrics["n_rows"]:
            extra_edges.append(self._links(_stray_tiles(members.where("NOT is_crowd"))))
        if metrics["n_crowded"]:
            to_regroup = (
                members.where("is_crowd").select("id", "size", "load").distinct()
            )
            extra_edges.append(
                replace(self, max_stray_blocks=math.inf).connect(
                    self.regroup(to_regroup).join(to_regroup, "id")
                )
            )
        return (
            find_connected_components(union_all([components, *extra_edges]))
            if extra_edges
            else components
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        assignments = tiles.groupBy("id").agg(
            collect_list(struct(*_TILE, "root")).alias("seats")
        )
        tile_rows = join_lookups(
            self.evidence,
            Lookup(assignments, ["id"], ["seats"]),
            how="inner",
            skewed=False,
        )
        tile_rows = tile_rows.select(*self.evidence.columns, inline("seats"))
        link_partition = partial(_link_tiles, bulk=self.bulk, test=self.test)
        return (
            tile_rows.repartition(*_TILE)
            .sortWithinPartitions(*_TILE)
            .mapInArrow(link_partition, EDGE_SCHEMA)
        )


def _get_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of groups with multiple components, with their `root`, `side` and each side's block count."""
    members = members.join(components, "id", "left").withColumn(
        "root", coalesce("root", "id")
    )
    members, _ = checkpoint(
        members.select("group", "id", "size", "load", "is_host", "root")
    )
    load_aggs = to_aliased_columns(
        hosts="sum(if(is_host, load, 0))", guests="sum(if(is_host, 0, load))"
    )
    component_loads = members.groupBy("group", "root").agg(*load_aggs)
    main_expr = "max(struct(hosts + guests AS load, root, hosts, guests))"
    totals = component_loads.groupBy("group").agg(
        *to_aliased_columns(
            n="count(*)", main=main_expr, hosts="sum(hosts)", guests="sum(guests)"
        )
    )
    layout_exprs = {"main_root": "main.root"}
    for role in ("hosts", "guests"):
        layout_exprs |= {
            f"n_main_{role}": f"ceil(main.{role})",
            f"n_stray_{role}": f"ceil({role} - main.{role})",
        }
    layouts = Lookup(
        totals.where("n > 1").select("group", *to_aliased_columns(layout_exprs)),
        ["group"],
        layout_exprs,
    )
    side = expr(
        "concat(if(root = main_root, 'main_', 'stray_'), if(is_host, 'hosts', 'guests'))"
    )
    return join_lookups(members, layouts, how="inner").withColumn("side", side)


def _stray_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles, each a pair of blocks `low` and `high`. A block number modulo 4 identifies its side."""
    own_block, other_blocks, n_sides = [], [], len(_MEETS)
    blocks_by_side = {
        side: f"if(n_{side} > 0, sequence({n}, {n_sides} * n_{side} - 1, {n_sides}), array())"
        for n, side in enumerate(_MEETS)
    }
    for n, (side, other_sides) in enumerate(_MEETS.items()):
        own_block.append(
            f"WHEN '{side}' THEN {n} + {n_sides} * pmod(xxhash64(id), n_{side})"
        )
        other_blocks.append(
            f"WHEN '{side}' THEN concat({', '.join(blocks_by_side[other] for other in other_sides)})"
        )
    own_block, other_blocks = (
        f"CASE side {' '.join(cases)} END" for cases in (own_block, other_blocks)
    )
    block_pairs = members.selectExpr(
        "*", f"{own_block} AS block", f"explode({other_blocks}) AS other"
    )
    return block_pairs.selectExpr(
        "group",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "id",
        "root",
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], bulk: str, test: SimilarityTest
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(rebatch_by_bytes(batches, bulk), *_TILE):
        initial_roots = batch["root"].to_numpy()
        roots = initial_roots.copy()
        for start, end in pairwise(offsets):
            _union_similar_rows(roots[start:end], test(batch[start:end]))
        yield pa.record_batch(
            list(
                np.unique(
                    np.array([initial_roots, roots])[:, roots != initial_roots], axis=1
                )
            ),
            ["id", "root"],
        )


def _union_similar_rows(
    roots: np.ndarray, match_later_rows: Callable[[int], np.ndarray]
) -> None:
    """Assign connected rows their minimum root in place, stopping early once no remaining pair can add a link."""
    for row in range(len(roots) - 1):
        later_roots = roots[row + 1 :]
        has_different_root = later_roots != roots[row]
        if not has_different_root.any():
            return
        if len(
            matched_roots := later_roots[has_different_root & match_later_rows(row)]
        ):
            merged_roots = np.append(matched_roots, roots[row])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
