"""Distributed Merkle trees of any size, built tier by tier from aligned blocks.

A tier is a table with `NODE_SCHEMA`: each node has a `digest` and a position (`place`) among the `width`
nodes of its `tree` in that tier. Each task hashes one block of consecutive nodes at a time, and the block
roots form the next tier, which is processed the same way. Proofs are propagated top-down as one row per
block, holding the proof of the block's root, so leaf proofs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from starfit.llm.manifest.witnesses import MERKLE_PROOF_DDL, IncrementalMerkleTree
from starfit.sources.scratch import checkpoint

NODE_SCHEMA = "tree bigint, place bigint, width bigint, digest string"


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees with branching factor `arity`. `block_height`, the levels per block, does not affect digests."""

    arity: int = 8
    block_height: int = 4

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_height < 1:
            raise ValueError(
                "a tree needs an arity of at least 2 and blocks of at least one level"
            )

    @property
    def block_size(self) -> int:
        return self.arity**self.block_height

    @property
    def spans(self) -> list[int]:
        """The number of leaves under a full node at each level, up to the bigint limit."""
        return [
            span for span in (self.arity**level for level in range(63)) if span < 2**63
        ]

    def tiers_above(self, nodes: DataFrame) -> list[DataFrame]:
        """Build and checkpoint the tiers above `nodes`, lowest first. The last tier holds the root of each tree."""
        roots = self._by_block(nodes).applyInArrow(
            lambda block: self._block_root(block), NODE_SCHEMA
        )
        roots, metrics = checkpoint(roots, n_unfinished="count_if(width > 1)")
        return [roots, *self.tiers_above(roots)] if metrics["n_unfinished"] else [roots]

    def with_witnesses(
        self, tiers: Sequence[DataFrame], parent_tier: DataFrame
    ) -> DataFrame:
        """Propagate `subroot` and `witness` from `parent_tier` down to the first of `tiers`, preserving its columns."""
        for nodes in reversed(tiers):
            schema = StructType(
                [
                    *nodes.schema,
                    *StructType.fromDDL(f"subroot string, witness {MERKLE_PROOF_DDL}"),
                ]
            )
            roots = parent_tier.selectExpr(
                "tree AS its_tree", "place AS its_block", "subroot", "witness"
            )
            cogrouped = self._by_block(nodes).cogroup(
                roots.groupBy("its_tree", "its_block")
            )
            parent_tier = cogrouped.applyInArrow(
                lambda block, root: self._witnessed(block, root), schema.toNullable()
            )
        return parent_tier

    def _by_block(self, nodes: DataFrame) -> GroupedData:
        return nodes.withColumn("block", expr(f"place DIV {self.block_size}")).groupBy(
            "tree", "block"
        )

    def _block_root(self, block: pa.Table) -> pa.Table:
        _, root = self._grown(block.sort_by("place"))
        n_blocks = -(-block["width"][0].as_py() // self.block_size)
        return pa.table(
            {
                "tree": block["tree"][:1],
                "place": block["block"][:1],
                "width": [n_blocks],
                "digest": [root],
            }
        )

    def _witnessed(self, block: pa.Table, root: pa.Table) -> pa.Table:
        block = block.sort_by("place").drop_columns("block")
        tree, _ = self._grown(block)
        block = block.append_column(
            "subroot", pa.repeat(root["subroot"][0], len(block))
        )
        return block.append_column("witness", tree.witnesses(root["witness"][0].values))

    def _grown(self, block: pa.Table) -> tuple[IncrementalMerkleTree, str]:
        """Return a block's tree and root. A block with siblings is built to the full `block_height`, even if partial."""
        tree = IncrementalMerkleTree(self.arity)
        for digest in block["digest"].to_pylist():
            tree.append(digest)
        return tree, tree.finish(
            self.block_height if block["width"][0].as_py() > self.block_size else 0
        )
