"""Merkle manifests: a root hash that commits to a whole dataset, with an inclusion proof (`witness`) for each row.

A row's leaf is the SHA-256 of its fields, each encoded as its byte length, a colon and its value.
The leaves of each partition (by language, by default) form a tree in ID order, and the partition
roots (`subroot`) form a tree in byte order. Digests are lowercase hex and are hashed in that form. There is
no domain separation between leaves and internal nodes, so always recompute a leaf from its row rather than trust one.

A manifest can be extended without the texts it already covers. Appending a leaf only adds right
siblings to the paths of earlier leaves, so one proof per partition shows that a later manifest
contains an earlier one unchanged (Crosby and Wallach, "Efficient Data Structures for Tamper-Evident
Logging", 2009).

Edge cases: a null field is encoded as '-', distinct from an empty string, and null partitions and IDs sort first.
Every row is a leaf, including duplicates. Rows that share an ID are sorted, and matched to manifest rows,
by leaf hash, so a change to one may also be reported for others with that ID. Texts are hashed in full
without normalisation, and other columns are not read. Empty input gives no rows and no root.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    octet_length,
    sha2,
    transform,
    when,
)

from starfit.llm.manifest.forest import MerkleForest
from starfit.llm.manifest.witnesses import MERKLE_PROOF_DDL
from starfit.operators.lookup import Lookup, join_lookups
from starfit.operators.per_key import build_aggregate_lookup
from starfit.operators.running import with_row_number, with_preceding_sum
from starfit.sources.outputs import VersionedOutput, Version
from starfit.sources.scratch import checkpoint


@dataclass(frozen=True)
class ManifestLayout:
    """The `fields` hashed into each leaf, the partition column, and the tree shape."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    part: str = "lang"
    forest: MerkleForest = MerkleForest()

    def leaves_of(self, docs: DataFrame) -> DataFrame:
        """Return `(doc_id, part, digest)`, checkpointed so that the texts are read once and never shuffled."""
        values = [col(name).cast("string") for name in self.fields]
        length_prefixed = [
            coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
            for value in values
        ]
        leaves = docs.select(
            "doc_id", col(self.part).cast("string"), sha2(concat(*length_prefixed), 256)
        )
        return checkpoint(leaves.toDF("doc_id", "part", "digest"))[0]


@dataclass(frozen=True)
class Manifest:
    """The `leaves` with their positions, and a proof for each of their `blocks`: about 100 bytes per document."""

    root: str | None
    leaves: DataFrame
    blocks: DataFrame
    layout: ManifestLayout

    def witnesses(self) -> DataFrame:
        """Return `(doc_id, part, place, leaf, subroot, root, witness)` for every row in the manifest."""
        return self._witnessed(self.leaves)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return `witnesses` plus `folded_root`, the root recomputed from each row in `docs`, and a `verified` flag.

        `status` is 'intact', 'altered', 'missing' (only in the manifest) or 'unlisted' (only in `docs`).
        """
        input_leaves = _with_occurrence_number(self.layout.leaves_of(docs))
        input_leaves = input_leaves.selectExpr(
            "doc_id AS shown_id", "copy AS shown_copy", "digest AS shown"
        )
        joined = _with_occurrence_number(self.leaves).join(
            input_leaves, expr("doc_id <=> shown_id AND copy = shown_copy"), "full"
        )
        joined = joined.withColumn("doc_id", coalesce("doc_id", "shown_id"))
        joined, _ = checkpoint(joined.select(*self.leaves.columns, "shown"))

        unmatched = joined.where("digest IS NULL").select("doc_id", "shown")
        rows = self._witnessed(joined.where("digest IS NOT NULL")).unionByName(
            unmatched, allowMissingColumns=True
        )
        rows = rows.withColumn(
            "folded_root", compute_root_from_proof(col("shown"), col("witness"))
        )
        rows = rows.withColumn("verified", expr("coalesce(folded_root = root, false)"))
        unmatched_status = when(isnull("leaf"), "unlisted").when(
            isnull("shown"), "missing"
        )
        return rows.withColumn(
            "status",
            unmatched_status.when(col("verified"), "intact").otherwise("altered"),
        ).drop("shown")

    def prove(self, docs: DataFrame) -> DataFrame:
        """Check that a subset, such as a shard or a training mix, contains only rows from the manifest.

        Returns `doc_id`, `n_copies` in `docs`, `leaf`, `witness` and `verified` for each distinct row. Rows not
        in the manifest have a null `witness`. Only blocks that contain one of the rows are rehashed.
        """
        join_keys = ["doc_id", "digest"]
        input_leaves = build_aggregate_lookup(
            self.layout.leaves_of(docs),
            join_keys,
            {"n_copies": "count(*)"},
            match_nulls=True,
        )
        matched = join_lookups(self.leaves, input_leaves, how="inner").groupBy(
            *join_keys, "n_copies"
        )
        matched = matched.agg(expr("min(struct(tree, place)) AS at")).select(
            *join_keys, "n_copies", "at.*"
        )
        positions = Lookup(matched, ["tree", "place"], ["n_copies"]).stored()
        matched_keys = Lookup(
            positions.table, join_keys, match_nulls=True, n_rows=positions.n_rows
        )
        unmatched = join_lookups(
            input_leaves.table, matched_keys, how="left_anti", skewed=False
        )

        rows = self._witnessed_at(positions).unionByName(
            unmatched, allowMissingColumns=True
        )
        verified = coalesce(
            compute_root_from_proof(col("digest"), col("witness")) == lit(self.root),
            lit(False),
        )
        return rows.select(
            "doc_id",
            "n_copies",
            col("digest").alias("leaf"),
            "witness",
            verified.alias("verified"),
        )

    def extended(self, docs: DataFrame) -> Manifest:
        """Return the same manifest as `build_manifest` on the existing rows plus `docs`, hashing only the new rows."""
        new_leaves = self.layout.leaves_of(docs)
        return _build_from_leaves(
            self.leaves.select(*new_leaves.columns).union(new_leaves), self.layout
        )

    def sizes(self) -> DataFrame:
        """Return `n_leaves` per `part`. These and the root are all that a later `root_at` check needs from this manifest."""
        return self.leaves.where("place = 0").selectExpr("part", "width AS n_leaves")

    def root_at(self, sizes: DataFrame) -> str | None:
        """Return the root over the first `n_leaves` of each `part`; None if `sizes` is empty or a partition is too small.

        This matches an earlier manifest's root only if all changes since were append-only: rows with
        higher IDs within their partition, or in new partitions. One block per partition is rehashed.
        """
        last_positions = Lookup(
            sizes.selectExpr("part", "n_leaves - 1 AS last"),
            ["part"],
            ["last"],
            match_nulls=True,
        )
        forest = self.layout.forest
        last_leaves = Lookup(
            join_lookups(self.leaves, last_positions, how="inner").where(
                "place = last"
            ),
            ["tree", "place"],
            ["last"],
        )
        rows = self._witnessed_at(last_leaves).where(
            compute_root_from_proof(col("digest"), col("witness")) == lit(self.root)
        )

        # In the earlier tree, the last leaf's path had no right siblings and one level per base-`arity` digit of its position.
        height = sum((col("last") >= span).cast("int") for span in forest.spans)
        earlier_proof = transform(
            F.slice("witness", 1, height), lambda step: step.withField("after", lit(""))
        )
        subroots, metrics = checkpoint(
            rows.select(
                "tree",
                compute_root_from_proof(col("digest"), earlier_proof).alias("digest"),
            )
        )
        if not 0 < metrics["n_rows"] == last_positions.n_rows:
            return None
        return (
            forest.tiers_above(_subroots_to_nodes(subroots, last_positions.n_rows))[-1]
            .first()
            .digest
        )

    def write(self, path: str) -> Version:
        """Publish the manifest as the next version under `path`, recording `root` in the version metadata."""
        tables = {"leaves": self.leaves, "blocks": self.blocks}
        return VersionedOutput(self.leaves.sparkSession, path).publish(
            tables, root=self.root, layout=asdict(self.layout)
        )

    def _witnessed(self, leaves: DataFrame) -> DataFrame:
        rows = self.layout.forest.with_witnesses(
            [leaves], self.blocks
        ).withColumnRenamed("digest", "leaf")
        passthrough_cols = [
            name for name in leaves.columns if name not in self.leaves.columns
        ]
        root = lit(self.root).cast("string").alias("root")
        return rows.select(
            "doc_id",
            "part",
            "place",
            "leaf",
            "subroot",
            root,
            "witness",
            *passthrough_cols,
        )

    def _witnessed_at(self, places: Lookup) -> DataFrame:
        """Return the leaves at the given `(tree, place)` keys, with lookup values and `witness`. Other blocks are not shuffled."""
        forest = self.layout.forest
        block_expr = f"place DIV {forest.block_size} AS block"
        target_blocks = Lookup(
            places.stored().table.selectExpr("tree", block_expr).distinct(),
            ["tree", "block"],
        )
        block_leaves = join_lookups(
            self.leaves.selectExpr("*", block_expr),
            target_blocks,
            how="left_semi",
            skewed=False,
        ).drop("block")
        block_leaves, _ = checkpoint(join_lookups(block_leaves, places, skewed=False))
        block_proofs = join_lookups(
            self.blocks.selectExpr("*", "place AS block"),
            target_blocks,
            how="left_semi",
            skewed=False,
        )
        return forest.with_witnesses([block_leaves], block_proofs).dropna(
            subset=places.values
        )


def build_manifest(
    docs: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> Manifest:
    """Build a manifest for `docs`. Leaves are numbered using range partitioning, so a dominant `part` causes no skew."""
    return _build_from_leaves(layout.leaves_of(docs), layout)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read the latest manifest under `path`. Callers should compare its `root` with a trusted value."""
    version = VersionedOutput(spark, path).current()
    layout_config = version.facts["layout"]
    layout = ManifestLayout(
        tuple(layout_config["fields"]),
        layout_config["part"],
        MerkleForest(**layout_config["forest"]),
    )
    return Manifest(
        version.facts["root"], version.table("leaves"), version.table("blocks"), layout
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf and its inclusion proof. No other manifest data is needed."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def _build_from_leaves(leaves: DataFrame, layout: ManifestLayout) -> Manifest:
    forest = layout.forest
    numbered = with_row_number(leaves, "number", ["part", "doc_id", "digest"])
    partitions = build_aggregate_lookup(
        numbered,
        ["part"],
        {"tree": "min(number)", "width": "count(*)"},
        match_nulls=True,
    )
    leaves = join_lookups(numbered, partitions).selectExpr(
        "doc_id", "part", "tree", "number - tree AS place", "width", "digest"
    )
    *partition_tiers, subroots = forest.tiers_above(leaves.drop("doc_id", "part"))

    subroots = _subroots_to_nodes(subroots, partitions.n_rows)
    *global_tiers, root_tier = forest.tiers_above(subroots)

    proofs = root_tier.selectExpr(
        "*",
        "string(NULL) AS subroot",
        f"CAST(array() AS {MERKLE_PROOF_DDL}) AS witness",
    )
    proofs = forest.with_witnesses([subroots, *global_tiers], proofs)
    proofs = proofs.selectExpr(
        "own_tree AS tree", "0L AS place", "digest AS subroot", "witness"
    )
    blocks, _ = checkpoint(
        forest.with_witnesses(partition_tiers, proofs).select(*proofs.columns)
    )
    return Manifest(
        root_tier.first().digest if partitions.n_rows else None, leaves, blocks, layout
    )


def _subroots_to_nodes(subroots: DataFrame, n_partitions: int) -> DataFrame:
    """Convert partition roots to nodes of the top-level tree, keeping each original tree ID in `own_tree`."""
    subroots = with_row_number(
        subroots.selectExpr("tree AS own_tree", "digest"), "place", ["own_tree"]
    )
    return subroots.selectExpr("*", "0L AS tree", f"{n_partitions}L AS width")


def _with_occurrence_number(leaves: DataFrame) -> DataFrame:
    """Number the rows within each `doc_id` as `copy`, so that joins stay one-to-one even with duplicate IDs."""
    if leaves.groupBy("doc_id").count().where("count > 1").isEmpty():
        return leaves.selectExpr("*", "0L AS copy")
    return with_preceding_sum(leaves, "copy", lit(1), ["digest"], key="doc_id")
