"""Near-duplicate detection using 64-bit SimHash fingerprints and exact vantage-point tree search.

Text is split on ASCII whitespace and only A to Z are lower-cased. Shingles are space-joined words,
weighted by frequency; a text shorter than one shingle is treated as a single shingle. Texts are read
once and never shuffled, and identical fingerprints are deduplicated before the search.

Edge cases: a null or blank text has fingerprint zero, which is matched like any other. A bit that is
set in exactly half the shingles is 0. A row with a null `doc_id` is never grouped and is always kept.
Rows are deduplicated by `doc_id` (see `deduplicate_by_doc_id`). Texts are not truncated, other
columns are not used for matching, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starfit.llm.arrays import rebatch_by_bytes
from starfit.llm.near_duplicates.components import find_connected_components
from starfit.llm.simhash.fingerprints import compute_simhashes
from starfit.llm.simhash.shards import HammingSearch
from starfit.llm.tables import deduplicate_by_doc_id, pack_rows, text_or_empty
from starfit.operators.lookup import Lookup, join_lookups, join_large_table
from starfit.sources.scratch import checkpoint


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprinting settings, plus the `search` that determines which fingerprints are near-duplicates."""

    shingle_words: int = 3
    seed: int = 42
    search: HammingSearch = HammingSearch()

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            hashes = compute_simhashes(batch["text"], self.shingle_words, self.seed)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": hashes.view(np.int64)}
            )


def find_simhash_groups(
    docs: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint`, `component_id` (the smallest id in its component) and `kept`."""
    return group_fingerprints(
        _fingerprint_documents(
            deduplicate_by_doc_id(docs.select("doc_id", "text")), simhash
        ),
        simhash.search,
    )


def drop_simhash_duplicates(
    docs: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep only the document with the smallest `doc_id` in each near-duplicate group, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    duplicate_ids = (
        group_fingerprints(_fingerprint_documents(docs, simhash), simhash.search)
        .where("NOT kept")
        .select("doc_id")
    )
    return join_lookups(
        pack_rows(docs, doc_id=col("doc_id")),
        Lookup(duplicate_ids, ["doc_id"]),
        how="left_anti",
    ).select("row.*")


def group_fingerprints(
    doc_fingerprints: DataFrame, search: HammingSearch = HammingSearch()
) -> DataFrame:
    """Group precomputed fingerprints, such as those stored from several crawls, as `find_simhash_groups` does.

    Expects one `(doc_id, fingerprint)` row per document.
    """
    doc_fingerprints, _ = checkpoint(doc_fingerprints.select("doc_id", "fingerprint"))
    points, n_points = _deduplicate_fingerprints(doc_fingerprints)
    roots = find_connected_components(search.links(points, n_points))
    roots = points.join(roots.hint("merge"), "id", "left").selectExpr(
        "fingerprint", "coalesce(root, id) AS root"
    )
    grouped = join_large_table(doc_fingerprints, roots, ["fingerprint"])
    grouped = grouped.selectExpr(
        "doc_id", "fingerprint", "if(doc_id IS NULL, NULL, root) AS component_id"
    )
    return grouped.withColumn("kept", expr("doc_id <=> component_id"))


def match_known_fingerprints(
    docs: DataFrame, known: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Match a new crawl against known documents, returning `doc_id`, `fingerprint`, `match_id` and `distance`.

    `known` holds the `doc_id` and `fingerprint` of earlier documents, as returned by
    `find_simhash_groups`; rows where either is null are ignored. The match is the nearest fingerprint
    within the distance threshold, with ties broken by smallest id, or null if there is none. Every
    row of `docs` produces an output row, even if its `doc_id` is null or duplicated.
    """
    doc_fingerprints, _ = checkpoint(_fingerprint_documents(docs, simhash))
    matched = join_large_table(
        doc_fingerprints,
        simhash.search.nearest(*_deduplicate_fingerprints(known), doc_fingerprints),
        ["fingerprint"],
    )
    return matched.select("doc_id", "fingerprint", "match_id", "distance")


def _deduplicate_fingerprints(doc_fingerprints: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct fingerprints, each with its smallest `doc_id` as `id`, and their count."""
    non_null = doc_fingerprints.select(
        col("doc_id").cast("long"), "fingerprint"
    ).dropna()
    points, stats = checkpoint(
        non_null.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )
    return points, stats["n_rows"]


def _fingerprint_documents(docs: DataFrame, simhash: SimHashConfig) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    return texts.mapInArrow(simhash.sign, "doc_id bigint, fingerprint bigint")
