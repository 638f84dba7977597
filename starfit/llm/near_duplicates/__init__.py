"""Near-duplicate detection with SuperMinHash signatures, LSH banding, exact verification and union-find.

Each document is represented by its set of distinct word shingles, with words split on ASCII
whitespace and A to Z lowercased. A text shorter than the shingle size becomes a single shingle.
Shingles are compared by their 64-bit hashes.

Edge cases: a null or blank text has an empty set and matches nothing. A row with a null `doc_id`
also matches nothing and is always kept. Rows that share a `doc_id` are reduced to one
(`deduplicate_by_doc_id`). Texts are not truncated, other columns are not read, and empty input
produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, expr, least, lit

from starfit.llm.arrays import to_bytes_and_offsets, rebatch_by_bytes
from starfit.llm.near_duplicates.linking import SimilarityLinker
from starfit.llm.near_duplicates.prefixes import by_rare_shingles
from starfit.llm.near_duplicates.signatures import (
    compute_band_keys,
    compute_shingle_sets,
    superminhash,
)
from starfit.llm.tables import deduplicate_by_doc_id, pack_rows, text_or_empty
from starfit.operators.lookup import Lookup, join_lookups, join_large_table
from starfit.sources.scratch import checkpoint

_SIGNATURE_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, sketch binary, buckets array<bigint>"

# Candidate pairs are verified unless their estimated similarity is this many standard errors below the threshold.
_SCREENING_MARGIN = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Documents match if their Jaccard similarity is at least `percent` percent.

    Bands are as long as possible while at most `max_miss_rate` of the pairs exactly at the
    threshold share no band. The default is 32 bands of 5 values, which misses three in a million
    pairs at 80% and fewer than one in a hundred million at 85%. The block settings limit how much
    a task compares at once and do not affect recall.
    """

    shingle_words: int = 5
    percent: int = 80
    signature_length: int = 160
    max_miss_rate: float = 5e-6
    block_documents: int = 256
    block_shingles: int = 500_000
    max_stray_blocks: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self._miss_rate(1) > self.max_miss_rate:
            raise ValueError(
                f"signatures of {self.signature_length} values cannot find the pairs at {self.percent}%"
            )

    @property
    def rows_per_band(self) -> int:
        return max(
            n
            for n in range(1, self.signature_length + 1)
            if self._miss_rate(n) <= self.max_miss_rate
        )

    def _miss_rate(self, rows_per_band: int) -> float:
        return (1 - (self.percent / 100) ** rows_per_band) ** (
            self.signature_length // rows_per_band
        )

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each shingle set's size, digest, LSH buckets and `sketch` (the low byte of each signature value)."""
        for batch in rebatch_by_bytes(batches, "text"):
            shingles, offsets = compute_shingle_sets(batch["text"], self.shingle_words)
            signatures = superminhash(shingles, offsets, self.signature_length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": [
                        xxhash.xxh3_128_digest(shingles[start:end])
                        for start, end in pairwise(offsets)
                    ],
                    "sketch": [row.tobytes() for row in signatures.astype(np.uint8)],
                    "buckets": list(compute_band_keys(signatures, self.rows_per_band)),
                }
            )

    def screen(self, tile: pa.RecordBatch) -> Callable[[int], np.ndarray]:
        """Return a function that flags the later rows that may match a given row, based on set sizes and sketches."""
        sketches = np.frombuffer(
            to_bytes_and_offsets(tile["sketch"])[0], np.uint8
        ).reshape(len(tile), -1)
        sizes = tile["n_shingles"].to_numpy()
        threshold = self.percent / 100
        length = sketches.shape[1]
        min_matches = length * threshold - _SCREENING_MARGIN * math.sqrt(
            length * threshold * (1 - threshold)
        )

        def match_later_rows(row: int) -> np.ndarray:
            row_size = sizes[row]
            later_sizes = sizes[row + 1 :]
            passes_size_filter = 100 * np.minimum(
                row_size, later_sizes
            ) >= self.percent * np.maximum(row_size, later_sizes)
            return passes_size_filter & (
                (sketches[row + 1 :] == sketches[row]).sum(axis=1) >= min_matches
            )

        return match_later_rows

    def verify(self, tile: pa.RecordBatch) -> Callable[[int], np.ndarray]:
        """Return a function that flags the later rows that match a given row, based on exact Jaccard similarity."""
        shingles, offsets = compute_shingle_sets(tile["text"], self.shingle_words)
        unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
        sizes = np.diff(offsets)

        def match_later_rows(row: int) -> np.ndarray:
            start, end = offsets[row : row + 2]
            in_row = np.zeros(len(unique_shingles), bool)
            in_row[shingle_ids[start:end]] = True
            overlaps = np.add.reduceat(
                in_row[shingle_ids[end:]], offsets[row + 1 : -1] - end, dtype=np.int64
            )
            return 100 * overlaps >= self.percent * (
                sizes[row] + sizes[row + 1 :] - overlaps
            )

        return match_later_rows


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` (the minimum id in its component) and `kept`."""
    return _build_duplicate_groups(
        deduplicate_by_doc_id(docs.select("doc_id", "text")), similarity
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the document with the minimum `doc_id` in each near-duplicate group, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    duplicate_ids = Lookup(
        _build_duplicate_groups(docs, similarity).where("NOT kept").select("doc_id"),
        ["doc_id"],
    )
    return join_lookups(
        pack_rows(docs, doc_id=col("doc_id")), duplicate_ids, how="left_anti"
    ).select("row.*")


def _build_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    signatures, _ = checkpoint(texts.mapInArrow(similarity.sign, _SIGNATURE_SCHEMA))

    # Collapse documents with identical shingle sets first; the minimum id represents them from here on.
    signatures = signatures.withColumn(
        "digest", expr("if(n_shingles > 0 AND doc_id IS NOT NULL, digest, NULL)")
    )
    by_digest = signatures.where("digest IS NOT NULL").groupBy("digest")
    signature_cols = [
        any_value(name).alias(name) for name in ("n_shingles", "sketch", "buckets")
    ]
    unique_sets, _ = checkpoint(
        by_digest.agg(F.min("doc_id").alias("id"), *signature_cols)
    )

    # A document is in many buckets but only one cluster, so its text is shuffled for verification only once.
    base_load = lit(1 / similarity.block_documents)
    texts = texts.withColumnRenamed("doc_id", "id")
    regroup = partial(
        by_rare_shingles,
        texts=texts,
        shingle_words=similarity.shingle_words,
        percent=similarity.percent,
    )
    make_linker = partial(
        SimilarityLinker, regroup=regroup, max_stray_blocks=similarity.max_stray_blocks
    )
    screening_linker = make_linker(
        unique_sets.select("id", "n_shingles", "sketch"), "sketch", similarity.screen
    )
    clusters = screening_linker.connect(
        _get_bucket_members(unique_sets).withColumns(
            {"load": base_load, "is_host": lit(True)}
        )
    )
    members = clusters.unionByName(
        clusters.selectExpr("root AS id", "root").distinct()
    ).join(unique_sets, "id")
    load = base_load + least(col("n_shingles") / similarity.block_shingles, lit(1))
    members = members.withColumn("load", load).selectExpr(
        "root AS group", "id", "n_shingles AS size", "load"
    )
    roots = make_linker(texts, "text", similarity.verify).connect(
        checkpoint(members)[0].withColumn("is_host", lit(True))
    )

    digest_roots = unique_sets.join(roots, "id", "left").selectExpr(
        "digest", "coalesce(root, id) AS root"
    )
    grouped = join_large_table(
        signatures.select("doc_id", "n_shingles", "digest"), digest_roots, ["digest"]
    )
    grouped = grouped.selectExpr(
        "doc_id", "n_shingles", "coalesce(root, doc_id) AS component_id"
    )
    return grouped.withColumn("kept", expr("doc_id <=> component_id"))


def _get_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return `(group, id, size)` for buckets with two or more members, deduplicating buckets with identical members."""
    members = signatures.selectExpr(
        "explode(buckets) AS group", "id", "n_shingles AS size"
    )
    fingerprint = expr(
        "struct(count(*) AS n, min(id) AS first, bit_xor(xxhash64(id)) AS digest) AS roll"
    )
    candidate_buckets = members.groupBy("group").agg(fingerprint).where("roll.n > 1")
    unique_buckets = Lookup(
        candidate_buckets.groupBy("roll")
        .agg(F.min("group").alias("group"))
        .select("group"),
        ["group"],
    )
    return checkpoint(join_lookups(members, unique_buckets, how="left_semi"))[0]
