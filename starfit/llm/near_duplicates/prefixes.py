"""Exact prefix filtering to split large groups of documents that share boilerplate but are not similar.

Based on Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008.
With shingles sorted by ascending frequency, the first shingle that two similar sets share falls in
a prefix of both. Boilerplate sorts last, so it only groups documents that contain little else.

The suffix starting at that shingle gives an upper bound on the overlap. A member is a host
(`is_host`) if that bound allows a match with a set of its own size. The smaller of two similar sets
is always a host, so non-hosts need not be compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starfit.functions.measures import to_aliased_columns
from starfit.llm.arrays import rebatch_by_bytes
from starfit.llm.near_duplicates.signatures import compute_shingle_sets
from starfit.operators.lookup import Lookup, join_lookups
from starfit.sources.scratch import checkpoint, checkpoint_columnar


def by_rare_shingles(
    ids: DataFrame, texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return `(group, id, is_host)` such that any two `ids` with similar `texts` share a group where one is a host."""

    def build_overlap_filter(other_size: str) -> str:
        return (
            f"{100 + percent} * (size - n_before) >= {percent} * (size + {other_size})"
        )

    explode_shingles = partial(_explode_shingles, shingle_words=shingle_words)
    texts = join_lookups(texts, Lookup(ids, ["id"]), how="left_semi", skewed=False)
    shingles, _ = checkpoint_columnar(
        texts.mapInArrow(explode_shingles, "id bigint, size bigint, group bigint")
    )
    frequencies = Lookup(
        shingles.groupBy("group").count().where("count > 1"),
        ["group"],
        ["count"],
        default=1,
    )

    frequency_window = "OVER (PARTITION BY id ORDER BY count, group)"
    window_cols = to_aliased_columns(
        n_before=f"row_number() {frequency_window} - 1",
        previous=f"lag(group) {frequency_window}",
    )
    scaled_max_overlap = "100 * (size - n_before)"
    prefixes = (
        join_lookups(shingles, frequencies)
        .select("*", *window_cols)
        .where(f"count > 1 AND {scaled_max_overlap} >= {percent} * size")
    )
    prefixes, _ = checkpoint(
        prefixes.selectExpr("*", f"{build_overlap_filter('size')} AS is_host")
    )

    # Skip groups whose members all have the same preceding shingle: they are already grouped under it.
    is_new = "count(*) > 1 AND (min(n_before) = 0 OR min(previous) < max(previous))"
    group_aggs = to_aliased_columns(
        fewest_before="min(n_before)",
        smallest_host="min(size) FILTER (WHERE is_host)",
        is_new=is_new,
    )
    groups = Lookup(
        prefixes.groupBy("group").agg(*group_aggs).where("is_new"),
        ["group"],
        ["fewest_before", "smallest_host"],
    )
    members = join_lookups(prefixes, groups, how="inner").where(
        f"{scaled_max_overlap} >= {percent} * (size + fewest_before)"
    )
    return members.where(build_overlap_filter("smallest_host")).select(
        "group", "id", "is_host"
    )


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text"):
        shingles, offsets = compute_shingle_sets(batch["text"], shingle_words)
        sizes = np.diff(offsets)
        ids = batch["id"].to_numpy().repeat(sizes)
        yield pa.record_batch(
            {"id": ids, "size": sizes.repeat(sizes), "group": shingles.view(np.int64)}
        )
