"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window
is a fixed number of consecutive words from a benchmark item; a shorter item is a single window. Each
window's fingerprint is its minimum-hash n-gram, so a window that occurs in a document produces the
same fingerprint there and there are no false negatives. Matching fingerprints are then expanded to
their windows and compared word for word, so hash collisions cannot cause false positives.

Edge cases: every document row gets its own result, even if its `doc_id` is null or duplicated. A null
text has no words. An item without words has no windows. An item with a null `item_id` produces hits
but is not listed, and a duplicate item is listed once. Texts are not truncated, other columns are not
read, and an empty benchmark flags no documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    monotonically_increasing_id,
    sha2,
    split,
    unhex,
)

from starfit.llm import spans
from starfit.llm.arrays import rebatch_by_bytes
from starfit.llm.tables import pack_rows, text_or_empty
from starfit.llm.words import ALPHANUMERIC, Minimisers, Words
from starfit.operators.lookup import Lookup, join_lookups, join_large_table
from starfit.sources.scratch import checkpoint

# `passage` covers all windows that selected the fingerprint; `start` is its word offset in the text.
_FINGERPRINT_TYPE = pa.struct(
    {
        "fingerprint": pa.int64(),
        "window_words": pa.int32(),
        "start": pa.int32(),
        "passage": pa.string(),
    }
)
_FINGERPRINTS_DDL = (
    "array<struct<fingerprint: bigint, window_words: int, start: int, passage: string>>"
)

# The Bloom filter is capped at 16 MB. A saturated filter lets more rows into the join but never drops a match.
_FILTER_BITS_PER_WINDOW = 1024
_MAX_FILTER_BITS = 2**27
_FILTER_SHIFTS = (0, 27)


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters. `gram_words` only trades off fingerprint count against false candidate matches."""

    window_words: int = 10
    gram_words: int = 7

    def of_items(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            words = Words.of(batch["text"], ALPHANUMERIC, lower=True)
            lengths = np.minimum(words.counts, self.window_words)
            fingerprints = [[] for _ in range(len(batch))]
            for length, minimisers in self._minimisers(
                words, np.unique(lengths[lengths > 0])
            ):
                _append_fingerprints(
                    fingerprints,
                    words,
                    minimisers,
                    length,
                    lengths[minimisers.text] == length,
                )
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "prints": pa.array(fingerprints, pa.list_(_FINGERPRINT_TYPE)),
                }
            )

    def of_documents(
        self,
        batches: Iterator[pa.RecordBatch],
        lengths: Sequence[int],
        bloom: Broadcast,
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            words = Words.of(batch["text"], ALPHANUMERIC, lower=True)
            fingerprints = [[] for _ in range(len(batch))]
            for length, minimisers in self._minimisers(words, lengths):
                _append_fingerprints(
                    fingerprints,
                    words,
                    minimisers,
                    length,
                    _might_contain(bloom.value, minimisers.fingerprint),
                )
            fingerprints = pa.array(fingerprints, pa.list_(_FINGERPRINT_TYPE))
            yield pa.record_batch(
                {"key": batch["key"], "n_words": words.counts, "prints": fingerprints}
            )

    def _minimisers(
        self, words: Words, lengths: Sequence[int]
    ) -> Iterator[tuple[int, Minimisers]]:
        hashes = words.hashes()
        for length in map(int, lengths):
            yield length, Minimisers.of(
                words, hashes, length, min(self.gram_words, length)
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `hits` and `item_ids` for each document row.

    `hits` are the word spans covered by matching benchmark windows, zero-based and
    end-exclusive. `item_ids` are the IDs of the items containing those windows, as sorted strings.
    """
    item_windows, window_lookup, lengths = _build_benchmark_windows(benchmark, config)
    fingerprinted = _compute_fingerprints(
        docs.select(col("doc_id").alias("key"), text_or_empty()),
        window_lookup,
        lengths,
        config,
    )
    fingerprinted, _ = checkpoint(
        fingerprinted.withColumn("row_no", monotonically_increasing_id())
    )

    matches = join_lookups(
        _expand_to_windows(fingerprinted, "row_no"), window_lookup, how="inner"
    )
    doc_hits = matches.groupBy("row_no").agg(
        expr("sort_array(collect_list(start)) AS starts"),
        expr("sort_array(collect_list(start + window_words)) AS ends"),
        expr("collect_set(item_set) AS item_sets"),
    )
    doc_hits, _ = checkpoint(
        doc_hits.select(
            "row_no", spans.merge_spans("starts", "ends").alias("hits"), "item_sets"
        )
    )
    item_set_members = (
        join_lookups(item_windows, window_lookup)
        .select("item_set", "item_id")
        .distinct()
    )
    doc_items = join_large_table(
        doc_hits.selectExpr("row_no", "explode(item_sets) AS item_set"),
        item_set_members,
        ["item_set"],
    )
    doc_items = doc_items.groupBy("row_no").agg(
        expr("sort_array(collect_set(item_id)) AS item_ids")
    )
    return fingerprinted.join(
        doc_hits.join(doc_items, "row_no").hint("merge"), "row_no", "left"
    ).select(
        col("key").alias("doc_id"),
        "n_words",
        spans.spans_or_empty("hits").alias("hits"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return the rows of `docs` that contain no benchmark window, preserving all columns."""
    text_hash = unhex(sha2("text", 256))
    _, window_lookup, lengths = _build_benchmark_windows(benchmark, config)
    fingerprinted = _compute_fingerprints(
        docs.select(text_hash.alias("key"), text_or_empty()),
        window_lookup,
        lengths,
        config,
    )
    fingerprinted, _ = checkpoint(fingerprinted.where("size(prints) > 0"))
    contaminated_keys = (
        join_lookups(
            _expand_to_windows(fingerprinted, "key"), window_lookup, how="left_semi"
        )
        .select("key")
        .distinct()
    )
    return join_lookups(
        pack_rows(docs, key=text_hash),
        Lookup(contaminated_keys, ["key"]),
        how="left_anti",
    ).select("row.*")


def _build_benchmark_windows(
    benchmark: DataFrame, config: WinnowingConfig
) -> tuple[DataFrame, Lookup, list[int]]:
    """Return the windows of each item, a lookup of distinct windows, and the distinct window lengths.

    To avoid join fan-out when many items share a window, the lookup stores only a 128-bit digest
    of their IDs, in `item_set`.
    """
    items = benchmark.select(col("item_id").cast("string"), text_or_empty())
    items = _expand_to_windows(
        items.mapInArrow(
            config.of_items, f"item_id string, prints {_FINGERPRINTS_DDL}"
        ),
        "item_id",
    )
    items, metrics = checkpoint(
        items.drop("start").distinct(), lengths="collect_set(window_words)"
    )
    item_set_digest = expr(
        "concat_ws(':', bit_xor(xxhash64(0, item_id)), bit_xor(xxhash64(1, item_id))) AS item_set"
    )
    join_keys = ["fingerprint", "window"]
    return (
        items,
        Lookup(
            items.groupBy(join_keys).agg(item_set_digest), join_keys, ["item_set"]
        ).stored(),
        list(metrics["lengths"]),
    )


def _compute_fingerprints(
    texts: DataFrame, window_lookup: Lookup, lengths: list[int], config: WinnowingConfig
) -> DataFrame:
    fingerprint_batches = partial(
        config.of_documents, lengths=lengths, bloom=_build_bloom_filter(window_lookup)
    )
    return texts.mapInArrow(
        fingerprint_batches,
        f"key {texts.dtypes[0][1]}, n_words bigint, prints {_FINGERPRINTS_DDL}",
    )


def _expand_to_windows(fingerprinted: DataFrame, id_col: str) -> DataFrame:
    """Explode each fingerprint into one row per window that selected it."""
    words = split("passage", r"[\p{ASCII}&&[^0-9a-z]]+")
    fingerprints = fingerprinted.select(id_col, inline("prints")).withColumn(
        "words", words
    )
    windows = fingerprints.selectExpr(
        "*", "explode(sequence(0, size(words) - window_words)) AS shift"
    )
    windows = windows.withColumn(
        "window", expr("array_join(slice(words, shift + 1, window_words), ' ')")
    )
    return windows.selectExpr(
        id_col, "fingerprint", "window", "window_words", "start + shift AS start"
    )


def _append_fingerprints(
    fingerprints: list[list],
    words: Words,
    minimisers: Minimisers,
    length: int,
    mask: np.ndarray,
) -> None:
    for i in np.flatnonzero(mask):
        text_idx = minimisers.text[i]
        start = minimisers.start[i]
        passage = words.data[words.starts[start] : words.ends[minimisers.end[i] - 1]]
        fingerprints[text_idx].append(
            (minimisers.fingerprint[i], length, start - words.bounds[text_idx], passage)
        )


def _build_bloom_filter(window_lookup: Lookup) -> Broadcast:
    """Broadcast a Bloom filter so tasks can drop nearly all non-benchmark fingerprints before the join."""
    n_bits = min(
        2 ** (_FILTER_BITS_PER_WINDOW * (window_lookup.n_rows + 1)).bit_length(),
        _MAX_FILTER_BITS,
    )
    probes = ", ".join(
        f"shiftright(fingerprint, {shift}) & {n_bits - 1}" for shift in _FILTER_SHIFTS
    )
    bit_positions = window_lookup.table.selectExpr(f"explode(array({probes})) AS bit")
    nonzero_cells = bit_positions.groupBy(expr("bit DIV 64 AS cell")).agg(
        expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    )
    nonzero_cells = nonzero_cells.toArrow()
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bit_positions.sparkSession.sparkContext.broadcast(bitset)


def _might_contain(bitset: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    probes = [
        fingerprints >> shift & (64 * len(bitset) - 1) for shift in _FILTER_SHIFTS
    ]
    return np.logical_and.reduce([bitset[bit >> 6] >> (bit & 63) & 1 for bit in probes])
