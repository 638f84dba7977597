"""Exact repeated-substring detection using a sparse suffix array (Grabowski and Raniszewski, 2015).

Text is split on ASCII whitespace and words are compared without normalisation. Only suffixes that
start at a minimiser are sampled, about one in twenty. Every sufficiently long passage contains one,
at the same relative position in each occurrence. The suffixes are partitioned by their leading words
and sorted, adjacent suffixes are compared, and matches are extended in both directions.

A word is *repeated* if it lies in a window of `min_words` consecutive words that also occurs
elsewhere, in the same or another document. It is *cut* (removed) if that window has an earlier
occurrence, ordered by `doc_id` and then by position.

Edge cases: null, empty and short texts have no repeats and are left unchanged, as are rows with a
null `doc_id`. Rows are deduplicated by `doc_id` (see `deduplicate_by_doc_id`). Texts are not
truncated, other columns are not used for matching, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    make_valid_utf8,
    size,
    struct,
    when,
)

from starfit.llm import spans
from starfit.llm.arrays import rebatch_by_bytes, rebatch_by_group
from starfit.llm.tables import deduplicate_by_doc_id, pack_rows, text_or_empty
from starfit.llm.words import Minimisers, Words, compute_ngram_hashes
from starfit.operators.lookup import Lookup, join_lookups, join_large_table
from starfit.sources.scratch import checkpoint, checkpoint_columnar

# A suffix's context is the byte range of all windows that selected it; `lead` counts the context words before it.
_SUFFIX_SCHEMA = (
    "doc_id bigint, head bigint, position int, lead int, first_byte int, n_bytes int"
)

# A span with a null `digest` is a confirmed repeat. Otherwise it is a candidate window that may occur in another slice.
_SPAN_SCHEMA = (
    "doc_id bigint, start int, end int, is_cut boolean, head bigint, digest bigint"
)

# Suffixes are grouped into sections of this many words, and each section is joined to its text once.
_SECTION_WORDS = 100_000


@dataclass(frozen=True)
class SuffixSamplingConfig:
    """Suffix sampling settings. Only `min_words` affects the result.

    A suffix's `head` is its first `gram_words` words. Longer heads produce fewer chance matches but
    sample more suffixes. A head with more than `slice_suffixes` suffixes is salted into slices that
    are sorted separately.
    """

    min_words: int = 50
    gram_words: int = 12
    slice_suffixes: int = 1024

    @property
    def head_words(self) -> int:
        return min(self.gram_words, self.min_words)

    def sample(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            words = Words.of(batch["text"])
            minimisers = Minimisers.of(
                words, words.hashes(), self.min_words, self.head_words
            )
            locations = {
                "position": minimisers.position - words.bounds[minimisers.text],
                "lead": minimisers.position - minimisers.start,
                "first_byte": words.starts[minimisers.start]
                - words.text_bounds[minimisers.text],
                "n_bytes": words.ends[minimisers.end - 1]
                - words.starts[minimisers.start],
            }
            locations = {
                name: values.astype(np.int32) for name, values in locations.items()
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(minimisers.text),
                    "head": minimisers.fingerprint,
                    **locations,
                }
            )

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in rebatch_by_group(
            rebatch_by_bytes(batches, "context"), "head", "slice"
        ):
            batch = batch.sort_by([("doc_id", "ascending"), ("position", "ascending")])
            words = Words.of(batch["context"])
            suffix_starts = words.bounds[:-1] + batch["lead"].to_numpy()
            is_repeated, has_earlier = self._match(words, suffix_starts)
            yield self._stretches(batch, is_repeated & ~has_earlier, is_cut=False)
            yield self._stretches(batch, has_earlier, is_cut=True)
            if batch["is_sliced"].true_count:
                yield self._open_windows(
                    batch,
                    words,
                    ~has_earlier & batch["is_sliced"].to_numpy(False)[:, None],
                )

    def _match(self, words: Words, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks by suffix and left shift: whether any other suffix, or an earlier one, shares that window.

        Suffixes with a long enough common prefix are adjacent in sorted order, and those with a long
        enough common left context are adjacent when sorted by their preceding words. Intersecting the
        runs from both orders finds a match even when other suffixes sort between the matching pair.
        """
        codes = words.encoded().indices.to_numpy()
        n_shifts = self.min_words - self.head_words + 1
        right_ranks, right_lcp = _rank_word_sequences(
            codes, starts, +1, words.bounds[1:] - starts, self.min_words
        )
        left_ranks, left_lcp = _rank_word_sequences(
            codes, starts - 1, -1, starts - words.bounds[:-1], n_shifts - 1
        )
        is_repeated, has_earlier = np.empty((2, len(starts), n_shifts), bool)
        for shift in range(n_shifts):
            right_runs = np.cumsum(right_lcp < self.min_words - shift)[right_ranks]
            left_runs = np.cumsum(left_lcp < shift)[left_ranks]
            groups = np.unique_all(right_runs * (len(starts) + 1) + left_runs)
            is_repeated[:, shift] = groups.counts[groups.inverse_indices] > 1
            has_earlier[:, shift] = groups.indices[groups.inverse_indices] < np.arange(
                len(starts)
            )
        return is_repeated, has_earlier

    def _stretches(
        self, batch: pa.RecordBatch, mask: np.ndarray, is_cut: bool
    ) -> pa.RecordBatch:
        """Merge each suffix's flagged windows into one span. They always overlap, since all contain its head."""
        rows = np.flatnonzero(mask.any(axis=1))
        min_shift = mask[rows].argmax(axis=1)
        max_shift = mask.shape[1] - 1 - mask[rows, ::-1].argmax(axis=1)
        nulls = pa.nulls(len(rows), pa.int64())
        return pa.record_batch(
            self._placed(batch, rows, min_shift, max_shift, is_cut)
            | {"head": nulls, "digest": nulls}
        )

    def _open_windows(
        self, batch: pa.RecordBatch, words: Words, is_first: np.ndarray
    ) -> pa.RecordBatch:
        starts = (words.bounds[:-1] + batch["lead"].to_numpy())[:, None] - np.arange(
            is_first.shape[1]
        )
        in_bounds = (starts >= words.bounds[:-1, None]) & (
            starts + self.min_words <= words.bounds[1:, None]
        )
        rows, shifts = np.nonzero(in_bounds & is_first)
        digests = compute_ngram_hashes(words.hashes(), self.min_words)[
            starts[rows, shifts]
        ].view(np.int64)
        keys = {"head": batch["head"].take(rows), "digest": digests}
        return pa.record_batch(
            self._placed(batch, rows, shifts, shifts, is_cut=False) | keys
        )

    def _placed(
        self,
        batch: pa.RecordBatch,
        rows: np.ndarray,
        min_shift: np.ndarray,
        max_shift: np.ndarray,
        is_cut: bool,
    ) -> dict:
        positions = batch["position"].to_numpy()[rows]
        return {
            "doc_id": batch["doc_id"].take(rows),
            "start": (positions - max_shift).astype(np.int32),
            "end": (positions - min_shift + self.min_words).astype(np.int32),
            "is_cut": np.full(len(rows), is_cut),
        }


def remove_repeated_spans(
    docs: DataFrame, config: SuffixSamplingConfig = SuffixSamplingConfig()
) -> DataFrame:
    """Remove the cut words from `text` and add the span columns `repeats` and `cuts`.

    Spans are zero-based, end-exclusive word offsets into the original text. Existing columns with
    these two names are replaced.
    """
    docs = deduplicate_by_doc_id(docs.drop("repeats", "cuts"))
    texts = docs.select(col("doc_id").cast("long"), text_or_empty()).where(
        "doc_id IS NOT NULL"
    )
    doc_spans = _merge_spans_by_document(
        _find_repeated_spans(texts, config), config.min_words
    )
    rows = join_lookups(
        pack_rows(docs, doc_id=col("doc_id")),
        Lookup(doc_spans, ["doc_id"], ["repeats", "cuts"]),
        skewed=False,
    )
    # Only send texts that have cuts to the Python UDF.
    text_to_cut = when(size("cuts") > 0, make_valid_utf8("row.text"))
    text = coalesce(
        arrow_udf(lambda texts, cuts: _remove_spans(texts, cuts), "string")(
            text_to_cut, "cuts"
        ),
        "row.text",
    )
    rows = rows.withColumn("row", col("row").withField("text", text))
    return rows.select(
        "row.*",
        *[spans.spans_or_empty(name).alias(name) for name in ("repeats", "cuts")],
    )


def _find_repeated_spans(texts: DataFrame, config: SuffixSamplingConfig) -> DataFrame:
    # A suffix with a unique head cannot match, so drop it before joining to the text.
    suffixes, _ = checkpoint_columnar(texts.mapInArrow(config.sample, _SUFFIX_SCHEMA))
    suffixes = join_large_table(
        suffixes, suffixes.groupBy("head").count().where("count > 1"), ["head"], "inner"
    )
    sections = suffixes.groupBy("doc_id", expr(f"position DIV {_SECTION_WORDS}"))
    suffixes = sections.agg(collect_list(struct("*")).alias("kept"))
    suffixes = texts.join(suffixes, "doc_id").selectExpr(
        "CAST(text AS binary) AS bytes", "kept"
    )
    suffixes = suffixes.select("bytes", inline("kept")).selectExpr(
        "doc_id",
        "head",
        "position",
        "lead",
        "substring(bytes, first_byte + 1, n_bytes) AS context",
        f"pmod(xxhash64(doc_id, position), ceil(count / {config.slice_suffixes})) AS slice",
        f"count > {config.slice_suffixes} AS is_sliced",
    )
    suffixes = suffixes.repartition("head", "slice").sortWithinPartitions(
        "head", "slice"
    )
    slice_spans, _ = checkpoint(suffixes.mapInArrow(config.compare, _SPAN_SCHEMA))

    # Each slice emitted its first occurrence of every window. Match these across slices by hash.
    windows = slice_spans.where("digest IS NOT NULL")
    earliest = windows.groupBy("head", "digest").agg(
        expr("min((doc_id, start)) AS at"), expr("count(*) AS n")
    )
    earliest = earliest.where("n > 1").selectExpr(
        "head", "digest", "at.doc_id AS first_doc", "at.start AS first_start"
    )
    windows = join_lookups(
        windows,
        Lookup(earliest, ["head", "digest"], ["first_doc", "first_start"]),
        how="inner",
    )
    windows = windows.withColumn(
        "is_cut", expr("doc_id != first_doc OR start != first_start")
    )
    return slice_spans.where("digest IS NULL").unionByName(
        windows.select(*slice_spans.columns)
    )


def _merge_spans_by_document(repeated_spans: DataFrame, min_words: int) -> DataFrame:
    """Merge each document's overlapping spans into `repeats` and `cuts`.

    Spans that start fewer than `min_words` apart overlap, so most can be pre-aggregated before `collect_list`.
    """
    repeated_spans = repeated_spans.groupBy(
        "doc_id", "is_cut", expr(f"start DIV {min_words}")
    )
    repeated_spans = repeated_spans.agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    bounds = repeated_spans.groupBy("doc_id").agg(
        *[
            expr(f"sort_array(collect_list({bound})) AS {bound}s")
            for bound in ("start", "end")
        ],
        *[
            expr(f"sort_array(collect_list(if(is_cut, {bound}, NULL))) AS cut_{bound}s")
            for bound in ("start", "end")
        ],
    )
    repeats = spans.merge_spans("starts", "ends")
    cuts = spans.merge_spans("cut_starts", "cut_ends")
    return bounds.select("doc_id", repeats.alias("repeats"), cuts.alias("cuts"))


def _rank_word_sequences(
    codes: np.ndarray, starts: np.ndarray, step: int, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the word sequences that begin at `starts` and run in the direction of `step`.

    Returns each sequence's rank and the longest common prefix (LCP) array: for each rank, the number
    of leading words shared with the previous rank. Every sequence ends in a unique sentinel that
    matches no other sequence.
    """
    columns = np.arange(width + 1)
    sentinels = -1 - np.arange(len(starts), dtype=codes.dtype)[:, None]
    rows = np.where(
        columns < lengths[:, None],
        codes.take(starts[:, None] + step * columns, mode="clip"),
        sentinels,
    )
    order = np.argsort(rows.view(f"V{rows[0].nbytes}").ravel())
    lcp = (rows[order[1:]] != rows[order[:-1]]).argmax(axis=1)
    return np.argsort(order), np.append(0, lcp)


def _remove_spans(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Remove each cut span and the whitespace after it, preserving trailing whitespace at the end of the text."""
    cleaned = [None] * len(texts)
    for row in np.flatnonzero(texts.is_valid()):
        words = Words.of(texts[row : row + 1])
        word_offsets = np.append(words.starts, words.ends[-1])
        bounds = [
            0,
            *(
                word_offsets[bound]
                for cut in cuts[row].as_py()
                for bound in cut.values()
            ),
            len(words.data),
        ]
        cleaned[row] = b"".join(
            words.data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
    return pa.array(cleaned, pa.string())
