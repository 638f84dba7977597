"""Column expressions for merging and measuring text spans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, coalesce, expr, lit

SPANS_DDL = "array<struct<start: int, end: int>>"


def merge_spans(starts: str, ends: str) -> Column:
    """Merge overlapping or adjacent spans into a `SPANS_DDL` array, given columns of sorted starts and sorted ends.

    A gap occurs exactly where the start at index `n` is greater than the end at index `n - 1`.
    """
    merged_starts = f"filter({starts}, (at, n) -> n = 0 OR at > get({ends}, n - 1))"
    merged_ends = (
        f"filter({ends}, (at, n) -> n = size({ends}) - 1 OR at < get({starts}, n + 1))"
    )
    return expr(f"CAST(arrays_zip({merged_starts}, {merged_ends}) AS {SPANS_DDL})")


def spans_or_empty(spans: str) -> Column:
    return coalesce(spans, array().cast(SPANS_DDL))


def total_span_length(spans: Column | str) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
