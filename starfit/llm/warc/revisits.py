"""Resolve "not modified" revisits to the content of their original responses.

A revisit is a record with the server-not-modified profile, or any response with status 304. It is
matched to the latest strictly earlier full response (status 200, not truncated) for the same
canonical URL. Its `outcome` is one of:

    confirmed           its ETag, or Last-Modified if it has no ETag, matches the original's
    assumed             it has no validator to check
    validator_mismatch  the server validated a different version from the archived one
    no_original         there is no earlier full response

Only the first two get a payload and merged headers; the others keep their own headers.

Edge cases: every revisit produces one row, including duplicates. A revisit without a URL or date has no
original, and a response missing either is never used as one. Ties on date are broken by the greatest
`record_id`. Null headers are treated as empty. Payloads are never truncated, extra columns are ignored,
and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    lower,
    split,
    struct,
    transform,
    when,
)

from starfit.llm.tables import deduplicate_by_key
from starfit.llm.warc.records import get_header
from starfit.llm.warc.urls import canonicalise_url
from starfit.operators.lookup import join_large_table
from starfit.operators.running import with_preceding_max
from starfit.sources.scratch import checkpoint

# Headers that a 304 must not update (RFC 9111, section 3.2): hop-by-hop headers and those describing the stored payload.
CONNECTION_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
PAYLOAD_HEADERS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

_IS_FULL_RESPONSE = "type = 'response' AND status = 200 AND is_truncated IS NOT TRUE AND url IS NOT NULL AND date IS NOT NULL"
_IS_REVISIT = "type IN ('response', 'revisit') AND status = 304 OR type = 'revisit' AND profile LIKE '%server-not-modified'"


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve the revisits in the output of `parse_records`, returning one row per revisit.

    The output columns are `record_id`, `url`, `canonical_url`, `date`, `outcome`, `original_id`, `original_date`,
    `headers` and `payload`. The as-of join runs on headers only, so payloads are shuffled just once.
    """
    capture_key = expr("struct(record_id, xxhash64(url, date, payload) AS content)")
    visits = records.where(f"{_IS_FULL_RESPONSE} OR {_IS_REVISIT}").select(
        "record_id",
        "url",
        canonicalise_url(col("url")).alias("canonical_url"),
        "date",
        coalesce("headers", array()).alias("headers"),
        when(expr(_IS_FULL_RESPONSE), capture_key).alias("capture"),
    )
    visits, _ = checkpoint(visits)

    is_full = col("capture").isNotNull()
    response = when(is_full, struct("date", "capture", "headers"))
    revisits = with_preceding_max(
        visits, "original", response, ["date", is_full], key="canonical_url"
    ).where(~is_full)
    revisit_headers = col("headers")
    original_headers = col("original.headers")
    outcome = when(isnull("original"), "no_original").otherwise(
        _check_validators(revisit_headers, original_headers)
    )
    revisits = revisits.withColumn("outcome", outcome)
    is_resolved = col("outcome").isin("confirmed", "assumed")
    revisits, _ = checkpoint(
        revisits.select(
            *["record_id", "url", "canonical_url", "date", "outcome"],
            col("original.capture.record_id").alias("original_id"),
            col("original.date").alias("original_date"),
            when(is_resolved, _merge_headers(revisit_headers, original_headers))
            .otherwise(revisit_headers)
            .alias("headers"),
            when(is_resolved, col("original.capture")).alias("capture"),
        )
    )

    payloads = records.where(_IS_FULL_RESPONSE).select(
        capture_key.alias("capture"), struct("payload").alias("row")
    )
    payloads = deduplicate_by_key(payloads, ["capture"], like=visits).select(
        "capture", "row.payload"
    )
    return join_large_table(revisits, payloads, ["capture"]).drop("capture")


def _check_validators(revisit_headers: Column, original_headers: Column) -> Column:
    """Return the validation outcome.

    A weak revisit ETag matches the weak or strong form of the same tag. A strong ETag guarantees
    identical bytes, so it requires an exact match.
    """
    revisit_etag = get_header(revisit_headers, "etag")
    original_etag = get_header(original_headers, "etag")
    revisit_mtime = get_header(revisit_headers, "last-modified")
    original_mtime = get_header(original_headers, "last-modified")
    etag_matches = when(
        revisit_etag.isNotNull(),
        revisit_etag.isin(original_etag, concat(lit("W/"), original_etag)),
    )
    return (
        when(revisit_etag.isNull() & revisit_mtime.isNull(), "assumed")
        .when(etag_matches.otherwise(revisit_mtime == original_mtime), "confirmed")
        .otherwise("validator_mismatch")
    )


def _merge_headers(revisit_headers: Column, original_headers: Column) -> Column:
    """Upsert the revisit's headers into the original's by name, excluding those that a 304 must not update."""
    connection_options = array_join(
        F.filter(revisit_headers, lambda field: field["name"] == "connection")["value"],
        ",",
    )
    excluded_names = concat(
        lit([*CONNECTION_HEADERS, *PAYLOAD_HEADERS]),
        split(lower(connection_options), r"\s*,\s*"),
    )
    updated_names = array_except(revisit_headers["name"], excluded_names)

    def replace_headers(names: Column) -> Column:
        unchanged_headers = F.filter(
            original_headers, lambda field: ~array_contains(names, field["name"])
        )
        return concat(
            unchanged_headers,
            F.filter(
                revisit_headers, lambda field: array_contains(names, field["name"])
            ),
        )

    # Wrap the names in a single-element array so they are evaluated once rather than once per header.
    return transform(array(array_compact(updated_names)), replace_headers)[0]
