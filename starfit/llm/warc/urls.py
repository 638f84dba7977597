"""URL canonicalisation: map equivalent URLs to a single form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    substr,
    transform,
    unhex,
    upper,
    when,
)

# Captures the scheme, host with port, path and query; userinfo and fragment are not captured.
_HTTP_URL_PATTERN = (
    r"(?is)^\s*(https?)://(?:[^/?#]*@)?([^/?#\s]+)([^?#\s]*)\??([^#\s]*)(?:#.*|\s*)$"
)

# Query parameters used only to track the traffic source.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"

_UNRESERVED_ESCAPE_PATTERN = r"(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def canonicalise_url(url: Column) -> Column:
    """Normalise a URL to `host/path?query`, following RFC 3986 and web archive conventions.

    The scheme, a default port, a leading `www.`, the fragment and tracking parameters are dropped.
    The host is lower-cased, dot segments are resolved, unreserved characters are percent-decoded, and
    query parameters are sorted. Values that are not HTTP(S) URLs are returned unchanged.
    """
    scheme, host, path, query = (
        regexp_extract(url, _HTTP_URL_PATTERN, group) for group in range(1, 5)
    )
    default_port_pattern = when(lower(scheme) == "https", r"\.?(:|:443)?$").otherwise(
        r"\.?(:|:80)?$"
    )
    host = regexp_replace(
        regexp_replace(lower(host), default_port_pattern, lit("")), r"^www\.", ""
    )
    params = F.filter(
        split(_normalise_percent_encoding(query), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    canonical = concat_ws(
        "?",
        concat(host, _remove_dot_segments(_normalise_percent_encoding(path))),
        query,
    )
    return when(url.rlike(_HTTP_URL_PATTERN), canonical).otherwise(url)


def _normalise_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters (letters, digits and `-._~`) and upper-case all other escapes."""

    def normalise_escape(part: Column) -> Column:
        hex_digits = substr(part, lit(2), lit(2))
        rest = substr(part, lit(4))
        return (
            when(
                part.rlike(_UNRESERVED_ESCAPE_PATTERN),
                concat(unhex(hex_digits).cast("string"), rest),
            )
            .when(
                part.rlike("^%[0-9A-Fa-f]{2}"),
                concat(lit("%"), upper(hex_digits), rest),
            )
            .otherwise(part)
        )

    return array_join(transform(split(text, "(?=%)"), normalise_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    # A path ending in a dot segment refers to a directory, so add a trailing slash.
    segments = split(substr(regexp_replace(path, r"/\.\.?$", "$0/"), lit(2)), "/")
    return concat(
        lit("/"),
        array_join(
            aggregate(segments, array().cast("array<string>"), apply_segment), "/"
        ),
    )
