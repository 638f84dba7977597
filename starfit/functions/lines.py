"""Expressions that validate and parse the two raw export formats from a string column named `line`.

    ratings      user_id::item_id::rating::ts
    catalogue    item_id::title::genres

Spaces around numbers are ignored. Neither format uses quoting or escaping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, get, size, split, trim, when

from starfit.functions.ratings import is_in_rating_range

SEPARATOR = "::"

# Regex for each field of a rating line. Up to 18 digits always fit in a 64-bit integer.
_ID_PATTERN = " *+[0-9]{1,18} *+"
_RATING_FIELD_PATTERNS = {
    "user_id": _ID_PATTERN,
    "item_id": _ID_PATTERN,
    "rating": r" *+[0-9]++(?:\.[0-9]++)? *+",
    "ts": " *+[0-9]{0,18} *+",
}


def _is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of `text` matches `pattern`. Uses `\\z` because `$` allows a trailing line terminator."""
    return text.rlike(rf"\A{pattern}\z")


def _parse_numeric_field(position: int, data_type: str) -> Column:
    """Extract and cast the field at a 1-based position in a well-formed rating line, without using a regex."""
    field_sql = f"substring_index(substring_index(line, '{SEPARATOR}', {position}), '{SEPARATOR}', -1)"
    return expr(f"try_cast({field_sql} AS {data_type})")


def is_rating_line() -> Column:
    """Check whether the line has exactly four valid fields. Never null for a non-null line."""
    return _is_full_match(
        col("line"), SEPARATOR.join(_RATING_FIELD_PATTERNS.values())
    ) & is_in_rating_range(_parse_numeric_field(3, "double"))


def parse_rating_fields() -> list[Column]:
    """Parse a line that passes `is_rating_line` into typed columns. An empty `ts` becomes null."""
    return [
        _parse_numeric_field(
            position, "double" if name == "rating" else "bigint"
        ).alias(name)
        for position, name in enumerate(_RATING_FIELD_PATTERNS, 1)
    ]


def rating_line_error() -> Column:
    """Return the line's first validation error: 'blank', 'field_count' or the invalid field's name. Null if valid."""
    fields = split("line", SEPARATOR)
    error = when(trim("line") == "", "blank").when(
        size(fields) != len(_RATING_FIELD_PATTERNS), "field_count"
    )
    for position, (name, pattern) in enumerate(_RATING_FIELD_PATTERNS.items()):
        field = get(fields, position)
        is_valid = _is_full_match(field, pattern)
        if name == "rating":
            is_valid &= is_in_rating_range(field.try_cast("double"))
        error = error.when(~is_valid, name)
    return error


def is_catalog_line() -> Column:
    """Check whether the first field (the whole line if there is no separator) is a valid ID."""
    return col("line").rlike(rf"\A{_ID_PATTERN}(?:{SEPARATOR}|\z)")


def parse_catalog_fields() -> list[Column]:
    """Parse a line that passes `is_catalog_line` into columns.

    Splits on the first two separators only. Text is kept verbatim, and missing fields become empty strings.
    """
    fields_sql = f"split(line, '{SEPARATOR}', 3)"
    return [
        expr(f"try_cast(get({fields_sql}, 0) AS bigint) AS item_id"),
        expr(f"coalesce(get({fields_sql}, 1), '') AS title"),
        expr(f"coalesce(get({fields_sql}, 2), '') AS genres"),
    ]


def catalog_line_error() -> Column:
    """Return a catalogue line's validation error: 'blank' or 'item_id'. Null if valid."""
    return when(trim("line") == "", "blank").when(~is_catalog_line(), "item_id")
