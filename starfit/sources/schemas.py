"""Schemas for all inputs, and schema validation for stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_USER_ID_FIELD = StructField("user_id", LongType())
_ITEM_ID_FIELD = StructField("item_id", LongType())
_RATING_FIELDS = [
    _USER_ID_FIELD,
    _ITEM_ID_FIELD,
    StructField("rating", DoubleType()),
    StructField("ts", LongType()),
]
_LINE_FIELD = StructField("line", StringType())

RATINGS = StructType(
    [
        *_RATING_FIELDS,
        StructField("title", StringType()),
        StructField("genres", StringType()),
    ]
)
FEED = StructType([StructField("arrival_no", LongType()), *_RATING_FIELDS])
TEXT = StructType([_LINE_FIELD])
NUMBERED_TEXT = StructType([StructField("line_no", LongType()), _LINE_FIELD])
ITEM_GROUPS = StructType([_ITEM_ID_FIELD, StructField("item_group", IntegerType())])
USER_GROUPS = StructType([_USER_ID_FIELD, StructField("user_group", IntegerType())])

# Core rating columns, without the item metadata (title and genres).
RATING_COLUMNS = [field.name for field in _RATING_FIELDS]
USER_ITEM_KEY = ["user_id", "item_id"]


class SchemaMismatch(ValueError):
    """Raised when an expected column is missing from a stored table or has the wrong type."""


def require_schema(actual: StructType, expected: StructType, table_name: str) -> None:
    """Raise `SchemaMismatch`, listing every mismatch, if `actual` does not conform to `expected`."""
    if mismatches := find_schema_mismatches(actual, expected):
        raise SchemaMismatch(f"{table_name}: {'; '.join(mismatches)}")


def find_schema_mismatches(actual: StructType, expected: StructType) -> list[str]:
    """Return a message for each missing or mistyped column. Extra columns and column order are ignored."""
    actual_types = {field.name: field.dataType for field in actual}
    mismatches = []
    for field in expected:
        if field.name not in actual_types:
            mismatches.append(f"column {field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            mismatches.append(
                f"column {field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    return mismatches
