"""Column expressions for rating validation, timestamp arithmetic and recency ordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, expr, struct, when, year

from starfit.functions.measures import floor_div

MIN_RATING = 0.5
MAX_RATING = 5.0
SECONDS_PER_DAY = 86_400

# Inclusive range of epoch seconds covering the years 1 to 9999.
EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def is_in_rating_range(rating: Column) -> Column:
    """Check whether a rating is within the valid range. False for NaN."""
    return rating.between(MIN_RATING, MAX_RATING)


def clip_rating(col_name: str) -> Column:
    """Clip a column to the valid rating range, preserving nulls."""
    column = col(col_name)
    return (
        when(column < MIN_RATING, MIN_RATING)
        .when(column > MAX_RATING, MAX_RATING)
        .otherwise(column)
    )


def is_valid_rating_row() -> Column:
    """Check whether a raw row has a user ID, an item ID and an in-range rating. Never null."""
    return expr(
        "user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL"
    ) & is_in_rating_range(col("rating"))


def recency_sort_key() -> Column:
    """Return the sort key for a user-item pair's ratings: timestamp (nulls are oldest), then rating."""
    return struct("ts", "rating")


def days_between(start_ts: str, end_ts: str) -> Column:
    """Return the number of days between two epoch-second timestamps, rounded half to even."""
    return expr(
        f"CAST(rint((CAST({end_ts} AS double) - {start_ts}) / {SECONDS_PER_DAY}) AS bigint)"
    )


def clip_non_negative(days: Column) -> Column:
    """Replace negative values with 0. Unlike `greatest`, this preserves nulls."""
    return when(days < 0, 0).otherwise(days)


def epoch_day(ts: str) -> Column:
    """Return whole days since 1970-01-01 UTC, rounded down. Negative for earlier timestamps."""
    return expr(floor_div(ts, SECONDS_PER_DAY))


def utc_year(ts: str) -> Column:
    """Return the UTC calendar year, regardless of the session time zone. Null outside the years 1 to 9999."""
    return when(
        col(ts).between(*EPOCH_SECONDS_RANGE),
        year(date_from_unix_date(epoch_day(ts).cast("int"))),
    )
