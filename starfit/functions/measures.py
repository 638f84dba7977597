"""Aggregate and label expressions shared by the models and their diagnostics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

# Counts below the first bound are low support; counts at or above the second are high support.
SUPPORT_BOUNDS = (20, 100)


def to_aliased_columns(
    expressions: Mapping[str, str] | None = None, /, **extra_expressions: str
) -> list[Column]:
    """Build aliased columns from a mapping of alias to SQL expression."""
    return [
        expr(f"{sql} AS {name}")
        for name, sql in {**(expressions or {}), **extra_expressions}.items()
    ]


def sum_expressions(
    expressions: Mapping[str, str], over_clause: str = ""
) -> dict[str, str]:
    """Wrap each SQL expression in `sum`, keeping its key. Pass `over_clause` to sum over a window."""
    return {name: f"sum({sql}) {over_clause}" for name, sql in expressions.items()}


def double_literal(value: float | None) -> str:
    """Format a number as an exact SQL double literal. Spark would parse an unsuffixed literal as a decimal."""
    return "CAST(NULL AS double)" if value is None else f"({float(value)!r}D)"


def floor_div(dividend: str, divisor: int) -> str:
    """Return SQL for exact integer floor division, which also rounds negative quotients down."""
    return f"(({dividend}) DIV {divisor} - int(({dividend}) % {divisor} < 0))"


def is_valid_penalty(lam: float) -> bool:
    """Check that the penalty is finite and above -1, so that `count + lam` stays positive."""
    return -1 < lam < float("inf")


def regularised_mean(total: str, count: str, lam: float) -> str:
    """Return SQL for a mean shrunk toward zero, equivalent to adding `lam` pseudo-observations of 0."""
    if not is_valid_penalty(lam):
        raise ValueError(f"the penalty must be a number above -1, not {lam}")
    return f"({total}) / ({count} + {double_literal(lam)})"


def rmse(prediction: str = "pred") -> Column:
    """Compute the root mean squared error against `rating`.

    Returns null if any prediction is missing, so a model cannot improve its score by skipping rows.
    """
    error = f"(rating - ({prediction}))"
    return expr(
        f"IF(count({error}) = count(*), nanvl(sqrt(avg({error} * {error})), NULL), NULL)"
    )


def support_label(
    count_col: str, labels: tuple[str, str, str] = ("low", "middle", "high")
) -> Column:
    """Bucket a count by `SUPPORT_BOUNDS` and return the bucket's label."""
    count = col(count_col)
    return (
        when(count < SUPPORT_BOUNDS[0], labels[0])
        .when(count < SUPPORT_BOUNDS[1], labels[1])
        .otherwise(labels[2])
    )
