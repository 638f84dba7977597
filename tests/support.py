"""Helpers for building small DataFrames and comparing results with DuckDB or plain Python references."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from starfit.sources import schemas
from starfit.sources.tables import create_small_table

DAY = 86_400

_SPARK_TYPE_NAMES = {"INTEGER": "int", "VARCHAR": "string", "DOUBLE[]": "array<double>"}


def make_ratings_table(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a six-column ratings DataFrame, padding any omitted columns after the rating with nulls."""
    padded = [
        (user, item, float(rating), *rest, *[None] * (3 - len(rest)))
        for user, item, rating, *rest in rows
    ]
    return create_small_table(spark, padded, schemas.RATINGS)


def with_hot_user(ratings_df: DataFrame) -> DataFrame:
    """Append enough ratings from a single user to trigger hot key detection."""
    hot_user_rows = [(2, 10 * (1 + n % 17), 0.5 * (1 + n % 10)) for n in range(6000)]
    return ratings_df.unionByName(
        make_ratings_table(ratings_df.sparkSession, hot_user_rows)
    )


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task fail on its first attempt after emitting all of its output."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up failure")

    return df.mapInArrow(fail_once, df.schema)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return _sort_rows(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that `df` has exactly the expected rows, including duplicates, in any order.

    Floats are compared within `tolerance`.
    """
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {actual[:10]}"
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as the result of running `sql` in DuckDB."""
    result = connect_duckdb(data_dir).execute(sql)
    expected_dtypes = [
        (name, _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in result.description
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} are not {expected_dtypes}"
    assert_rows(df, result.fetchall())


def list_finished_stages(output_dir: str) -> list[str]:
    """Return the stage name of every committed version, so a stage that was built twice appears twice."""
    return sorted(
        str(path.parent.parent.relative_to(output_dir))
        for path in Path(output_dir).rglob("_manifest.json")
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their exact (non-float) values first, so floating-point error cannot change which rows are compared."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is None, value)
            for value in row
            if not isinstance(value, (float, list))
        ]
        return (
            [value is None for value in row],
            exact_values,
            [round(value, 6) for value in row if isinstance(value, float)],
        )

    return sorted(map(tuple, rows), key=sort_key)


def _close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(
            _close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
