"""Low-cost summary statistics for a large ratings table, using mergeable sketches and partial aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starfit.functions.measures import double_literal
from starfit.operators.cores import count_by_key
from starfit.sources.tables import union_with_label

# A distinct count from 2^14 HyperLogLog registers has a standard error of 0.8%.
HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def reach(ratings: DataFrame, key: str) -> DataFrame:
    """Return the exact row count and approximate distinct user and item counts per key."""
    distinct_counts = [
        expr(
            f"hll_sketch_estimate(hll_sketch_agg({entity}_id, {HLL_BITS})) AS approx_{entity}s"
        )
        for entity in ("user", "item")
    ]
    return ratings.groupBy(key).agg(expr("count(*) AS n_rows"), *distinct_counts)


def find_heavy_hitters(ratings: DataFrame, key: str, one_in: int = 1000) -> DataFrame:
    """Return the keys with at least `1 / one_in` of all rows, with their count `n` and the table's `n_total`.

    The counts are exact: map-side aggregation is cheaper than a frequent-items sketch
    unless nearly every key is unique.
    """
    counts = count_by_key(ratings, key)
    return counts.withColumn("n_total", ratings.selectExpr("count(*)").scalar()).where(
        f"n >= n_total / {one_in}"
    )


def compute_approx_quantiles(
    df: DataFrame, key: str, value_col: str, permilles: Sequence[int]
) -> DataFrame:
    """Return the exact row count `n` and the approximate `quantile` of `value_col` per key and `permille`."""
    probabilities = ", ".join(double_literal(permille / 1000) for permille in permilles)
    quantiles_df = df.groupBy(key).agg(
        expr("count(*) AS n"),
        expr(
            f"percentile_approx({value_col}, array({probabilities}), {QUANTILE_ACCURACY}) AS found"
        ),
    )
    stack_args = ", ".join(
        f"{permille:d}, found[{index}]" for index, permille in enumerate(permilles)
    )
    unpivoted_df = quantiles_df.selectExpr(
        key, "n", f"stack({len(permilles)}, {stack_args}) AS (permille, quantile)"
    )
    return unpivoted_df.select(key, "permille", "n", "quantile")


def compute_activity_quantiles(
    ratings: DataFrame, permilles: Sequence[int] = (250, 500, 900, 990, 999)
) -> DataFrame:
    """Return approximate quantiles of the rating counts per user and per item, to help choose k-core thresholds."""
    counts = union_with_label(
        "kind",
        {
            entity: count_by_key(ratings, f"{entity}_id").select("n")
            for entity in ("user", "item")
        },
    )
    return compute_approx_quantiles(counts, "kind", "n", permilles).toDF(
        "kind", "permille", "n_entities", "approx_n"
    )


def compute_error_quantiles(
    residuals: DataFrame, permilles: Sequence[int] = (500, 900, 990)
) -> DataFrame:
    """Return approximate quantiles of the absolute error per rating value, over the rows that have a prediction."""
    errors = residuals.where("residual IS NOT NULL")
    return compute_approx_quantiles(
        errors, "rating", "abs(residual)", permilles
    ).withColumnRenamed("quantile", "approx_error")
