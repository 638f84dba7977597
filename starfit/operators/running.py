"""Running aggregates that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from starfit.operators.per_key import fits_one_task
from starfit.sources.scratch import checkpoint


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort `df` into evenly sized range partitions. Rows with identical sort keys can span several partitions."""
    order_by = [*order_by, "_origin"]
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order_by
    )
    return partitioned_df.sortWithinPartitions(*order_by).drop("_origin")


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    n_rows: int | None = None,
) -> DataFrame:
    """Add a 0-based row number in `order_by` order. Rows are numbered per range partition, so they are shuffled once.

    Pass `n_rows` for a materialized DataFrame: if it fits in one task, it is numbered there without a shuffle.
    """
    if n_rows is not None and fits_one_task(df.sparkSession, n_rows):
        return (
            df.coalesce(1)
            .sortWithinPartitions(*order_by)
            .withColumn(output_col, monotonically_increasing_id())
        )
    id_cols = {
        "_range": spark_partition_id(),
        "_counter": monotonically_increasing_id(),
    }
    partitioned_df, _ = checkpoint(
        range_partition_and_sort(df, order_by).withColumns(id_cols)
    )
    partition_stats = partitioned_df.groupBy("_range").agg(
        expr("count(*) AS n"), expr("min(_counter) AS first_counter")
    )
    # Safe to broadcast: there is only one offset per partition.
    offsets = broadcast(
        partition_stats.selectExpr(
            "_range", "sum(n) OVER (ORDER BY _range) - n - first_counter AS _shift"
        )
    )
    return partitioned_df.join(offsets, "_range").select(
        *df.columns, expr("_counter + _shift").alias(output_col)
    )


def with_preceding_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence,
    key: str | None = None,
) -> DataFrame:
    """Add the sum of `value` over the preceding rows with the same `key`, in `order_by` order."""
    return with_preceding_sums(df, {output_col: value}, order_by, key)


def with_preceding_sums(
    df: DataFrame, values: dict[str, Column], order_by: Sequence, key: str | None = None
) -> DataFrame:
    """Apply `with_preceding_sum` to several `values` at once, keyed by output column name."""
    partials_df = _with_preceding_aggregates(df, F.sum, values, order_by, key)
    local_sums, carry_sums = (
        {name: coalesce(f"{prefix}{name}", lit(0)) for name in values}
        for prefix in ("_near_", "_far_")
    )
    return partials_df.select(
        *df.columns,
        *[(local_sums[name] + carry_sums[name]).alias(name) for name in values],
    )


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence,
    key: str | None = None,
) -> DataFrame:
    """Add the maximum `value` over the preceding rows with the same `key`, or null if none has a value."""
    partials_df = _with_preceding_aggregates(
        df, F.max, {output_col: value}, order_by, key
    )
    return partials_df.select(
        *df.columns,
        greatest(f"_near_{output_col}", f"_far_{output_col}").alias(output_col),
    )


def _with_preceding_aggregates(
    df: DataFrame,
    agg_func,
    values: dict[str, Column],
    order_by: Sequence,
    key: str | None,
) -> DataFrame:
    """Add aggregates of a group's preceding rows in the same partition (`_near_`) and in earlier ones (`_far_`).

    A plain window would put a whole group in one task. The range partitions are checkpointed because
    their bounds are sampled and both aggregates must see the same partitioning.
    """
    keyed_df = df.withColumn("_group", col(key) if key else lit(0))
    partitioned_df, _ = checkpoint(
        range_partition_and_sort(keyed_df, ["_group", *order_by]).withColumn(
            "_range", spark_partition_id()
        )
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_partitions = preceding.partitionBy("_group").orderBy("_range")
    preceding_rows = preceding.partitionBy("_range", "_group").orderBy(*order_by)

    partition_aggs = partitioned_df.groupBy("_group", "_range").agg(
        *[agg_func(value).alias(name) for name, value in values.items()]
    )
    carry_cols = {
        f"_far_{name}": agg_func(name).over(preceding_partitions) for name in values
    }
    carry_df = partition_aggs.withColumns(carry_cols).selectExpr(
        "_group AS _carried_group", "_range AS _carried_range", *carry_cols
    )
    # Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
    carry_df = broadcast(
        carry_df.where(" OR ".join(f"{name} IS NOT NULL" for name in carry_cols))
    )
    local_cols = {
        f"_near_{name}": agg_func(value).over(preceding_rows)
        for name, value in values.items()
    }
    join_condition = expr("_range = _carried_range AND _group <=> _carried_group")
    return partitioned_df.withColumns(local_cols).join(carry_df, join_condition, "left")
