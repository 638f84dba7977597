from itertools import accumulate

from pyspark.sql.functions import col, desc, expr, spark_partition_id

from starfit.operators.running import (
    range_partition_and_sort,
    with_preceding_max,
    with_row_number,
    with_preceding_sum,
)
from tests.support import assert_rows, collect_sorted_rows, settings

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def test_running_aggregates_span_range_partitions(spark):
    df = spark.range(0, 600, 1, 4).selectExpr(
        "id", "if(id % 3 = 0, id % 2, NULL) AS key"
    )
    with settings(spark, NO_COALESCE_SETTINGS):
        result_df = with_preceding_sum(df, "total", col("id"), ["id"], key="key")
        result_df = with_preceding_max(
            result_df, "latest", expr("if(id % 250 = 7, id, NULL)"), ["id"], key="key"
        )
    expected = []
    for key in (0, 1, None):
        ids = [n for n in range(600) if (n % 2 if n % 3 == 0 else None) == key]
        preceding_maxes = [
            max((n for n in ids[:index] if n % 250 == 7), default=None)
            for index in range(len(ids))
        ]
        expected += [
            (n, key, total, latest)
            for n, total, latest in zip(
                ids, accumulate(ids, initial=0), preceding_maxes
            )
        ]
    assert_rows(result_df, expected)


def test_identical_rows_are_spread_across_range_partitions(spark):
    df = spark.range(0, 8000, 1, 16).selectExpr("id DIV 8000 AS key")
    with settings(spark, NO_COALESCE_SETTINGS):
        partition_sizes = collect_sorted_rows(
            range_partition_and_sort(df, ["key"]).groupBy(spark_partition_id()).count()
        )
    assert max(n for _, n in partition_sizes) <= 2000


def test_row_numbers_span_range_partitions_with_one_shuffle(spark, plan_log):
    df = spark.range(0, 600, 1, 4).selectExpr("id * 7 % 600 AS value")
    with settings(spark, NO_COALESCE_SETTINGS):
        assert_rows(
            with_row_number(df, "number", [desc("value")]),
            [(n, 599 - n) for n in range(600)],
        )
        assert sum("value" in columns for columns in plan_log.shuffles()) == 1
        tied_df = with_row_number(
            df.selectExpr("value DIV 500 AS value"), "number", ["value"]
        )
        assert_rows(tied_df, [(n // 500, n) for n in range(600)])
        assert_rows(with_row_number(df.limit(0), "number", ["value"]), [])
