import pytest
from pyspark.sql.functions import spark_partition_id

from starfit.operators.lookup import (
    BROADCAST_SETTING,
    Lookup,
    join_lookups,
    build_key_lookup,
    hot_key_spread,
)
from starfit.sources.tables import create_small_table
from tests.support import assert_rows, collect_sorted_rows, settings

N_ROWS = 30_000
NO_BROADCAST_SETTINGS = {BROADCAST_SETTING: 0, "spark.sql.adaptive.enabled": False}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows are identical, a sixth have a null key, and the rest are uniform."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id % 1000 END"
    )
    return spark.range(0, N_ROWS, 1, 8).selectExpr(f"{key_expr} AS key")


@pytest.fixture
def table(spark):
    return spark.range(900).selectExpr("id AS key", "id * 2 AS value")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, table, how):
    with settings(spark, NO_BROADCAST_SETTINGS):
        joined_df = join_lookups(skewed, Lookup(table, ["key"], ["value"]), how=how)
        expected_df = skewed.join(table, "key", how)
        assert_rows(
            joined_df.groupBy(*joined_df.columns).count(),
            collect_sorted_rows(expected_df.groupBy(*expected_df.columns).count()),
        )


def test_hot_key_is_split_across_partitions(spark, skewed, table):
    with settings(spark, NO_BROADCAST_SETTINGS):
        joined_df = join_lookups(skewed, Lookup(table, ["key"], ["value"]))
        partition_sizes = [
            n
            for _, n in collect_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == N_ROWS
    assert max(partition_sizes) < N_ROWS / 4


def test_only_hot_keys_are_salted(spark, skewed):
    assert {key for key, _ in collect_sorted_rows(hot_key_spread(skewed, "key"))} == {
        7,
        None,
    }
    assert hot_key_spread(spark.range(N_ROWS), "id") is None
    assert hot_key_spread(spark.range(0), "id") is None


def test_lookup_is_broadcast_only_within_size_limit(spark, table, plan_log):
    df = spark.range(100).toDF("key")
    lookup = Lookup(table, ["key"], ["value"])
    for limit, join_strategy in (
        (lookup.n_bytes, "BroadcastHashJoin"),
        (lookup.n_bytes - 1, "ShuffledHashJoin"),
    ):
        with settings(spark, {BROADCAST_SETTING: limit}):
            join_lookups(df, lookup).collect()
        assert join_strategy in plan_log.plans()[-1]


def test_size_estimate_includes_strings_and_arrays(spark):
    lookup_df = spark.range(10).selectExpr(
        "id", "repeat('é', 1000) AS text", "array_repeat(0D, 1000) AS numbers"
    )
    assert Lookup(lookup_df, ["id"]).n_bytes < 1000
    assert Lookup(lookup_df, ["id"], ["text"]).n_bytes >= 20_000
    assert Lookup(lookup_df, ["id"], ["numbers"]).n_bytes >= 80_000


@pytest.mark.parametrize("limit", [0, 10**6])
def test_defaults_and_null_keys(spark, limit):
    df = create_small_table(spark, [("a",), ("b",), ("c",), (None,)], "key string")
    lookup_df = create_small_table(
        spark, [("a", 1), ("b", None), (None, 3)], "key string, value int"
    )
    with settings(spark, {BROADCAST_SETTING: limit}):
        filled_df = join_lookups(df, Lookup(lookup_df, ["key"], ["value"], default=9))
        assert_rows(filled_df, [("a", 1), ("b", 9), ("c", 9), (None, 9)])
        null_safe_df = join_lookups(
            df, Lookup(lookup_df, ["key"], ["value"], match_nulls=True)
        )
        assert_rows(null_safe_df, [("a", 1), ("b", None), ("c", None), (None, 3)])


def test_duplicate_lookup_keys_do_not_fan_out_rows(spark):
    df = create_small_table(spark, [(1,), (1,), (2,)], "key int")
    assert_rows(
        join_lookups(df, build_key_lookup(df.where("key = 1"), "key", "seen")),
        [(1, True), (1, True), (2, False)],
    )
