from dataclasses import replace

import pytest

from starfit.operators import cores
from starfit.operators.cores import ITEM_CORE
from starfit.operators.matrix import RatingMatrix
from starfit.operators.per_key import ROWS_PER_KEY_SETTING
from starfit.queries import tastes, tastes_sql
from starfit.sources.tables import create_small_table
from tests.support import assert_matches_sql, assert_rows, make_ratings_table, settings

UNFILTERED_CORE = replace(ITEM_CORE, min_rows=1)
TWO_ITEM_CORE = cores.CoreSpec(member="user", axis="item", top_n=2, min_rows=2)
SAMPLE_RATINGS = [(1, 1, 4), (1, 1, 5), (2, 1, 3), (2, 2, 1), (3, 2, 2), (4, 3, 5)]


def make_rating_matrix(spark, rows):
    cells = [
        (user, item, rating)
        for item, row in enumerate(rows)
        for user, rating in enumerate(row)
        if rating
    ]
    return RatingMatrix.of(make_ratings_table(spark, cells), UNFILTERED_CORE)


def test_top_n_keeps_ties_at_cutoff_with_equal_rank(spark):
    counts = create_small_table(
        spark, [("a", 5), ("b", 4), ("c", 4), ("d", 3)], "key string, n bigint"
    )
    assert_rows(
        cores.top_n_with_ties(counts, 2), [("a", 5, 1), ("b", 4, 2), ("c", 4, 2)]
    )
    assert_rows(
        cores.top_n_with_ties(counts, 9).select("place"), [(1,), (2,), (2,), (4,)]
    )
    assert_rows(cores.top_n_with_ties(counts.limit(0), 2), [])


def test_core_filter_requires_ten_rows_counting_duplicates(spark):
    ratings = make_ratings_table(
        spark, [(1, 1, 3)] * 10 + [(user, 2, 3) for user in range(9)]
    )
    assert_rows(cores.filter_to_core(ratings, ITEM_CORE), [(1, 1, 3.0)] * 10)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([[5, 3], [4, None], [3, 1]], [[0.0, 0.0], [0.0, 0.0], [0.0, 0.0]]),
        ([[5, 1], [1, 5], [3, None]], [[2.0, -2.0], [-2.0, 2.0], [0.0, 0.0]]),
    ],
)
def test_feature_vectors_center_columns_then_rows_then_fill_missing_values(
    spark, rows, expected
):
    assert_rows(
        make_rating_matrix(spark, rows).feature_vectors().drop("n_filled"),
        enumerate(expected),
    )


def test_core_too_wide_for_window_functions_matches_sql(spark, odd_dir, plan_log):
    with settings(spark, {ROWS_PER_KEY_SETTING: 0}):
        assert_matches_sql(
            tastes.centered_item_cells(spark, odd_dir),
            tastes_sql.CENTERED_ITEM_CELLS,
            odd_dir,
        )
        assert not [plan for plan in plan_log.plans() if "Window" in plan]
        assert_matches_sql(
            tastes.group_cohesion(spark, odd_dir), tastes_sql.GROUP_COHESION, odd_dir
        )


def test_wide_matrix_preserves_null_positions(spark):
    rows = [[None, None, 1.0, None], [2.0, None, None, 3.0], [None, 4.0, 5.0, None]]
    matrix = make_rating_matrix(spark, rows)
    assert_rows(matrix.wide().drop("n_filled"), enumerate(rows))
    assert_rows(matrix.columns(), [(position, position) for position in range(4)])


def test_large_tie_at_cutoff_is_indexed_without_single_partition(spark, plan_log):
    ratings = spark.range(300_000).selectExpr(
        "-3 * id AS user_id", "id % 50 AS item_id", "1D + id % 5 AS rating"
    )
    matrix = RatingMatrix.of(ratings, ITEM_CORE)
    assert (
        matrix.columns().where("user_id = 3 * (position - 299999)").count() == 300_000
    )
    assert_rows(matrix.sparse_vectors().selectExpr("size(positions)"), [(6000,)] * 50)
    plan_log.assert_scalable()


def test_empty_core_returns_zero_counts_and_no_vectors(spark):
    ratings = make_ratings_table(spark, [(1, 1, 3), (2, 1, 4)])
    assert_rows(
        cores.summarize_core_coverage(ratings, ITEM_CORE, "films"),
        [("films", 1, 0, "Number of films after filtering: 0")],
    )
    assert_rows(
        cores.compare_core_thresholds(ratings, ITEM_CORE, [5], [2, 3]),
        [(5, 2, 2, 1, 2, 2), (5, 3, 0, 0, 0, 0)],
    )
    assert_rows(RatingMatrix.of(ratings, ITEM_CORE).feature_vectors(), [])
    assert_rows(cores.compute_k_core(ratings), [])


@pytest.mark.parametrize("max_rows_per_key", [0, 1000])
def test_k_core_iteratively_prunes_chain_and_keeps_dense_block(spark, max_rows_per_key):
    chain_rows = [
        (user, user + offset, 3) for user in range(100, 106) for offset in (0, 1)
    ]
    dense_rows = [(1, 1, 3), (1, 2, 3), (2, 2, 3)] + [(2, 1, 3)] * 5000
    with settings(spark, {ROWS_PER_KEY_SETTING: max_rows_per_key}):
        core = cores.compute_k_core(
            make_ratings_table(spark, chain_rows + dense_rows + [(1, 100, 3)]),
            min_rows=2,
        )
    assert_rows(
        core, [("user", 1, 2), ("user", 2, 5001), ("item", 1, 5001), ("item", 2, 2)]
    )


def test_rating_matrix_shuffles_member_ratings_once(spark, plan_log):
    matrix = RatingMatrix.of(make_ratings_table(spark, SAMPLE_RATINGS), TWO_ITEM_CORE)
    assert sum("user_id" in columns for columns in plan_log.shuffles()) == 1
    assert_rows(matrix.cells, [(1, 1, 4.5), (2, 1, 3.0), (2, 2, 1.0)])


def test_core_coverage_counts_members_before_and_after_filter_in_one_shuffle(
    spark, plan_log
):
    assert_rows(
        cores.summarize_core_coverage(
            make_ratings_table(spark, SAMPLE_RATINGS), TWO_ITEM_CORE, "users"
        ).drop("label"),
        [("users", 4, 2)],
    )
    assert sum("user_id" in columns for columns in plan_log.shuffles()) == 1
