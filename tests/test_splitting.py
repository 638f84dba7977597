import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from starfit.operators import splitting
from starfit.operators.lookup import BROADCAST_SETTING
from starfit.operators.selection import find_values_at_ranks
from starfit.queries import loading, loading_sql
from starfit.sources.tables import Inputs, create_small_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_ratings_table,
    collect_sorted_rows,
    settings,
)

NEARLY_EQUAL_RATINGS = [3 + n / 1e7 for n in range(50)]


def compute_quantile_breaks(ratings):
    return sorted(set(np.quantile(ratings, [0, 0.25, 0.5, 0.75, 1]).tolist()))


def assert_valid_split_stage(pdf, is_sampled, is_held_out):
    """Assert that 10% of each stratum is sampled, and a sampled row is held out iff its user and item appear in the unsampled rows."""
    strata = np.searchsorted(compute_quantile_breaks(pdf.rating)[1:-1], pdf.rating)
    for stratum in set(strata):
        assert is_sampled[strata == stratum].sum() == math.ceil(
            (strata == stratum).sum() / 10
        )
    unsampled_pdf = pdf[~is_sampled]
    assert is_held_out.equals(
        is_sampled
        & pdf.user_id.isin(unsampled_pdf.user_id)
        & pdf.item_id.isin(unsampled_pdf.item_id)
    )


@pytest.mark.parametrize(
    "kind, values",
    [
        (
            "double",
            [random.Random(n).expovariate(0.01) - 50 for n in range(200)] + [3.0] * 100,
        ),
        ("bigint", [2**63 - 1 - n for n in range(50)] + [0, 1, 2**62, 2**62 + 1]),
    ],
)
def test_values_at_ranks_are_exact(spark, kind, values):
    df = create_small_table(
        spark,
        [(n % 2, value) for n, value in enumerate(values)],
        f"group int, value {kind}",
    )
    actual = find_values_at_ranks(
        df, lambda n: [0, 1, n // 3, n // 2, n - 2, n - 1], (0, 10), n_buckets=8
    )
    for group in (0, 1):
        sorted_values = sorted(values[group::2])
        assert len(actual[group]) == 6
        assert all(
            sorted_values[rank] == value for rank, value in actual[group].items()
        )


@pytest.mark.parametrize(
    "ratings",
    [
        [3],
        [4, 4, 4],
        [1, 5],
        [1, 1, 1, 1, 5],
        [1, 5, 5, 5, 5],
        [0.5, 1, 2, 2.5, 4, 4.5],
        NEARLY_EQUAL_RATINGS,
    ],
)
def test_strata_boundaries_are_distinct_quartiles(spark, ratings):
    ratings_df = make_ratings_table(spark, [(1, 1, rating) for rating in ratings])
    assert splitting.compute_strata_boundaries(ratings_df) == pytest.approx(
        compute_quantile_breaks(ratings), abs=1e-12
    )


def test_duplicate_rows_are_sampled_individually(spark):
    sampled_df = splitting.sample_stratified_holdout(
        make_ratings_table(spark, [(1, 1, 4)] * 101)
    )
    assert_rows(
        sampled_df.groupBy("stratum", "drawn").count(), [(1, False, 90), (1, True, 11)]
    )


def test_sample_size_is_unaffected_by_floating_point_error(spark):
    sampled_df = splitting.sample_stratified_holdout(
        make_ratings_table(spark, [(n, 1, 4) for n in range(100)]), share=0.07
    )
    assert sampled_df.where("drawn").count() == 7


def test_row_keys_are_unchanged_when_duplicates_are_chunked(spark):
    ratings_df = make_ratings_table(
        spark, [(1, 1, 4)] * 50 + [(2, 1, 3, 5, "x", None), (2, 1, 3, 5, None, "x")]
    )
    unchunked_rows = collect_sorted_rows(splitting.with_row_keys(ratings_df))
    assert len({row[-1] for row in unchunked_rows}) == 52
    assert (
        collect_sorted_rows(splitting.with_row_keys(ratings_df, copies_per_run=7))
        == unchunked_rows
    )


def test_sample_depends_on_seed_but_not_on_order_or_partitioning(spark, odd_dir):
    dev_df = Inputs(spark, odd_dir).dev
    sampled_rows = collect_sorted_rows(splitting.sample_stratified_holdout(dev_df))
    assert (
        collect_sorted_rows(
            splitting.sample_stratified_holdout(dev_df.orderBy("ts").repartition(5))
        )
        == sampled_rows
    )
    assert (
        collect_sorted_rows(splitting.sample_stratified_holdout(dev_df, seed=2))
        != sampled_rows
    )


def test_sampling_is_uniform_across_users_items_and_time(spark, medium_dir):
    pdf = loading.stratified_holdout(spark, medium_dir).toPandas()
    assert (
        pdf.stratum
        == 1 + np.searchsorted(compute_quantile_breaks(pdf.rating)[1:-1], pdf.rating)
    ).all()
    assert all(
        stratum_pdf.held_out.sum() == math.ceil(len(stratum_pdf) / 10)
        for _, stratum_pdf in pdf.groupby("stratum")
    )
    is_duplicate = pdf.duplicated(["user_id", "item_id", "rating", "ts"], keep=False)
    below_median_masks = [
        pdf[name] < pdf[name].median() for name in ("user_id", "item_id", "ts")
    ]
    for mask in [
        *below_median_masks,
        pdf.item_id == pdf.item_id.mode()[0],
        is_duplicate,
    ]:
        assert abs(pdf.held_out[mask].mean() - 0.1) < 4 * math.sqrt(0.09 / mask.sum())


def test_train_test_validation_split(spark, small_dir, plan_log):
    split_df = loading.nested_split(spark, small_dir)
    plan_log.assert_scalable()
    ratings_df = Inputs(spark, small_dir).snapshots.drop("split")
    assert_rows(split_df.select(*ratings_df.columns), collect_sorted_rows(ratings_df))

    pdf = split_df.toPandas()
    assert_valid_split_stage(pdf, pdf.drawn_first, pdf.split == "validation")
    dev_pdf = pdf[pdf.split != "validation"]
    assert_valid_split_stage(dev_pdf, dev_pdf.drawn_second, dev_pdf.split == "test")
    assert dev_pdf.drawn_first.any()
    assert not pdf.drawn_second[pdf.split == "validation"].any()
    assert Counter(pdf.split)["train"] / len(pdf) == pytest.approx(0.81, abs=0.02)


def test_split_is_unchanged_with_broadcast_disabled(spark, small_dir):
    ratings_df = Inputs(spark, small_dir).dev
    expected = collect_sorted_rows(splitting.split_train_test_validation(ratings_df))
    with settings(spark, {BROADCAST_SETTING: 0}):
        assert (
            collect_sorted_rows(splitting.split_train_test_validation(ratings_df))
            == expected
        )


def test_raw_exports_split_into_dev_and_validation_without_cold_start_rows(
    spark, small_dir
):
    prepared_df = loading.prepare_dev_validation(spark, small_dir)
    assert_matches_sql(
        prepared_df.drop("drawn", "split"), loading_sql.RATINGS_TABLE, small_dir
    )
    pdf = prepared_df.toPandas()
    assert_valid_split_stage(pdf, pdf.drawn, pdf.split == "validation")


def test_cold_start_check_ignores_rows_moved_to_train(spark):
    train_df = make_ratings_table(spark, [(1, 10, 3), (2, 20, 3)])
    test_df = make_ratings_table(
        spark, [(1, 20, 3), (3, 10, 3), (3, 20, 3), (2, 30, 3)]
    )
    repaired_df = splitting.move_cold_start_to_train(train_df, test_df)
    assert repaired_df.count() == 6
    assert_rows(
        repaired_df.where("split = 'test'").select("user_id", "item_id", "moved"),
        [(1, 20, False)],
    )


def test_empty_input_produces_empty_split(spark):
    assert (
        splitting.split_train_test_validation(make_ratings_table(spark, [])).count()
        == 0
    )


def test_string_columns_are_shuffled_only_for_duplicate_rows(spark, plan_log):
    ratings_df = make_ratings_table(
        spark, [(n % 90, 1, 4, 0, "A title", "Drama") for n in range(100)]
    )
    keyed_rows = collect_sorted_rows(splitting.with_row_keys(ratings_df))
    title_shuffle_plans = [
        plan
        for plan in plan_log.plans()
        if re.search(r"\) Exchange\nInput.*title", plan)
    ]
    assert title_shuffle_plans and all(
        "BroadcastHashJoin LeftSemi" in plan for plan in title_shuffle_plans
    )
    assert len({row[-1] for row in keyed_rows}) == 100
    with settings(spark, {BROADCAST_SETTING: 0}):
        assert collect_sorted_rows(splitting.with_row_keys(ratings_df)) == keyed_rows
