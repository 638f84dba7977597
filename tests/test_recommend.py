import random
import re

import pytest

from starfit.operators.effects import EffectsModel, Step, fit_effects_model
from starfit.operators.groups import GroupAssignments
from starfit.operators.list_quality import compare_ranking_metrics
from starfit.operators.lookup import BROADCAST_SETTING, Lookup
from starfit.operators.recommend import recommend
from starfit.sources import schemas
from starfit.sources.tables import create_small_table
from tests.support import assert_rows, make_ratings_table, collect_sorted_rows, settings


def make_empty_groups(spark):
    return GroupAssignments.of(
        create_small_table(spark, [], schemas.ITEM_GROUPS),
        create_small_table(spark, [], schemas.USER_GROUPS),
    )


def brute_force_recommendations(spark, model, ratings, top_n):
    seen = {(user, item) for user, item, *_ in ratings}
    users, items = (
        {row[0] for row in collect_sorted_rows(model.table(name))}
        for name in ("b_u", "b_i")
    )
    pairs = [
        (user, item) for user in users for item in items if (user, item) not in seen
    ]
    scored = model.score(
        create_small_table(spark, pairs, "user_id bigint, item_id bigint")
    ).collect()
    scored.sort(key=lambda row: (-round(row.pred, 9), row.item_id))
    return [
        (user, rank, row.item_id, row.pred)
        for user in users
        for rank, row in enumerate(
            [row for row in scored if row.user_id == user][:top_n], 1
        )
    ]


@pytest.mark.parametrize("top_n", [1, 4])
def test_matches_brute_force_with_ties_and_few_unrated_items(spark, top_n):
    rng = random.Random(top_n)
    ratings = [(rng.randrange(2, 12), item, rng.choice([1, 5])) for item in range(60)]
    ratings += (
        [(0, item, 4) for item in range(60)]
        + [(1, item, 3) for item in range(58)]
        + [(2, 5, 5)] * 500
    )
    groups = GroupAssignments.of(
        create_small_table(
            spark, [(item, item % 3) for item in range(50)], schemas.ITEM_GROUPS
        ),
        create_small_table(
            spark, [(user, user % 2) for user in range(8)], schemas.USER_GROUPS
        ),
    )
    ratings_df = make_ratings_table(spark, ratings)
    model = fit_effects_model(ratings_df, Step.FULL, groups=groups)
    assert_rows(
        recommend(model, ratings_df, top_n),
        brute_force_recommendations(spark, model, ratings, top_n),
    )


@pytest.mark.parametrize("n_shelves", [1, 300])
def test_matches_brute_force_with_one_or_many_item_groups(spark, plan_log, n_shelves):
    rng = random.Random(n_shelves)
    train_ratings = [
        (int(40 * rng.random() ** 3), n % 900, rng.choice([1, 3, 5]))
        for n in range(1300)
    ]
    ratings = train_ratings + [
        (rng.randrange(40), rng.randrange(900), 3) for _ in range(300)
    ]
    groups = GroupAssignments.of(
        create_small_table(
            spark,
            [(item, 100 + item % n_shelves) for item in range(900)],
            schemas.ITEM_GROUPS,
        ),
        create_small_table(
            spark, [(user, user % 3) for user in range(30)], schemas.USER_GROUPS
        ),
    )
    model = fit_effects_model(
        make_ratings_table(spark, train_ratings), Step.FULL, groups=groups
    )
    assert_rows(
        recommend(model, make_ratings_table(spark, ratings), 5),
        brute_force_recommendations(spark, model, ratings, 5),
    )
    window_keys = re.findall(r"windowspecdefinition\((\w+)", "".join(plan_log.plans()))
    assert "_range" in window_keys and not {"user_group", "item_group"} & set(
        window_keys
    )


def test_ties_after_rounding_are_broken_by_lowest_item_id(spark):
    ratings = [(1, 100, 3)]
    ratings_df = make_ratings_table(spark, ratings)
    model = fit_effects_model(ratings_df, Step.FULL, groups=make_empty_groups(spark))
    effects = [(item, 1, 0.5 + item * 1e-12) for item in range(20)] + [(100, 1, 0.0)]
    b_i = Lookup(
        create_small_table(spark, effects, "item_id bigint, n bigint, b_i double"),
        ["item_id"],
        ["b_i"],
    )
    model = EffectsModel(
        model.mu, model.lam, {**model.effects, "b_i": b_i}, model.groups
    )
    assert_rows(recommend(model, ratings_df, 2), [(1, 1, 0, 3.5), (1, 2, 1, 3.5)])


def test_candidates_are_not_shuffled_when_users_exceed_broadcast_limit(
    spark, plan_log, monkeypatch
):
    rng = random.Random(0)
    ratings = [(n % 600, rng.randrange(12), rng.choice([1, 3, 5])) for n in range(1500)]
    item_groups_df = create_small_table(
        spark, [(item, item % 2) for item in range(12)], schemas.ITEM_GROUPS
    )
    ratings_df = make_ratings_table(spark, ratings)
    model = fit_effects_model(
        ratings_df,
        Step.FULL,
        groups=GroupAssignments.of(
            item_groups_df, create_small_table(spark, [], schemas.USER_GROUPS)
        ),
    )
    expected = brute_force_recommendations(spark, model, ratings, 3)
    with settings(
        spark, {BROADCAST_SETTING: 10_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert_rows(recommend(model, ratings_df, 3), expected)
    assert not {"own_terms", "pred"} & set().union(*plan_log.shuffles())

    monkeypatch.setattr("starfit.operators.recommend.MAX_LISTED_BLOCKERS", 1)
    assert_rows(recommend(model, ratings_df, 3), expected)


def test_ranking_evaluation_does_not_shuffle_candidates(spark, plan_log):
    train_df = make_ratings_table(
        spark, [(1, 1, 5), (2, 1, 5), (2, 2, 5), (3, 2, 5), (3, 3, 1)]
    )
    metrics_df = compare_ranking_metrics(
        fit_effects_model(train_df, Step.FULL, groups=make_empty_groups(spark)),
        train_df,
        make_ratings_table(spark, [(1, 2, 5)]),
        1,
    )
    assert_rows(
        metrics_df,
        [(method, 1, 1, 1, 1.0, 1.0, 1.0) for method in ("model", "popular")],
    )
    assert not {"own_terms", "pred"} & set().union(*plan_log.shuffles())


def test_fit_shuffles_only_required_columns_and_evaluation_filters_to_test_users(
    spark, plan_log, monkeypatch
):
    rng = random.Random(1)
    ratings = [(n % 600, rng.randrange(12), rng.choice([1, 3, 5])) for n in range(1500)]
    train_df = make_ratings_table(spark, ratings)
    test_df = make_ratings_table(spark, [(user, user % 12, 5) for user in range(50)])
    groups = GroupAssignments.of(
        create_small_table(
            spark, [(item, item % 2) for item in range(10)], schemas.ITEM_GROUPS
        ),
        create_small_table(
            spark, [(user, user % 3) for user in range(500)], schemas.USER_GROUPS
        ),
    )
    expected = {
        name: collect_sorted_rows(effect.table)
        for name, effect in fit_effects_model(
            train_df, Step.FULL, groups=groups
        ).effects.items()
    }
    plan_log.plans()
    with settings(
        spark, {BROADCAST_SETTING: 10_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        model = fit_effects_model(train_df, Step.FULL, groups=groups)
        for name, rows in expected.items():
            assert_rows(model.table(name), rows)
    user_shuffles = [columns for columns in plan_log.shuffles() if "user_id" in columns]
    assert all(
        columns in ({"user_id", "item_id", "rating"}, {"user_id", "user_group"})
        for columns in user_shuffles
    )

    def recommend_spy(ranker, pairs_df, top_n):
        assert_rows(pairs_df, {(user, item) for user, item, _ in ratings if user < 50})
        return recommend(ranker, pairs_df, top_n)

    monkeypatch.setattr("starfit.operators.list_quality.recommend", recommend_spy)
    n_evaluated = len(
        {(user, user % 12) for user in range(50)} - {row[:2] for row in ratings}
    )
    metrics_df = compare_ranking_metrics(model, train_df, test_df, top_n=12).select(
        "n_users", "n_hits"
    )
    assert_rows(metrics_df, [(n_evaluated, n_evaluated)] * 2)
