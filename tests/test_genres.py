import random
from collections import defaultdict

import numpy as np
import pytest

from starfit.operators.genres import (
    DEFAULT_PREFERENCE_LAM,
    fit_genre_model,
    fit_genre_preference_model,
    split_genres,
)
from starfit.operators.lookup import BROADCAST_SETTING, DEFAULT_BROADCAST_BYTES
from starfit.operators.per_key import ROWS_PER_KEY_SETTING
from starfit.operators.ridge import fit_ridge_effects, fit_ridge_effects_by_key
from starfit.queries import residuals
from starfit.queries.models_sql import build_effects_ctes
from starfit.sources.tables import create_small_table
from tests.support import (
    assert_rows,
    connect_duckdb,
    make_ratings_table,
    collect_sorted_rows,
    settings,
    fail_first_attempt,
)


def parse_genres(text):
    return {
        part.strip(" ").encode().lower().decode() for part in (text or "").split("|")
    } - {""}


def solve_dense_ridge(label_sets, values, lam):
    """Solve ridge regression by least squares on the dense design matrix, augmented with one penalty row per effect."""
    labels = sorted(set().union(*label_sets))
    design = np.array(
        [[label in row_labels for label in labels] for row_labels in label_sets], float
    )
    augmented = np.vstack([design, np.sqrt(lam) * np.eye(len(labels))]), np.append(
        values, np.zeros(len(labels))
    )
    return list(
        zip(
            labels,
            design.sum(axis=0).astype(int).tolist(),
            np.linalg.lstsq(*augmented)[0].tolist(),
        )
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_genre_effects_and_errors_match_dense_solution(
    spark, request, plan_log, tables
):
    data_dir = request.getfixturevalue(tables)
    statements = (
        "SELECT genres, residual FROM after_user",
        "SELECT genres, rating - mu - b_i - b_u FROM scored",
    )
    train, test = (
        connect_duckdb(data_dir)
        .execute(f"WITH {build_effects_ctes()} {sql}")
        .fetchall()
        for sql in statements
    )
    fitted = solve_dense_ridge(
        [parse_genres(text) for text, _ in train],
        [residual for _, residual in train],
        3,
    )
    effects = {genre: effect for genre, _, effect in fitted}
    test = [(parse_genres(text), error) for text, error in test if error is not None]

    def compute_genre_errors(genre):
        errors = [
            (error, error - sum(effects.get(label, 0) for label in genres))
            for genres, error in test
            if genre in genres
        ]
        return len(errors), *(
            np.sqrt(np.square(errors).mean(axis=0)).tolist() if errors else [None, None]
        )

    assert_rows(
        residuals.joint_genre_effects(spark, data_dir),
        [(*row, *compute_genre_errors(row[0])) for row in fitted],
    )
    plan_log.assert_scalable()


@pytest.mark.parametrize(
    "limit", [DEFAULT_BROADCAST_BYTES, 1000], ids=["directly", "iteratively"]
)
def test_both_solvers_split_effect_evenly_between_collinear_labels(
    spark, plan_log, limit
):
    rng = random.Random(0)
    label_sets = [
        rng.sample("abcd", rng.randrange(4)) + ["twin", "other twin"] * (n % 3)
        for n in range(300)
    ]
    values = [len(labels) + rng.random() for labels in label_sets]
    rows = [
        (labels + [None], 1, value) for labels, value in zip(label_sets, values)
    ] + [(None, 5, 9.0)]
    with settings(spark, {BROADCAST_SETTING: limit}):
        effects = fit_ridge_effects(
            create_small_table(
                spark, rows, "labels array<string>, n bigint, total double"
            ),
            0.5,
        )
    assert_rows(effects.table, solve_dense_ridge(label_sets, values, 0.5))
    assert any("direction" in plan for plan in plan_log.plans()) == (limit == 1000)


def test_split_genres_trims_only_spaces_and_lowercases_only_ascii(spark):
    texts = [
        "Drama| drama |DRAMA",
        "||",
        " ",
        "É|é",
        "\tWar| War",
        "İ|K",
        "Film Noir|(none)",
    ]
    result_df = create_small_table(spark, zip(texts), "genres string").select(
        "genres", split_genres()
    )
    assert {text: sorted(parts) for text, parts in collect_sorted_rows(result_df)} == {
        text: sorted(parse_genres(text)) for text in texts
    }


def test_unseen_genre_combination_is_scored_from_individual_effects(spark):
    train = [
        (1, 1, 5, 0, "", "A"),
        (1, 2, 1, 0, "", "B|C"),
        (2, 1, 4, 0, "", "A"),
        (2, 3, 2, 0, "", None),
    ]
    model = fit_genre_model(make_ratings_table(spark, train))
    effects = {
        genre: effect for genre, _, effect in collect_sorted_rows(model.effects.table)
    }
    scored_df = model.score(
        make_ratings_table(
            spark, [(1, 1, 3, 0, "", genres) for genres in ("b|A|new", "new", None)]
        )
    )
    expected = [("b|A|new", effects["a"] + effects["b"]), ("new", 0.0), (None, 0.0)]
    assert_rows(scored_df.selectExpr("genres", "pred - (mu + b_i + b_u)"), expected)
    assert_rows(
        fit_genre_model(make_ratings_table(spark, train[3:])).gains(
            make_ratings_table(spark, train)
        ),
        [],
    )


def solve_dense_ridge_by_key(rows, lam):
    """Fit a separate ridge regression per key on `(key, labels, value)` rows and return `(key, label, n, effect)` rows."""
    rows_by_key = defaultdict(list)
    for key, labels, value in rows:
        if labels:
            rows_by_key[key].append((labels, value))
    return [
        (key, *fitted)
        for key, key_rows in rows_by_key.items()
        for fitted in solve_dense_ridge(*zip(*key_rows), lam)
    ]


@pytest.mark.parametrize(
    "tables, limit", [("small_dir", DEFAULT_BROADCAST_BYTES), ("odd_dir", 1000)]
)
def test_genre_preferences_and_predictions_match_per_user_dense_solution(
    spark, request, plan_log, tables, limit
):
    data_dir = request.getfixturevalue(tables)
    statements = (
        "SELECT genres, user_id, residual FROM after_user",
        "SELECT genres, mu + b_i + b_u, user_id, item_id, rating, ts FROM scored",
    )
    train, test = (
        connect_duckdb(data_dir)
        .execute(f"WITH {build_effects_ctes()} {sql}")
        .fetchall()
        for sql in statements
    )
    train = [(user, parse_genres(text), residual) for text, user, residual in train]
    effects = {
        genre: effect
        for _, genre, _, effect in solve_dense_ridge_by_key(
            [(0, *row[1:]) for row in train], 3
        )
    }
    residual_rows = [
        (user, genres, residual - sum(map(effects.get, genres)))
        for user, genres, residual in train
    ]
    fitted = solve_dense_ridge_by_key(residual_rows, DEFAULT_PREFERENCE_LAM)
    preferences = {(user, genre): preference for user, genre, _, preference in fitted}

    def build_expected_prediction(text, base_pred, user, *rest):
        b_g = sum((effects.get(genre, 0) for genre in parse_genres(text)), 0.0)
        b_ug = sum(
            (preferences.get((user, genre), 0) for genre in parse_genres(text)), 0.0
        )
        return (
            user,
            *rest,
            b_g,
            b_ug,
            None if base_pred is None else base_pred + b_g + b_ug,
        )

    with settings(spark, {BROADCAST_SETTING: limit}):
        assert_rows(residuals.user_genre_tastes(spark, data_dir), fitted)
        assert_rows(
            residuals.predict_from_genres(spark, data_dir),
            [build_expected_prediction(*row) for row in test],
        )
    plan_log.assert_scalable()


@pytest.mark.parametrize(
    "max_rows_per_key", [1000, 4], ids=["in tasks", "the busiest by joins"]
)
def test_fits_separate_regression_per_key(spark, plan_log, max_rows_per_key):
    rng = random.Random(1)
    keys = [*range(40), *range(40), *[2**40] * 200]
    rows = [(key, rng.sample("abc", rng.randrange(4)), rng.gauss()) for key in keys]
    rows += [
        (41, ["a"], 0.0),
        (42, [], 1.0),
        (43, None, 1.0),
        *[(44, ["twin", "other twin"], 1.0)] * 3,
    ]
    sums_df = create_small_table(
        spark,
        [*rows, (None, ["a"], 1.0)],
        "label bigint, labels array<string>, total double",
    )
    with settings(spark, {ROWS_PER_KEY_SETTING: max_rows_per_key}):
        effects_df = fit_ridge_effects_by_key(
            fail_first_attempt(sums_df).selectExpr("*", "1L AS n"), "label", 0.5
        )
    assert_rows(
        effects_df.selectExpr("label AS owner", "inline(effects)"),
        solve_dense_ridge_by_key(rows, 0.5),
    )
    assert any("direction" in plan for plan in plan_log.plans()) == (
        max_rows_per_key == 4
    )


def test_preference_model_is_empty_without_genres(spark):
    ratings_df = make_ratings_table(
        spark, [(1, 1, 5, 0, "", None), (1, 2, 1, 0, "", "|")]
    )
    model = fit_genre_preference_model(ratings_df)
    assert_rows(model.table(), [])
    assert_rows(model.score(ratings_df).select("b_ug"), [(0.0,), (0.0,)])
