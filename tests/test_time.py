import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from starfit.functions.measures import support_label
from starfit.functions.ratings import days_between, epoch_day, clip_non_negative
from starfit.operators.lookup import BROADCAST_SETTING
from starfit.operators.smoothing import Loess, tiles
from starfit.operators.temporal import fit_time_model
from starfit.sources.tables import create_small_table
from tests.support import (
    DAY,
    assert_rows,
    make_ratings_table,
    collect_sorted_rows,
    settings,
)


def evaluate_loess(spark, points, days, **options):
    series_df = create_small_table(
        spark, [(x, float(y)) for x, y in points], "days bigint, y double"
    )
    targets_df = create_small_table(spark, [(day,) for day in days], "days bigint")
    return Loess.through(series_df, "y", **options).evaluate(targets_df, "fit")


def reference_loess_fit(points, day, span=0.75):
    x, y = np.array(points, dtype=float).T
    offsets = x - min(max(day, x.min()), x.max())
    bandwidth = np.sort(np.abs(offsets))[max(math.floor(span * len(x)), 1) - 1]
    in_window = np.abs(offsets) < bandwidth
    if in_window.sum() < 3:
        return None
    z = offsets[in_window] / bandwidth
    return float(np.polyfit(z, y[in_window], 2, w=(1 - np.abs(z) ** 3) ** 1.5)[-1])


def exact_loess_fit(points, day):
    bandwidth = sorted(abs(x - day) for x, _ in points)[len(points) * 3 // 4 - 1]
    neighbors = [
        (Fraction(x - day, bandwidth), Fraction(y))
        for x, y in points
        if abs(x - day) < bandwidth
    ]
    terms = [
        (1 - abs(z) ** 3) ** 3 * np.outer([z * z, z, Fraction(1)], [z * z, z, 1, y])
        for z, y in neighbors
    ]
    equations = sum(terms)
    while len(equations) > 1:
        equations = (
            equations - np.outer(equations[:, 0], equations[0]) / equations[0, 0]
        )[1:, 1:]
    return float(equations[0, 1] / equations[0, 0])


def test_days_round_half_to_even_and_only_negatives_are_clipped(spark):
    df = create_small_table(
        spark,
        [(0, ts) for ts in (43_200, 129_600, 216_000, -129_600, None)],
        "start bigint, ts bigint",
    )
    days_df = df.select(days_between("start", "ts").alias("days")).select(
        "days", clip_non_negative(col("days"))
    )
    assert_rows(days_df, [(0, 0), (2, 2), (2, 2), (-2, 0), (None, None)])


def test_epoch_day_floors_timestamps_before_1970(spark):
    timestamps = [0, DAY - 1, DAY, -1, -DAY, -DAY - 1, 2**63 - 1]
    df = create_small_table(spark, [(ts,) for ts in timestamps], "ts bigint")
    assert_rows(
        df.select("ts", epoch_day("ts")), [(ts, ts // DAY) for ts in timestamps]
    )


def test_support_label_boundaries(spark):
    counts_df = create_small_table(spark, [(19,), (20,), (99,), (100,)], "n bigint")
    assert_rows(
        counts_df.select("n", support_label("n")),
        [(19, "low"), (20, "middle"), (99, "middle"), (100, "high")],
    )


def test_loess_reproduces_quadratic_and_clamps_outside_range(spark):
    fits_df = evaluate_loess(spark, [(x, x * x) for x in range(12)], range(-2, 15))
    assert_rows(
        fits_df, [(day, float(min(max(day, 0), 11) ** 2)) for day in range(-2, 15)]
    )


def test_loess_matches_precomputed_values(spark):
    fits_df = evaluate_loess(spark, [(x, x % 3) for x in range(12)], [0, 5, 11])
    assert_rows(fits_df, [(0, 0.302088), (5, 0.917995), (11, 1.697912)], tolerance=1e-6)


@pytest.mark.parametrize(
    "days, span",
    [
        ([4], 0.75),
        (range(5), 0.75),
        ([0, 1, 2, 4, 5, 6], 0.75),
        (random.Random(1).sample(range(400), 90), 0.75),
        (random.Random(2).sample(range(400), 90), 0.1),
        (range(20), 1.0),
        ([*range(30), *range(350, 355)], 0.75),
    ],
)
@pytest.mark.parametrize("broadcast_limit", [10**6, 0])
def test_loess_matches_weighted_least_squares_quadratic(
    spark, monkeypatch, days, span, broadcast_limit
):
    monkeypatch.setattr(tiles, "TILE_SIZE", 7)
    points = [(day, math.sin(day)) for day in days]
    target_days = range(max(days) + 2)
    expected = [(day, reference_loess_fit(points, day, span)) for day in target_days]
    with settings(spark, {BROADCAST_SETTING: broadcast_limit}):
        assert_rows(
            evaluate_loess(spark, points, target_days, span=span),
            expected,
            tolerance=1e-8,
        )


@pytest.mark.parametrize(
    "days",
    [
        [*range(30), *range(20_000, 20_010)],
        [*range(40), 10**7],
        [*range(30), *range(2 * 10**7, 2 * 10**7 + 12)],
    ],
)
@pytest.mark.parametrize("broadcast_limit", [10**6, 0])
def test_loess_is_numerically_stable_near_large_gap(
    spark, monkeypatch, days, broadcast_limit
):
    monkeypatch.setattr(tiles, "TILE_SIZE", 7)
    points = [(day, math.sin(day)) for day in days]
    with settings(spark, {BROADCAST_SETTING: broadcast_limit}):
        assert_rows(
            evaluate_loess(spark, points, days),
            [(day, exact_loess_fit(points, day)) for day in days],
            1e-6,
        )


def test_time_effect_is_null_without_training_timestamps(spark):
    train_df = make_ratings_table(spark, [(1, 1, 3), (2, 1, 4)])
    test_df = make_ratings_table(spark, [(1, 1, 3, 0), (2, 1, 3, 2 * DAY)])
    history_df = train_df.unionByName(test_df)
    model = fit_time_model(train_df, history_df)
    assert_rows(model.score(test_df).select("days", "pred"), [(0, None), (2, None)])
    assert_rows(model.effect_by_day(history_df), [(0, None), (1, None), (2, None)])
    assert collect_sorted_rows(model.effect_by_day(train_df)) == []


def test_time_model_tolerates_outlier_timestamp(spark):
    train_df = make_ratings_table(
        spark, [(n, 1, 1 + n % 5, n * DAY) for n in range(40)] + [(1, 1, 3, 10**18)]
    )
    predictions_df = (
        fit_time_model(train_df, train_df)
        .score(train_df)
        .where("days < 40 AND pred IS NOT NULL")
    )
    assert predictions_df.count() == 40
