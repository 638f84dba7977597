import numpy as np
import pytest

from starfit.functions.ratings import EPOCH_SECONDS_RANGE, utc_year
from starfit.operators import bootstrap
from starfit.operators.cube import build_error_cube, compute_error_slices
from starfit.operators.effects import Step, fit_effects_model
from starfit.operators.lookup import Lookup
from starfit.queries import residuals
from starfit.queries.loading_sql import DEV_CTE
from starfit.queries.models_sql import build_effects_ctes
from starfit.sources.tables import create_small_table
from tests.support import (
    assert_rows,
    connect_duckdb,
    make_ratings_table,
    collect_sorted_rows,
    settings,
)


def test_error_cube_separates_null_key_from_grand_total_in_one_scan(spark, plan_log):
    rows = [(None, 4.0, 3.0), (2020, 1.0, 4.0), (2021, 5.0, None)]
    scored = create_small_table(spark, rows, "year int, rating double, pred double")
    expected = [
        (0, None, 1, 1, 1.0, 1.0, 2.0),
        (0, 2020, 1, 1, -3.0, 3.0, 1.0),
        (0, 2021, 1, 0, None, None, None),
        (1, None, 3, 2, -1.0, 5**0.5, 2.5**0.5),
    ]
    assert_rows(build_error_cube(scored, ["year"], baseline="2"), expected)
    assert "".join(plan_log.plans()).count(") LocalTableScan") == 1
    assert_rows(
        build_error_cube(scored.where("rating < 0"), ["year"], baseline="2"), []
    )


def test_error_slices_flag_injected_hotspots_but_not_their_child_slices(
    spark, plan_log
):
    rng = np.random.default_rng(0)
    a, b, c = rng.integers(0, 4, (3, 6000))
    errors = rng.normal(size=6000) * np.where(a == 1, 2, 1)
    # Add an interaction between two values of `b` and two of `c` that cancels out within each single dimension.
    errors *= np.where((b < 2) & (c < 2), np.where(b == c, 1.9**0.5, 0.1**0.5), 1)
    rows = zip(
        a.tolist(),
        [value or None for value in b.tolist()],
        c.tolist(),
        errors,
        [0.0] * 6000,
    )
    scored = create_small_table(
        spark,
        [*rows, (9, 9, 9, 1.0, None)],
        "a int, b int, c int, rating double, pred double",
    )

    slices = compute_error_slices(scored, ["a", "b", "c"])
    hotspots = slices.where("is_hotspot").select("totalled", "a", "b", "c")
    assert_rows(hotspots, [(3, 1, None, None), (4, None, None, 0), (4, None, 1, 1)])
    assert slices.count() == 3 * 4 + 3 * 16
    assert "".join(plan_log.plans()).count(") LocalTableScan") == 1

    sampled_mses = [
        rng.choice(errors**2, (a == 2).sum(), replace=False).mean() for _ in range(4000)
    ]
    simulated_z = ((errors[a == 2] ** 2).mean() - np.mean(sampled_mses)) / np.std(
        sampled_mses
    )
    assert slices.where("totalled = 3 AND a = 2").first().z == pytest.approx(
        simulated_z, rel=0.05
    )


def test_error_slices_have_null_z_score_when_errors_are_constant(spark):
    scored = create_small_table(
        spark,
        [(1, 0, 3.1, 3.0), (2, 0, 3.1, 3.0)] * 40,
        "a int, b int, rating double, pred double",
    )
    assert_rows(
        compute_error_slices(scored, ["a", "b"]).select("z", "is_hotspot"),
        [(None, False)] * 5,
    )
    assert_rows(compute_error_slices(scored.where("a < 0"), ["a", "b"]), [])


def test_utc_year_ignores_session_time_zone_and_is_null_out_of_range(spark):
    min_ts, max_ts = EPOCH_SECONDS_RANGE
    expected = [
        (min_ts - 1, None),
        (min_ts, 1),
        (-1, 1969),
        (0, 1970),
        (max_ts, 9999),
        (2**63 - 1, None),
        (None, None),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_rows(
            create_small_table(spark, expected, "ts bigint")
            .repartition(2)
            .select("ts", utc_year("ts")),
            expected,
        )


def test_gain_intervals_match_larger_local_bootstrap(
    spark, small_dir, plan_log, monkeypatch
):
    terms = ["mu", "b_i", "b_u", "b_ui", "b_iu"]
    squared_errors_sql = ", ".join(
        f"sum((rating - {' - '.join(terms[:n])}) ^ 2)" for n in range(1, 6)
    )
    sql = f"WITH {DEV_CTE}, {build_effects_ctes('dev', 'validation_ratings')} SELECT count(*), {squared_errors_sql} FROM scored WHERE covered"
    user_stats = np.array(
        connect_duckdb(small_dir)
        .execute(f"{sql} GROUP BY user_id ORDER BY user_id")
        .fetchall()
    )
    weights = np.random.default_rng(5).multinomial(
        len(user_stats), np.full(len(user_stats), 1 / len(user_stats)), 20_000
    )
    sums = np.vstack([np.ones(len(user_stats)), weights]) @ user_stats
    gains, *resampled_gains = -np.diff(np.sqrt(sums[:, 1:] / sums[:, :1]))

    monkeypatch.setattr(bootstrap, "BLOCK_UNITS", 50)
    actual = np.array(collect_sorted_rows(residuals.gain_intervals(spark, small_dir)))
    assert actual[:, :2].tolist() == [[step, len(user_stats)] for step in (1, 2, 4, 5)]
    assert actual[:, 2] == pytest.approx(gains, abs=1e-10)
    assert (
        abs(actual[:, 3:].T - np.percentile(resampled_gains, [2.5, 97.5], axis=0))
        < np.std(resampled_gains, axis=0) / 4
    ).all()
    plan_log.assert_scalable()


def test_bootstrap_resamples_are_full_size_uniform_and_independent_of_row_order(
    spark, monkeypatch
):
    monkeypatch.setattr(bootstrap, "BLOCK_UNITS", 16)
    units = spark.range(101).selectExpr(
        "id", "1 AS one", "int(id = 0) AS first", "int(id = 100) AS last"
    )

    def collect_bootstrap_sums(df, seed):
        return collect_sorted_rows(
            bootstrap.compute_bootstrap_sums(
                Lookup(df, ["id"], ["one", "first", "last"]), 4000, seed
            )
        )

    sums = collect_bootstrap_sums(units, 1)
    assert (
        sums
        == collect_bootstrap_sums(units.orderBy(-units.id).repartition(3), 1)
        != collect_bootstrap_sums(units, 2)
    )
    _, sizes, *counts = np.transpose(sums)
    assert set(sizes) == {101}
    assert [*np.mean(counts, axis=1), *np.var(counts, axis=1)] == pytest.approx(
        [1] * 4, abs=0.1
    )


def test_gain_intervals_are_null_without_scored_rows(spark):
    model = fit_effects_model(make_ratings_table(spark, [(1, 1, 4)]), Step.ITEM_USER)
    intervals = bootstrap.bootstrap_gain_intervals(
        model, make_ratings_table(spark, [(2, 1, 3)])
    )
    assert_rows(intervals, [(1, 0, None, None, None), (2, 0, None, None, None)])
