import numpy as np
import pytest

from starfit.operators import sketches
from starfit.queries import loading_sql, models_sql, overviews
from tests.support import connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantile(values, permille, estimate, tolerance=0.001):
    values = np.array(values)
    assert np.isclose(values, estimate, rtol=0, atol=1e-9).any()
    assert (values < estimate - 1e-9).mean() <= permille / 1000 + tolerance
    assert (values <= estimate + 1e-9).mean() >= permille / 1000 - tolerance


def test_genre_reach(spark, data_dir):
    counts = "count(*), count(DISTINCT user_id), count(DISTINCT item_id)"
    expected = (
        connect_duckdb(data_dir)
        .execute(
            f"WITH {loading_sql.ALL_RATINGS_CTE} SELECT genres, {counts} FROM pool GROUP BY 1"
        )
        .fetchall()
    )
    actual = {
        genres: counts
        for genres, *counts in collect_sorted_rows(
            overviews.approx_genre_reach(spark, data_dir)
        )
    }
    assert len(actual) == len(expected)
    for genres, n_rows, *distinct_counts in expected:
        assert actual[genres][0] == n_rows
        assert actual[genres][1:] == pytest.approx(distinct_counts, rel=0.03)


def test_reach_is_accurate_for_high_cardinality_ids(spark):
    df = spark.range(600_000).selectExpr(
        "'all' AS key", "shiftleft(id div 2, 33) AS user_id", "id % 5000 AS item_id"
    )
    ((_, _, *estimates),) = collect_sorted_rows(sketches.reach(df, "key"))
    assert estimates == pytest.approx([300_000, 5000], rel=0.03)


def test_activity_quantiles(spark, data_dir):
    rows = collect_sorted_rows(overviews.approx_activity_quantiles(spark, data_dir))
    assert len(rows) == 10
    for entity_type, permille, n_entities, estimate in rows:
        counts = (
            connect_duckdb(data_dir)
            .execute(f"SELECT count(*) FROM train_ratings GROUP BY {entity_type}_id")
            .fetchall()
        )
        assert n_entities == len(counts)
        assert_quantile(counts, permille, estimate)


def test_error_quantiles(spark, data_dir):
    scored_sql = (
        f"SELECT * FROM ({models_sql.ITEM_USER_PREDICTIONS}) WHERE pred IS NOT NULL"
    )
    errors = dict(
        connect_duckdb(data_dir)
        .execute(f"SELECT rating, list(abs(residual)) FROM ({scored_sql}) GROUP BY 1")
        .fetchall()
    )
    rows = collect_sorted_rows(overviews.approx_error_quantiles(spark, data_dir))
    assert len(rows) == 3 * len(errors)
    for rating, permille, n, estimate in rows:
        assert n == len(errors[rating])
        assert_quantile(errors[rating], permille, estimate)
