import numpy as np
import pytest

from starfit.cli import main
from starfit.operators.effects import Step
from starfit.operators.stacking import (
    PRIOR_STRENGTH,
    fit_stacked_model,
    fit_least_squares_weights,
)
from starfit.plans.models import evaluate_stored
from starfit.queries.loading_sql import DEV_CTE
from starfit.queries.models_sql import build_effects_ctes
from starfit.queries.penalties_sql import OUT_OF_FOLD_PREDICTIONS
from starfit.sources.outputs import VersionedOutput
from starfit.sources.tables import Inputs, create_small_table
from tests.support import assert_rows, connect_duckdb, make_ratings_table

TERMS = ["b_i", "b_u", "b_ui", "b_iu"]


def load_terms_and_targets(data_dir, predictions_sql):
    sql = f"SELECT {', '.join(TERMS)}, rating - mu FROM ({predictions_sql}) WHERE b_i + b_u IS NOT NULL"
    rows = np.array(connect_duckdb(data_dir).execute(sql).fetchall())
    return rows[:, :-1], rows[:, -1]


def test_stored_model_weights_and_errors_match_dense_solution(
    spark, medium_dir, folder, plan_log
):
    terms, targets = load_terms_and_targets(medium_dir, OUT_OF_FOLD_PREDICTIONS)
    prior = np.sqrt(PRIOR_STRENGTH) * np.eye(len(TERMS))
    weights = np.linalg.lstsq(
        np.vstack([terms, prior]), np.append(targets, prior.diagonal())
    )[0]
    terms, targets = load_terms_and_targets(
        medium_dir,
        f"WITH {DEV_CTE}, {build_effects_ctes('dev', 'validation_ratings')} FROM scored",
    )
    errors = [
        targets[:, None] - np.cumsum(terms * term_weights, axis=1)
        for term_weights in (1, weights)
    ]
    unweighted_rmse, stacked_rmse = np.sqrt(np.square(errors).mean(axis=1)).tolist()

    main(["stack", "--tables", medium_dir, "--output", folder])
    plan_log.assert_scalable()
    expected = zip(
        TERMS,
        weights.tolist(),
        [len(targets)] * len(TERMS),
        unweighted_rmse,
        stacked_rmse,
    )
    assert_rows(VersionedOutput(spark, folder).current().table("gains"), expected)
    assert evaluate_stored(
        folder, Inputs(spark, medium_dir).validation
    ).first().rmse == pytest.approx(stacked_rmse[-1])
    assert stacked_rmse[-1] < unweighted_rmse[-1]


def test_identical_terms_split_weight_and_all_zero_term_keeps_prior_weight(spark):
    rows = [(10**9, 10**9 * value, value, value, 0.0) for value in (-1.0, 0.5, 2.0)]
    sums_df = create_small_table(
        spark, rows, "n bigint, total double, one double, twin double, silent double"
    )
    expected = {"one": 0.5, "twin": 0.5, "silent": 1.0}
    assert fit_least_squares_weights(sums_df, list(expected)) == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, 1, 4), (1, 1, 4)]], ids=["no ratings", "all in one fold"]
)
def test_weights_default_to_one_without_out_of_fold_predictions(spark, rows):
    ratings_df = make_ratings_table(spark, rows)
    expected_rmse = 0.0 if rows else None
    gains_df = fit_stacked_model(ratings_df, Step.ITEM_USER, n_folds=2).gains(
        ratings_df
    )
    assert_rows(
        gains_df,
        [(term, 1.0, len(rows), expected_rmse, expected_rmse) for term in TERMS[:2]],
    )
