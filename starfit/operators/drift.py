"""Model performance over time: yearly backtests and per-user rating drift."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count, element_at, lit

from starfit.functions.measures import double_literal, rmse, regularised_mean
from starfit.functions.ratings import SECONDS_PER_DAY, utc_year
from starfit.operators.effects import DEFAULT_LAM, Step, fit_effects_model
from starfit.operators.folds import (
    TUNED_STEPS,
    CrossValidationFolds,
    open_time_series_folds,
)
from starfit.operators.groups import GroupAssignments
from starfit.operators.lookup import join_lookups
from starfit.operators.per_key import build_aggregate_lookup
from starfit.operators.search import search_coarse_to_fine
from starfit.sources.schemas import RATING_COLUMNS
from starfit.sources.tables import create_small_table

# Each year in a batch adds two columns to the shared item totals.
YEARS_PER_SHUFFLE = 16

_SECONDS_PER_YEAR = double_literal(365.25 * SECONDS_PER_DAY)
_BACKTESTED = {
    "mu_rmse": Step.MEAN,
    "baseline_rmse": Step.ITEM_USER,
    "final_rmse": Step.FULL,
}


def backtest_by_year(
    ratings: DataFrame, groups: GroupAssignments, lam: float = DEFAULT_LAM
) -> DataFrame:
    """For each calendar year (UTC) after the first, return the RMSE of models trained on all earlier years.

    Rows with a null timestamp or a year outside 1 to 9999 are excluded. Years are evaluated in
    batches, each sharing one shuffle of the ratings.
    """
    year_counts = _count_rows_by_year(ratings)
    rows = []
    n_fitted = year_counts[min(year_counts)] if year_counts else 0
    for years, folds_context in _iter_backtest_batches(
        ratings, sorted(year_counts)[1:], Step.FULL, groups
    ):
        with folds_context as folds:
            errors = folds.by_fold([(step, lam) for step in _BACKTESTED.values()])
        for year, n_rows, sweep, year_errors in zip(
            years, folds.sizes, folds.sweeps, errors
        ):
            rows.append((year, n_fitted, n_rows, sweep.n_scored, *year_errors))
            n_fitted += n_rows
    count_fields = "n_fitted bigint, n_rows bigint, n_scored bigint"
    errors = [f"{name} double" for name in _BACKTESTED]
    return create_small_table(
        ratings.sparkSession, rows, ", ".join(["year int", count_fields, *errors])
    )


def tune_by_year(
    ratings: DataFrame, groups: GroupAssignments, steps: Sequence[Step] = TUNED_STEPS
) -> DataFrame:
    """Tune each of `steps` for yearly retraining, where a random holdout would leak future data.

    Uses the same folds as `backtest_by_year`. Returns one row per step and year, with the best `lam`
    across all years, that year's `rmse` at that `lam`, and the overall `cv_rmse`.
    """
    years = sorted(_count_rows_by_year(ratings))[1:]
    if not years:
        schema = "step int, year int, lam double, n_rows bigint, n_scored bigint, rmse double, cv_rmse double"
        return create_small_table(ratings.sparkSession, [], schema)
    with ExitStack() as stack:
        batches = [
            stack.enter_context(folds_context)
            for _, folds_context in _iter_backtest_batches(
                ratings, years, max(steps), groups
            )
        ]
        folds = CrossValidationFolds.joined(batches)
        results = folds.results(search_coarse_to_fine(folds, steps))
    return results.withColumn(
        "fold", element_at(lit(years), col("fold"))
    ).withColumnRenamed("fold", "year")


def compute_user_drift(
    train: DataFrame, test: DataFrame, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Return each user's regularised residual `slope` in stars per year, and their test RMSE with and without it.

    Rows with a null timestamp are excluded from both. Time is centred on the user's `mean_ts`, where the trend is zero.
    """
    model = fit_effects_model(train, Step.ITEM_USER, lam)
    years_expr = f"ts / {_SECONDS_PER_YEAR}"
    slope = regularised_mean(
        f"regr_sxy(residual, {years_expr})", f"regr_sxx(residual, {years_expr})", lam
    )
    residuals = model.residuals(train.where("ts IS NOT NULL"))
    trends = build_aggregate_lookup(
        residuals,
        ["user_id"],
        {"n_train": "count(*)", "mean_ts": "avg(ts)", "slope": slope},
    )

    scored = join_lookups(
        model.score(test.where("ts IS NOT NULL")).where("pred IS NOT NULL"),
        trends,
        how="inner",
        like=test,
    )
    rmse_with_trend = rmse(f"pred + slope * (ts - mean_ts) / {_SECONDS_PER_YEAR}")
    errors = scored.groupBy("user_id").agg(
        count("*").alias("n_test"),
        rmse().alias("rmse_without"),
        rmse_with_trend.alias("rmse_with"),
    )
    return trends.table.join(errors, "user_id", "left").fillna({"n_test": 0})


def _count_rows_by_year(ratings: DataFrame) -> dict[int, int]:
    """Return the row count per UTC year. Collects at most 9,999 rows to the driver."""
    return dict(
        ratings.groupBy(utc_year("ts").alias("year"))
        .count()
        .where("year IS NOT NULL")
        .collect()
    )


def _iter_backtest_batches(
    ratings: DataFrame, years: Sequence[int], max_step: Step, groups: GroupAssignments
) -> Iterator[tuple[Sequence[int], AbstractContextManager[CrossValidationFolds]]]:
    """Yield ascending `years` in batches that share a shuffle, each with a not-yet-entered context manager for its folds."""
    ratings_with_year = ratings.select(*RATING_COLUMNS, utc_year("ts").alias("year"))
    for batch in batched(years, YEARS_PER_SHUFFLE):
        fold_index = array_position(lit(list(batch)), col("year")).cast("int")
        yield batch, open_time_series_folds(
            ratings_with_year.where(col("year") <= batch[-1]),
            fold_index,
            len(batch),
            max_step,
            groups,
        )
