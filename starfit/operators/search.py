"""Search strategies for the regularization penalty. They only propose values; an evaluator scores them on Spark."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from typing import NamedTuple, TypeVar

from starfit.functions.measures import is_valid_penalty

Model = TypeVar("Model", bound=Hashable)

# Evaluates a batch of (model, penalty) trials. The RMSE is None for a trial that could not be scored.
Evaluator = Callable[[Sequence[tuple[Model, float]]], Sequence[float | None]]

# The full grid: 0 to 10 in steps of 0.25.
PENALTY_GRID = tuple(i / 4 for i in range(41))

# Coarse-to-fine search settings: the initial penalties, the step sizes then tried on both sides
# of the best penalty, and the placeholder result that the search starts from.
COARSE_PENALTIES = (1.0, 3.0, 5.0, 7.0, 9.0)
REFINEMENT_STEP_SIZES = (1.0, 0.5, 0.25)
INITIAL_LAM = 0.0
INITIAL_RMSE = 9999.0

# Errors within this tolerance are ties, so that Spark's floating-point summation order never decides the result.
TIE_TOLERANCE = 1e-12


class PenaltyScore(NamedTuple):
    lam: float
    rmse: float


class Trial(NamedTuple):
    """One evaluated penalty, with the best score up to and including this trial."""

    level: int
    lam: float
    rmse: float | None
    best: PenaltyScore


class SearchResult(NamedTuple):
    trials: list[Trial]

    @property
    def best(self) -> PenaltyScore:
        return (
            self.trials[-1].best
            if self.trials
            else PenaltyScore(INITIAL_LAM, INITIAL_RMSE)
        )


def update_best(best: PenaltyScore, lam: float, rmse: float | None) -> PenaltyScore:
    """Return the new score if its RMSE is strictly lower, otherwise `best`."""
    return (
        PenaltyScore(lam, rmse)
        if rmse is not None and rmse < best.rmse - TIE_TOLERANCE
        else best
    )


def select_best_penalty(
    rmse_by_penalty: dict[float, float | None],
) -> PenaltyScore | None:
    """Return the score with the lowest RMSE, breaking ties by smallest penalty, or None if none was scored."""
    scores = [
        PenaltyScore(lam, rmse)
        for lam, rmse in rmse_by_penalty.items()
        if rmse is not None
    ]
    if not scores:
        return None
    min_rmse = min(score.rmse for score in scores)
    return min(score for score in scores if score.rmse <= min_rmse + TIE_TOLERANCE)


def search_coarse_to_fine(
    evaluate: Evaluator, models: Iterable[Model]
) -> dict[Model, SearchResult]:
    """Find each model's penalty to a resolution of 0.25 in 11 trials, compared with 41 for a grid search.

    The searches are independent but batched by level, so `evaluate` is called four times in total. A search
    can end up to 1.75 outside the coarse range, and assumes that the error curve is unimodal.
    """
    searches = {model: SearchResult([]) for model in models}
    for level, step_size in enumerate((None, *REFINEMENT_STEP_SIZES), 1):
        candidates = [
            (model, lam)
            for model, search in searches.items()
            for lam in (
                (search.best.lam - step_size, search.best.lam + step_size)
                if step_size
                else COARSE_PENALTIES
            )
        ]
        # A search with no scored trial yet is centered on 0, so it can propose penalties as low as -1.
        valid_candidates = [
            (model, lam) for model, lam in candidates if is_valid_penalty(lam)
        ]
        rmse_by_candidate = dict(
            zip(valid_candidates, evaluate(valid_candidates), strict=True)
        )
        for model, lam in candidates:
            search, rmse = searches[model], rmse_by_candidate.get((model, lam))
            search.trials.append(
                Trial(level, lam, rmse, update_best(search.best, lam, rmse))
            )
    return searches
