"""Per-partition partial aggregates for evaluating trials on all folds in a single pass over the ratings.

A user's effects depend only on that user's rows and the item totals, so each task fits and scores them
locally. The (item, user group) effect needs rows from all partitions, so only its partial sums are
computed here. As in a penalty sweep, values are centered on the fold's training mean.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from starfit.operators.user_runs import flag_run_starts, rebatch_by_user

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Effects in fitting order. A model's depth is the number of effects it includes.
EFFECT_COLUMNS = ("b_i", "b_u", "b_ui", "b_iu")

_STAT_COLUMNS = ("fold", "n", "total", "squares")


@dataclass(frozen=True)
class FoldSums:
    """Per-partition aggregator. `trials` holds (model depth, penalty) pairs and `means` holds each fold's training mean."""

    trials: list[tuple[int, float]]
    means: list[float | None]
    in_order: bool

    def add_up(
        self, batches: Iterable[pa.RecordBatch], items: pa.Table, schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        """Yield two kinds of partial aggregate rows per `fold`, each with nulls in the other kind's columns.

        Per `trial`: the scored row count (`held`) and the sum of squared errors without `b_iu` (`squares`).
        Per (item, user group): the training and holdout counts (`n`, `held`) and the corresponding residual
        sums for each full-model trial (`left_*`, `held_left_*`).
        """
        for batch in rebatch_by_user(batches):
            chunk = _UserChunk(batch, items)
            for fold, mean in enumerate(self.means, 1):
                for partial_sums in (
                    [] if mean is None else self._of_fold(chunk, fold, mean)
                ):
                    n_rows = len(partial_sums["held"])
                    partial_sums["fold"] = np.full(n_rows, fold)
                    columns = [
                        partial_sums.get(field.name, pa.nulls(n_rows, field.type))
                        for field in schema
                    ]
                    yield pa.record_batch(columns, schema=schema)

    def _of_fold(self, chunk: _UserChunk, fold: int, mean: float) -> Iterator[dict]:
        item_n = chunk.items[f"n_{fold}"].to_numpy()
        item_total = _to_float_array(chunk.items[f"total_{fold}"]) - item_n * mean
        train = _CenteredCells(
            chunk,
            np.flatnonzero(chunk.fold < fold if self.in_order else chunk.fold != fold),
            mean,
        )
        user_item_group_n = np.bincount(train.taste, train.n, len(chunk.user_of_taste))
        user_n = np.bincount(chunk.user_of_taste, user_item_group_n)
        fold_indices = np.flatnonzero(chunk.fold == fold)
        holdout = _CenteredCells(
            chunk,
            fold_indices[
                (item_n[chunk.item[fold_indices]] > 0)
                & (user_n[chunk.user[fold_indices]] > 0)
            ],
            mean,
        )
        baseline_sse = np.sum(
            chunk.squares[holdout.rows] - (2 * holdout.total + holdout.n * mean) * mean
        )

        trial_sse, item_user_group_sums = np.zeros(len(self.trials)), {}
        for lam in {lam for _, lam in self.trials}:
            depth_by_trial = {
                trial_idx: depth
                for trial_idx, (depth, penalty) in enumerate(self.trials)
                if penalty == lam
            }
            b_i = _regularized_mean(item_total, item_n, lam)
            effects = [b_i[holdout.item]]
            if max(depth_by_trial.values()) > 1:
                residuals = train.total - train.n * b_i[train.item]
                user_item_group_residuals = np.bincount(
                    train.taste, residuals, len(user_item_group_n)
                )
                b_u = _regularized_mean(
                    np.bincount(chunk.user_of_taste, user_item_group_residuals),
                    user_n,
                    lam,
                )[chunk.user_of_taste]
                b_ui = _regularized_mean(
                    user_item_group_residuals - user_item_group_n * b_u,
                    user_item_group_n,
                    lam,
                )
                effects += [b_u[holdout.taste], b_ui[holdout.taste]]
            for trial_idx, depth in depth_by_trial.items():
                total_effect = sum(effects[:depth])
                trial_sse[trial_idx] = baseline_sse - np.sum(
                    total_effect * (2 * holdout.total - holdout.n * total_effect)
                )
                if depth == len(EFFECT_COLUMNS):
                    item_user_group_sums[f"left_{trial_idx}"] = train.by_audience(
                        residuals - train.n * (b_u + b_ui)[train.taste]
                    )
                    item_user_group_sums[f"held_left_{trial_idx}"] = (
                        holdout.by_audience(holdout.total - holdout.n * total_effect)
                    )

        yield {
            "trial": np.arange(len(trial_sse)),
            "held": np.full(len(trial_sse), holdout.n.sum()),
            "squares": trial_sse,
        }
        if item_user_group_sums:
            item_user_group_sums |= {
                "n": train.by_audience(train.n),
                "held": holdout.by_audience(holdout.n),
            }
            nonempty_indices = np.flatnonzero(
                item_user_group_sums["n"] + item_user_group_sums["held"]
            )
            yield {
                name: values.take(nonempty_indices)
                for name, values in (chunk.audiences | item_user_group_sums).items()
            }


class _UserChunk:
    """All rows for a set of users, with zero-based indices for `user`, `item`, `audience` (item, user group) and `taste` (user, item group)."""

    def __init__(self, rows: pa.RecordBatch, items: pa.Table):
        self.fold, self.n, self.total, self.squares = (
            _to_float_array(rows[name]) for name in _STAT_COLUMNS
        )
        is_user_start = flag_run_starts(rows["user_id"])
        is_item_group_start = is_user_start | flag_run_starts(rows["item_group"])
        self.user = is_user_start.cumsum() - 1
        self.taste = is_item_group_start.cumsum() - 1
        self.user_of_taste = self.user[is_item_group_start]

        (self.item, item_ids), (group_codes, user_groups) = _dictionary_encode(
            rows["item_id"]
        ), _dictionary_encode(rows["user_group"])
        self.items = items.take(pc.index_in(item_ids, items["item_id"]))
        self.audience, composite_keys = _dictionary_encode(
            pa.array(self.item * len(user_groups) + group_codes)
        )
        item_idx, group_idx = np.divmod(composite_keys.to_numpy(), len(user_groups))
        self.audiences = {
            "item_id": item_ids.take(item_idx),
            "user_group": user_groups.take(group_idx),
        }


class _CenteredCells:
    """The subset of a chunk selected by the indices in `rows`, with totals centered on `mean`."""

    def __init__(self, chunk: _UserChunk, rows: np.ndarray, mean: float):
        self.rows = rows
        self.item = chunk.item[rows]
        self.taste = chunk.taste[rows]
        self.n = chunk.n[rows]
        self.total = chunk.total[rows] - self.n * mean
        self._audience = chunk.audience[rows]
        self._n_audiences = len(chunk.audiences["item_id"])

    def by_audience(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._audience, values, self._n_audiences)


def _to_float_array(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(float, copy=False)


def _dictionary_encode(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    encoded = column.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.intp), encoded.dictionary


def _regularized_mean(total: np.ndarray, n: np.ndarray, lam: float) -> np.ndarray:
    """Return the regularized mean per key. A key with no rows has a total of 0, so its effect is 0 at any penalty."""
    return total / (np.maximum(n, 1) + lam)
