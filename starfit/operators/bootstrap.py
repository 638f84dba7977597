"""Test whether a model's terms significantly reduce its error by resampling users (Efron's bootstrap).

Users are resampled as clusters because errors within a user are correlated. Ratings are aggregated
per user once, so resampling never rescans them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from starfit.functions.measures import (
    double_literal,
    to_aliased_columns,
    sum_expressions,
)
from starfit.operators.effects import EffectsModel, Step
from starfit.operators.lookup import Lookup
from starfit.operators.per_key import build_aggregate_lookup
from starfit.operators.running import with_row_number
from starfit.sources.tables import union_all

DEFAULT_RESAMPLES = 2000
BLOCK_UNITS = 4096

_STEP_OF_TERM = {
    "b_i": Step.ITEM,
    "b_u": Step.ITEM_USER,
    "b_ui": Step.ITEM_GROUP,
    "b_iu": Step.FULL,
}


def bootstrap_gain_intervals(
    model: EffectsModel,
    holdout: DataFrame,
    confidence_level: float = 0.95,
    n_resamples: int = DEFAULT_RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return each model `step`'s RMSE `gain` over the previous step, with confidence bounds `gain_low` and `gain_high`.

    Only rows that the model can score are included, and `n_users` counts their distinct users.
    """
    prediction_exprs = accumulate(model.effects, "{} + {}".format, initial="mu")
    sse_exprs = {
        f"squares_{n_terms}": f"sum(pow(rating - ({sql}), 2))"
        for n_terms, sql in enumerate(prediction_exprs)
    }
    user_totals = build_aggregate_lookup(
        model.score(holdout).where("pred IS NOT NULL"),
        ["user_id"],
        {"n": "count(*)", **sse_exprs},
    )
    resamples = compute_bootstrap_sums(user_totals, n_resamples, seed)
    samples = union_all(
        [resamples, user_totals.table.agg(*_sum_columns(user_totals.values))],
        fill_missing=True,
    )

    gains = [
        f"{_STEP_OF_TERM[term]:d}, sqrt({sse_before} / n) - sqrt({sse_after} / n)"
        for term, (sse_before, sse_after) in zip(model.effects, pairwise(sse_exprs))
    ]
    gains = samples.selectExpr(
        "resample", f"stack({len(gains)}, {', '.join(gains)}) AS (step, found)"
    )
    quantiles = {
        "gain_low": (1 - confidence_level) / 2,
        "gain_high": (1 + confidence_level) / 2,
    }
    return gains.groupBy("step").agg(
        *to_aliased_columns(
            n_users=f"{user_totals.n_rows}L",
            gain="max(found) FILTER (WHERE resample IS NULL)",
        ),
        *to_aliased_columns(
            {
                name: f"percentile(IF(resample IS NULL, NULL, found), {double_literal(q)})"
                for name, q in quantiles.items()
            }
        ),
    )


def compute_bootstrap_sums(units: Lookup, n_resamples: int, seed: int) -> DataFrame:
    """Sum the value columns for each `resample`, a full-size sample of `units` drawn with replacement.

    Sampling is exactly multinomial even though each block of units is processed on its own. The range of
    blocks is bisected recursively, and draws are split binomially between the halves using a seed specific
    to that split. Each block therefore derives its own draw count, consistently with all the others.
    """
    n_units = units.n_rows
    block_size = BLOCK_UNITS
    names = units.values

    def resample_block(key: tuple, block: pa.Table) -> pa.Table:
        low, high, n_draws = 0, -(-n_units // block_size), np.full(n_resamples, n_units)
        while high - low > 1:
            middle = (low + high) // 2
            lower_fraction = (
                (middle - low)
                * block_size
                / (min(high * block_size, n_units) - low * block_size)
            )
            n_lower = np.random.default_rng([seed, low, high]).binomial(
                n_draws, lower_fraction
            )
            is_lower = key[0].as_py() < middle
            low, high, n_draws = (
                (low, middle, n_lower)
                if is_lower
                else (middle, high, n_draws - n_lower)
            )
        rng, block = np.random.default_rng([seed, low, high]), block.sort_by("number")
        values = np.array([block[name].to_numpy() for name in names], np.float64)
        sums = [
            values @ np.bincount(rng.integers(len(block), size=n), minlength=len(block))
            for n in n_draws
        ]
        return pa.table(
            [np.arange(n_resamples), *np.transpose(sums)], ["resample", *names]
        )

    blocks = with_row_number(units.table, "number", units.keys).groupBy(
        expr(f"number DIV {block_size}")
    )
    block_sums = blocks.applyInArrow(
        resample_block,
        ", ".join(["resample bigint", *[f"{name} double" for name in names]]),
    )
    return block_sums.groupBy("resample").agg(*_sum_columns(names))


def _sum_columns(names: Sequence[str]) -> list[Column]:
    return to_aliased_columns(sum_expressions(dict(zip(names, names))))
