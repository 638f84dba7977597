"""Ridge regression on a multi-label feature: each row is predicted as the sum of its labels' effects.

The effects solve `(G + lam I) x = b`. The Gram matrix `G` holds label co-occurrence counts, and `b`
holds the sum of the target values for each label. Rows are first aggregated by distinct label set,
so all later work scales with the number of sets rather than the number of rows.

If `G` is small enough to broadcast, Spark aggregates it and the system is solved directly. With more
labels, such as free-form tags, a matrix-free conjugate gradient solver works on the label sets instead.

A separate regression can also be fitted per key, such as per user. These systems are small, so a task
solves thousands in one batch. Only hot keys with too many label sets for one task are solved with joins.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrow_udf,
    col,
    explode,
    expr,
    posexplode,
    sort_array,
)

from starfit.functions.measures import double_literal, to_aliased_columns
from starfit.operators import conjugate
from starfit.operators.lookup import Lookup, join_lookups, broadcast_limit
from starfit.operators.per_key import build_aggregate_lookup, split_hot_keys
from starfit.sources.scratch import checkpoint

# Pickle this module's functions by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUM_AGGREGATES = {"n": "sum(n)", "total": "sum(total)"}
_TOLERANCE = 1e-10


def fit_ridge_effects(sums: DataFrame, lam: float) -> Lookup:
    """Fit each `label`'s `effect`, with its row count `n`, from pre-aggregated `(labels, n, total)` rows."""
    _check_penalty(lam)
    members = _aggregate_by_label_set(sums).select(
        "*", posexplode("labels").alias("position", "label")
    )
    labels = build_aggregate_lookup(members, ["label"], _SUM_AGGREGATES)
    fits_broadcast = labels.n_rows * labels.n_bytes <= broadcast_limit(
        sums.sparkSession
    )
    solved = (_solve_directly if fits_broadcast else _solve_iteratively)(
        members, labels, lam
    )
    return Lookup(
        solved.select("label", "n", "effect"),
        ["label"],
        ["effect"],
        n_rows=labels.n_rows,
    )


def fit_ridge_effects_by_key(sums: DataFrame, key: str, lam: float) -> DataFrame:
    """Like `fit_ridge_effects`, but per non-null value of `key`, returning an `effects` array of `(label, n, effect)`.

    Each array has at most one entry per distinct label. Keys without any labels are omitted.
    `sums` is read more than once, so it should be materialized.
    """
    _check_penalty(lam)
    sums = sums.select(col(key).alias("owner"), _normalize_labels(), *_SUM_AGGREGATES)
    label_sets, hot_key_sets = split_hot_keys(
        sums.where("owner IS NOT NULL AND size(labels) > 0"), ["owner"], like=sums
    )
    label_type = label_sets.schema["labels"].dataType.elementType.simpleString()
    effects_type = f"array<struct<label: {label_type}, n: bigint, effect: double>>"
    solve_udf = arrow_udf(lambda batch: _solve_batched(batch, lam), effects_type)
    solved = label_sets.groupBy("owner").agg(
        expr("collect_list(struct(labels, n, total)) AS sets")
    )
    solved = solved.select("owner", solve_udf("sets").alias("effects"))
    if hot_key_sets is not None:
        solved = solved.unionByName(_solve_with_joins(hot_key_sets, lam))
    return solved.withColumnRenamed("owner", key)


def _check_penalty(lam: float) -> None:
    if not lam > 0:
        raise ValueError(
            "a ridge fit has a unique solution only for a positive penalty"
        )


def _normalize_labels() -> Column:
    return sort_array(array_distinct(array_compact("labels"))).alias("labels")


def _aggregate_by_label_set(sums: DataFrame) -> DataFrame:
    return checkpoint(
        sums.groupBy(_normalize_labels()).agg(*to_aliased_columns(_SUM_AGGREGATES))
    )[0]


def _solve_batched(batch: pa.ListArray, lam: float) -> pa.ListArray:
    """Run matrix-free preconditioned conjugate gradient for all keys in a batch, with separate step sizes per key."""
    label_sets = batch.flatten()
    n, total = (label_sets.field(name).to_numpy() for name in _SUM_AGGREGATES)
    labels = label_sets.field("labels").flatten().dictionary_encode()
    set_idx = _get_parent_indices(label_sets.field("labels"))
    n_labels = len(labels.dictionary)
    unknowns, unknown_idx = np.unique_inverse(
        _get_parent_indices(batch)[set_idx] * n_labels + labels.indices.to_numpy()
    )
    key_idx, label_idx = np.divmod(unknowns, n_labels)

    def sum_over_sets(values: np.ndarray) -> np.ndarray:
        return np.bincount(unknown_idx, values[set_idx])

    def dot_by_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bincount(key_idx, a * b)

    counts = sum_over_sets(n)
    residual = sum_over_sets(total)
    effect = np.zeros(len(unknowns))
    direction = np.zeros(len(unknowns))
    prev_rho = np.ones(len(batch))
    while (is_active := dot_by_key(residual, residual) > (_TOLERANCE * lam) ** 2).any():
        # Converged keys get a zero search direction, so their solutions no longer change.
        preconditioned = is_active[key_idx] * residual / (counts + lam)
        rho = dot_by_key(residual, preconditioned)
        direction = preconditioned + (rho / prev_rho)[key_idx] * direction
        matvec = (
            sum_over_sets(n * np.bincount(set_idx, direction[unknown_idx]))
            + lam * direction
        )
        step_size = (rho / np.where(is_active, dot_by_key(direction, matvec), 1))[
            key_idx
        ]
        effect = effect + step_size * direction
        residual = residual - step_size * matvec
        prev_rho = np.where(is_active, rho, 1)

    fields = [labels.dictionary.take(label_idx), counts.astype(np.int64), effect]
    offsets = np.searchsorted(key_idx, np.arange(len(batch) + 1))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["label", "n", "effect"])
    )


def _get_parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.arange(len(lists)).repeat(lists.value_lengths().to_numpy())


def _solve_with_joins(label_sets: DataFrame, lam: float) -> DataFrame:
    """Solve the per-key regressions as one block-diagonal system by qualifying each label with its key (`owner`)."""
    label_sets = label_sets.withColumn(
        "labels",
        expr("transform(labels, name -> named_struct('owner', owner, 'name', name))"),
    )
    members = _aggregate_by_label_set(label_sets).select(
        "*", explode("labels").alias("label")
    )
    solved = _solve_iteratively(
        members,
        build_aggregate_lookup(members, ["label"], _SUM_AGGREGATES).stored(),
        lam,
    )
    return solved.groupBy("label.owner").agg(
        expr("collect_list(struct(label.name AS label, n, effect)) AS effects")
    )


def _solve_directly(members: DataFrame, labels: Lookup, lam: float) -> DataFrame:
    pairs = members.selectExpr(
        "label", "explode(slice(labels, 1, position)) AS other", "n"
    )
    pair_counts = pairs.groupBy("label", "other").agg(F.sum("n").alias("n")).toArrow()
    label_table = labels.table.toArrow()
    row_idx, col_idx = (
        pc.index_in(pair_counts[name], label_table["label"]).to_numpy()
        for name in ("label", "other")
    )
    matrix = np.diag(label_table["n"].to_numpy() + float(lam))
    matrix[row_idx, col_idx] = matrix[col_idx, row_idx] = pair_counts["n"].to_numpy()
    effects = pa.array(np.linalg.solve(matrix, label_table["total"].to_numpy()))
    return members.sparkSession.createDataFrame(
        label_table.append_column("effect", effects)
    )


def _solve_iteratively(members: DataFrame, labels: Lookup, lam: float) -> DataFrame:
    """Solve with distributed conjugate gradient.

    No eigenvalue is below `lam`, so the residual norm divided by `lam` bounds the error of every effect.
    """
    penalty = double_literal(lam)

    def with_matvec(state: DataFrame) -> DataFrame:
        set_sums = join_lookups(
            members, Lookup(state, ["label"], ["direction"], n_rows=labels.n_rows)
        )
        set_sums = set_sums.groupBy("labels").agg(expr("sum(n * direction) AS pull"))
        gram_product = (
            set_sums.selectExpr("explode(labels) AS label", "pull")
            .groupBy("label")
            .agg(F.sum("pull").alias("echo"))
        )
        return state.join(gram_product, "label").selectExpr(
            "* EXCEPT (echo)", f"echo + {penalty} * direction AS image"
        )

    unknowns = labels.table.withColumnRenamed("total", "residual")
    error_sql = f"sqrt(sum(residual * residual)) / {penalty}"
    solution = conjugate.solve_conjugate_gradient(
        unknowns, with_matvec, f"(n + {penalty})", error_sql, _TOLERANCE
    )
    return solution.table.withColumnRenamed("x", "effect")
