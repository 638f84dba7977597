"""The additive rating model.

    pred = mu + b_i + b_u + b_ui + b_iu

`mu` is the global mean rating. The effects are keyed by item, user, (user, item group) and
(item, user group). They are fitted once each, in that order: an effect is the per-key sum of the
residuals from the preceding terms, divided by `count + lam`. The regularization penalty `lam`
shrinks effects estimated from few ratings toward zero (Koren, "Factor in the Neighbors", 2010).
Predictions are not clipped to the rating scale.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from enum import IntEnum
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, expr, lit

from starfit.functions.measures import (
    double_literal,
    to_aliased_columns,
    regularised_mean,
)
from starfit.operators.groups import GroupAssignments
from starfit.operators.lookup import (
    Lookup,
    join_lookups,
    broadcast_limit,
    build_key_lookup,
    hot_key_spread,
    store_all,
)
from starfit.session import estimate_partitions, run_concurrently
from starfit.sources.scratch import checkpoint, checkpoint_columnar
from starfit.sources.tables import union_all

DEFAULT_LAM = 3.0

_USER_ITEM_GROUP_KEYS = ["user_id", "item_group"]

# Estimated broadcast size of the terms for one (user, item group) pair.
_BYTES_PER_USER_ITEM_GROUP = 40


class Step(IntEnum):
    """The sequence of nested models. Each adds a term to the previous one, except `TIME`, which is a separate variant."""

    MEAN = 0
    ITEM = 1
    ITEM_USER = 2
    TIME = 3
    ITEM_GROUP = 4
    FULL = 5

    @property
    def label(self) -> str:
        return _STEP_LABELS[self]

    def groups_used(self, groups: GroupAssignments) -> GroupAssignments:
        """Return the group assignments this model requires, raising `ValueError` if any are missing."""
        if self is Step.TIME:
            raise ValueError(
                "the time model is fitted by starfit.operators.temporal.fit_time_model"
            )
        if self >= Step.ITEM_GROUP and groups.items is None:
            raise ValueError(f"the {self.name} model needs item groups")
        if self is Step.FULL and groups.users is None:
            raise ValueError("the FULL model needs user groups")
        return GroupAssignments(
            groups.items if self >= Step.ITEM_GROUP else None,
            groups.users if self is Step.FULL else None,
        )


_STEP_LABELS = {
    Step.MEAN: "mean rating",
    Step.ITEM: "item effect",
    Step.ITEM_USER: "item and user effects",
    Step.TIME: "item, user and item age effects",
    Step.ITEM_GROUP: "item, user and item group effects",
    Step.FULL: "item, user, item group and user group effects",
}


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model. Each effect table contains the key columns, the row count `n` and the effect.

    `version` is the saved version the model was loaded from, if any. `stored_user_side` is the
    `user_side` lookup saved with it, which avoids rebuilding it for scoring. An effect with a SQL
    expression in `formulas` is computed from columns of the input DataFrame instead of being joined.
    """

    mu: float | None
    lam: float
    effects: dict[str, Lookup] = field(default_factory=dict)
    groups: GroupAssignments = GroupAssignments()
    version: str | None = None
    stored_user_side: Lookup | None = None
    formulas: dict[str, str] = field(default_factory=dict)

    def table(self, effect_name: str) -> DataFrame:
        return self.effects[effect_name].table

    def score(
        self, df: DataFrame, cold_start: bool = False, like: DataFrame | None = None
    ) -> DataFrame:
        """Add `mu`, the group columns, every effect and `pred` to `df`.

        An unseen user or item has a null effect, so `pred` is null unless `cold_start` is set, which treats
        the effect as 0. An unseen group interaction always contributes 0. `like` is passed to `join_lookups`.
        """
        terms = [
            f"coalesce({name}, 0)" if cold_start else name for name in self.effects
        ]
        mu = double_literal(self.mu)
        if self.formulas:
            df = df.select("*", *to_aliased_columns(self.formulas))
        return self._joined(df, like).selectExpr(
            "*", f"{mu} AS mu", f"{' + '.join([mu, *terms])} AS pred"
        )

    def cut_to(self, df: DataFrame) -> EffectsModel:
        """Return a model that scores `df` identically, with tables too large to broadcast filtered to the ids in `df`."""
        id_lookups = {
            key: build_key_lookup(df, key)
            for key in ("user_id", "item_id")
            if key in df.columns
        }

        def prune_lookup(lookup: Lookup | None) -> Lookup | None:
            should_prune = (
                lookup is not None
                and lookup.keys[0] in id_lookups
                and not lookup.fits_broadcast
            )
            return lookup.among(id_lookups[lookup.keys[0]]) if should_prune else lookup

        effects = {name: prune_lookup(lookup) for name, lookup in self.effects.items()}
        groups = GroupAssignments(
            prune_lookup(self.groups.items), prune_lookup(self.groups.users)
        )
        return replace(self, effects=effects, groups=groups, stored_user_side=None)

    def residuals(self, ratings: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Score `ratings` and add `residual = rating - pred`."""
        return self.score(ratings, like=like).selectExpr(
            "*", "rating - pred AS residual"
        )

    def extended(
        self, ratings: DataFrame, name: str, keys: Sequence[str], **lookup_options
    ) -> EffectsModel:
        """Return a copy of this model with an additional effect, keyed by any columns of its training ratings.

        `lookup_options` are passed to `Lookup`, e.g. `default=0.0` for unseen keys.
        """
        effect_df = compute_regularized_effect(
            self.score(ratings), keys, "rating - pred", self.lam, name
        )
        return self.with_effect(name, Lookup(effect_df, keys, [name], **lookup_options))

    def with_effect(self, name: str, effect: Lookup) -> EffectsModel:
        """Return a copy with an effect added or replaced. The copy is no longer tied to a saved version."""
        effects = {**self.effects, name: effect}
        formulas = {
            effect_name: sql
            for effect_name, sql in self.formulas.items()
            if effect_name != name
        }
        return replace(
            self,
            effects=effects,
            formulas=formulas,
            version=None,
            stored_user_side=None,
        )

    @cached_property
    def _lookups(self) -> Sequence[Lookup]:
        effect_lookups = [
            lookup for name, lookup in self.effects.items() if name not in self.formulas
        ]
        return store_all([*self.groups.lookups, *effect_lookups])

    @cached_property
    def _large_user_tables(self) -> list[Lookup]:
        return [
            lookup
            for lookup in self._lookups
            if lookup.keys in (["user_id"], _USER_ITEM_GROUP_KEYS)
            and not lookup.fits_broadcast
        ]

    @cached_property
    def user_side(self) -> Lookup | None:
        """The large user tables merged into one row per user, with per-item-group values as maps. None if fewer than two."""
        value_cols = [
            name for lookup in self._large_user_tables for name in lookup.values
        ]
        if len(value_cols) < 2:
            return None
        if self.stored_user_side and self.stored_user_side.values == value_cols:
            return self.stored_user_side
        tables, agg_exprs = [], {}
        for lookup in self._large_user_tables:
            (name,) = lookup.values
            tables.append(lookup.table.select(*lookup.keys, name))
            map_expr = f"map_from_entries(collect_list(IF({name} IS NULL, NULL, struct(item_group, {name}))))"
            agg_exprs[name] = (
                map_expr if lookup.keys == _USER_ITEM_GROUP_KEYS else f"max({name})"
            )
        return Lookup(
            union_all(tables, fill_missing=True)
            .groupBy("user_id")
            .agg(*to_aliased_columns(agg_exprs)),
            ["user_id"],
            agg_exprs,
        )

    def _joined(self, df: DataFrame, like: DataFrame | None) -> DataFrame:
        """Join the groups and effects to `df`, shuffling by user at most once."""
        large_lookups = self._large_user_tables
        like = df if like is None else like
        if self.user_side is None:
            return join_lookups(df, *self._lookups, like=like)

        def unpack_columns(keys: list[str]) -> dict[str, Column]:
            subscript = "[item_group]" if keys == _USER_ITEM_GROUP_KEYS else ""
            column_defaults = [
                (*lookup.values, lookup.default)
                for lookup in large_lookups
                if lookup.keys == keys
            ]
            return {
                name: coalesce(expr(name + subscript), lit(default))
                for name, default in column_defaults
            }

        joined_df = join_lookups(df, self.user_side, like=like).withColumns(
            unpack_columns(["user_id"])
        )
        joined_df = join_lookups(
            joined_df,
            *[lookup for lookup in self._lookups if lookup not in large_lookups],
            like=df,
        )
        return joined_df.withColumns(unpack_columns(_USER_ITEM_GROUP_KEYS))


@dataclass(frozen=True)
class RatingTotals:
    """Rating count `n` and sum `total` per key: sufficient statistics for a model's first effect at any penalty."""

    table: DataFrame
    key: str
    n_keys: int
    n_ratings: int
    mu: float | None

    @classmethod
    def of(cls, ratings: DataFrame, key: str) -> RatingTotals:
        """Compute the per-key totals and the global mean in a single pass over `ratings`."""
        return cls.of_sums(ratings.selectExpr(key, "1L AS n", "rating AS total"), key)

    @classmethod
    def of_sums(cls, partial_sums: DataFrame, key: str) -> RatingTotals:
        """Aggregate partial `(key, n, total)` sums by key. Nulls are rejected because they would bias the mean."""
        agg_cols = to_aliased_columns(
            n="sum(n)",
            total="sum(total)",
            n_null=f"count_if({key} IS NULL OR total IS NULL)",
        )
        totals_df, metrics = checkpoint(
            partial_sums.groupBy(key).agg(*agg_cols),
            n_ratings="coalesce(sum(n), 0)",
            mu="sum(total) / sum(n)",
            n_null="sum(n_null)",
        )
        if metrics["n_null"]:
            raise ValueError(
                f"{metrics['n_null']} rows have no {key} or no rating; set them aside before fitting"
            )
        return cls(
            totals_df.drop("n_null"),
            key,
            metrics["n_rows"],
            metrics["n_ratings"],
            metrics["mu"],
        )

    def carried_by(self, df: DataFrame) -> DataFrame:
        """Join the per-key totals to `df` and checkpoint the result, so the join is reused across penalties."""
        totals_df = self.table.select(self.key, "n", "total").toDF(
            self.key, *self._carried
        )
        return checkpoint_columnar(
            join_lookups(
                df, Lookup(totals_df, [self.key], self._carried, n_rows=self.n_keys)
            )
        )[0]

    def model(self, name: str, lam: float, carried: bool = False) -> EffectsModel:
        """Build a model of the mean plus one effect on the key. With `carried`, it scores `carried_by` output without a join."""

        def effect_sql(count_col: str, total_col: str) -> str:
            return regularised_mean(
                f"{total_col} - {count_col} * {double_literal(self.mu)}", count_col, lam
            )

        effect_df = self.table.selectExpr(
            self.key, "n", f"{effect_sql('n', 'total')} AS {name}"
        )
        effects = {name: Lookup(effect_df, [self.key], [name], n_rows=self.n_keys)}
        return EffectsModel(
            self.mu,
            lam,
            effects,
            formulas={name: effect_sql(*self._carried)} if carried else {},
        )

    @property
    def _carried(self) -> list[str]:
        return [f"{self.key}_n", f"{self.key}_total"]


def compute_item_totals(
    ratings: DataFrame, prefetch_lookups: Sequence[Lookup] = ()
) -> RatingTotals:
    """Compute the per-item totals that every model starts from, materializing `prefetch_lookups` concurrently."""
    jobs = partial(RatingTotals.of, ratings, "item_id"), partial(
        store_all, prefetch_lookups
    )
    return run_concurrently(ratings.sparkSession, jobs)[0]


def compute_regularized_effect(
    df: DataFrame, keys: Sequence[str], residual_expr: str, lam: float, name: str
) -> DataFrame:
    """Compute the row count `n` and regularized mean of `residual_expr` per key. Hot keys are pre-aggregated before the shuffle."""
    effect_expr = regularised_mean(f"sum({residual_expr})", "count(*)", lam)
    return df.groupBy(*keys).agg(
        expr("count(*) AS n"), expr(f"{effect_expr} AS {name}")
    )


def fit_effects_model(
    ratings: DataFrame,
    step: Step,
    lam: float = DEFAULT_LAM,
    groups: GroupAssignments = GroupAssignments(),
    totals: RatingTotals | None = None,
) -> EffectsModel:
    """Fit the model for `step`. Rows are not deduplicated; ids and ratings must not be null.

    Pass the result of `compute_item_totals` for these ratings as `totals` to save a pass over the data.
    """
    groups = step.groups_used(groups)
    ratings = ratings.select("user_id", "item_id", "rating")
    if step is Step.MEAN:
        return EffectsModel(ratings.agg(avg("rating")).first()[0], lam)
    totals = totals or compute_item_totals(ratings, groups.lookups)
    model = totals.model("b_i", lam)
    if step is Step.ITEM:
        return model
    if step is Step.ITEM_USER:
        return model.extended(ratings, "b_u", ["user_id"])
    return _with_group_effects(model, ratings, groups, totals.n_ratings)


def get_main_effects(model: EffectsModel) -> DataFrame:
    """Return the item and user effects as a single DataFrame `(kind, id, n, effect)`."""
    item_effects = model.table("b_i").selectExpr(
        "'item' AS kind", "item_id AS id", "n", "b_i AS effect"
    )
    return item_effects.unionByName(
        model.table("b_u").selectExpr(
            "'user' AS kind", "user_id AS id", "n", "b_u AS effect"
        )
    )


def _with_group_effects(
    item_model: EffectsModel,
    ratings: DataFrame,
    groups: GroupAssignments,
    n_ratings: int,
) -> EffectsModel:
    """Add `b_u`, `b_ui` and, if user groups are provided, `b_iu`.

    Equivalent to calling `extended` for each effect, but cheaper: both user terms come from a single
    aggregation, and `b_iu` gets all the user columns it needs from a single join.

    If the user terms may exceed the broadcast limit and `user_id` is not skewed, the raw ratings are
    repartitioned by user instead. Item lookups are joined after that shuffle, and the user terms are
    computed within each partition.
    """
    lam = item_model.lam
    mu = double_literal(item_model.mu)
    spark = ratings.sparkSession
    item_lookups = [groups.items, item_model.effects["b_i"]]
    partition_by_user = (
        n_ratings * _BYTES_PER_USER_ITEM_GROUP > broadcast_limit(spark)
        and all(lookup.fits_broadcast for lookup in item_lookups)
        and hot_key_spread(ratings, "user_id") is None
    )
    joined_df = join_lookups(
        (
            ratings.repartition(estimate_partitions(spark, n_ratings), "user_id")
            if partition_by_user
            else ratings
        ),
        *item_lookups,
    )

    # Aggregate to one row per (user, item group), regardless of how many ratings the user has.
    residual_sums = joined_df.groupBy(*_USER_ITEM_GROUP_KEYS).agg(
        expr("count(*) AS n"), expr(f"sum(rating - {mu} - b_i) AS total")
    )
    user_window = "OVER (PARTITION BY user_id)"
    user_terms_df = residual_sums.selectExpr(
        "*",
        f"sum(n) {user_window} AS user_n",
        f"{regularised_mean(f'sum(total) {user_window}', f'sum(n) {user_window}', lam)} AS b_u",
        f"item_group = min(item_group) {user_window} AS is_first",
    ).selectExpr(
        "* EXCEPT (total)", f"{regularised_mean('total - n * b_u', 'n', lam)} AS b_ui"
    )
    if groups.users is not None:
        user_terms_df = join_lookups(user_terms_df, groups.users, skewed=False)
    user_terms_df, metrics = checkpoint(
        user_terms_df, n_users="count(IF(is_first, 1, NULL))"
    )

    n_user_item_groups = metrics["n_rows"]
    user_effects = user_terms_df.where("is_first").selectExpr(
        "user_id", "user_n AS n", "b_u"
    )
    effects = {
        **item_model.effects,
        "b_u": Lookup(user_effects, ["user_id"], ["b_u"], n_rows=metrics["n_users"]),
        "b_ui": Lookup(
            user_terms_df.select(*_USER_ITEM_GROUP_KEYS, "n", "b_ui"),
            _USER_ITEM_GROUP_KEYS,
            ["b_ui"],
            default=0.0,
            n_rows=n_user_item_groups,
        ),
    }
    if groups.users is not None:
        user_lookup = user_terms_df.selectExpr(
            *_USER_ITEM_GROUP_KEYS, "user_group", "b_u + b_ui AS user_terms"
        )
        user_lookup = Lookup(
            user_lookup,
            _USER_ITEM_GROUP_KEYS,
            ["user_group", "user_terms"],
            n_rows=n_user_item_groups,
        )
        if partition_by_user and not user_lookup.fits_broadcast:
            joined_df = _with_user_terms(
                join_lookups(joined_df, groups.users, skewed=False),
                f"rating - {mu} - b_i",
                lam,
            )
        else:
            joined_df = join_lookups(joined_df, user_lookup, how="inner")
        keys = ["item_id", "user_group"]
        effect_df = compute_regularized_effect(
            joined_df, keys, f"rating - {mu} - b_i - user_terms", lam, "b_iu"
        )
        effects["b_iu"] = Lookup(effect_df, keys, ["b_iu"], default=0.0)
    return EffectsModel(item_model.mu, lam, effects, groups)


def _with_user_terms(df: DataFrame, residual_expr: str, lam: float) -> DataFrame:
    """Add `user_terms`, the sum of `b_u` and `b_ui` fitted on `residual_expr`, to a DataFrame partitioned by user."""
    # Both frames share the same partitioning and ordering, so Spark plans a single Window operator.
    window_prefix = "OVER (PARTITION BY user_id ORDER BY item_group RANGE BETWEEN"
    frames = {
        "user": "UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
        "taste": "CURRENT ROW AND CURRENT ROW",
    }
    window_exprs = {
        f"{level}_{name}": f"{aggregate} {window_prefix} {frame})"
        for level, frame in frames.items()
        for name, aggregate in {
            "n": "count(*)",
            "total": f"sum({residual_expr})",
        }.items()
    }
    b_u = regularised_mean("user_total", "user_n", lam)
    b_ui = regularised_mean(f"taste_total - taste_n * ({b_u})", "taste_n", lam)
    return (
        df.where("user_id IS NOT NULL")
        .select("*", *to_aliased_columns(window_exprs))
        .selectExpr("*", f"{b_u} + {b_ui} AS user_terms")
    )
