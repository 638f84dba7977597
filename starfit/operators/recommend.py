"""Top-N unrated items for each user under the full model, without scoring every user-item pair.

Within an item group, the user terms (`mu + b_u + b_ui`) are the same for all items. Item order
therefore depends only on `appeal` (`b_i + b_iu`), which is shared by a whole user group. Items are
ranked once per user group and item group, and a user needs only a prefix of each ranking: N items,
plus those in the prefix that they have already rated. All item groups that a user has never rated
add the same user terms, so only the few with the best top items are considered. The result is
exact, and the cost grows with the number of users and ratings, plus the number of items times the
number of user groups.

Each user's data is collected into one profile row. As long as the ranking prefixes can be broadcast,
the user's candidates are then generated and ranked in the same task, with no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, desc, expr, lit, struct

from starfit.functions.measures import double_literal, to_aliased_columns
from starfit.operators.effects import EffectsModel
from starfit.operators.lookup import Lookup, join_lookups, store_all
from starfit.operators.per_key import build_aggregate_lookup
from starfit.operators.running import with_row_number, with_preceding_sum
from starfit.session import estimate_partitions
from starfit.sources.schemas import USER_ITEM_KEY
from starfit.sources.scratch import checkpoint
from starfit.sources.tables import union_all

# Predictions are rounded to this many decimals for comparison. Ties go to the lower item id.
SCORE_DECIMALS = 9

# Predictions that differ by more than this margin keep their order after rounding.
_MIN_SCORE_MARGIN = double_literal(2 * 10.0**-SCORE_DECIMALS)

# Maximum number of rated items to exclude via an array per user and item group. The rest need an anti join.
MAX_LISTED_BLOCKERS = 1000

_RANKING_KEYS = ["user_group", "item_group"]
_CANDIDATE_GROUP_KEYS = ["user_id", "item_group"]


def recommend(model: EffectsModel, rated: DataFrame, top_n: int = 10) -> DataFrame:
    """Return `(user_id, place, item_id, pred)` for each user's top items under a FULL `model`, excluding `rated`."""
    if list(model.effects) != ["b_i", "b_u", "b_ui", "b_iu"]:
        raise ValueError(
            "recommendations need the four effects of the FULL model, and no others"
        )
    users, metrics = checkpoint(
        join_lookups(model.table("b_u"), model.groups.users, skewed=False)
    )
    n_partitions = estimate_partitions(rated.sparkSession, top_n * metrics["n_rows"])
    rankings = _build_item_rankings(model, users)
    exclusions, metrics = checkpoint(
        _find_excluded_items(model, rated, rankings, top_n),
        most="coalesce(max(size(blocked)), 0)",
    )
    candidate_groups = _select_candidate_groups(
        _build_user_profiles(users, model.table("b_ui"), exclusions, n_partitions),
        rankings.table,
        top_n,
    )
    user_terms_sql = f"{double_literal(model.mu)} + b_u + b_ui AS own_terms"
    candidate_groups = candidate_groups.selectExpr(
        "user_id",
        *_RANKING_KEYS,
        "blocked",
        user_terms_sql,
        f"{top_n}L + n_blockers AS depth",
    )

    candidates = _generate_candidates(
        candidate_groups, rankings.table.where(f"n_ahead < {top_n + metrics['most']}")
    )
    if metrics["most"] > MAX_LISTED_BLOCKERS:
        overflow = exclusions.where(f"size(blocked) > {MAX_LISTED_BLOCKERS}")
        overflow = Lookup(
            overflow.selectExpr("user_id", "explode(blocked) AS item_id"), USER_ITEM_KEY
        )
        candidates = join_lookups(candidates, overflow, how="left_anti", skewed=False)
    rank_sql = f"row_number() OVER (PARTITION BY user_id ORDER BY rint(pred * 1e{SCORE_DECIMALS}) DESC, item_id)"
    return candidates.selectExpr(
        "user_id", f"{rank_sql} AS place", "item_id", "pred"
    ).where(f"place <= {top_n}")


def _build_item_rankings(model: EffectsModel, users: DataFrame) -> Lookup:
    """Rank the items of each item group for every user group, with `appeal`, 0-based `position` and `n_ahead`.

    `n_ahead` counts the items that outrank an item for every user in the group: those that lead by
    more than the score margin, and those with identical appeal and a lower id.
    """
    indexed_groups = with_row_number(
        users.select("user_group").distinct(), "number", ["user_group"]
    )
    user_groups = Lookup(indexed_groups, ["number"], ["user_group"])
    items = join_lookups(model.table("b_i"), model.groups.items, skewed=False)
    items = items.selectExpr(
        "*", f"explode(sequence(0L, {max(user_groups.n_rows - 1, 0)})) AS number"
    )
    items = join_lookups(
        join_lookups(items, user_groups, how="inner"),
        model.effects["b_iu"],
        skewed=False,
    )
    ranked = _with_rank_positions(
        items.selectExpr(*_RANKING_KEYS, "item_id", "b_i + b_iu AS appeal"),
        _RANKING_KEYS,
    )
    ranked = join_lookups(
        ranked,
        build_aggregate_lookup(
            ranked, [*_RANKING_KEYS, "appeal"], {"first_equal": "min(position)"}
        ),
    )
    table = ranked.selectExpr(
        "* EXCEPT (first_equal, n_clear)", "n_clear + position - first_equal AS n_ahead"
    )
    return Lookup(table, ["item_id", "user_group"], ["item_group", "n_ahead"]).stored()


def _with_rank_positions(items: DataFrame, keys: list[str]) -> DataFrame:
    """Add each item's `position` within its `keys`, and `n_clear`, the number of items ahead by a safe margin.

    Rankings are range-partitioned, so no single task sorts the whole of a large one. Near-ties can
    end up in either order once the user terms are added and the sum is rounded. Appeal is therefore
    bucketed into bands one score margin wide, and only items at least two bands higher are counted.
    """
    items = items.select(
        "*",
        struct(*keys).alias("ranking"),
        expr(f"rint(appeal / {_MIN_SCORE_MARGIN}) AS band"),
    )
    ranked = with_preceding_sum(
        items, "position", lit(1), [desc("appeal"), "item_id"], key="ranking"
    )
    ranked, _ = checkpoint(ranked.drop("ranking"))
    # A band's `n_clear` is the lowest position in that band or the one directly above it.
    band_positions = ranked.selectExpr(
        *keys, "position", "explode(array(band, band - 1)) AS band"
    )
    return join_lookups(
        ranked,
        build_aggregate_lookup(
            band_positions, [*keys, "band"], {"n_clear": "min(position)"}
        ),
    ).drop("band")


def _build_user_profiles(
    users: DataFrame, group_effects: DataFrame, exclusions: DataFrame, n_partitions: int
) -> DataFrame:
    """Build one row per user, with maps from item group to effect (`tastes`) and to excluded items (`blockers`).

    `touched` lists the item groups that appear in either map.
    """
    exclusions_sql = f"struct(size(blocked) AS n, slice(blocked, 1, {MAX_LISTED_BLOCKERS}) AS items) AS listed"
    parts = [
        users.select("user_id", "user_group", "b_u"),
        group_effects.select(*_CANDIDATE_GROUP_KEYS, "b_ui"),
        exclusions.selectExpr(*_CANDIDATE_GROUP_KEYS, exclusions_sql),
    ]

    def group_map_sql(name: str) -> str:
        return f"map_from_entries(collect_list(IF({name} IS NULL, NULL, struct(item_group, {name}))))"

    profile_aggs = to_aliased_columns(
        user_group="max(user_group)",
        b_u="max(b_u)",
        tastes=group_map_sql("b_ui"),
        blockers=group_map_sql("listed"),
    )
    profiles = (
        union_all(parts, fill_missing=True)
        .repartition(n_partitions, "user_id")
        .groupBy("user_id")
        .agg(*profile_aggs)
    )
    return profiles.selectExpr(
        "*", "array_union(map_keys(tastes), map_keys(blockers)) AS touched"
    )


def _select_candidate_groups(
    profiles: DataFrame, ranked: DataFrame, top_n: int
) -> DataFrame:
    """Return each user's candidate item groups: all `touched` groups, plus enough others to cover their top N.

    An untouched group can be pruned if the top items of `top_n` other untouched groups outrank its top item.
    """
    top_items = _with_rank_positions(
        ranked.where("position = 0").select(*_RANKING_KEYS, "item_id", "appeal"),
        ["user_group"],
    )
    tiers = build_aggregate_lookup(
        top_items, ["user_group", "n_clear"], {"tier": "collect_list(item_group)"}
    ).stored()
    last_tier = tiers.table.agg(F.max("n_clear")).first()[0] or 0
    tier_limit_sql = f"least({top_n - 1} + size(touched), {last_tier})"
    user_tiers = join_lookups(
        profiles.selectExpr("*", f"explode(sequence(0, {tier_limit_sql})) AS n_clear"),
        tiers,
        how="inner",
    )
    # Emit all touched groups with the first tier, which every user has.
    groups_sql = "explode(IF(n_clear = 0, array_union(tier, touched), array_except(tier, touched))) AS item_group"
    group_cols = to_aliased_columns(
        b_ui="coalesce(tastes[item_group], 0D)",
        n_blockers="coalesce(blockers[item_group].n, 0)",
        blocked="blockers[item_group].items",
    )
    return user_tiers.selectExpr("*", groups_sql).select(
        "user_id", *_RANKING_KEYS, "b_u", *group_cols
    )


def _find_excluded_items(
    model: EffectsModel, rated: DataFrame, rankings: Lookup, top_n: int
) -> DataFrame:
    """Collect as `blocked`, per user and item group, the few rated items ranked high enough to affect the top N."""
    rating_counts = build_aggregate_lookup(rated, ["user_id"], {"n_rated": "count(*)"})
    ranked = join_lookups(
        rated.select(*USER_ITEM_KEY), rating_counts, model.groups.users, rankings
    )
    return (
        ranked.where(f"n_ahead < {top_n} + n_rated")
        .groupBy(*_CANDIDATE_GROUP_KEYS)
        .agg(collect_set("item_id").alias("blocked"))
    )


def _generate_candidates(candidate_groups: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return `(user_id, item_id, pred)` for the items in each ranking prefix that are not `blocked` or pruned.

    A full prefix holds at least N unrated items by itself, so the score of its last item is a lower
    bound on the user's Nth best score. Items below the highest such bound are pruned.
    """
    cutoffs = Lookup(
        ranked.selectExpr(*_RANKING_KEYS, "position + 1 AS depth", "appeal"),
        [*_RANKING_KEYS, "depth"],
        ["appeal"],
    )
    top_appeals = build_aggregate_lookup(
        ranked, _RANKING_KEYS, {"top_appeal": "max(appeal)"}
    )
    tiers = build_aggregate_lookup(
        ranked,
        [*_RANKING_KEYS, "n_ahead"],
        {"tier": "collect_list(struct(item_id, appeal))"},
    )
    store_all([cutoffs, top_appeals, tiers])
    min_score_sql = f"coalesce(max(own_terms + appeal) OVER (PARTITION BY user_id) - {_MIN_SCORE_MARGIN}, double('-inf'))"
    candidate_groups = join_lookups(candidate_groups, cutoffs, top_appeals).selectExpr(
        "* EXCEPT (appeal)", f"{min_score_sql} AS good_enough"
    )
    probe_df = candidate_groups.where("own_terms + top_appeal >= good_enough")
    probe_df = probe_df.selectExpr(
        "* EXCEPT (depth)", "explode(sequence(0, depth - 1)) AS n_ahead"
    )
    return (
        join_lookups(probe_df, tiers, how="inner")
        .selectExpr("user_id", "own_terms", "good_enough", "blocked", "inline(tier)")
        .where(
            "own_terms + appeal >= good_enough AND (blocked IS NULL OR NOT array_contains(blocked, item_id))"
        )
        .selectExpr("user_id", "item_id", "own_terms + appeal AS pred")
    )
