"""Data quality checks for the snapshots: split sizes, duplicate user-item pairs and leakage between splits.

Each check takes all snapshots as one DataFrame with a `split` column. The splits containing an id, pair
or row are tracked as a bitmask, so every check is a plain aggregation that is robust to key skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starfit.functions.measures import to_aliased_columns
from starfit.operators.lookup import join_lookups
from starfit.operators.per_key import build_aggregate_lookup
from starfit.sources import schemas
from starfit.sources.tables import SNAPSHOTS, create_small_table, union_all

_SPLIT_MASKS = {"train": 1, "test": 2, "dev": 1 | 2, "validation": 4}

# The splits a model is trained on before it is evaluated on each holdout.
_TRAINING_MASK_BY_HOLDOUT = {
    "test": _SPLIT_MASKS["train"],
    "validation": _SPLIT_MASKS["dev"],
}


def split_sizes(snapshots: DataFrame) -> DataFrame:
    """Return the row count, distinct users and items, mean rating and time range of each split, including 'dev'."""
    ratings = _with_split_mask(snapshots)

    def count_ids_by_mask(entity: str) -> DataFrame:
        ids = ratings.groupBy(f"{entity}_id").agg(
            *to_aliased_columns(mask="bit_or(mask)")
        )
        return ids.groupBy("mask").agg(
            *to_aliased_columns({f"n_{entity}s": "count(*)"})
        )

    stats_by_mask = ratings.groupBy("mask").agg(
        *to_aliased_columns(
            n_rows="count(*)",
            total="sum(rating)",
            first_ts="min(ts)",
            last_ts="max(ts)",
            n_titled="count(title)",
        )
    )
    # Add a null row that matches every split, so that empty splits are reported with zero counts.
    padding = create_small_table(ratings.sparkSession, [(-1,)], "mask int")
    partial_stats = union_all(
        [stats_by_mask, count_ids_by_mask("user"), count_ids_by_mask("item"), padding],
        fill_missing=True,
    )
    splits_sql = ", ".join(
        f"('{split}', {mask})" for split, mask in _SPLIT_MASKS.items()
    )
    by_split = partial_stats.selectExpr(
        "*", f"inline(array({splits_sql})) AS (split, wanted)"
    ).where("mask & wanted != 0")
    return by_split.groupBy("split").agg(
        *to_aliased_columns(
            n_rows="coalesce(sum(n_rows), 0)",
            n_users="coalesce(sum(n_users), 0)",
            n_items="coalesce(sum(n_items), 0)",
            mean_rating="sum(total) / sum(n_rows)",
            first_ts="min(first_ts)",
            last_ts="max(last_ts)",
            n_untitled="coalesce(sum(n_rows - n_titled), 0)",
        )
    )


def find_duplicate_pairs(snapshots: DataFrame) -> DataFrame:
    """Return the user-item pairs with more than one row, along with their rating and timestamp ranges."""
    aggregates = to_aliased_columns(
        n_rows="count(*)",
        n_snapshots="bit_count(bit_or(mask))",
        min_rating="min(rating)",
        max_rating="max(rating)",
        first_ts="min(ts)",
        last_ts="max(ts)",
    )
    return (
        _with_split_mask(snapshots)
        .groupBy(*schemas.USER_ITEM_KEY)
        .agg(*aggregates)
        .where("n_rows > 1")
    )


def audit_holdouts(snapshots: DataFrame) -> DataFrame:
    """Count each holdout's rows with an unseen user or item, and those whose pair or entire row is in the training data."""
    ratings = _with_split_mask(snapshots)
    holdout_counts = {
        f"n_{holdout}": f"count_if(mask = {_SPLIT_MASKS[holdout]})"
        for holdout in _TRAINING_MASK_BY_HOLDOUT
    }
    distinct_rows = ratings.groupBy(*schemas.RATINGS.names).agg(
        *to_aliased_columns(holdout_counts, mask="bit_or(mask)")
    )
    holdouts_sql = ", ".join(
        f"struct('{holdout}' AS holdout, {training_mask} AS fitted, sum(n_{holdout}) AS n, "
        f"sum(IF(mask & {training_mask} != 0, n_{holdout}, 0)) AS n_row_seen)"
        for holdout, training_mask in _TRAINING_MASK_BY_HOLDOUT.items()
    )
    pairs = distinct_rows.groupBy(*schemas.USER_ITEM_KEY).agg(
        *to_aliased_columns(pair_mask="bit_or(mask)", parts=f"array({holdouts_sql})")
    )
    holdout_pairs = pairs.selectExpr("* EXCEPT (parts)", "inline(parts)").where("n > 0")
    mask_lookups = [
        build_aggregate_lookup(
            ratings, [f"{entity}_id"], {f"{entity}_mask": "bit_or(mask)"}
        )
        for entity in ("item", "user")
    ]
    empty_holdouts = create_small_table(
        ratings.sparkSession, zip(_TRAINING_MASK_BY_HOLDOUT), "holdout string"
    )
    counts = to_aliased_columns(
        n_rows="sum(n)",
        n_unseen_user="sum(n) FILTER (WHERE user_mask & fitted = 0)",
        n_unseen_item="sum(n) FILTER (WHERE item_mask & fitted = 0)",
        n_covered="sum(n) FILTER (WHERE user_mask & fitted != 0 AND item_mask & fitted != 0)",
        n_pair_seen="sum(n) FILTER (WHERE pair_mask & fitted != 0)",
        n_row_seen="sum(n_row_seen)",
    )
    pairs_with_masks = union_all(
        [join_lookups(holdout_pairs, *mask_lookups, like=ratings), empty_holdouts],
        fill_missing=True,
    )
    return pairs_with_masks.groupBy("holdout").agg(*counts).fillna(0)


def _with_split_mask(snapshots: DataFrame) -> DataFrame:
    cases = " ".join(
        f"WHEN '{split}' THEN {_SPLIT_MASKS[split]}" for split in SNAPSHOTS
    )
    return snapshots.selectExpr("*", f"CASE split {cases} END AS mask")
