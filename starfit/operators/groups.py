"""Item and user group assignments, either manually curated or learned by clustering."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starfit.operators.lookup import Lookup, join_lookups
from starfit.sources.scratch import checkpoint

# Fallback group for all unassigned items or users. It is fitted like any other group.
DEFAULT_GROUP_ID = 99


@dataclass(frozen=True)
class GroupAssignments:
    """Lookups that map items to an `item_group`, users to a `user_group`, or both."""

    items: Lookup | None = None
    users: Lookup | None = None

    @classmethod
    def of(
        cls, items: DataFrame | None = None, users: DataFrame | None = None
    ) -> GroupAssignments:
        """Build assignments from `(item_id, item_group)` and `(user_id, user_group)` tables with one row per id."""
        tables = {"item": items, "user": users}
        return cls(
            *[
                None if df is None else build_group_lookup(df, entity_type)
                for entity_type, df in tables.items()
            ]
        )

    @property
    def lookups(self) -> list[Lookup]:
        return [lookup for lookup in (self.items, self.users) if lookup is not None]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the group columns, using `DEFAULT_GROUP_ID` for unmatched ids and null groups."""
        return join_lookups(df, *self.lookups)


def build_group_lookup(
    df: DataFrame, entity_type: str, n_rows: int | None = None
) -> Lookup:
    """Build the id-to-group lookup for `entity_type`, either 'item' or 'user'."""
    return Lookup(
        df,
        [f"{entity_type}_id"],
        [f"{entity_type}_group"],
        default=DEFAULT_GROUP_ID,
        n_rows=n_rows,
    )


def get_item_titles(ratings: DataFrame) -> DataFrame:
    """Return each item's row count `n` and title. The minimum title is used so the result is independent of row order."""
    title_counts_df = ratings.groupBy("item_id", "title").agg(count("*").alias("n"))
    return title_counts_df.groupBy("item_id").agg(
        F.min("title").alias("title"), F.sum("n").alias("n")
    )


def preview_item_groups(
    ratings: DataFrame, item_groups: DataFrame, n_titles: int = 10
) -> DataFrame:
    """Return the first `n_titles` rated items of each group by id, with the group size, to show the group's theme."""
    members_df, _ = checkpoint(
        get_item_titles(ratings).join(
            item_groups.where("item_group IS NOT NULL"), "item_id"
        )
    )
    # Spark applies this row_number filter as a group limit before the shuffle, so no task receives a whole group.
    row_number = F.row_number().over(
        Window.partitionBy("item_group").orderBy("item_id")
    )
    preview_df = members_df.withColumn("place", row_number).where(
        col("place") <= n_titles
    )
    group_sizes_df = members_df.groupBy("item_group").agg(
        count("*").alias("group_size")
    )
    return preview_df.join(group_sizes_df, "item_group").select(
        "item_group", "place", "item_id", "title", "group_size"
    )
