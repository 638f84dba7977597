"""Parse raw export lines into typed ratings. Every line is either parsed or rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starfit.functions import lines as line
from starfit.operators.lookup import Lookup, join_lookups
from starfit.sources import schemas


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse each valid rating line into a typed row, keeping duplicates."""
    return lines.where(line.is_rating_line()).select(*line.parse_rating_fields())


def get_rejected_ratings(lines: DataFrame) -> DataFrame:
    """Return the invalid rating lines unchanged, with a rejection `reason`."""
    return lines.where(~line.is_rating_line()).withColumn(
        "reason", line.rating_line_error()
    )


def parse_catalog(lines: DataFrame) -> DataFrame:
    """Parse the catalog and deduplicate by item, keeping the lowest `line_no`. `n_lines` counts each item's lines."""
    parsed = lines.where(line.is_catalog_line()).select(
        "line_no", *line.parse_catalog_fields()
    )
    deduplicated = parsed.groupBy("item_id").agg(
        expr("min_by(struct(title, genres), line_no) AS first"),
        expr("count(*) AS n_lines"),
    )
    return deduplicated.select("item_id", "first.title", "first.genres", "n_lines")


def get_rejected_catalog_lines(lines: DataFrame) -> DataFrame:
    """Return the catalog lines without a valid item id unchanged, with a rejection `reason`."""
    return lines.where(~line.is_catalog_line()).withColumn(
        "reason", line.catalog_line_error()
    )


def enrich_with_catalog(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the item's title and genres to each rating. Both are null if the item is not in the catalog."""
    catalog_lookup = Lookup(catalog, ["item_id"], ["title", "genres"])
    extra_cols = [name for name in ratings.columns if name not in schemas.RATINGS.names]
    return join_lookups(ratings, catalog_lookup).select(
        *schemas.RATINGS.names, *extra_cols
    )


def find_catalog_gaps(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return items missing from the catalog ('unlisted') or from the ratings ('unrated'), with their rating counts."""
    combined = ratings.selectExpr(
        "item_id", "1 AS rated", "false AS listed"
    ).unionByName(catalog.selectExpr("item_id", "0 AS rated", "true AS listed"))
    items = combined.groupBy("item_id").agg(
        expr("sum(rated) AS n_ratings"), expr("bool_or(listed) AS listed")
    )
    gaps = items.where("NOT listed OR n_ratings = 0")
    return gaps.selectExpr(
        "item_id", "IF(listed, 'unrated', 'unlisted') AS gap", "n_ratings"
    )
