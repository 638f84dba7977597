"""Corpus table schemas, and the handling of null text and duplicate keys that all operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
)

from starfit.operators.lookup import Lookup, join_lookups

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet`, including any columns not listed in `SCHEMAS`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8(name), lit("")).alias(name)


def pack_rows(df: DataFrame, **keys: Column) -> DataFrame:
    """Select `keys` and nest all input columns in a `row` struct to avoid column name collisions."""
    return df.select(
        *[key.alias(name) for name, key in keys.items()], struct("*").alias("row")
    )


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Deduplicate `pack_rows` output by `keys`, keeping the row whose JSON representation sorts first.

    Rows with a null key are all kept. Only duplicated keys are aggregated, so a table without
    duplicates is not shuffled. `like` is an optional table with the same keys that is cheaper to count.
    """
    counts = (
        (rows if like is None else like).select(*keys).dropna().groupBy(*keys).count()
    )
    duplicate_keys = Lookup(counts.where("count > 1"), keys)
    if not duplicate_keys.n_rows:
        return rows
    duplicates = join_lookups(rows, duplicate_keys, how="left_semi", like=like)
    deduplicated = duplicates.groupBy(*keys).agg(
        min_by("row", to_json("row")).alias("row")
    )
    return join_lookups(rows, duplicate_keys, how="left_anti", like=like).unionByName(
        deduplicated
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one row per `doc_id`, breaking ties by text and then by the other columns. Rows with a null id are all kept."""
    rows = docs.select(
        "doc_id", struct(text_or_empty(), struct("*").alias("whole")).alias("row")
    )
    return deduplicate_by_key(rows, ["doc_id"]).select("row.whole.*")
