"""Ingest the raw exports. Malformed lines are published to quarantine tables, never dropped."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starfit.operators import parsing
from starfit.operators.splitting import VALIDATION_SEED, split_holdout
from starfit.plans.snapshots import write_snapshots
from starfit.session import run_concurrently
from starfit.sources.files import fingerprint
from starfit.sources.outputs import DraftVersion, VersionedOutput, Version
from starfit.sources.text import read_lines, read_numbered_lines

log = logging.getLogger(__name__)


def ingest_ratings(lines_df: DataFrame, folder: str) -> Version:
    """Publish the `ratings` and `quarantine` tables, and record `n_repeated_pairs`.

    Duplicate user-item pairs are kept. They are counted because a rating matrix holds only one rating per pair.
    """
    draft = VersionedOutput(lines_df.sparkSession, folder).draft()
    draft.write_all(
        {
            "ratings": parsing.parse_ratings(lines_df),
            "quarantine": _build_rating_quarantine(lines_df),
        }
    )
    n_duplicate_pairs = (
        draft.table("ratings")
        .groupBy("user_id", "item_id")
        .count()
        .where("count > 1")
        .count()
    )
    log.info(
        "read %d ratings, set aside %d lines; %d user-item pairs repeat",
        draft.n_rows("ratings"),
        draft.n_rows("quarantine"),
        n_duplicate_pairs,
    )
    draft.facts["n_repeated_pairs"] = n_duplicate_pairs
    return draft.commit()


def ingest_catalog(lines_df: DataFrame, folder: str) -> Version:
    """Publish the `catalog` (one row per item) and `quarantine` tables. `lines_df` must have a `line_no` column."""
    tables = {
        "catalog": parsing.parse_catalog(lines_df),
        "quarantine": parsing.get_rejected_catalog_lines(lines_df),
    }
    return VersionedOutput(lines_df.sparkSession, folder).publish(tables)


def build_ratings_table(
    rating_lines: DataFrame, catalog_lines: DataFrame, folder: str
) -> Version:
    """Publish the six-column `ratings` table used for modelling, and both quarantine tables."""
    tables = {
        "ratings": _parse_and_enrich_ratings(rating_lines, catalog_lines),
        **_build_quarantine_tables(rating_lines, catalog_lines),
    }
    return VersionedOutput(rating_lines.sparkSession, folder).publish(tables)


def prepare_dev_validation(
    rating_lines: DataFrame,
    catalog_lines: DataFrame,
    folder: str,
    seed: int = VALIDATION_SEED,
) -> Version:
    """Publish the 'dev' and 'validation' `snapshots` and both quarantine tables. Dev covers every user and item.

    The latest version in `folder` is reused if it was built from the same lines and seed, whatever their source path.
    """
    output = VersionedOutput(rating_lines.sparkSession, folder)
    previous = output.latest()
    if (
        previous
        and previous.facts.get("validation_seed") == seed
        and _matches_inputs(previous, rating_lines, catalog_lines)
    ):
        return previous
    draft = output.draft()
    _write_dev_validation(draft, rating_lines, catalog_lines, seed)
    draft.facts["validation_seed"] = seed
    return draft.commit()


def prepare_exports(
    spark: SparkSession,
    ratings_path: str,
    catalog_path: str,
    folder: str,
    seed: int = VALIDATION_SEED,
) -> Version:
    """Run `prepare_dev_validation` on text files, unless the same files and seed produced the latest version."""
    output = VersionedOutput(spark, folder)
    input_fingerprint = "-".join(
        fingerprint(spark, [path]) for path in (ratings_path, catalog_path)
    )

    def get_marker_path(version: Version) -> str:
        return f"{folder}/{version.name}/_made_from_{input_fingerprint}_{seed}"

    version = output.latest()
    if version is None or not output.files.exists(get_marker_path(version)):
        version = prepare_dev_validation(
            read_lines(spark, ratings_path),
            read_numbered_lines(spark, catalog_path),
            folder,
            seed,
        )
        output.files.create_text(get_marker_path(version), "")
    return version


def _matches_inputs(
    version: Version, rating_lines: DataFrame, catalog_lines: DataFrame
) -> bool:
    """Check whether `version` was built from these input lines.

    Every line is reflected in the snapshots or a quarantine table, so comparing their checksums is enough.
    """
    tables = {
        name: df.select("line")
        for name, df in _build_quarantine_tables(rating_lines, catalog_lines).items()
    }
    tables["snapshots"] = _parse_and_enrich_ratings(rating_lines, catalog_lines)
    return all(
        _compute_checksum(df)
        == _compute_checksum(version.table(name).select(*df.columns))
        for name, df in tables.items()
    )


def _parse_and_enrich_ratings(
    rating_lines: DataFrame, catalog_lines: DataFrame
) -> DataFrame:
    return parsing.enrich_with_catalog(
        parsing.parse_ratings(rating_lines), parsing.parse_catalog(catalog_lines)
    )


def _compute_checksum(df: DataFrame) -> str:
    """Return a checksum of `df` that is independent of row order."""
    return str(df.selectExpr("sum(CAST(xxhash64(*) AS decimal(38, 0)))").first()[0])


def _write_dev_validation(
    draft: DraftVersion, rating_lines: DataFrame, catalog_lines: DataFrame, seed: int
) -> None:
    split_names = ("dev", "validation")

    def write_splits() -> None:
        # Join the catalog after splitting so that the split shuffles only numeric columns.
        split_df = split_holdout(
            parsing.parse_ratings(rating_lines), *split_names, seed
        )
        write_snapshots(
            draft,
            parsing.enrich_with_catalog(split_df, parsing.parse_catalog(catalog_lines)),
            split_names,
        )

    write_quarantines = partial(
        draft.write_all, _build_quarantine_tables(rating_lines, catalog_lines)
    )
    run_concurrently(rating_lines.sparkSession, [write_splits, write_quarantines])


def _build_quarantine_tables(
    rating_lines: DataFrame, catalog_lines: DataFrame
) -> dict[str, DataFrame]:
    return {
        "rating_quarantine": _build_rating_quarantine(rating_lines),
        "catalog_quarantine": parsing.get_rejected_catalog_lines(catalog_lines),
    }


def _build_rating_quarantine(lines_df: DataFrame) -> DataFrame:
    """Return the rejected rating lines.

    They are rare and spread across partitions, so they are rebalanced to avoid writing one small file per task.
    """
    return parsing.get_rejected_ratings(lines_df).hint("rebalance")
