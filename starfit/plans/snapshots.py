"""Write and read rating snapshots.

Snapshots are stored in a single `snapshots` table partitioned by `split`, so reading one split
scans only its partition, and all splits of a run are committed atomically.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starfit.operators.splitting import split_train_test_validation
from starfit.sources import schemas
from starfit.sources.outputs import DraftVersion, VersionedOutput, Version
from starfit.sources.tables import SNAPSHOTS, Inputs


def write_snapshots(
    draft: DraftVersion, df: DataFrame, split_names: Sequence[str]
) -> None:
    draft.write_partitions("snapshots", df, "split", split_names)
    draft.note_scratch(df)
    draft.facts["splits"] = list(split_names)


def store_snapshots(inputs: Inputs, folder: str) -> Version:
    """Validate existing train, test and validation snapshots and store their rows unchanged."""
    inputs.check_snapshots()
    draft = VersionedOutput(inputs.spark, folder).draft()
    write_snapshots(draft, inputs.snapshots, SNAPSHOTS)
    return draft.commit()


def split_and_store(ratings: DataFrame, folder: str) -> Version:
    """Split `ratings` into train, test and validation (about 81/9/10) and store the splits."""
    draft = VersionedOutput(ratings.sparkSession, folder).draft()
    write_snapshots(draft, split_train_test_validation(ratings), SNAPSHOTS)
    return draft.commit()


@dataclass(frozen=True)
class StoredSnapshots(Inputs):
    """Input tables backed by the snapshots that an upstream job wrote."""

    version: Version

    @property
    def has_shares(self) -> bool:
        return "train" in self.version.facts["splits"]

    def snapshot(self, split: str) -> DataFrame:
        stored_splits = self.version.facts["splits"]
        required_splits = (
            ["train", "test"]
            if split == "dev" and split not in stored_splits
            else [split]
        )
        if not set(required_splits) <= set(stored_splits):
            raise ValueError(
                f"{self.folder} holds the splits {stored_splits}, not {split}"
            )
        return (
            self.version.table("snapshots")
            .where(col("split").isin(required_splits))
            .select(*schemas.RATINGS.names)
        )

    def check_snapshots(self) -> None:
        schemas.require_schema(
            self.version.table("snapshots").schema, schemas.RATINGS, self.folder
        )

    def fingerprint(self, split: str) -> str:
        return self.version.name


def open_snapshots(spark: SparkSession, folder: str) -> Inputs:
    """Open and validate the snapshots in `folder`, which holds either input tables or a job's output."""
    version = VersionedOutput(spark, folder).latest()
    inputs = (
        Inputs(spark, folder)
        if version is None
        else StoredSnapshots(spark, folder, version)
    )
    inputs.check_snapshots()
    return inputs
