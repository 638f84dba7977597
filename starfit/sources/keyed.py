"""A merge-on-read table with one row per key that supports upserts without a full rewrite each time."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by

from starfit.operators.lookup import Lookup, join_lookups
from starfit.sources.outputs import VersionedOutput, Version

# Rewrite the base table once the change rows exceed this fraction of its row count.
REWRITE_SHARE = 0.25

# Compact the changes into one directory after this many upserts, to keep file listing cheap for readers.
MAX_CHANGE_FOLDERS = 32


class KeyedTable:
    """A base table plus a change log of recent upserts, merged on read to the latest row per key.

    An upsert writes only the changed rows, as a new version of a `VersionedOutput`, so an interrupted
    upsert leaves the previous version readable. Keys must not be null. Writers can attach
    JSON-serializable metadata as `facts`. If `is_sorted` is set, each base file is sorted by key, so
    filters on the first key column can skip most of the data. An upserted row that matches the SQL
    predicate `deletes` is a tombstone that removes its key; readers do not need to supply the predicate.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        is_sorted: bool = False,
        deletes: str = "false",
    ):
        self.output = VersionedOutput(spark, folder)
        self.keys = list(keys)
        self._is_sorted = is_sorted
        self._deletes = deletes
        self._written: Version | None = None

    def exists(self) -> bool:
        return self._latest() is not None

    def facts(self) -> dict[str, Any]:
        return self._latest().facts if self.exists() else {}

    def read(self) -> DataFrame:
        return self._merged(self.output.current())

    def replace(self, rows: DataFrame, **facts: Any) -> None:
        """Overwrite the table with `rows`, which must be unique by key."""
        rows = rows.sortWithinPartitions(*self.keys) if self._is_sorted else rows
        self._written = self.output.publish(
            {"base": rows}, keys=self.keys, upserts=0, **facts
        )

    def upsert(self, rows: DataFrame, **facts: Any) -> None:
        """Insert `rows`, which must be unique by key, replacing any existing rows with the same keys."""
        previous_version = self._latest()
        if previous_version is None:
            self.replace(_exclude_rows(rows, self._deletes), **facts)
            return
        upsert_no = previous_version.facts["upserts"] + 1
        draft = self.output.draft(after=previous_version)
        changes = rows.withColumn("upsert_no", lit(upsert_no))
        if upsert_no % MAX_CHANGE_FOLDERS:
            draft.keep(previous_version, *previous_version.entries)
        else:
            draft.keep(previous_version, "base")
            changes = changes.unionByName(previous_version.table("changes")).hint(
                "rebalance"
            )
        draft.write("changes", changes)
        draft.facts.update(
            keys=self.keys, upserts=upsert_no, deletes=self._deletes, **facts
        )
        if draft.n_rows("changes") > REWRITE_SHARE * draft.n_rows("base"):
            self.replace(self._merged(draft), **facts)
        else:
            self._written = draft.commit()

    def _latest(self) -> Version | None:
        return self._written or self.output.latest()

    def _merged(self, version: Version) -> DataFrame:
        base = version.table("base")
        if "changes" not in version.entries:
            return base
        changes = version.table("changes")
        value_columns = [name for name in base.columns if name not in self.keys]
        latest_changes = changes.groupBy(*self.keys).agg(
            *[max_by(name, "upsert_no").alias(name) for name in value_columns]
        )
        changes_lookup = Lookup(
            latest_changes, self.keys, n_rows=version.n_rows("changes")
        )
        upserted_rows = _exclude_rows(
            latest_changes, version.facts.get("deletes", "false")
        )
        return (
            join_lookups(base, changes_lookup, how="left_anti", skewed=False)
            .unionByName(upserted_rows)
            .select(*base.columns)
        )


def _exclude_rows(rows: DataFrame, condition: str) -> DataFrame:
    return rows.where(f"({condition}) IS NOT TRUE")
