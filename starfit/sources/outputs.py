"""Versioned output directories with atomic multi-table commits.

Each run writes plain Parquet to a new subdirectory and commits by creating `_manifest.json` there.
Readers use the latest subdirectory that has a manifest. As a result, an interrupted run is never
visible, a rerun replaces the output without duplicating it, and nothing is ever overwritten or
deleted. Only one job should write to a directory at a time.

    <folder>/000002-9f1c2ab0/_manifest.json
    <folder>/000002-9f1c2ab0/<table>/part-*.parquet
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starfit.session import run_concurrently
from starfit.sources.files import Files
from starfit.sources.scratch import find_columnar_checkpoints, observe_metrics

log = logging.getLogger(__name__)

_MANIFEST_FILE = "_manifest.json"
_SCRATCH_DIR = "scratch"
_VERSION_NAME_PATTERN = re.compile(r"\d+-[0-9a-f]{8}")


@dataclass
class Version:
    """The tables written by one run, with the run's JSON-serializable metadata in `facts`."""

    output: VersionedOutput
    name: str
    entries: dict[str, dict[str, Any]] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        schema = StructType.fromJson(self.entries[name]["schema"])
        return self.output.spark.read.schema(schema).parquet(*self.paths(name))

    def paths(self, name: str) -> list[str]:
        """Return a table's Parquet directories, for readers that do not use this library."""
        return [
            f"{self.output.folder}/{relative_path}"
            for relative_path in self.entries[name]["parts"]
        ]

    def n_rows(self, name: str) -> int:
        return self.entries[name]["n_rows"]


class DraftVersion(Version):
    """An uncommitted version. The writer can read it back, but other readers cannot see it until `commit`."""

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        **metrics: str,
    ) -> DataFrame:
        """Write `rows` to the table `name`, appending to any carried-over data, and return the stored table.

        `metrics` are SQL aggregate expressions, computed during the write and added to `facts`.
        """
        relative_path = f"{self.name}/{name}"
        rows, observation = observe_metrics(rows, **metrics)
        rows.write.parquet(
            f"{self.output.folder}/{relative_path}", partitionBy=partition_by
        )
        self._add(name, relative_path, rows.schema, observation.get["n_rows"])
        self.facts.update({metric: observation.get[metric] for metric in metrics})
        return self.table(name)

    def write_partitions(
        self, name: str, rows: DataFrame, column: str, values: Sequence[str]
    ) -> DataFrame:
        """Write a table partitioned by `column`, which must contain only a few known, path-safe `values`.

        Each partition is written separately, because `write` with `partition_by` would first sort every task's rows.
        """
        relative_path = f"{self.name}/{name}"

        def write_partition(value: str) -> int:
            partition_df, observation = observe_metrics(
                rows.where(rows[column] == value).drop(column)
            )
            partition_df.write.parquet(
                f"{self.output.folder}/{relative_path}/{column}={value}"
            )
            return observation.get["n_rows"]

        row_counts = run_concurrently(
            self.output.spark, [partial(write_partition, value) for value in values]
        )
        self._add(name, relative_path, rows.schema, sum(row_counts))
        return self.table(name)

    def write_all(self, tables: dict[str, DataFrame]) -> None:
        run_concurrently(
            self.output.spark,
            [partial(self.write, name, df) for name, df in tables.items()],
        )

    def keep(self, previous_version: Version, *names: str) -> None:
        """Carry over tables from a previous version without copying their files."""
        self.entries.update({name: previous_version.entries[name] for name in names})

    def note_scratch(self, rows: DataFrame) -> None:
        """Record the columnar checkpoints behind the just-written `rows`, for `VersionedOutput.superseded` to list."""
        self.facts[_SCRATCH_DIR] = [
            *self.output.scratch_left(),
            *find_columnar_checkpoints(rows),
        ]

    def commit(self) -> Version:
        manifest = json.dumps({"entries": self.entries, "facts": self.facts}, indent=1)
        self.output.files.create_text(
            f"{self.output.folder}/{self.name}/{_MANIFEST_FILE}", manifest
        )
        log.info("published %s/%s: %s", self.output.folder, self.name, self.facts)
        return Version(self.output, self.name, self.entries, self.facts)

    def _add(
        self, name: str, relative_path: str, schema: StructType, n_rows: int
    ) -> None:
        existing_entry = self.entries.get(name, {"parts": [], "n_rows": 0})
        self.entries[name] = {
            "schema": schema.jsonValue(),
            "parts": [*existing_entry["parts"], relative_path],
            "n_rows": existing_entry["n_rows"] + n_rows,
        }


class VersionedOutput:
    """An output directory with one subdirectory per version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.files = Files(spark, folder)

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        for name in reversed(self._started()):
            manifest_path = f"{self.folder}/{name}/{_MANIFEST_FILE}"
            if self.files.exists(manifest_path):
                return Version(
                    self, name, **json.loads(self.files.read_text(manifest_path))
                )
        return None

    def current(self) -> Version:
        """Return the latest committed version, or raise `FileNotFoundError` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"{self.folder} holds no finished output")
        return version

    def draft(self, after: Version | None = None) -> DraftVersion:
        """Start the next version. Pass the latest version as `after`, if known, to avoid a directory listing."""
        last_number = (
            _parse_version_number(after.name)
            if after
            else max(map(_parse_version_number, self._started()), default=0)
        )
        return DraftVersion(self, f"{last_number + 1:06d}-{uuid.uuid4().hex[:8]}")

    def publish(self, tables: dict[str, DataFrame], **facts: Any) -> Version:
        """Write and commit `tables` as the next version."""
        draft = self.draft()
        draft.write_all(tables)
        draft.facts.update(facts)
        return draft.commit()

    def reuse_or_build(
        self, build: Callable[[DraftVersion], Any], **depends_on: Any
    ) -> Version:
        """Return the latest version if its `depends_on` (any JSON) matches; otherwise build a new one.

        This makes long jobs resumable: each stage is an output that records its dependencies.
        """
        depends_on = json.loads(json.dumps(depends_on))
        version = self.latest()
        if version is not None and version.facts.get("depends_on") == depends_on:
            log.info("reusing %s/%s", self.folder, version.name)
            return version
        draft = self.draft()
        build(draft)
        draft.facts["depends_on"] = depends_on
        return draft.commit()

    def superseded(self) -> list[str]:
        """List the older version directories and scratch paths that the latest version does not use, for cleanup."""
        latest = self.current()
        referenced_versions = {
            path.split("/")[0]
            for entry in latest.entries.values()
            for path in entry["parts"]
        }
        older_versions = [
            name
            for name in self._started()
            if _parse_version_number(name) < _parse_version_number(latest.name)
        ]
        return [
            f"{self.folder}/{name}"
            for name in older_versions
            if name not in referenced_versions
        ] + self.scratch_left()

    def scratch_left(self) -> list[str]:
        """List the scratch paths recorded by committed runs that still exist."""
        latest = self.latest()
        recorded_paths = latest.facts.get(_SCRATCH_DIR, []) if latest else []
        return [path for path in recorded_paths if Files(self.spark, path).exists(path)]

    def _started(self) -> list[str]:
        return sorted(
            filter(_VERSION_NAME_PATTERN.fullmatch, self.files.names_in(self.folder)),
            key=_parse_version_number,
        )


def _parse_version_number(version_name: str) -> int:
    return int(version_name.partition("-")[0])
