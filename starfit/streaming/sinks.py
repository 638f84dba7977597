"""Streaming sinks with exactly-once semantics: a restart neither loses nor duplicates rows.

Late ratings are never dropped. State therefore either grows with the number of keys, and should use
the RocksDB state store on a cluster, or is evicted by a watermark, in which case late data is
reconciled against the stored tables.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starfit.functions.measures import to_aliased_columns, sum_expressions
from starfit.operators.lookup import Lookup, join_lookups
from starfit.sources.files import Files
from starfit.sources.keyed import KeyedTable
from starfit.sources.scratch import checkpoint
from starfit.sources.tables import create_small_table

# Receives a micro-batch as a static DataFrame, so it can compute statistics and detect hot keys.
BatchTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamJob:
    """Running streaming queries and a `read` function that returns a snapshot of their output table."""

    queries: list[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the output table. If one fails, the others are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            for query in self.queries:
                query.stop()
        return self.read()

    def without(self, *columns: str) -> StreamJob:
        """Return the same job with the given internal state columns dropped on read."""
        return StreamJob(self.queries, lambda: self.read().drop(*columns))

    def along_with(self, other: StreamJob) -> StreamJob:
        return StreamJob([*self.queries, *other.queries], self.read)


class BatchPartitionedTable:
    """An append-only table partitioned by `batch=<id>`. Each batch is staged in a hidden directory and committed by rename."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._files = Files(spark, path)

    def has(self, batch_id: int) -> bool:
        return self._files.exists(f"{self._path}/batch={batch_id}")

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write `df` as a new partition, unless the batch has already been committed."""
        if not self.has(batch_id):
            staging_path = f"{self._path}/_pending/{uuid.uuid4().hex}"
            df.write.parquet(staging_path)
            self._files.reveal(staging_path, f"{self._path}/batch={batch_id}")

    def read(self, empty_df: DataFrame) -> DataFrame:
        """Return all committed rows, or `empty_df` if no batch has been committed yet."""
        has_batches = any(
            name.startswith("batch=") for name in self._files.names_in(self._path)
        )
        return (
            empty_df.sparkSession.read.schema(empty_df.schema)
            .parquet(self._path)
            .drop("batch")
            if has_batches
            else empty_df
        )


@dataclass(frozen=True)
class Destination:
    """The directory for a stream's output tables and checkpoints. Reusing it resumes the stream.

    With a trigger interval in `every`, such as '1 minute', the stream runs until stopped. Otherwise it
    processes the available files and terminates.

    The number of state partitions is fixed on the first run to the session's shuffle partition count.
    To override it, create the stream in `starfit.session.with_partitions`.
    """

    folder: str
    every: str | None = None

    def append(self, name: str, stream_df: DataFrame) -> StreamJob:
        """Append to `folder/name`. Spark's file sink logs committed batches, and Spark reads only those."""
        path = f"{self.folder}/{name}"
        query = self._start(
            name, stream_df.writeStream.format("parquet").option("path", path)
        )
        return StreamJob(
            [query],
            lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(path),
        )

    def append_batches(
        self, name: str, stream_df: DataFrame, transform: BatchTransform
    ) -> StreamJob:
        """Apply `transform` to each micro-batch and append the result to the `BatchPartitionedTable` at `folder/name`."""
        table = BatchPartitionedTable(stream_df.sparkSession, f"{self.folder}/{name}")

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.add(transform(batch_df), batch_id)

        query = self._start(name, stream_df.writeStream.foreachBatch(write_batch))
        return StreamJob(
            [query], lambda: table.read(transform(_create_empty_table(stream_df)))
        )

    def each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `write_batch` with each non-empty micro-batch and its ID. A batch is replayed after a failure.

        Evaluating a batch updates the stream's state, so it is checkpointed first to make repeated reads safe.
        """

        def checkpoint_and_write(batch_df: DataFrame, batch_id: int) -> None:
            batch_df, metrics = checkpoint(batch_df)
            if metrics["n_rows"]:
                write_batch(batch_df, batch_id)

        return self._start(
            name,
            stream_df.writeStream.outputMode(mode).foreachBatch(checkpoint_and_write),
        )

    def accumulate(
        self,
        name: str,
        keys: list[str],
        stream_df: DataFrame,
        sum_batch: BatchTransform,
        **derived: str,
    ) -> StreamJob:
        """Maintain running totals of per-batch sums, and SQL columns `derived` from them, in the keyed table `folder/name`.

        The table records the last committed batch ID, so a replayed batch is not counted twice.
        """
        table = KeyedTable(stream_df.sparkSession, f"{self.folder}/{name}", keys)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= table.facts().get("batch_id", -1):
                return
            batch_sums = Lookup(sum_batch(batch_df), keys)
            totals = batch_sums.table
            if table.exists():
                stored_totals = join_lookups(
                    table.read(), batch_sums, how="left_semi", skewed=False
                ).drop(*derived)
                measures = {name: name for name in totals.columns if name not in keys}
                totals = (
                    batch_sums.table.unionByName(stored_totals)
                    .groupBy(*keys)
                    .agg(*to_aliased_columns(sum_expressions(measures)))
                )
            table.upsert(
                totals.select("*", *to_aliased_columns(derived)), batch_id=batch_id
            )

        def read() -> DataFrame:
            return (
                table.read()
                if table.exists()
                else sum_batch(_create_empty_table(stream_df)).select(
                    "*", *to_aliased_columns(derived)
                )
            )

        return StreamJob(
            [self._start(name, stream_df.writeStream.foreachBatch(write_batch))], read
        )

    def upsert(
        self,
        name: str,
        keys: list[str],
        updates: DataFrame,
        transform: BatchTransform | None = None,
        initial: DataFrame | None = None,
    ) -> StreamJob:
        """Upsert each micro-batch of `updates` into the keyed table `folder/name`, seeded with `initial`.

        `transform` converts a batch to table rows. Each row must hold its key's full current value rather
        than a delta, so that replaying a batch after a failure is idempotent.
        """
        spark = updates.sparkSession
        table = KeyedTable(spark, f"{self.folder}/{name}", keys)
        if initial is not None and not table.exists():
            table.replace(initial)

        def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
            # Evaluating a batch updates the stream's state, so it must be evaluated exactly once.
            table.upsert(
                batch_df if transform is None else transform(checkpoint(batch_df)[0])
            )

        query = self._start(
            name, updates.writeStream.outputMode("update").foreachBatch(write_batch)
        )
        return StreamJob(
            [query],
            lambda: table.read() if table.exists() else _create_empty_table(updates),
        )

    def pin(self, spark: SparkSession, name: str, **settings: Any) -> None:
        """Persist the JSON-serializable `settings` that the state of `name` depends on, and raise if they differ on resume."""
        path = f"{self.folder}/_progress/{name}.json"
        fs = Files(spark, path)
        if not fs.exists(path):
            fs.create_text(path, json.dumps(settings))
        if (pinned := json.loads(fs.read_text(path))) != settings:
            raise ValueError(
                f"{self.folder}/{name} was started with {pinned}, not {settings}; use a new folder"
            )

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", f"{self.folder}/_progress/{name}"
        ).start()


def _create_empty_table(stream_df: DataFrame) -> DataFrame:
    return create_small_table(stream_df.sparkSession, [], stream_df.schema)
