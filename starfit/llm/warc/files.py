"""Stream files of any size as bytes inside Spark tasks, from any file system that Spark supports.

Spark's binary file source loads each file into memory and is limited to 2 GB. The text source streams
and preserves the bytes between line feeds, so a task can reassemble the file from its lines.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starfit.llm.arrays import CHUNK_BYTES, to_bytes_and_offsets, find_run_offsets
from starfit.session import with_settings
from starfit.sources.tables import create_small_table

FileReader = Callable[[io.BufferedReader], Iterator[pa.RecordBatch]]

# Disable file splitting so that Spark reads each file in its own task.
_NO_FILE_SPLIT_CONF = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"], str(2**50)
)

# Stop Hadoop from decompressing `.gz` files, since a truncated file would fail the job.
# Spark's shaded Hadoop client reads the extension setting from a prefixed key.
_PASSTHROUGH_CODEC_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
}


def map_files(
    spark: SparkSession, path: str, read: FileReader, schema: str
) -> DataFrame:
    """Apply `read` to each file under `path` and return the resulting rows.

    Gzipped files are passed to `read` still compressed, while files using Spark's other codecs are
    decompressed first. Empty files are skipped.
    """
    lines = (
        with_settings(spark, _NO_FILE_SPLIT_CONF)
        .read.options(**_PASSTHROUGH_CODEC_OPTIONS)
        .text(path, lineSep="\n")
    )
    lines = lines.selectExpr(
        "xxhash64(_metadata.file_path)",
        "if(_metadata.file_block_start = 0, _metadata.file_size, raise_error('a file was cut between tasks'))",
        "concat(binary(value), X'0A')",
    )
    # The scan keeps its own session's config, while the union makes downstream operations use the caller's.
    lines = create_small_table(
        spark, [], "file bigint, size bigint, line binary"
    ).union(lines)
    return lines.mapInArrow(partial(_read_files, read=read), schema)


def _read_files(
    batches: Iterator[pa.RecordBatch], read: FileReader
) -> Iterator[pa.RecordBatch]:
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(find_run_offsets(batch["file"].to_numpy()))
    )
    for (_, size), file_runs in groupby(
        runs, lambda run: (run["file"][0].as_py(), run["size"][0].as_py())
    ):
        yield from read(
            io.BufferedReader(
                _ConcatenatedStream(_pieces(file_runs, size)), CHUNK_BYTES
            )
        )


def _pieces(runs: Iterator[pa.RecordBatch], size: int) -> Iterator[bytes]:
    """Yield a file's bytes in chunks, dropping the final appended line feed unless `size` shows the file had one."""
    n_bytes = 0
    for chunk, next_chunk in pairwise(
        chain((to_bytes_and_offsets(run["line"])[0] for run in runs), [None])
    ):
        n_bytes += len(chunk)
        yield chunk if next_chunk or n_bytes == size else chunk[:-1]


class _ConcatenatedStream(io.RawIOBase):
    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._piece = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._piece = self._piece or memoryview(next(self._pieces, b""))
        n_bytes = min(len(buffer), len(self._piece))
        buffer[:n_bytes], self._piece = self._piece[:n_bytes], self._piece[n_bytes:]
        return n_bytes
