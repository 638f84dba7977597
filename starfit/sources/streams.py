"""Streaming file sources for landing directories.

Files are read regardless of age, so a stream tracks the name of every file it has processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starfit.sources import schemas
from starfit.sources.files import Files
from starfit.sources.text import with_file_metadata

# Cap the micro-batch size so that a failure while processing a backlog repeats little work.
BYTES_PER_BATCH = 4 * 2**30

# By default, Spark skips files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "36500d"


def stream_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files of new ratings, applying the feed schema without validating the rows."""
    return _open(spark, path, "parquet", schemas.FEED, files_per_batch)


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of a raw text export, with the columns added by `with_file_metadata`."""
    return with_file_metadata(_open(spark, path, "text", schemas.TEXT, files_per_batch))


def _open(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType,
    files_per_batch: int | None,
) -> DataFrame:
    if Files(spark, path).is_file(path):
        # Spark requires a directory or a glob, so convert a single file path to a glob that matches only that file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(maxFileAge=_UNLIMITED_FILE_AGE, **rate_limit)
        .load(path)
    )
