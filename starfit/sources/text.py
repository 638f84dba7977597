"""Readers for raw exports: headerless UTF-8 text files, plain or compressed.

Lines are read verbatim. Spark strips a byte-order mark (BOM) at the start of a file, which would
make the same line valid there and invalid anywhere else, so the BOM is restored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, lit, monotonically_increasing_id

from starfit.operators.lookup import Lookup, join_lookups
from starfit.sources import schemas
from starfit.sources.scratch import checkpoint

BYTE_ORDER_MARK = "\ufeff"

# Use the first two BOM bytes as the line separator, and skip any record longer than the separator.
_BOM_SCAN_OPTIONS = {
    "encoding": "ISO-8859-1",
    "lineSep": BYTE_ORDER_MARK.encode()[:2].decode("ISO-8859-1"),
    "mapreduce.input.linerecordreader.line.maxlength": 3,
}

# Matches the other characters whose UTF-8 encoding starts with the same two bytes as the BOM.
_POSSIBLE_BOM_PATTERN = "^[\ufec0-\ufefe]"

# Normalize file URIs for joining: Spark formats local ones with either one slash or three.
_FILE_KEY = "regexp_replace(file, '^[^/]*/+', '')"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per `line`, including blank lines."""
    return _restore_boms(
        with_file_metadata(spark.read.schema(schemas.TEXT).text(path)), [path]
    ).select("line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `(line_no, line)`, numbering from 1 across all files in file name order.

    Each task numbers the lines within its own blocks, so only the list of blocks needs a global sort.
    """
    raw_df = with_file_metadata(spark.read.schema(schemas.TEXT).text(path))
    lines_df, _ = checkpoint(
        _restore_boms(
            raw_df.withColumn("counter", monotonically_increasing_id()), [path]
        )
    )
    blocks_df = lines_df.groupBy("file", "block").agg(
        expr("count(*) AS n"), expr("max(counter) AS last_counter")
    )
    offsets_df = blocks_df.selectExpr(
        "file", "block", "sum(n) OVER (ORDER BY file, block) - last_counter AS shift"
    )
    return lines_df.join(offsets_df, ["file", "block"]).selectExpr(
        "counter + shift AS line_no", "line"
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select each `line` of a batch or streaming text source with its `file` path and `block` start offset."""
    return text_df.selectExpr(
        "_metadata.file_path AS file", "_metadata.file_block_start AS block", "line"
    )


def read_batch_lines(batch_df: DataFrame) -> DataFrame:
    """Return the equivalent of `read_lines` for one micro-batch of a `with_file_metadata` stream."""
    paths = [unquote(row.file) for row in batch_df.select("file").distinct().collect()]
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    return _restore_boms(batch_df, escaped_paths).select("line")


def _restore_boms(lines_df: DataFrame, paths: list[str]) -> DataFrame:
    """Restore stripped BOMs. `lines_df` must be `with_file_metadata` rows read directly from `paths`."""
    bom_lookup = _find_files_with_bom(lines_df.sparkSession, paths)
    if not bom_lookup.n_rows:
        return lines_df

    def flag_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Flag each file's first line. Tasks read each block in order, so it is the first row of the block at offset 0."""
        previous_file = pa.array([""])
        for batch in batches:
            first_block_files = pc.if_else(
                pc.equal(batch["block"], 0), batch["file"], ""
            )
            is_first = pc.and_(
                pc.not_equal(first_block_files, ""),
                pc.not_equal(
                    first_block_files,
                    pa.concat_arrays([previous_file, first_block_files[:-1]]),
                ),
            )
            yield batch.append_column("is_first", is_first)
            previous_file = first_block_files[-1:]

    flagged_df = lines_df.mapInArrow(
        flag_first_lines, lines_df.selectExpr("*", "true AS is_first").schema
    )
    keyed_df = flagged_df.selectExpr(
        "*",
        f"IF(is_first AND line NOT RLIKE '{_POSSIBLE_BOM_PATTERN}', {_FILE_KEY}, NULL) AS opens",
    )
    return (
        join_lookups(keyed_df, bom_lookup)
        .withColumn("line", concat_ws("", "mark", "line"))
        .select(*lines_df.columns)
    )


def _find_files_with_bom(spark: SparkSession, paths: list[str]) -> Lookup:
    """Scan raw bytes for a leading BOM prefix. In UTF-8, only a separator at the start of a file yields an empty record."""
    records_df = with_file_metadata(
        spark.read.schema(schemas.TEXT).options(**_BOM_SCAN_OPTIONS).text(paths)
    )
    bom_files_df = (
        records_df.where("block = 0 AND line = ''")
        .selectExpr(f"{_FILE_KEY} AS opens")
        .distinct()
    )
    return Lookup(
        bom_files_df.withColumn("mark", lit(BYTE_ORDER_MARK)), ["opens"], ["mark"]
    )
