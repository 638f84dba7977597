"""Read and parse WARC files into a DataFrame of records.

Edge cases: an empty file or directory yields no records, and bytes between records are skipped. A
record without a valid length has an empty block. A record truncated by the end of the file is kept as
is. If compressed data is truncated or corrupt, a single null record replaces the rest of the file.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from decimal import Decimal
from functools import partial
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    decode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    try_add,
)

from starfit.llm.arrays import CHUNK_BYTES
from starfit.llm.warc.files import map_files

# Spark rows are limited to 2 GB.
MAX_RECORD_BYTES = 2**31 - 2**24

_BLANK_LINE = "\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_RE = re.compile(rb"(?im)^content-length:\s*([0-9]+)\b")


def read_records(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read plain or gzipped WARC files into a binary `record` column, one row per record.

    Each task streams one file, so memory use depends on the largest record rather than the file size.
    A record larger than `max_record_bytes` (by default the row size limit) is truncated, and
    `parse_records` flags it as `is_truncated`. Subsequent records are read normally.
    """
    return map_files(
        spark,
        path,
        partial(_read_record_batches, max_bytes=max_record_bytes),
        "record binary",
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each raw `record` into its WARC fields and its HTTP `status`, `headers` and `payload`.

    `headers` is an ordered array of `(name, value)` with lower-case names. Missing or malformed fields are
    null. `is_truncated` flags records that are marked as truncated or are shorter than their declared length.
    """
    record_str = col("record").cast("string")
    parts = records.select(
        "record",
        octet_length(substring_index(record_str, _BLANK_LINE, 1)).alias("warc_end"),
        octet_length(substring_index(record_str, _BLANK_LINE, 2)).alias("http_end"),
    )
    block_start, payload_start = (
        col(end) + len(_BLANK_LINE) for end in ("warc_end", "http_end")
    )
    warc_head = make_valid_utf8(substr("record", lit(1), "warc_end").cast("string"))
    http_head = decode(
        substr("record", block_start + 1, col("http_end") - block_start), "ISO-8859-1"
    )
    parts = parts.withColumns(
        {"fields": _parse_headers(warc_head), "http_head": http_head}
    )

    fields = col("fields")
    block_end = try_add(
        block_start, get_header(fields, "content-length").try_cast("long")
    )
    is_incomplete = coalesce(block_end > length("record"), lit(True))
    n_payload_bytes = greatest(
        least(block_end, length("record")) - payload_start, lit(0)
    ).cast("int")
    parsed = struct(
        get_header(fields, "warc-record-id").alias("record_id"),
        lower(get_header(fields, "warc-type")).alias("type"),
        btrim(get_header(fields, "warc-target-uri"), lit("<>")).alias("url"),
        get_header(fields, "warc-date").try_cast("timestamp").alias("date"),
        get_header(fields, "warc-profile").alias("profile"),
        (get_header(fields, "warc-truncated").isNotNull() | is_incomplete).alias(
            "is_truncated"
        ),
        regexp_extract("http_head", r"^HTTP/\S+ ([0-9]{3})", 1)
        .try_cast("int")
        .alias("status"),
        _parse_headers(col("http_head")).alias("headers"),
        substr("record", payload_start + 1, n_payload_bytes).alias("payload"),
    )
    # The generator blocks predicate pushdown, which would re-parse the record for every filter condition.
    return parts.select(inline(array(parsed)))


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of the header `name` (given in lower case), or null if it is absent."""
    return get(F.filter(headers, lambda field: field["name"] == name), 0)["value"]


def _parse_headers(head: Column) -> Column:
    """Parse the header fields after the start line, unfolding continuation lines that begin with a space or tab."""

    def parse_field(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        value = btrim(substr(line, length(name) + 2), lit(" \t"))
        return struct(lower(trim(name)).alias("name"), value.alias("value"))

    unfolded = regexp_replace(head, r"\r\n[ \t]+", " ")
    return transform(
        regexp_extract_all(unfolded, lit(r"\n([^:\r\n]+:[^\r\n]*)")), parse_field
    )


def _read_record_batches(
    stored: io.BufferedReader, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    stream = gzip.open(stored) if stored.peek().startswith(_GZIP_MAGIC) else stored
    for records in _chunk_records(_split_records(stream, max_bytes)):
        yield pa.record_batch({"record": pa.array(records, pa.binary())})


def _chunk_records(records: Iterable[bytes | None]) -> Iterator[list[bytes | None]]:
    """Group records into chunks of about `CHUNK_BYTES`. A fixed count would not bound memory for large records like videos."""
    chunk, n_bytes = [], 0
    for record in records:
        chunk.append(record)
        n_bytes += len(record or b"")
        if n_bytes >= CHUNK_BYTES:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk


def _split_records(stream: io.BufferedIOBase, max_bytes: int) -> Iterator[bytes | None]:
    """Split a stream into records by their declared length, so a payload that looks like a record is not split."""
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                record = bytearray().join(
                    [line, *takewhile(bytes.strip, stream), b"\r\n"]
                )
                length_match = _CONTENT_LENGTH_RE.search(record)
                # Unlike `int`, `Decimal` has no limit on the number of digits it parses.
                n_remaining = (
                    int(Decimal(length_match[1].decode())) if length_match else 0
                )
                while n_remaining and (
                    chunk := stream.read(min(n_remaining, CHUNK_BYTES))
                ):
                    record += chunk[: max(max_bytes - len(record), 0)]
                    n_remaining -= len(chunk)
                yield bytes(record)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None
