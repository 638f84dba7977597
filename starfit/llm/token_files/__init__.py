"""Read and write tokenized documents as seekable, Simple-8b-packed files for training.

An output directory contains two tables, which are published atomically. The packed words are stored
in Parquet, so Spark's own writer commits them on any file system and task retries create no duplicates.

`records` has one file per shard and one row per document, in order:

    shard, offset    the shard number, and the number of token ids before the document in that shard
    doc_id, n_tokens
    words            little-endian 64-bit words, in the format described in `simple8b`
    block_offsets    the word offset of each block of `block_ids` ids; blocks decode independently

`shards` maps each `shard` to its `shard_start`, the number of token ids in all earlier shards.

Edge cases: a null or empty text is encoded as `end_id` alone. Every row is written, including
duplicates. Ties in the sort order are broken by a hash of the text, and null ids sort last. Texts
are not truncated, other columns are not read, and empty input produces empty tables.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    input_file_block_start,
    input_file_name,
    isnull,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    substring_index,
    xxhash64,
)

from starfit.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
    rebatch_by_bytes,
    concat_ranges,
)
from starfit.llm.tables import text_or_empty
from starfit.llm.token_files import simple8b
from starfit.llm.token_files.tokenizing import Encoder, load_encoder
from starfit.operators.running import range_partition_and_sort
from starfit.sources.outputs import VersionedOutput, Version

_RECORD_SCHEMA = "offset bigint, doc_id bigint, n_tokens bigint, block_offsets array<int>, words binary"

# Encoding a chunk scans the worker's entire word cache, so chunks are larger here than elsewhere.
_ENCODING_CHUNK_BYTES = 3 * 2**20


@dataclass(frozen=True)
class TokenFormat:
    """`tokenizer` is a JSON file of the `tokenizers` library; by default `$TOKENIZER_DIR/byte_bpe_50k.json`.

    That library gives a special token's id to its string inside a text. With `specials_as_text` the
    string is encoded as ordinary text, so that no document can forge an `end_id` that is such a token.
    """

    tokenizer: str | None = None
    end_id: int = 2
    block_ids: int = 256
    specials_as_text: bool = False

    @property
    def tokenizer_path(self) -> str:
        return (
            self.tokenizer
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.json"
        )


def storage_order() -> list[Column]:
    """Return sort keys for physical row order: part number, then file name, then position within the file.

    Spark pads part numbers to only five digits, so sorting by name alone would put part 100000 before 99999.
    """
    file_path = input_file_name()
    part_number = regexp_extract(
        substring_index(file_path, "/", -1), "^part-([0-9]+)", 1
    ).try_cast("long")
    return [
        part_number,
        file_path,
        input_file_block_start(),
        monotonically_increasing_id(),
    ]


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    form: TokenFormat = TokenFormat(),
    order: Sequence[Column] | None = None,
) -> Version:
    """Tokenize all documents and publish them to `output_dir`, sorted by `order` (default: ascending `doc_id`)."""
    sort_key = struct(
        *(order or [isnull("doc_id"), col("doc_id")]), xxhash64("text")
    ).alias("place")
    texts = range_partition_and_sort(
        docs.select(sort_key, col("doc_id").cast("long"), text_or_empty()), ["place"]
    ).drop("place")
    encoder = load_encoder(
        docs.sparkSession, form.tokenizer_path, form.specials_as_text
    )
    pack = partial(_pack_batches, encoder=encoder, form=form)

    draft = VersionedOutput(docs.sparkSession, output_dir).draft()
    records = draft.write(
        "records",
        texts.mapInArrow(pack, _RECORD_SCHEMA).selectExpr(
            "spark_partition_id() AS shard", "*"
        ),
    )
    shard_sizes = records.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    draft.write(
        "shards",
        shard_sizes.selectExpr(
            "shard", "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS shard_start"
        ),
    )
    draft.facts.update(
        tokenizer=os.path.basename(form.tokenizer_path),
        end_id=form.end_id,
        block_ids=form.block_ids,
    )
    return draft.commit()


def read_tokens(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian uint32)."""
    version = VersionedOutput(spark, output_dir).current()
    unpacked_schema = "shard int, offset bigint, doc_id bigint, ids binary"
    records = (
        version.table("records")
        .select("shard", "offset", "doc_id", "words")
        .mapInArrow(_unpack_batches, unpacked_schema)
    )
    # The shards table has one row per written partition, so it is small enough to broadcast.
    records = records.join(broadcast(version.table("shards")), "shard")
    return records.selectExpr(
        "doc_id",
        "shard_start + offset AS start",
        "length(ids) DIV 4 AS n_tokens",
        "ids",
    )


def decode_id_range(
    words: bytes, block_offsets: Sequence[int], ids_per_block: int, start: int, end: int
) -> np.ndarray:
    """Return one record's token ids in the range `[start, end)`, decoding only the blocks that contain them."""
    packed = np.frombuffer(words, "<u8")
    bounds = [*block_offsets, len(packed)]
    start_block, end_block = (
        min(block, len(block_offsets))
        for block in (start // ids_per_block, -(-end // ids_per_block))
    )
    ids, _ = simple8b.decode(packed[bounds[start_block] : bounds[end_block]])
    return ids[start - start_block * ids_per_block : end - start_block * ids_per_block]


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[pa.RecordBatch]:
    # Each task has one core, so tokenizer threads would only contend for it.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for batch in rebatch_by_bytes(batches, "text", _ENCODING_CHUNK_BYTES):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": encoder.encode(batch["text"])}
        )


def _pack_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, form: TokenFormat
) -> Iterator[pa.RecordBatch]:
    n_written = 0
    for batch in rebatch_by_bytes(_tokenize_batches(batches, encoder), "ids"):
        ids, bounds = to_bytes_and_offsets(batch["ids"])
        ids = np.frombuffer(ids, np.uint32)
        bounds = bounds // 4
        ids = np.insert(ids, bounds[1:], form.end_id)
        bounds = bounds + np.arange(len(bounds))
        n_blocks = -(-np.diff(bounds) // form.block_ids)
        block_starts = np.repeat(
            bounds[:-1], n_blocks
        ) + form.block_ids * concat_ranges(np.zeros_like(n_blocks), n_blocks)
        words, block_bounds = simple8b.encode(ids, np.append(block_starts, len(ids)))

        first_blocks = sizes_to_offsets(n_blocks)
        word_bounds = block_bounds[first_blocks]
        block_offsets = block_bounds[:-1] - np.repeat(word_bounds[:-1], n_blocks)
        yield pa.record_batch(
            {
                "offset": n_written + bounds[:-1],
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(bounds),
                "block_offsets": pa.ListArray.from_arrays(
                    first_blocks, block_offsets.astype(np.int32)
                ),
                "words": to_binary_array(
                    words.astype("<u8", copy=False), 8 * word_bounds
                ).cast(pa.binary()),
            }
        )
        n_written += len(ids)


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "words"):
        words, byte_bounds = to_bytes_and_offsets(batch["words"])
        ids, bounds = simple8b.decode(np.frombuffer(words, "<u8"))
        ids = to_binary_array(ids.astype("<u4"), 4 * bounds[byte_bounds // 8])
        yield batch.drop_columns("words").append_column("ids", ids.cast(pa.binary()))
