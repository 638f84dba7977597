"""Tokenize texts, deduplicating and caching words so that each distinct word is tokenized only once."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starfit.llm.arrays import to_binary_array, to_bytes_and_offsets
from starfit.llm.words import byte_class, in_byte_class
from starfit.sources.files import Files

_LETTER = byte_class(rb"[A-Za-z]")
_ASCII_NON_LETTER = byte_class(rb"[^A-Za-z\x80-\xFF]")
_VISIBLE_ASCII = byte_class(rb"[!-~]")
_SPACE = byte_class(rb"\x20")
_LINE_FEED = byte_class(rb"\n")
# In UTF-8, every non-ASCII whitespace character has the lead byte C2, E1, E2 or E3.
_NON_WHITESPACE_LEAD_BYTE = byte_class(rb"[^\x00-\x20\xC2\xE1-\xE3]")

# Each worker caches the token ids of the pieces it tokenized most recently.
_CACHE_SCHEMA = pa.schema({"piece": pa.large_binary(), "ids": pa.large_binary()})
_MAX_CACHE_BYTES = 24 * 2**20
_WORDS_PER_LINE = 64

# Match only long-established scripts, which all Unicode versions classify the same way.
_WORD_PATTERN = r"^ ?[^\PL\x{800}-\x{10FFFF}]+$"

# The zero byte's token in a byte-level vocabulary, and the options that make BPE word-dependent or non-deterministic.
_ZERO_BYTE_TOKEN = "\u0100"
_BPE_VARIANT_OPTIONS = (
    "continuing_subword_prefix",
    "dropout",
    "end_of_word_suffix",
    "ignore_merges",
)


@dataclass(frozen=True)
class Encoder:
    """Tokenizer wrapper for Spark tasks. `shared` holds the tokenizer and its cache, and persists across a worker's tasks.

    The byte-level pre-tokenizer always splits after a word's last letter, before a word's leading
    space and after a single line feed, and it uses no lookbehind. Pre-splitting a text at those
    positions therefore leaves the token ids unchanged. Texts that contain a special token, and all
    texts under other tokenizer types, are encoded without pre-splitting.
    """

    shared: Broadcast
    may_cut: bool
    special_tokens: tuple[str, ...]
    specials_as_text: bool

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as a binary value of packed 32-bit integers."""
        data, text_offsets = to_bytes_and_offsets(texts)
        split_offsets = self._cuts(texts, data, text_offsets)
        pieces = to_binary_array(data, split_offsets).dictionary_encode()
        ids, piece_offsets = to_bytes_and_offsets(
            self._ids(pieces.dictionary).take(pieces.indices)
        )
        return to_binary_array(
            ids, piece_offsets[np.searchsorted(split_offsets, text_offsets)]
        )

    def _cuts(
        self, texts: pa.Array, data: bytes, text_offsets: np.ndarray
    ) -> np.ndarray:
        is_split = np.zeros(len(data) + 1, bool)
        if self.may_cut:
            is_letter = in_byte_class(data, _LETTER)
            is_split[1:-1] = is_letter[:-1] & in_byte_class(data, _ASCII_NON_LETTER)[1:]
            is_split[:-2] |= (
                in_byte_class(data, _SPACE)[:-1]
                & in_byte_class(data, _NON_WHITESPACE_LEAD_BYTE)[1:]
            )
            is_split[2:-1] |= (
                in_byte_class(data, _VISIBLE_ASCII)[:-2]
                & in_byte_class(data, _LINE_FEED)[1:-1]
                & is_letter[2:]
            )
            # Never split before a text's last byte, since the lookahead byte belongs to the next text.
            is_split[text_offsets - 1] = False
            for token in (
                token for token in self.special_tokens if token.encode() in data
            ):
                for text_index in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_split[
                        text_offsets[text_index] : text_offsets[text_index + 1]
                    ] = False
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def _ids(self, pieces: pa.Array) -> pa.Array:
        """Encode distinct pieces in the same format as `encode`, using cached ids where available."""
        cache = self.shared.value["memory"]
        cache_table = pa.Table.from_batches(cache, _CACHE_SCHEMA)
        hit_indices = pc.index_in(cache_table["piece"], pieces)
        piece_indices = [hit_indices.drop_null().to_numpy()]
        ids = cache_table["ids"].filter(hit_indices.is_valid()).chunks

        misses = np.delete(np.arange(len(pieces)), piece_indices[0])
        is_word = pc.match_substring_regex(
            pieces.take(misses).view(pa.large_string()), _WORD_PATTERN
        ).to_numpy(False)
        is_word &= self.may_cut
        for tokenize, indices in (
            (self._ask_together, misses[is_word]),
            (self._ask_singly, misses[~is_word]),
        ):
            if len(indices):
                piece_indices.append(indices)
                ids.append(tokenize(pieces.take(indices)))
                cache.append(
                    pa.record_batch([pieces.take(indices), ids[-1]], _CACHE_SCHEMA)
                )
        while sum(batch.nbytes for batch in cache) > (
            _MAX_CACHE_BYTES if self.may_cut else 0
        ):
            del cache[0]
        return (
            pa.chunked_array(ids, pa.large_binary())
            .combine_chunks()
            .take(np.argsort(np.concatenate(piece_indices)))
        )

    def _ask_singly(self, pieces: pa.Array) -> pa.Array:
        tokenizer = self.shared.value["tokenizer"]
        # This option does not survive pickling, so set it at the point of use.
        tokenizer.encode_special_tokens = self.specials_as_text
        return _run_tokenizer(tokenizer, pieces)

    def _ask_together(self, words: pa.Array) -> pa.Array:
        """Tokenize words in zero-delimited lines. They need no further splitting, and batching cuts the cost to a third."""
        data, offsets = to_bytes_and_offsets(words)
        data = np.insert(np.frombuffer(data, np.uint8), offsets[1:], 0)
        offsets = offsets + np.arange(len(offsets))
        lines = to_binary_array(
            data, np.append(offsets[:-1:_WORDS_PER_LINE], len(data))
        )
        no_split_tokenizer = Tokenizer(self.shared.value["tokenizer"].model)
        no_split_tokenizer.pre_tokenizer = ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        ids = np.frombuffer(
            to_bytes_and_offsets(_run_tokenizer(no_split_tokenizer, lines))[0],
            np.uint32,
        )
        delimiter_indices = np.flatnonzero(ids == ids[-1])
        return to_binary_array(
            np.delete(ids, delimiter_indices),
            4 * np.append(0, delimiter_indices - np.arange(len(delimiter_indices))),
        )


def load_encoder(
    spark: SparkSession, path: str, specials_as_text: bool = False
) -> Encoder:
    """Load an encoder from a `tokenizers` JSON file, with truncation and padding disabled."""
    tokenizer_json = Files(spark, path).read_text(path)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_state = spark.sparkContext.broadcast(
        {"tokenizer": tokenizer, "memory": []}
    )
    special_tokens = tuple(token["content"] for token in config["added_tokens"])
    return Encoder(
        broadcast_state,
        _supports_presplitting(config),
        special_tokens,
        specials_as_text,
    )


def _supports_presplitting(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE that never merges the zero byte used as a word delimiter."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type", "BPE")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space")
            or config["normalizer"]
            or any(map(model.get, _BPE_VARIANT_OPTIONS))
        )
        and [token for token in model["vocab"] if _ZERO_BYTE_TOKEN in token]
        == [_ZERO_BYTE_TOKEN]
        and not any(
            all(map(str.isalpha, token["content"].split()))
            for token in config["added_tokens"]
        )
    )


def _run_tokenizer(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    ids = [
        np.array(encode([text])[0].ids, np.uint32).tobytes()
        for text in texts.view(pa.large_string()).to_pylist()
    ]
    return pa.array(ids, pa.large_binary())
