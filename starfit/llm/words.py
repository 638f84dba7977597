"""Extract words, word n-grams and minimisers from a batch of texts, operating on their UTF-8 bytes."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from starfit.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_bytes_and_offsets,
    concat_ranges,
    find_run_offsets,
    mix64,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table for `in_byte_class` that flags the bytes matching `pattern`."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


def in_byte_class(data: bytes, table: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(table), bool)


NON_WHITESPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass
class Words:
    """Word offsets for a batch of concatenated texts.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` contains the words from `bounds[t]` up to
    `bounds[t + 1]`, and starts at byte offset `text_bounds[t]`.
    """

    data: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_bytes: bytes = NON_WHITESPACE, lower: bool = False
    ) -> Words:
        """Split texts into maximal runs of `word_bytes`. If `lower` is set, ASCII letters are lower-cased."""
        data, text_offsets = to_bytes_and_offsets(texts)
        return cls.where(
            in_byte_class(data, word_bytes),
            data.lower() if lower else data,
            text_offsets,
        )

    @classmethod
    def where(
        cls, is_word_byte: np.ndarray, data: bytes, text_offsets: np.ndarray
    ) -> Words:
        """Split `data` into maximal runs of bytes selected by the `is_word_byte` mask."""
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_continuation[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
        ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def encoded(self) -> pa.DictionaryArray:
        words_and_gaps = to_binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        encoded = self.encoded()
        dictionary_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        return dictionary_hashes[encoded.indices.to_numpy()]


def compute_ngram_hashes(word_hashes: np.ndarray, n_words: int) -> np.ndarray:
    """Return a hash for each complete n-gram of `n_words` consecutive words."""
    n_ngrams = max(len(word_hashes) - n_words + 1, 0)
    ngram_hashes = np.zeros(n_ngrams, np.uint64)
    for offset in range(n_words):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += word_hashes[offset : offset + n_ngrams]
    return mix64(ngram_hashes)


@dataclass
class Minimisers:
    """The n-gram with the minimum hash in each sliding window of words, with ties going to the leftmost.

    The minimiser depends only on the window's words, so identical windows select the same n-gram at any
    position. Adjacent windows usually share a minimiser, which is stored once: it starts at `position`,
    and the windows that selected it together span the words from `start` up to `end`.
    """

    text: np.ndarray
    fingerprint: np.ndarray
    position: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(
        cls, words: Words, word_hashes: np.ndarray, window_words: int, ngram_words: int
    ) -> Minimisers:
        ngram_hashes = compute_ngram_hashes(word_hashes, ngram_words)
        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - window_words + 1, 0)
        )
        # Pack the position into the low 32 bits of each hash so that the minimum also gives the argmin.
        rolling_min = (ngram_hashes >> 32 << 32) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        n_covered = 1
        ngrams_per_window = window_words - ngram_words + 1
        while n_covered < ngrams_per_window:
            step = min(n_covered, ngrams_per_window - n_covered)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            n_covered += step
        min_positions = (rolling_min[window_starts] & 0xFFFFFFFF).astype(np.int64)
        run_offsets = find_run_offsets(min_positions)
        position = min_positions[run_offsets[:-1]]
        start = window_starts[run_offsets[:-1]]
        end = window_starts[run_offsets[1:] - 1] + window_words
        return cls(
            words.text_of(position),
            ngram_hashes[position].view(np.int64),
            position,
            start,
            end,
        )
