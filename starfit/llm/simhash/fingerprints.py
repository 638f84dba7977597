"""SimHash fingerprints (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002)."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

from starfit.llm.arrays import sizes_to_offsets, concat_ranges, find_run_offsets

N_BITS = 64

# Maximum number of shingles hashed and counted at once, regardless of text length.
_SHINGLES_PER_CHUNK = 2**15


def compute_simhashes(texts: pa.Array, shingle_words: int, seed: int) -> np.ndarray:
    """Return each text's SimHash: the bits that are set in more than half of its shingles' XXH64 hashes."""
    data, text_indices, starts, ends = _extract_shingles(texts, shingle_words)
    bit_counts = np.zeros((len(texts), N_BITS), np.int64)
    for offset in range(0, len(text_indices), _SHINGLES_PER_CHUNK):
        chunk = slice(offset, offset + _SHINGLES_PER_CHUNK)
        shingles = [
            data[start:end]
            for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
        ]
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(seed))), np.uint8
        )
        run_starts = find_run_offsets(text_indices[chunk])[:-1]
        # Per-chunk counts fit in 16 bits, so one 64-bit addition sums four bit positions.
        bits = (
            np.unpackbits(digests)
            .astype(np.uint16)
            .view(np.uint64)
            .reshape(len(shingles), -1)
        )
        bit_counts[text_indices[chunk][run_starts]] += np.add.reduceat(
            bits, run_starts
        ).view(np.uint16)
    is_set = 2 * bit_counts > np.bincount(text_indices, minlength=len(texts))[:, None]
    return np.packbits(is_set).view(">u8").astype(np.uint64)


def _extract_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of lower-cased, space-terminated words, and each shingle's text index, start and end offset."""
    normalised = [
        b" ".join([*text.lower().split(), b""])
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    data = b"".join(normalised)
    word_starts = np.append(
        0, np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" ")) + 1
    )
    bounds = np.searchsorted(
        word_starts, sizes_to_offsets([len(text) for text in normalised])
    )
    n_words = np.diff(bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_indices = np.arange(len(texts)).repeat(n_shingles)
    first_words = concat_ranges(bounds[:-1], n_shingles)
    return (
        data,
        text_indices,
        word_starts[first_words],
        word_starts[np.minimum(first_words + shingle_words, bounds[text_indices + 1])]
        - 1,
    )
