"""Shingle sets and their SuperMinHash signatures (Ertl, "SuperMinHash", 2017)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from starfit.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, concat_ranges, mix64
from starfit.llm.words import Words, compute_ngram_hashes

_UNSET = np.iinfo(np.uint64).max

# Maximum number of elements whose permutations are held in memory at once.
_ELEMENTS_PER_PASS = 2**15


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, along with the per-text offsets."""
    words = Words.of(texts, lower=True)
    hashes, counts = words.hashes(), words.counts
    n_full = np.maximum(counts - shingle_words + 1, 0)
    is_short = (counts > 0) & (n_full == 0)
    offsets = sizes_to_offsets(n_full + is_short)

    shingles = np.empty(offsets[-1], np.uint64)
    shingles[concat_ranges(offsets[:-1], n_full)] = compute_ngram_hashes(
        hashes, shingle_words
    )[concat_ranges(words.bounds[:-1], n_full)]
    for n_words in np.unique(counts[is_short]):
        shingles[offsets[:-1][counts == n_words]] = compute_ngram_hashes(
            hashes, n_words
        )[words.bounds[:-1][counts == n_words]]

    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], sizes_to_offsets(is_first)[offsets]


def superminhash(elements: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Compute a signature of `length` values for each set.

    Two signatures match at a position with probability equal to the sets' Jaccard similarity.
    Each element seeds its own permutation of the positions and generates the value `j` plus a
    random fraction for the position of rank `j`; each position keeps the minimum value. No element
    can rank two positions first, so estimates have lower variance than with independent hash functions.
    """
    signatures = np.full((len(offsets) - 1, length), _UNSET, np.uint64)
    set_ids = np.repeat(np.arange(len(signatures)), np.diff(offsets))
    for start in range(0, len(elements), _ELEMENTS_PER_PASS):
        chunk = slice(start, start + _ELEMENTS_PER_PASS)
        first, last = set_ids[chunk][[0, -1]]
        _update_signatures(
            signatures[first : last + 1], set_ids[chunk] - first, elements[chunk]
        )
    return signatures


def _update_signatures(
    signatures: np.ndarray, set_ids: np.ndarray, rng_states: np.ndarray
) -> None:
    """Update the minima in `signatures` in place, running one Fisher-Yates step per rank for every element.

    Each value stores its rank in the top 16 bits. A set stops early once all its positions hold
    values with a rank lower than the next one.
    """
    length = signatures.shape[1]
    permutations = np.tile(
        np.arange(length, dtype=np.min_scalar_type(length)), len(rng_states)
    )
    row_offsets = np.arange(len(rng_states)) * length
    for rank in range(length):
        rng_states = rng_states + GOLDEN_GAMMA
        random_bits = mix64(rng_states)
        swap_indices = (
            row_offsets
            + rank
            + ((random_bits >> 40) * (length - rank) >> 24).astype(np.int64)
        )
        positions = permutations[swap_indices]
        permutations[swap_indices] = permutations[row_offsets + rank]
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * length + positions,
            (rank << 48) | (random_bits & (2**40 - 1)),
        )

        is_active = (signatures.max(axis=1) >> 48 > rank)[set_ids]
        set_ids = set_ids[is_active]
        rng_states = rng_states[is_active]
        row_offsets = row_offsets[is_active]
        if not len(set_ids):
            return


def compute_band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each complete LSH band of each signature, including the band index in the hash."""
    n_bands = signatures.shape[1] // rows_per_band
    bands = signatures[:, : n_bands * rows_per_band].reshape(
        len(signatures), n_bands, rows_per_band
    )
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for row in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)
