"""Simple-8b integer encoding (Anh and Moffat, "Index compression using 64-bit words", 2010).

Each 64-bit word stores a selector in its top 4 bits. The selector determines the count and bit width of
the values packed into the remaining 60 bits, lowest bits first. Values wider than 60 bits are escaped: a
word with selector 0, whose payload is normally empty, stores the top 4 bits, and the next word stores the rest.
"""

from __future__ import annotations

import numpy as np

from starfit.llm.arrays import sizes_to_offsets

# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_PAYLOAD_BITS = 60
_PAYLOAD_MASK = 2**_PAYLOAD_BITS - 1
_SINGLE_VALUE_SELECTOR = len(SELECTOR_COUNTS) - 1


def encode(
    values: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` and return the words and each block's word offset. Every block starts a new word."""
    values = values.astype(np.uint64)
    densest_selectors = _find_densest_selectors(values, block_offsets)

    # Each word starts where the previous one ends, so the loop is sequential within a block and vectorised across blocks.
    is_word_start = np.zeros(len(values), bool)
    cursors = block_offsets[:-1]
    ends = block_offsets[1:]
    while (is_active := cursors < ends).any():
        cursors = cursors[is_active]
        ends = ends[is_active]
        is_word_start[cursors] = True
        cursors = cursors + SELECTOR_COUNTS[densest_selectors[cursors]]
    word_starts = np.flatnonzero(is_word_start)

    selectors = densest_selectors[word_starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for word_indices, count, width in _get_selector_layouts(selectors):
        starts = word_starts[word_indices]
        payloads = np.zeros(len(word_indices), np.uint64)
        for slot in range(count):
            payloads |= values[slot:][starts] << slot * width
        words[word_indices] |= payloads & _PAYLOAD_MASK

    overflow_indices = np.flatnonzero(values > _PAYLOAD_MASK)
    words = np.insert(
        words,
        np.searchsorted(word_starts, overflow_indices),
        values[overflow_indices] >> _PAYLOAD_BITS,
    )
    return words, np.searchsorted(word_starts, block_offsets) + np.searchsorted(
        overflow_indices, block_offsets
    )


def decode(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode any number of complete blocks and return the values and each word's offset into them."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    escape_indices = np.flatnonzero((selectors == 0) & (words != 0))
    counts = SELECTOR_COUNTS[selectors]
    counts[escape_indices] = 0
    offsets = sizes_to_offsets(counts)

    values = np.zeros(offsets[-1], np.uint64)
    for word_indices, count, width in _get_selector_layouts(selectors):
        starts = offsets[word_indices]
        payloads = words[word_indices]
        for slot in range(count):
            values[slot:][starts] = payloads >> slot * width & 2**width - 1
    values[offsets[escape_indices]] |= words[escape_indices] << _PAYLOAD_BITS
    return values, offsets


def _get_selector_layouts(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return (word indices, values per word, bit width) for each selector in use with a non-zero width."""
    used_selectors = np.flatnonzero(
        np.bincount(selectors, minlength=len(SELECTOR_COUNTS)) * SELECTOR_WIDTHS
    ).tolist()
    return [
        (
            np.flatnonzero(selectors == n),
            int(SELECTOR_COUNTS[n]),
            int(SELECTOR_WIDTHS[n]),
        )
        for n in used_selectors
    ]


def _find_densest_selectors(
    values: np.ndarray, block_offsets: np.ndarray
) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values without crossing a block boundary.

    If one selector fits, all higher selectors fit too, so it is enough to count how many fit.
    """
    max_widths = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    n_remaining = np.repeat(block_offsets[1:], np.diff(block_offsets)) - np.arange(
        len(values)
    )
    n_remaining = np.minimum(n_remaining, SELECTOR_COUNTS[0]).astype(np.uint8)
    selectors = np.full(len(values), _SINGLE_VALUE_SELECTOR, np.uint8)
    for selector in reversed(range(_SINGLE_VALUE_SELECTOR)):
        n_extra = SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector + 1]
        max_widths = np.maximum(max_widths[:-n_extra], max_widths[n_extra:])
        fits = (max_widths <= int(SELECTOR_WIDTHS[selector])) & (
            n_remaining[: len(max_widths)] >= int(SELECTOR_COUNTS[selector])
        )
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors
