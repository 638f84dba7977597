"""Tokenisation and feature extraction for the CRF, including skip edges between similar mentions."""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starfit.llm.arrays import to_bytes_and_offsets, find_run_offsets
from starfit.llm.personal_data.crf import TokenGraph
from starfit.llm.personal_data.patterns import Span
from starfit.llm.words import Words, byte_class, in_byte_class

_FEATURES_PER_TEMPLATE = 4096
_N_TEMPLATES = 6
N_FEATURES = _N_TEMPLATES * _FEATURES_PER_TEMPLATE

# Bytes that occur in addresses and numbers. A full stop is part of a token only between two of these.
_TOKEN_BYTES = byte_class(rb"[0-9A-Za-z@()+_\-\x80-\xFF]")
_FULL_STOP = byte_class(rb"\.")
_UTF8_CONTINUATION = byte_class(rb"[\x80-\xBF]")
_SHAPE_TABLE = bytes.maketrans(
    (string.digits + string.ascii_uppercase + string.ascii_lowercase).encode()
    + bytes(range(0x80, 0x100)),
    b"9" * 10 + b"A" * 26 + b"a" * (26 + 0x80),
)

# An opaque token is long and mixes digits with letters, or alternates between them repeatedly. All share
# one word and shape feature, so the CRF learns their context instead of memorising each example.
_LONG_ALPHANUMERIC_PATTERNS = (r"^[A-Za-z0-9_-]{16,}\)*$", r"[0-9]", r"[A-Za-z]")
_DIGIT_LETTER_ALTERNATION_PATTERN = r"^([^@]*[0-9][A-Za-z]){4}[^@]*$"
_OPAQUE_FEATURE = 1

# The last segment of an identifier such as `api_key`, `accessToken` or `DB_PASSWORD`, followed by `:` or `=`.
_ASSIGNMENT_TARGET_RE = re.compile(rb"([A-Z]?[a-z0-9]+|[A-Z0-9]+)[^\w:=]*[:=]\W*\Z")
_ASSIGNMENT_LOOKBACK_BYTES = 64

_PUNCTUATION_RE = re.compile(rb"@.*|[ ().+_-]")
_SPACED_NUMBER_RE = re.compile(rb"[0-9(+][0-9()]{0,6}+(?: [0-9()-]++)++")
_LOCAL_NUMBER_DIGITS = 7

# Shorter tokens, such as years and initials, repeat by chance and get no skip edges.
_MIN_KEY_BYTES = 3
_MIN_KEY_DIGITS = 5


class Tokens:
    """A tokenised batch of texts. `starts` and `ends` are code point offsets from the start of the batch."""

    def __init__(self, texts: pa.Array):
        data, text_offsets = to_bytes_and_offsets(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        in_token = in_byte_class(data, _TOKEN_BYTES).copy()
        in_token[1:-1] |= (
            in_byte_class(data, _FULL_STOP)[1:-1] & in_token[:-2] & in_token[2:]
        )
        self.words = Words.where(in_token, data, text_offsets)
        continuation_offsets = np.flatnonzero(in_byte_class(data, _UTF8_CONTINUATION))
        self.starts, self.ends, self.text_starts = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (self.words.starts, self.words.ends, text_offsets)
        )
        self.texts = np.repeat(np.arange(len(texts)), self.words.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def under(self, text_idx: int, span: Span) -> slice:
        """Return the slice of tokens that overlap `span` in the given text."""
        start, end = np.minimum(
            self.text_starts[text_idx] + [span.start, span.end],
            self.text_starts[text_idx + 1],
        )
        return slice(
            np.searchsorted(self.ends, start, "right"),
            np.searchsorted(self.starts, end),
        )

    def span(self, kind: str, first: int, last: int) -> Span:
        text_start = self.text_starts[self.texts[first]]
        return Span(
            kind,
            int(self.starts[first] - text_start),
            int(self.ends[last] - text_start),
        )

    def graph(self) -> TokenGraph:
        """Build the CRF graph. Features are the token, the previous token, its fine shape and a window of three coarse shapes.

        For an opaque token, the name it is assigned to, if any, replaces the previous token.
        """
        dictionary = self._encoded.dictionary
        breaks = self.words.bounds[:-1][self.words.counts > 0]
        token_ids = self._encoded.indices.to_numpy()
        vocab = Words.of(dictionary)
        word = Words.of(dictionary, lower=True).hashes()[token_ids]
        fine = _hash_word_shapes(vocab, keep_digits=True)[token_ids]
        coarse = _hash_word_shapes(vocab, keep_digits=False)[token_ids]
        opaque = np.flatnonzero(
            (
                _matches_all_patterns(dictionary, *_LONG_ALPHANUMERIC_PATTERNS)
                | _matches_all_patterns(dictionary, _DIGIT_LETTER_ALTERNATION_PATTERN)
            )[token_ids]
        )
        word[opaque] = fine[opaque] = coarse[opaque] = _OPAQUE_FEATURE
        prev_word = np.roll(word, 1)
        prev_coarse = np.roll(coarse, 1)
        next_coarse = np.roll(coarse, -1)
        prev_word[breaks] = prev_coarse[breaks] = next_coarse[breaks - 1] = 0
        prev_word[opaque] = prev_coarse[opaque] = [
            zlib.crc32(self._name_of(token_idx) + b"=") for token_idx in opaque
        ]
        hashes = np.array(
            [word, prev_word, fine, coarse, prev_coarse, next_coarse]
        ).view(np.int64)
        features = (
            hashes & _FEATURES_PER_TEMPLATE - 1
        ) + _FEATURES_PER_TEMPLATE * np.arange(_N_TEMPLATES)[:, None]
        return TokenGraph(features, breaks, self.skips(np.zeros(len(self.mentions))))

    @cached_property
    def mentions(self) -> np.ndarray:
        """Indices of the tokens that are eligible for skip edges."""
        return np.flatnonzero(self._keys >= 0)

    def skips(self, confidence: np.ndarray) -> np.ndarray:
        """Return skip edges that chain a text's same-key `mentions` and link each to the one with the highest `confidence`."""
        mentions = self.mentions[
            np.lexsort(
                [-confidence, self.texts[self.mentions], self._keys[self.mentions]]
            )
        ]
        group_offsets = find_run_offsets(self._keys[mentions], self.texts[mentions])
        group_starts = np.repeat(group_offsets[:-1], np.diff(group_offsets))
        positions = np.arange(len(mentions))
        to_previous = np.array([positions - 1, positions])
        to_first = np.array([group_starts, positions])
        return mentions[
            np.hstack(
                [
                    to_previous[:, positions > group_starts],
                    to_first[:, positions > group_starts + 1],
                ]
            )
        ]

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.words.encoded()

    @cached_property
    def _keys(self) -> np.ndarray:
        """Per-token key id, shared by tokens that probably refer to the same entity; -1 for plain lowercase words."""
        vocab = self._encoded.dictionary
        key_to_id = {None: -1}
        keys = np.full(len(vocab), -1)
        is_candidate = _matches_all_patterns(vocab, "[A-Z0-9]|[a-z][.@+_-][a-z]")
        keys[is_candidate] = [
            key_to_id.setdefault(_normalise_token_key(token), len(key_to_id))
            for token in vocab.filter(is_candidate).to_numpy(False)
        ]
        keys = keys[self._encoded.indices.to_numpy()]
        for token_indices, key in self._spaced_numbers():
            keys[token_indices] = key_to_id.setdefault(key, len(key_to_id))
        return keys

    def _spaced_numbers(self) -> Iterator[tuple[np.ndarray, bytes]]:
        """Yield the token indices and key of each space-separated number. Long digit groups keep their own key."""
        data = self.words.data
        starts = self.words.starts
        ends = self.words.ends
        for match in _SPACED_NUMBER_RE.finditer(data):
            if len(match[0]) > _LOCAL_NUMBER_DIGITS:
                indices = np.arange(
                    np.searchsorted(starts, match.start()),
                    np.searchsorted(ends, match.end(), "right"),
                )
                key = (
                    _normalise_token_key(data[starts[indices[0]] : ends[indices[-1]]])
                    if len(indices) > 1
                    else None
                )
                if key and len(key) == _LOCAL_NUMBER_DIGITS:
                    yield indices[
                        ends[indices] - starts[indices] < _LOCAL_NUMBER_DIGITS
                    ], key

    def _name_of(self, token_idx: int) -> bytes:
        start = self.words.starts[token_idx]
        left_context = self.words.data[
            max(
                start - _ASSIGNMENT_LOOKBACK_BYTES,
                self.words.text_bounds[self.texts[token_idx]],
            ) : start
        ]
        return (
            match[1].lower()
            if (match := _ASSIGNMENT_TARGET_RE.search(left_context))
            else b""
        )


def _hash_word_shapes(vocab: Words, keep_digits: bool) -> np.ndarray:
    """Hash word shapes such as `Aa` or `999-9999`. Runs of one character class collapse, except digits if `keep_digits`."""
    char_classes = np.frombuffer(vocab.data.translate(_SHAPE_TABLE), np.uint8)
    keep_mask = np.append(True, char_classes[1:] != char_classes[:-1]) | (
        keep_digits & (char_classes == ord("9"))
    )
    keep_mask[vocab.starts] = True
    offsets = np.append(0, np.cumsum(keep_mask))[vocab.text_bounds]
    return Words(
        char_classes[keep_mask].tobytes(),
        offsets,
        offsets[:-1],
        offsets[1:],
        vocab.bounds,
    ).hashes()


def _matches_all_patterns(vocab: pa.Array, *patterns: str) -> np.ndarray:
    return np.all(
        [
            pc.match_substring_regex(vocab, pattern).to_numpy(False)
            for pattern in patterns
        ],
        axis=0,
    )


def _normalise_token_key(token: bytes) -> bytes | None:
    """Lowercase a token and strip punctuation. Emails are keyed by local part, and long numbers by their last digits."""
    key = token.lower() if token.isalpha() else _PUNCTUATION_RE.sub(b"", token).lower()
    if key.isdigit():
        return key[-_LOCAL_NUMBER_DIGITS:] if len(key) >= _MIN_KEY_DIGITS else None
    return key if len(key) >= _MIN_KEY_BYTES else None
