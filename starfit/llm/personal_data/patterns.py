"""Regex patterns and validators for the kinds of PII that can be recognised without context."""

from __future__ import annotations

import re
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# Naive email and IP patterns would retry from every character of a long run, in quadratic time. So an email's
# local part is consumed even if no domain follows, and an IP address must start at the first digit of a number.
_EMAIL_RE = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP_RE = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_RE = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT_RE = re.compile(r"[0-9]")

# Common credential names, and a pattern that matches one being assigned a value long enough to be a credential.
CREDENTIAL_NAMES = ("apikey", "key", "passwd", "password", "secret", "token")
CREDENTIAL_ASSIGNMENT_RE = re.compile(
    rf"(?i:{'|'.join(CREDENTIAL_NAMES)})(?P<sign>[^\w:=]{{0,8}}[:=]\W{{0,8}})(?P<value>[A-Za-z0-9_-]{{16,}})"
)


class Span(NamedTuple):
    """A labelled range of code points, from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def match_patterns(text: str) -> tuple[list[Span], list[Span]]:
    """Return the leftmost non-overlapping matches of each kind, split into those that pass and fail validation."""
    valid_spans = (
        [Span("email", *match.span()) for match in _EMAIL_RE.finditer(text) if match[1]]
        if "@" in text
        else []
    )
    invalid_spans = []
    if _DIGIT_RE.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP_RE, _is_ip),
            ("card", _CARD_RE, _is_card),
            ("phone", _PHONE_RE, _is_phone),
        ):
            for match in pattern.finditer(text):
                (valid_spans if is_valid(match[0]) else invalid_spans).append(
                    Span(kind, *match.span())
                )
    return valid_spans, invalid_spans


def match_candidate_secrets(text: str) -> list[Span]:
    """Return `secret` spans for assigned values that mix letters and digits. These are training labels, not detections."""
    matches = CREDENTIAL_ASSIGNMENT_RE.finditer(text) if _DIGIT_RE.search(text) else []
    candidates = [
        match
        for match in matches
        if _DIGIT_RE.search(match["value"]) and not match["value"].isdigit()
    ]
    return [Span("secret", *match.span("value")) for match in candidates]


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in _DIGIT_RE.findall(match)]
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= len(_DIGIT_RE.findall(match)) <= 15
