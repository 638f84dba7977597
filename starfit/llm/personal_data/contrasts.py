"""Contrastive training examples that differ only in their context.

Credentials look like checksums, and a corpus may contain many of one and none of the other. The CRF
would then overfit to the shape of the string. To prevent this, sampled credentials are reused as positive
examples under other credential names, and as negative examples under non-secret names or with no name.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import cycle

from starfit.llm.personal_data.patterns import (
    CREDENTIAL_ASSIGNMENT_RE,
    CREDENTIAL_NAMES,
    Span,
)

# Names whose values look like credentials but are not secret.
NON_SECRET_NAMES = (
    "checksum",
    "commit",
    "digest",
    "etag",
    "hash",
    "id",
    "md5",
    "sha1",
    "sha256",
    "uuid",
)

_CONTEXT_CHARS = 40

Example = tuple[str, list[Span]]


def generate_contrastive_examples(
    examples: Iterable[Example], n_sets: int
) -> Iterator[Example]:
    """Yield `n_sets` sets of one positive and three negatives, cycling through the credential assignments in `examples`."""
    assignments = [
        parts
        for example in examples
        for parts in _iter_credential_assignments(*example)
    ]
    names = zip(range(n_sets), cycle(CREDENTIAL_NAMES), cycle(NON_SECRET_NAMES))
    for (i, credential_name, non_secret_name), (before, separator, value, after) in zip(
        names, cycle(assignments)
    ):
        start = len(f"{before} {credential_name}{separator}")
        yield f"{before} {credential_name}{separator}{value}{after}", [
            Span("secret", start, start + len(value))
        ]
        # The unique name simulates out-of-vocabulary names that the CRF will see at inference time.
        for prefix in (f"{non_secret_name}{separator}", f"name{i}{separator}", ""):
            yield f"{before} {prefix}{value}{after}", []


def _iter_credential_assignments(
    text: str, spans: list[Span]
) -> Iterator[tuple[str, str, str, str]]:
    """Yield (left context, separator, value, right context) for each labelled credential. Context stops at other spans."""
    for match in CREDENTIAL_ASSIGNMENT_RE.finditer(text):
        if Span("secret", *match.span("value")) in spans:
            start = max(
                [
                    0,
                    match.start() - _CONTEXT_CHARS,
                    *(span.end for span in spans if span.end <= match.start()),
                ]
            )
            end = min(
                [
                    match.end() + _CONTEXT_CHARS,
                    *(span.start for span in spans if span.start >= match.end()),
                ]
            )
            yield text[start : match.start()], match["sign"], match["value"], text[
                match.end() : end
            ]
