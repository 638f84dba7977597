"""PII detection with regex patterns and a skip-chain conditional random field (CRF).

Patterns detect unambiguous PII, and their spans are always kept. They also serve as training labels
from which the CRF learns the shape and context of such data. The CRF learns additional kinds too:
`secret` from values assigned to names like "token", and others, such as person names, from optional
annotations. It labels every token of a text, with the pattern spans clamped. Skip edges link similar
tokens across the whole text, so a number or key that is recognised once is also detected where it
appears without context or in another format. A match that failed validation is never given that kind.

Edge cases: each row is tagged independently, even if its `doc_id` is null or duplicated. Null or empty
text has no spans. Texts are not truncated, and other columns are not read. A tagger trained without
positive examples returns only pattern matches, and empty input gives empty output.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    isnotnull,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from starfit.llm.arrays import rebatch_by_bytes, find_run_offsets, compute_chunk_offsets
from starfit.llm.personal_data.contrasts import generate_contrastive_examples
from starfit.llm.personal_data.crf import Weights, fit_crf
from starfit.llm.personal_data.patterns import (
    PII_KINDS,
    Span,
    match_candidate_secrets,
    match_patterns,
)
from starfit.llm.personal_data.tokens import N_FEATURES, Tokens
from starfit.llm.tables import text_or_empty
from starfit.sources.scratch import checkpoint

ANNOTATIONS_DDL = "array<struct<kind: string, start: int, end: int>>"
PII_SPANS_DDL = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})

# Small enough for a chunk's belief propagation messages to fit in the CPU cache.
_TAGGING_CHUNK_BYTES = 2**18

_HIGH_CONFIDENCE = 0.9


@dataclass(frozen=True)
class TrainingSampleConfig:
    """Size limits for the training sample.

    About `n_documents` are sampled by text hash and split into passages. Passages with and without spans
    are then sampled separately, about a third of `max_passages` each, capped at `max_passages` in total.
    If the sample contains credentials, `n_contrasts` sets of short contrastive examples are added.
    """

    n_documents: int = 20_000
    max_passages: int = 750
    passage_chars: int = 600
    n_contrasts: int = 150


@dataclass(frozen=True)
class Tagger:
    """PII tagger. The CRF tags a token if its marginal for one of `kinds` is at least `min_probability`."""

    kinds: tuple[str, ...] = PII_KINDS
    weights: Weights | None = None
    min_probability: float = 0.8

    def spans(self, text: str = "text") -> Column:
        """Return a text column's spans as `PII_SPANS_DDL`: end-exclusive code point offsets, sorted by start, then kind."""
        return_type = pa.list_(pa.struct([*_SPAN_TYPE, ("by_pattern", pa.bool_())]))
        return arrow_udf(
            lambda texts: pa.array(self.tag(texts), return_type), PII_SPANS_DDL
        )(text_or_empty(text))

    def redacted(self, text: str = "text") -> Column:
        """Return the text column with each span replaced by its kind, such as `[PHONE]`. Nulls are preserved."""
        redact_udf = arrow_udf(
            lambda texts: pa.array(map(_redact, texts, self.tag(texts)), pa.string()),
            "string",
        )
        return when(isnotnull(text), redact_udf(text_or_empty(text)))

    def tag(self, texts: pa.Array) -> Iterator[list[tuple]]:
        """Yield the spans of each text in a batch."""
        for start, end in pairwise(compute_chunk_offsets(texts, _TAGGING_CHUNK_BYTES)):
            matches = [match_patterns(text) for text in texts[start:end].to_pylist()]
            spans_by_text = [
                [(*span, True) for span in valid_spans] for valid_spans, _ in matches
            ]
            for text, span in self._added(Tokens(texts[start:end]), matches):
                spans_by_text[text].append((*span, False))
            yield from (
                sorted(spans, key=lambda span: (span[1], self.kinds.index(span[0])))
                for spans in spans_by_text
            )

    def _added(
        self, tokens: Tokens, matches: list[tuple[list[Span], list[Span]]]
    ) -> Iterator[tuple[int, Span]]:
        if self.weights is None or not len(tokens):
            return
        allowed = np.ones((1 + len(self.kinds), len(tokens)), bool)
        for text_idx, (_, invalid_spans) in enumerate(matches):
            for span in invalid_spans:
                allowed[
                    1 + self.kinds.index(span.kind), tokens.under(text_idx, span)
                ] = False
        pattern_labels = _label_tokens(
            tokens, [valid_spans for valid_spans, _ in matches], self.kinds
        )
        allowed[:, pattern_labels > 0] = np.eye(len(allowed), dtype=bool)[
            :, pattern_labels[pattern_labels > 0]
        ]

        # Force high-confidence mentions to be PII, so that repeats without context cannot outweigh them.
        graph, mentions = tokens.graph(), tokens.mentions
        local_probs = (
            self.weights.alone(graph.features[:, mentions]) * allowed[:, mentions]
        )
        confidence = np.where(
            pattern_labels[mentions] > 0, 1, local_probs[1:].max(axis=0)
        )
        allowed[0, mentions[confidence >= _HIGH_CONFIDENCE]] = False

        marginals = self.weights.infer(
            replace(graph, skips=tokens.skips(confidence)), allowed
        ).marginals
        labels = np.zeros(len(tokens), int)
        predicted = np.flatnonzero(
            (marginals[1:].max(axis=0) >= self.min_probability) & (pattern_labels == 0)
        )
        labels[predicted] = 1 + marginals[1:, predicted].argmax(axis=0)
        run_offsets = find_run_offsets(labels, tokens.texts)
        for run in np.flatnonzero(labels[run_offsets[:-1]]):
            first = run_offsets[run]
            last = run_offsets[run + 1] - 1
            yield tokens.texts[first], tokens.span(
                self.kinds[labels[first] - 1], first, last
            )


def train_tagger(
    docs: DataFrame,
    annotations: str | None = None,
    config: TrainingSampleConfig = TrainingSampleConfig(),
) -> Tagger:
    """Train a tagger on a sample of `docs`, labelled by patterns, candidate secrets and an optional `ANNOTATIONS_DDL` column."""
    annotated_spans = (
        (col(annotations) if annotations else lit(None))
        .cast(ANNOTATIONS_DDL)
        .alias("spans")
    )
    is_sampled = pmod(xxhash64("text"), lit(max(docs.count(), 1))) < config.n_documents
    split_passages = partial(_split_into_passages, n_chars=config.passage_chars)
    passages = (
        docs.select(text_or_empty(), annotated_spans)
        .where(is_sampled)
        .mapInArrow(split_passages, f"text string, spans {ANNOTATIONS_DDL}")
    )
    passages, metrics = checkpoint(
        passages.distinct(), n_marked="count_if(size(spans) > 0)"
    )
    stratum_size = when(size("spans") > 0, metrics["n_marked"]).otherwise(
        metrics["n_rows"] - metrics["n_marked"]
    )
    sample_hash = xxhash64("text", "spans")
    passages = passages.where(
        pmod(sample_hash, stratum_size) < config.max_passages // 3
    )
    passages = passages.orderBy(sample_hash).limit(config.max_passages).toArrow()

    spans = [
        [Span(**span) for span in passage_spans]
        for passage_spans in passages["spans"].to_pylist()
    ]
    if not any(spans):
        return Tagger()
    kinds = (
        *PII_KINDS,
        *sorted(
            {span.kind for passage_spans in spans for span in passage_spans}
            - set(PII_KINDS)
        ),
    )
    examples = list(zip(passages["text"].to_pylist(), spans))
    texts, spans = zip(
        *examples, *generate_contrastive_examples(examples, config.n_contrasts)
    )
    tokens = Tokens(pa.array(texts))
    labels = _label_tokens(tokens, spans, kinds)
    return Tagger(
        kinds,
        (
            fit_crf(tokens.graph(), labels, 1 + len(kinds), N_FEATURES)
            if labels.any()
            else None
        ),
    )


def _label_tokens(
    tokens: Tokens, spans: Sequence[list[Span]], kinds: tuple[str, ...]
) -> np.ndarray:
    labels = np.zeros(len(tokens), int)
    for text_idx, text_spans in enumerate(spans):
        for span in text_spans:
            labels[tokens.under(text_idx, span)] = 1 + kinds.index(span.kind)
    return labels


def _split_into_passages(
    batches: Iterator[pa.RecordBatch], n_chars: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into passages, at whitespace where possible. Each span is assigned to the passage it starts in."""
    passage_re = re.compile(rf"(?s).{{1,{n_chars}}}(?:\s|\Z)|.{{{n_chars}}}")
    for batch in rebatch_by_bytes(batches, "text"):
        texts, passage_spans = [], []
        for text, annotations in zip(
            batch["text"].to_pylist(), batch["spans"].to_pylist()
        ):
            annotations = [
                Span(**span)
                for span in annotations or []
                if span and None not in span.values()
            ]
            spans = sorted(
                match_patterns(text)[0] + match_candidate_secrets(text) + annotations,
                key=lambda span: -span.start,
            )
            for start, end in map(re.Match.span, passage_re.finditer(text)):
                texts.append(text[start:end])
                passage_spans.append([])
                while spans and spans[-1].start < end:
                    span = spans.pop()
                    passage_spans[-1].append(
                        (
                            span.kind,
                            max(span.start - start, 0),
                            min(span.end, end) - start,
                        )
                    )
        yield pa.record_batch(
            {
                "text": pa.array(texts, pa.string()),
                "spans": pa.array(passage_spans, pa.list_(_SPAN_TYPE)),
            }
        )


def _redact(text: pa.StringScalar, spans: list[tuple]) -> str:
    text, parts, cursor = text.as_py(), [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
