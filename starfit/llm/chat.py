"""Format conversations as training text with round-trip validation, using only DataFrame functions.

    conversation = { opening, role, separator, text, closing, line feed }

Each turn is rendered, parsed back and compared with its source, with progressively stronger escaping
until the two match. Most text, including backslashes, is therefore left unchanged, and no text can
inject a fake turn. The assembled conversation is then validated the same way.

Edge cases: a null text or role becomes an empty string. Rows with a null `conv_id` form one conversation.
Null turn numbers sort last, ties are broken by role and then text, and duplicate rows become duplicate
turns. Texts are never truncated, other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    isnull,
    left,
    length,
    lit,
    make_valid_utf8,
    raise_error,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from starfit.operators.lookup import Lookup, join_lookups
from starfit.operators.running import with_preceding_sum

SEGMENT_CHARS = 2**20

# Fixed per-turn overhead counted towards the segment size. It also caps the number of turns per segment.
_TURN_CHARS = 512


@dataclass(frozen=True)
class ChatTemplate:
    """The three delimiters of a turn. Inside a role or text, a delimiter is escaped with a backslash after its first character."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"

    def __post_init__(self):
        if any(len(delimiter) < 2 or "\\" in delimiter for delimiter in self._marks):
            raise ValueError(
                "a mark needs at least two characters and may not hold a backslash"
            )
        if any(
            self.separator.endswith(self.separator[:n])
            for n in range(1, len(self.separator))
        ):
            raise ValueError(
                "a separator that ends as it begins cannot tell where a role ends"
            )

    def render(self, turn: Column) -> Column:
        """Render one already escaped `(role, text)` struct as a string."""
        opening, separator, closing = map(lit, self._marks)
        return concat(
            opening, turn["role"], separator, turn["text"], closing, lit("\n")
        )

    def parse(self, formatted: Column) -> Column:
        """Parse text into an array of unescaped `(role, text)` structs. Malformed input yields a null turn or a null array."""
        terminator = f"{self.closing}\n"
        raw_turns = split(
            left(formatted, length(formatted) - len(terminator)),
            _escape_regex(terminator),
        )
        return when(
            formatted.endswith(terminator), transform(raw_turns, self._parse_turn)
        )

    def escape(self, turn: Column) -> Column:
        """Return the least escaped form of a `(role, text)` struct that round-trips through `render` and `parse`."""
        role_candidates = self._forms(turn["role"], self._marks)
        text_candidates = self._forms(turn["text"], (self.opening, self.closing))
        candidates = [
            _turn_struct(role, text)
            for role, text in zip(role_candidates, text_candidates)
        ]
        valid_candidates = [
            when(self.parse(self.render(candidate)).eqNullSafe(array(turn)), candidate)
            for candidate in candidates
        ]
        return coalesce(
            *valid_candidates,
            raise_error(
                "the template's marks overlap so that no escaping can part them"
            ),
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"\\({self._escapable})", "$1")

    @property
    def _marks(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    @property
    def _escapable(self) -> str:
        return (
            "["
            + _escape_regex("\\" + "".join(delimiter[1] for delimiter in self._marks))
            + "]"
        )

    def _forms(self, text: Column, delimiters: Sequence[str]) -> list[Column]:
        """Return `text` at four escaping levels: none, delimiters, delimiters and backslashes, all escapable characters."""
        delimiter_start_pattern = "|".join(
            f"{_escape_regex(delimiter[0])}(?={_escape_regex(delimiter[1:])})"
            for delimiter in delimiters
        )
        backslashes_escaped = replace(text, lit("\\"), lit("\\\\"))
        delimiters_escaped = [
            regexp_replace(variant, delimiter_start_pattern, r"$0\\")
            for variant in (text, backslashes_escaped)
        ]
        return [
            text,
            *delimiters_escaped,
            regexp_replace(text, self._escapable, r"\\$0"),
        ]

    def _parse_turn(self, raw_turn: Column) -> Column:
        body = substr(raw_turn, lit(len(self.opening) + 1))
        role = substring_index(body, self.separator, 1)
        text = substr(body, length(role) + len(self.separator) + 1)
        has_unescaped_delimiter = body.contains(self.opening) | body.contains(
            self.closing
        )
        is_valid_turn = (
            raw_turn.startswith(self.opening)
            & body.contains(self.separator)
            & ~has_unescaped_delimiter
        )
        return when(
            is_valid_turn, _turn_struct(self.unescape(role), self.unescape(text))
        )


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Format `(conv_id, turn, role, text)` rows as `(conv_id, is_divided, segment, formatted, loss_spans)`.

    Loss spans locate the texts of `trained_roles` within `formatted`, as zero-based, end-exclusive code
    point offsets. Each conversation produces one row unless it exceeds `segment_chars`, in which case it
    is split at turn boundaries. Concatenating its rows in `segment` order gives the full text.
    """
    message = _turn_struct(
        *[coalesce(make_valid_utf8(name), lit("")) for name in ("role", "text")]
    )
    turns_df = turns_df.select(
        "conv_id", struct(isnull("turn"), "turn", message.alias("said")).alias("turn")
    )
    segments = _assign_segments(turns_df, segment_chars).groupBy(
        "conv_id", "is_divided", "segment"
    )
    segments = segments.agg(sort_array(collect_list("turn"))["said"].alias("source"))

    segments = segments.withColumn("escaped", transform("source", template.escape))
    segments = segments.withColumn("rendered", transform("escaped", template.render))
    turn_offsets_sql = "aggregate(rendered, array(0), (sums, turn) -> array_append(sums, element_at(sums, -1) + length(turn)))"
    segments = segments.withColumns(
        {"formatted": array_join("rendered", ""), "starts": expr(turn_offsets_sql)}
    )

    def compute_loss_span(turn: Column, index: Column) -> Column:
        start = (
            col("starts")[index]
            + len(template.opening)
            + length(turn["role"])
            + len(template.separator)
        )
        span = struct(start.alias("start"), (start + length(turn["text"])).alias("end"))
        return when(col("source")[index]["role"].isin(*trained_roles), span)

    round_trip_matches = template.parse(col("formatted")).eqNullSafe(col("source"))
    formatted = when(round_trip_matches, col("formatted")).otherwise(
        raise_error("a conversation does not parse back")
    )
    loss_spans = array_compact(transform("escaped", compute_loss_span)).alias(
        "loss_spans"
    )
    return segments.select(
        "conv_id", "is_divided", "segment", formatted.alias("formatted"), loss_spans
    )


def audit_chats(
    chats_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and checksums from the formatted text and its loss spans.

    `turns_sha256` hashes role, line feed, text, line feed for every parsed turn, and `loss_sha256` hashes
    the unescaped text in the loss spans. SHA-256 cannot be combined from partial results, so unlike
    formatting, this audit reassembles each split conversation in a single task.
    """

    def extract_span_text(span: Column) -> Column:
        return template.unescape(
            substr("formatted", span["start"] + 1, span["end"] - span["start"])
        )

    parsed_df = chats_df.withColumn("turns", template.parse(col("formatted"))).select(
        "conv_id",
        "is_divided",
        "segment",
        size("turns").cast("long").alias("n_turns"),
        expr(
            r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS lines"
        ),
        array_join(transform("loss_spans", extract_span_text), "").alias("loss"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    reassembled_df = (
        parsed_df.where("is_divided")
        .groupBy("conv_id")
        .agg(
            *[F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")],
            *[
                expr(f"listagg({name}) WITHIN GROUP (ORDER BY segment) AS {name}")
                for name in ("lines", "loss")
            ],
        )
    )
    conversations_df = (
        parsed_df.where("NOT is_divided")
        .select(*reassembled_df.columns)
        .unionByName(reassembled_df)
    )
    return conversations_df.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(lines, 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )


def _assign_segments(turns_df: DataFrame, segment_chars: int) -> DataFrame:
    turn_size = expr(
        f"bigint(length(turn.said.role)) + length(turn.said.text) + {_TURN_CHARS}"
    )
    sizes_df = turns_df.groupBy("conv_id").agg(F.sum(turn_size).alias("size"))
    oversized_lookup = Lookup(
        sizes_df.where(col("size") > segment_chars), ["conv_id"], match_nulls=True
    )
    single_segment_exprs = ["false AS is_divided", "0L AS segment"]
    if not oversized_lookup.n_rows:
        return turns_df.selectExpr("*", *single_segment_exprs)
    segmented_df = with_preceding_sum(
        join_lookups(turns_df, oversized_lookup, how="left_semi"),
        "before",
        turn_size,
        ["turn"],
        key="conv_id",
    )
    segmented_df = segmented_df.selectExpr(
        *turns_df.columns,
        "true AS is_divided",
        f"before DIV {segment_chars} AS segment",
    )
    return (
        join_lookups(turns_df, oversized_lookup, how="left_anti")
        .selectExpr("*", *single_segment_exprs)
        .unionByName(segmented_df)
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _escape_regex(text: str) -> str:
    """Escape `text` to match literally in a regex. The result is also safe inside a character class."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)
