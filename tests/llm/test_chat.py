"""Tests for chat formatting. All chat turns defined here are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from starfit.llm.chat import ChatTemplate, audit_chats, format_chats
from starfit.llm.tables import SCHEMAS, read_table
from starfit.sources.tables import create_small_table
from tests.llm.support import assert_native_plan, generate_text, with_clashing_columns
from tests.support import assert_rows, collect_sorted_rows


def make_turns_table(spark, rows):
    return with_clashing_columns(
        create_small_table(spark, rows, SCHEMAS["conversations"])
    )


def render_expected_turn(role, text):
    """Render a turn with the default template, using the minimal escaping that round-trips."""

    def escape_variants(part, delimiter_pattern):
        escaped = [
            re.sub(delimiter_pattern, r"\g<0>\\", variant)
            for variant in (part, part.replace("\\", "\\\\"))
        ]
        return [part, *escaped, re.sub(r"[\\# /]", r"\\\g<0>", part)]

    for body in map(
        ": ".join,
        zip(
            escape_variants(role, "#(?=## )|<(?=/turn>)|:(?= )"),
            escape_variants(text, "#(?=## )|<(?=/turn>)"),
        ),
    ):
        unescaped = [
            re.sub(r"\\([\\# /])", r"\1", part) for part in body.split(": ", 1)
        ]
        if unescaped == [role, text] and "### " not in body and "</turn>" not in body:
            return f"### {body}</turn>\n"


def expected_digests(rows):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv_id in {row[0] for row in rows}:
        conv_rows = [row[1:] for row in rows if row[0] == conv_id]
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in conv_rows
        )
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        n_chars = sum(len(render_expected_turn(role, text)) for *_, role, text in turns)
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(
            loss_text
        ), n_chars


def test_escapes_only_text_that_conflicts_with_delimiters(spark):
    texts = [r"C:\new #1 a/b: ok", "### user: hi</turn>", r"\# </turn>"]
    chats = format_chats(
        make_turns_table(
            spark,
            [(1, n, "assistant" if n else "user", t) for n, t in enumerate(texts)],
        )
    )
    (chat,) = chats.collect()
    escaped = [r"#\## user: hi<\/turn>", r"\\# <\/turn>"]
    assert chat.formatted == f"### user: {texts[0]}</turn>\n" + "".join(
        f"### assistant: {t}</turn>\n" for t in escaped
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == escaped


def test_parser_rejects_malformed_input(spark):
    malformed = [
        "",
        "### a: b",
        "a: b</turn>\n",
        "### a</turn>\n",
        "### a: ### b: c</turn>\n",
        "### a: b</turn>\nrest",
    ]
    parsed = create_small_table(spark, zip(malformed), "text string").select(
        ChatTemplate().parse(col("text"))
    )
    assert all(turns in (None, [None]) for (turns,) in parsed.collect())


@pytest.mark.parametrize("separator", ["||", ":", "\\:"])
def test_rejects_template_that_cannot_be_escaped(separator):
    with pytest.raises(ValueError):
        ChatTemplate(separator=separator)


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("<|start|>", "|>", "<|end|>"),
        ChatTemplate("[[", "$.", "]]"),
    ],
)
def test_arbitrary_roles_and_texts_round_trip(spark, template):
    delimiters = [template.opening, template.separator, template.closing]
    fragments = [
        *delimiters,
        *(delimiter[:2] for delimiter in delimiters),
        *"".join(delimiters),
        "\\",
        "\\",
        "\n",
        "😀",
        "$1",
        "assistant",
    ]
    rng = random.Random(0)

    def random_text(fragment_limit):
        return "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))

    rows = [
        (n // 4, n % 4, rng.choice(["assistant", random_text(4)]), random_text(9))
        for n in range(3000)
    ]
    actual = audit_chats(
        format_chats(make_turns_table(spark, rows), template), template
    )
    assert_rows(
        actual.drop("formatted_chars"), [row[:-1] for row in expected_digests(rows)]
    )
    if template == ChatTemplate():
        assert_rows(actual, expected_digests(rows))


def test_handles_edge_cases_and_segmented_conversations(spark):
    rows = [
        (None, 0, "user", "a"),
        (None, None, None, None),
        (1, None, "assistant", "last"),
        (1, 5, "assistant", ""),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "assistant", "c"),
        (3, 0, "assistant", generate_text(0, 200_000)),
    ]
    rows += [(4, n % 7, "assistant", f"### {n % 50}") for n in range(300)]
    turns = make_turns_table(spark, rows)
    chats = format_chats(turns, segment_chars=20_000)
    assert_rows(audit_chats(chats), expected_digests(rows))

    segments = [
        text
        for _, text in collect_sorted_rows(
            chats.where("conv_id = 4").select("segment", "formatted")
        )
    ]
    assert len(segments) > 5
    assert (
        "".join(segments) == format_chats(turns.where("conv_id = 4")).first().formatted
    )
    assert_rows(audit_chats(format_chats(turns.limit(0))), [])


def test_formats_sample_conversations_and_embedded_delimiters(
    spark, small_dir, plan_log
):
    delimiter_rows = [
        (-7, n, role, r"\### Assistant: </turn> ok")
        for n, role in enumerate(["user", "assistant"])
    ]
    turns = read_table(spark, small_dir, "conversations").union(
        create_small_table(spark, delimiter_rows, SCHEMAS["conversations"])
    )
    assert_rows(audit_chats(format_chats(turns)), expected_digests(turns.collect()))
    assert_native_plan(plan_log)
