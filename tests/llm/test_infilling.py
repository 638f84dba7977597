import re
from hashlib import sha256

import pytest

from starfit.llm import queries, queries_sql
from starfit.llm.infilling import (
    CHARACTER_PATTERN,
    LINE_PATTERN,
    PARTS,
    WORD_PATTERN,
    InfillingConfig,
    Sentinels,
)
from tests.llm.support import (
    CLASHING_NAMES,
    assert_native_plan,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, assert_rows

# Synthetic texts with alternative line breaks, partial sentinels and regex metacharacters.
EDGE_CASE_TEXTS = [
    "\n",
    "\n\n\n",
    "a\r\nb\rc d\x85e\n",
    "😀\n😀😀\n𝔘",
    "<\nP>\n<M\n>S><",
    "$1\\\n$0{2}\n(",
    "a\n<M>\nb",
]


def expected_infilling_row(doc_id, text, infilling):
    text, digest = (
        text or "",
        sha256(
            f"{infilling.seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest(),
    )
    *split_draws, infill_draw, spm_draw = (
        int(digest[offset : offset + 8], 16) for offset in (0, 8, 16, 24)
    )
    units = re.findall(infilling.unit, text, re.ASCII)
    sentinels = infilling.sentinels
    if (
        not text
        or infill_draw % 100 >= infilling.percent
        or any(sentinel in text for sentinel in sentinels)
    ):
        return doc_id, len(units), "plain", text, None, None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in split_draws)
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    context = [sentinels.prefix + prefix, sentinels.suffix + suffix]
    form = "spm" if spm_draw % 100 < infilling.spm_percent else "psm"
    example = (
        "".join(context if form == "psm" else context[::-1]) + sentinels.middle + middle
    )
    return doc_id, len(units), form, example, prefix, middle, suffix, text


@pytest.mark.parametrize(
    "infilling",
    [
        InfillingConfig(),
        InfillingConfig(WORD_PATTERN, percent=60, spm_percent=20, seed=1),
        InfillingConfig(
            CHARACTER_PATTERN, sentinels=Sentinels("[$1|pre]", "2\\mid]", "«suf»")
        ),
    ],
)
def test_examples_match_reference_and_round_trip(spark, plan_log, infilling):
    rows = [*make_edge_case_documents(), *enumerate(EDGE_CASE_TEXTS * 20)]
    rows += [(1000 + n, generate_text(n, n).replace("e ", "e\n")) for n in range(100)]
    rows += [(2000 + n, "x\n" * 300_000) for n in range(3)]
    examples = infilling.rearrange(make_documents(spark, rows))
    actual = examples.select(
        "doc_id",
        "n_units",
        "form",
        "text",
        *map(infilling.part, PARTS),
        infilling.restored(),
    )
    expected = [expected_infilling_row(*row[:2], infilling) for row in rows]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert_rows(actual, expected)
    assert_native_plan(plan_log)


@pytest.mark.parametrize(
    "unit, max_units",
    [(LINE_PATTERN, 3), (WORD_PATTERN, 50_000), (CHARACTER_PATTERN, 1000)],
)
def test_chunks_are_independent_examples_that_cover_the_text(
    spark, plan_log, unit, max_units
):
    infilling, expected = InfillingConfig(unit), []
    rows = [
        *make_edge_case_documents(),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "a\n" * 3000 + "<P>\n" + "b\n" * 2999),
    ]
    for doc_id, text, *_ in rows:
        units = re.findall(unit, text or "", re.ASCII)
        for chunk_index, start in enumerate(range(0, len(units) or 1, max_units)):
            key = f"{'' if doc_id is None else doc_id}:{chunk_index}"
            chunk_text = "".join(units[start : start + max_units])
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    *expected_infilling_row(key, chunk_text, infilling)[1:4],
                    chunk_text,
                    "theirs",
                )
            )
    docs = with_clashing_columns(make_documents(spark, rows)).selectExpr(
        "*", "'theirs' AS piece"
    )
    chunks = infilling.rearrange_in_pieces(docs, max_units)
    assert_rows(
        chunks.select(
            "doc_id", "piece", "n_units", "form", "text", infilling.restored(), "`a.b`"
        ),
        expected,
    )
    assert_rows(infilling.rearrange_in_pieces(make_documents(spark, []), max_units), [])
    assert_native_plan(plan_log)


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    docs = with_clashing_columns(
        make_documents(spark, [(1, "a\nb\n", "en")])
    ).selectExpr("*", "1 AS Form", "2 AS digest")
    (row,) = InfillingConfig().rearrange(docs).collect()
    assert [row[name] for name in CLASHING_NAMES] == ["theirs"] * len(CLASHING_NAMES)
    assert (row.lang, row.digest, row.n_units, "Form" in row) == ("en", 2, 2, False)
    assert_rows(InfillingConfig().rearrange(make_documents(spark, [])), [])


@pytest.mark.parametrize(
    "marks",
    [
        ("<P>", "<P>", "<S>"),
        ("", "<M>", "<S>"),
        ("##", "<M>", "<S>"),
        ("<a", "a>", "S"),
    ],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(sentinels=Sentinels(*marks))


def test_sample_documents_match_sql_without_shuffle(spark, medium_dir, plan_log):
    assert_matches_sql(
        queries.infilling_examples(spark, medium_dir),
        queries_sql.INFILLING_EXAMPLES,
        medium_dir,
    )
    (plan,) = plan_log.plans()
    assert "Exchange" not in plan
    assert plan.count("regexp_replace(") == plan.count("regexp_extract_all(") == 1
