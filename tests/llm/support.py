"""Test helpers for generating synthetic text and edge-case documents."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starfit.llm.tables import SCHEMAS
from starfit.sources.tables import create_small_table
from tests.plan_log import PlanLog

SYLLABLES = {
    "en": "th he in er an re on at ing tion wh ly".split(),
    "de": "sch ei ung keit ü ö ß pf ver ge ach tz".split(),
    "el": "κα το ος ει μα ση ρο πο λα νη".split(),
}

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = "row id key root group count size position identity ticket place whole _salt _group _range a.b".split()


def generate_text(seed: object, n_words: int, lang: str = "en") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame, padding any omitted columns after `text` with nulls."""
    return create_small_table(
        spark, [(*row, *[None] * (5 - len(row))) for row in rows], SCHEMAS["documents"]
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("theirs").alias(name) for name in CLASHING_NAMES])


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls, blank and non-alphabetic texts, a text exceeding a task's chunk size, and duplicate rows and IDs."""
    return [
        (900, None, None, None),
        (901, "", "en", "web"),
        (902, " \t\r\n", "en", None),
        (903, "12 -- 34 ?!", "de", "web"),
        (904, generate_text("long", 170_000), "en", "books"),
        (905, "😀 \x00 a\u00a0b\u2003c É", None, "😀"),
        *[(906, generate_text("thrice", 70), "en", "web")] * 3,
        (907, "a " + generate_text("one", 60), "en", "web"),
        (907, "b " + generate_text("other", 60), "en", "web"),
        *[(None, generate_text("no id", 65), "en", "web")] * 2,
        (-(2**63), generate_text("least", 9, "de"), "de", "web"),
        (2**63 - 1, generate_text("greatest", 9, "de"), "de", "web"),
    ]


def deduplicate_by_id(rows: Iterable[Sequence]) -> list[Sequence]:
    rows = sorted(rows, key=lambda row: row[1] or "", reverse=True)
    return [
        *{row[0]: row for row in rows if row[0] is not None}.values(),
        *(row for row in rows if row[0] is None),
    ]


def assert_native_plan(plan_log: PlanLog) -> None:
    """Assert that the executed plans contain no Python UDFs or cross joins."""
    plans = plan_log.plans()
    forbidden_nodes = (
        "EvalPython",
        "InArrow",
        "InPandas",
        "CartesianProduct",
        "NestedLoopJoin",
    )
    assert plans and not [
        node for node in forbidden_nodes for plan in plans if node in plan
    ]
