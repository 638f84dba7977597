import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PySparkException

from starfit.llm import queries
from starfit.llm.mixing import Curriculum, mix, plan_mix
from starfit.llm.tables import read_table
from starfit.sources.tables import create_small_table
from tests.llm.support import (
    assert_native_plan,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, settings


def count_words(text):
    return len((text or "").encode().split())


def reference_source_targets(rows):
    sources = sorted(
        {row[3] for row in rows}, key=lambda source: (source is None, source or "")
    )
    sizes = {
        source: sum(count_words(row[1]) for row in rows if row[3] == source)
        for source in sources
    }
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sources)}
    targets = {}
    while True:
        rate = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if rate * weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return sizes, targets | {
                source: rate * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_valid_plan(plan, rows):
    assert sorted(((row.doc_id, row.size) for row in plan), key=repr) == sorted(
        ((row[0], count_words(row[1])) for row in rows), key=repr
    )
    sizes, targets = reference_source_targets(rows)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.size * len(row.positions) for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert max(len(row.positions) for row in plan) == 2
    stream = sorted((position, row.size) for row in plan for position in row.positions)
    assert [position for position, _ in stream] == list(
        accumulate((size for _, size in stream[:-1]), initial=0)
    )


def test_plan_is_valid_for_sample_documents(spark, medium_dir, plan_log):
    plan = queries.source_mix(spark, medium_dir).collect()
    assert_native_plan(plan_log)
    assert all(row.taken == row.size * len(row.positions) for row in plan)
    assert_valid_plan(plan, read_table(spark, medium_dir, "documents").collect())


def test_edge_case_rows_follow_planned_order_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            generate_text(n, rng.randrange(40)),
            None,
            rng.choice(["web", "Z", "\uff5e", None]),
        )
        for n in range(150)
    ]
    rows += [
        *make_edge_case_documents(),
        *[(7, "the same row", None, "web")] * 80,
        (8, "", None, "empty"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    plan = plan_mix(docs).collect()
    assert_valid_plan(plan, rows)

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        mixed = mix(docs.repartition(5))
        assert mixed.columns == docs.columns
        order = [(row.doc_id, count_words(row.text)) for row in mixed.collect()]
    assert order == [
        row[1:]
        for row in sorted(
            (position, row.doc_id, row.size)
            for row in plan
            for position in row.positions
        )
    ]
    assert_rows(mix(docs.limit(0)), [])


def test_source_counts_follow_curriculum_schedules_throughout_training(spark):
    source_schedules = {
        "rising": [0.0, 2.0],
        "paused": [3.0, 0.0, 0.0, 3.0],
        "flat": [1.0],
        "off": [0.0, 0.0],
    }
    rows = [
        (n, "word", None, source)
        for source in [*source_schedules, "unlisted"]
        for n in range(500)
    ]
    schedules_df = create_small_table(
        spark, source_schedules.items(), "source string, schedule array<double>"
    )
    plan = plan_mix(
        make_documents(spark, rows), Curriculum(schedules_df, budget=0.9)
    ).collect()
    stream = [
        source
        for _, source in sorted(
            (position, row.source) for row in plan for position in row.positions
        )
    ]

    progress = (np.arange(6000) + 0.5) / 6000
    weights = {
        source: np.interp(
            progress,
            np.linspace(0, 1, len(source_schedules[source])),
            source_schedules[source],
        )
        for source in source_schedules
    }
    for end_step in range(600, 6001, 600):
        expected_counts = {
            source: 750 * weight[:end_step].sum() / 6000
            for source, weight in weights.items()
        }
        prefix = stream[: round(sum(expected_counts.values()))]
        assert {
            source: prefix.count(source) for source in expected_counts
        } == pytest.approx(expected_counts, abs=2)
    assert len(stream) == 2250


def test_rejects_negative_weight(spark):
    with pytest.raises(PySparkException, match="not negative"):
        plan_mix(make_documents(spark, [(1, "word")]), Curriculum([[1, -1]]))
