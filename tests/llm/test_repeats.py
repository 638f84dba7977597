import random
import re
from collections import defaultdict

import pytest

from starfit.llm import queries
from starfit.llm.repeats import SuffixSamplingConfig, remove_repeated_spans
from starfit.llm.tables import read_table
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    deduplicate_by_id,
    generate_text,
    with_clashing_columns,
)
from tests.support import settings


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_matches_brute_force(result, rows, min_words):
    """Compare the result with a brute-force search for `min_words`-word windows that occur more than once."""
    occurrences = defaultdict(list)
    repeated = defaultdict(set)
    removed = defaultdict(set)
    words_by_id = {
        doc_id: split_words(text) for doc_id, text, *_ in rows if doc_id is not None
    }
    for doc_id, words in sorted(words_by_id.items()):
        for start in range(len(words) - min_words + 1):
            occurrences[" ".join(words[start : start + min_words])].append(
                (doc_id, start)
            )
    for locations in (
        locations for locations in occurrences.values() if len(locations) > 1
    ):
        for positions_by_id, window_starts in (
            (repeated, locations),
            (removed, locations[1:]),
        ):
            for doc_id, start in window_starts:
                positions_by_id[doc_id].update(range(start, start + min_words))

    assert repeated and len(result) == len(rows)
    for row in (row for row in result if row.doc_id is not None):
        for spans, expected in ((row.repeats, repeated), (row.cuts, removed)):
            assert [position for span in spans for position in range(*span)] == sorted(
                expected[row.doc_id]
            )
        assert split_words(row.text) == [
            word
            for n, word in enumerate(words_by_id[row.doc_id])
            if n not in removed[row.doc_id]
        ]


@pytest.mark.parametrize(
    "sampling",
    [
        SuffixSamplingConfig(12, 3),
        SuffixSamplingConfig(12, 2, 5),
        SuffixSamplingConfig(11, 20, 2),
    ],
)
def test_two_word_vocabulary_matches_brute_force(spark, sampling):
    rng = random.Random(sampling.gram_words)
    rows = [
        (n, " ".join(rng.choices(["a", "é"], k=rng.randrange(90)))) for n in range(40)
    ] + [(-1, "a " * 40)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert_matches_brute_force(
            remove_repeated_spans(make_documents(spark, rows), sampling).collect(),
            rows,
            sampling.min_words,
        )


def test_enforces_fifty_word_minimum_and_handles_edge_case_rows(spark):
    at_threshold = generate_text("fifty", 50)
    below_threshold = generate_text("fewer", 49)
    rows = [
        (1, f"one {at_threshold} two {below_threshold} three"),
        (2, f"é\n{at_threshold.replace(' ', '\t ')}\nfive {below_threshold}"),
        (3, at_threshold),
    ]
    docs = with_clashing_columns(
        make_documents(spark, rows + make_edge_case_documents())
    )
    result = remove_repeated_spans(docs)
    assert result.columns == [*docs.columns, "repeats", "cuts"]
    result = result.collect()
    assert_matches_brute_force(
        result, deduplicate_by_id(rows + make_edge_case_documents()), 50
    )
    original_texts = {
        doc_id: text
        for doc_id, text, *_ in deduplicate_by_id(rows + make_edge_case_documents())
    }
    assert {row.doc_id: row.text for row in result} == original_texts | {
        2: f"é\nfive {below_threshold}",
        3: "",
    }
    assert remove_repeated_spans(docs.limit(0)).collect() == []


def test_sample_documents_match_brute_force(spark, small_dir, plan_log):
    rows = read_table(spark, small_dir, "documents").collect()
    assert_matches_brute_force(
        queries.repeated_passages(spark, small_dir).collect(), rows, 50
    )
    plan_log.assert_scalable()
