import hashlib
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starfit.llm import queries, queries_sql
from starfit.llm.decontamination import (
    WinnowingConfig,
    drop_contaminated,
    find_contamination,
)
from starfit.llm.tables import SCHEMAS, read_table
from starfit.llm.words import Minimisers, Words
from starfit.operators.lookup import BROADCAST_SETTING
from starfit.sources.tables import create_small_table
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, assert_rows, collect_sorted_rows, settings


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items):
    windows = {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, 1) if words else 0):
            windows.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    for doc_id, text, *_ in rows:
        words = split_words(text)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, windows)):
            for start in range(len(words) - length + 1):
                if matched_ids := windows.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        yield doc_id, len(words), sorted(hit_positions), sorted(
            map(str, item_ids - {None})
        )


def assert_matches_brute_force(actual, rows, items):
    actual = [
        (
            *row[:2],
            [position for span in row.hits for position in range(*span)],
            row.item_ids,
        )
        for row in actual.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_contamination(rows, items), key=repr
    )


word_lists = st.lists(st.sampled_from("abc"), max_size=15)


@given(
    word_lists,
    st.lists(st.sampled_from("abc"), min_size=10, max_size=10),
    word_lists,
    st.integers(1, 10),
)
def test_window_fingerprint_is_independent_of_context(
    before, window, after, gram_words
):
    words = Words.of(pa.array([" ".join(window), " ".join(before + window + after)]))
    minimisers = Minimisers.of(words, words.hashes(), 10, gram_words)
    standalone, *in_context = zip(minimisers.fingerprint, minimisers.position)
    assert (standalone[0], 10 + len(before) + standalone[1]) in in_context


@pytest.mark.parametrize("gram_words, broadcast_limit", [(7, 10**7), (2, 0)])
def test_small_vocabulary_overlaps_match_brute_force(
    spark, gram_words, broadcast_limit
):
    rng = random.Random(gram_words)

    def random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "É1"]) + rng.choice([" ", "_", ".\n"])
            for _ in range(n_words)
        )

    rows = [(n, random_text(rng.randrange(40))) for n in range(80)]
    items = [
        (n, random_text(n_words))
        for n, n_words in enumerate([6, 7, 8, 9, 10, 11, 25, 30, 9, 12, 14, 20])
    ]
    benchmark = create_small_table(spark, items, SCHEMAS["benchmark"])
    with settings(spark, {BROADCAST_SETTING: broadcast_limit}):
        actual = find_contamination(
            make_documents(spark, rows),
            benchmark,
            WinnowingConfig(gram_words=gram_words),
        )
        assert_matches_brute_force(actual, rows, items)


def test_handles_passage_shared_by_many_items_and_documents(spark):
    items = [
        (n, f"{generate_text('instruction', 40)} {generate_text(n, 12)}")
        for n in range(2000)
    ]
    rows = [
        (
            n,
            f"{generate_text((n, 'own'), 20)} {items[n][1] if n % 3 else generate_text(n, 12)}",
        )
        for n in range(90)
    ]
    actual = find_contamination(
        make_documents(spark, rows),
        create_small_table(spark, items, SCHEMAS["benchmark"]),
    )
    assert_matches_brute_force(actual, rows, items)


def test_handles_edge_cases(spark):
    rows = make_edge_case_documents()
    long_text_suffix = " ".join(rows[4][1].split()[-10:])
    items = [
        (1, None),
        (2, "?!"),
        (10, long_text_suffix),
        (9, long_text_suffix),
        (9, long_text_suffix),
        (None, generate_text("no id", 12)),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    benchmark = with_clashing_columns(
        create_small_table(spark, items, SCHEMAS["benchmark"])
    )
    assert_matches_brute_force(find_contamination(docs, benchmark), rows, items)
    assert_rows(
        drop_contaminated(docs, benchmark),
        collect_sorted_rows(docs.where("doc_id != 904")),
    )
    assert_matches_brute_force(find_contamination(docs, benchmark.limit(0)), rows, [])
    assert_rows(drop_contaminated(docs.limit(0), benchmark), [])


def test_sample_documents_match_sql_and_brute_force(spark, medium_dir, plan_log):
    actual = queries.benchmark_overlap(spark, medium_dir)
    assert_matches_sql(actual, queries_sql.BENCHMARK_OVERLAP, medium_dir)
    plan_log.assert_scalable()
    tables = [
        read_table(spark, medium_dir, name).collect()
        for name in ("documents", "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(hit_positions),
        )
        for doc_id, n_words, hit_positions, item_ids in brute_force_contamination(
            *tables
        )
    ]
    assert_rows(actual, expected)
