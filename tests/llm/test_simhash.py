import re

import numpy as np
import pytest
import xxhash

from starfit.llm import queries
from starfit.llm.simhash import (
    drop_simhash_duplicates,
    group_fingerprints,
    match_known_fingerprints,
    shards,
    find_simhash_groups,
)
from starfit.llm.simhash.shards import HammingSearch
from starfit.llm.simhash.vantage import HammingMetric, find_close_pairs
from starfit.llm.tables import read_table
from starfit.sources.tables import create_small_table
from tests.llm.support import (
    CLASHING_NAMES,
    make_documents,
    make_edge_case_documents,
    deduplicate_by_id,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, fail_first_attempt


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        2**bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & 2**bit) > len(hashes)
    )


def build_adjacency_matrix(fingerprints, max_distance=3):
    fingerprints = np.asarray(fingerprints).view(np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def reference_connected_components(ids, fingerprints, max_distance=3):
    src, dst = np.nonzero(build_adjacency_matrix(fingerprints, max_distance))
    roots = np.array(ids)
    while (roots[src] > roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    return roots.tolist()


def brute_force_simhash_groups(rows):
    ids, fingerprints = zip(
        *[
            (doc_id, reference_fingerprint(text))
            for doc_id, text, *_ in rows
            if doc_id is not None
        ]
    )
    groups = zip(
        ids,
        fingerprints,
        reference_connected_components(ids, np.array(fingerprints, np.uint64)),
    )
    groups = [
        *groups,
        *[
            (None, reference_fingerprint(text), None)
            for doc_id, text, *_ in rows
            if doc_id is None
        ],
    ]
    return [
        (doc_id, f"{fingerprint:016x}", root, doc_id == root)
        for doc_id, fingerprint, root in groups
    ]


def make_adversarial_fingerprints():
    """Generate chains that split if any edge is missed, a cluster with identical low 32 bits, and a dense Hamming ball."""
    rng = np.random.default_rng(0)
    chains = [rng.integers(-(2**63), 2**63, 600)]
    for n_bits in (3, 3, 4, 2, 5):
        flipped_bits = rng.random((600, 64)).argsort()[:, :n_bits]
        chains.append(chains[-1] ^ np.bitwise_or.reduce(1 << flipped_bits, axis=1))
    same_low_bits = rng.integers(0, 2**22, 600) << 32
    hamming_ball = chains[0][0] ^ (np.arange(512) << 28)
    return rng.permutation(
        np.unique(np.concatenate([*chains, same_low_bits, hamming_ball]))
    )


def test_edge_case_documents_match_brute_force(spark, plan_log):
    text = generate_text("shared", 900)
    rows = [(n, f"{text} {generate_text(n, n % 12)}") for n in range(60)] + [
        (n, "one  TWO") for n in range(100, 400)
    ]
    rows += [
        (60, "One\ttwo\n"),
        (61, "one"),
        (62, "a b c d"),
        (63, "a\x1cb\x0bc\x0cd \x85e"),
        *make_edge_case_documents(),
    ]
    docs = with_clashing_columns(fail_first_attempt(make_documents(spark, rows)))
    expected = brute_force_simhash_groups(deduplicate_by_id(rows))
    result = find_simhash_groups(docs)
    assert_rows(
        result.selectExpr(
            "doc_id", "printf('%016x', fingerprint)", "component_id", "kept"
        ),
        expected,
    )
    plan_log.assert_scalable()

    deduplicated = drop_simhash_duplicates(docs)
    assert deduplicated.columns[5:] == CLASHING_NAMES
    assert_rows(deduplicated.select("doc_id"), [row[:1] for row in expected if row[3]])


@pytest.mark.parametrize(
    "rows, expected",
    [([], []), ([(2, None), (1, " ")], [(1, 0, 1, True), (2, 0, 1, False)])],
)
def test_handles_empty_input_and_blank_texts(spark, rows, expected):
    assert_rows(find_simhash_groups(make_documents(spark, rows)), expected)


def test_sample_documents_match_brute_force(spark, medium_dir, plan_log):
    expected = brute_force_simhash_groups(
        read_table(spark, medium_dir, "documents").collect()
    )
    assert_rows(queries.close_fingerprints(spark, medium_dir), expected)
    assert not [
        shuffled_columns
        for shuffled_columns in plan_log.shuffles()
        if "text" in shuffled_columns
    ]


def test_vantage_point_tree_finds_all_close_pairs():
    fingerprints = make_adversarial_fingerprints()
    is_resident = np.arange(len(fingerprints)) % 3 > 0
    pairs = np.hstack(
        list(find_close_pairs(fingerprints, is_resident, [HammingMetric(0, 64, 3)], 3))
    )
    expected = np.argwhere(
        np.triu(build_adjacency_matrix(fingerprints), 1)
        & (is_resident | is_resident[:, None])
    )
    assert np.array_equal(np.unique(np.sort(pairs.T), axis=0), expected)


@pytest.mark.parametrize(
    "search",
    [HammingSearch(3, 2, 150), HammingSearch(3, 1, 700), HammingSearch(4, 3, 700)],
)
def test_grouping_preserves_edges_across_shards(spark, monkeypatch, search):
    monkeypatch.setattr(shards, "_LEVELS_PER_PASS", 4)
    monkeypatch.setattr(shards, "_SAMPLED_RESIDENTS", 400)
    monkeypatch.setattr(shards, "LINKS_PER_TASK", 500)
    fingerprints = make_adversarial_fingerprints()
    fingerprints_df = create_small_table(
        spark, enumerate(fingerprints.tolist()), "doc_id bigint, fingerprint bigint"
    )
    expected = reference_connected_components(
        range(len(fingerprints)), fingerprints, search.max_distance
    )
    assert_rows(
        group_fingerprints(fingerprints_df, search).select("doc_id", "component_id"),
        enumerate(expected),
    )


def test_fingerprints_are_replicated_to_few_shards(spark):
    assignments = HammingSearch().seats(
        spark.range(50_000).selectExpr("id", "xxhash64(id) AS fingerprint"), 1000
    )
    counts = assignments.groupBy("tree", "shard", "n_residents").count().toPandas()
    assert (
        len(counts) >= 100
        and counts.n_residents.max() <= 1000
        and counts.n_residents.sum() == 2 * 50_000
    )
    assert counts["count"].sum() < 6 * 50_000


def brute_force_nearest_match(known, fingerprint):
    distance, match_id = min(
        (((fingerprint ^ candidate) % 2**64).bit_count(), doc_id)
        for doc_id, candidate in known
    )
    return (match_id, distance) if distance <= 3 else (None, None)


def test_nearest_match_across_shards_agrees_with_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shards, "_LEVELS_PER_PASS", 4)
    fingerprints = make_adversarial_fingerprints().tolist()
    known = list(enumerate(fingerprints[:1500]))
    query_fingerprints = fingerprints[1400:]
    known_df_and_count = create_small_table(
        spark, known, "id bigint, fingerprint bigint"
    ), len(known)
    result = HammingSearch(max_shard_size=200).nearest(
        *known_df_and_count,
        create_small_table(spark, zip(query_fingerprints * 2), "fingerprint bigint"),
    )
    expected = [
        (fingerprint, *brute_force_nearest_match(known, fingerprint))
        for fingerprint in query_fingerprints
    ]
    assert {distance for *_, distance in expected} == {0, 1, 2, 3, None}
    assert_rows(
        result.select("fingerprint", "match_id", "distance"),
        [row for row in expected if row[1] is not None],
    )


def test_matches_new_crawl_against_stored_fingerprints(spark, plan_log):
    text = generate_text("shared", 900)
    known = [
        (n, reference_fingerprint(f"{text} {generate_text(n, n % 5)}"))
        for n in range(20)
    ] + [(20, 0)]
    stored = [
        (n, (fingerprint + 2**63) % 2**64 - 2**63) for n, fingerprint in known
    ] + [(None, 0), (-1, None)]
    stored = create_small_table(spark, stored, "doc_id int, fingerprint bigint")
    rows = [
        (n, f"{generate_text(n, n % 40)} {text}") for n in range(100, 160)
    ] + make_edge_case_documents()
    docs = with_clashing_columns(fail_first_attempt(make_documents(spark, rows)))

    expected = [
        (doc_id, *brute_force_nearest_match(known, reference_fingerprint(text)))
        for doc_id, text, *_ in rows
    ]
    assert_rows(match_known_fingerprints(docs, stored).drop("fingerprint"), expected)
    plan_log.assert_scalable()
    assert_rows(
        match_known_fingerprints(docs, stored.limit(0)).drop("fingerprint"),
        [(row[0], None, None) for row in rows],
    )
    assert_rows(match_known_fingerprints(docs.limit(0), stored), [])
