import random
from itertools import combinations

import numpy as np
import pytest

from starfit.llm import queries, queries_sql
from starfit.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    linking,
    find_near_duplicate_groups,
    signatures,
)
from starfit.llm.near_duplicates.components import (
    EDGE_SCHEMA,
    find_connected_components,
)
from starfit.llm.near_duplicates.prefixes import by_rare_shingles
from starfit.llm.near_duplicates.signatures import superminhash
from starfit.llm.tables import read_table
from starfit.sources.tables import create_small_table
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    deduplicate_by_id,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, assert_rows


def reference_connected_components(ids, edges):
    components = {n: {n} for n in ids}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {n: min(component) for n, component in components.items()}


def brute_force_near_duplicates(rows, shingle_words=5, percent=80):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[n : n + shingle_words])
            for n in range(max(len(words) - shingle_words + 1, 1))
            if words
        }

    shingles = {
        doc_id: get_shingles(text) for doc_id, text, *_ in rows if doc_id is not None
    }
    pairs = combinations([n for n in shingles if shingles[n]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    ]
    roots = reference_connected_components(shingles, edges)
    return [
        (n, len(get_shingles(text)), roots.get(n), roots.get(n) == n)
        for n, text, *_ in rows
    ]


def test_superminhash_is_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(0).integers(
        2**64, size=(600, 100), dtype=np.uint64
    )
    overlapping_sets = elements[:, :75], elements[:, 25:]
    first, second = (
        superminhash(sets.ravel(), 75 * np.arange(601), 160)
        for sets in overlapping_sets
    )
    estimates = (first == second).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 160


def test_early_termination_returns_minimum_over_all_elements_and_ranks(monkeypatch):
    elements = np.random.default_rng(1).integers(2**64, size=700, dtype=np.uint64)
    element_signatures = superminhash(elements, np.arange(701), 32)
    assert (np.sort(element_signatures >> 48, axis=1) == np.arange(32)).all()
    monkeypatch.setattr(signatures, "_ELEMENTS_PER_PASS", 250)
    set_signatures = superminhash(elements, np.array([0, 3, 3, 40, 700]), 32)
    assert (
        set_signatures[[0, 2, 3]] == np.minimum.reduceat(element_signatures, [0, 3, 40])
    ).all()


def test_connected_components_merges_long_chain_and_hubs_across_partitions(spark):
    chain = random.Random(0).sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, n) for n in range(200, 260)],
        *[(300, n) for n in range(300, 360)],
    ]
    roots = reference_connected_components({n for edge in edges for n in edge}, edges)
    random.Random(1).shuffle(edges)
    result = find_connected_components(
        create_small_table(spark, edges, EDGE_SCHEMA).repartition(16), links_per_task=60
    )
    assert_rows(result, [(n, root) for n, root in roots.items() if n != root])


@pytest.mark.parametrize(
    "blocks",
    [{}, {"block_documents": 7}, {"block_documents": 7, "max_stray_blocks": 0}],
)
def test_grouping_near_threshold_matches_brute_force(spark, blocks):
    rng = random.Random(2)
    texts = [generate_text("base", 100).split()]
    for n in range(90):
        variant = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 2, 3, 3])):
            variant[rng.randrange(100)] = f"new{n}"
        texts.append(variant)
    rows = [
        (n, " ".join(words))
        for n, words in zip(rng.sample(range(500), len(texts)), texts)
    ]
    expected = brute_force_near_duplicates(rows)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 60
    assert_rows(
        find_near_duplicate_groups(
            make_documents(spark, rows), SimilarityConfig(**blocks)
        ),
        expected,
    )


def test_large_group_with_one_outlier_scales_linearly(spark, monkeypatch):
    def spy_stray_tiles(members, original=linking._stray_tiles):
        replication_factors.append(original(members).count() / members.count())
        return original(members)

    replication_factors = []
    monkeypatch.setattr(linking, "_stray_tiles", spy_stray_tiles)
    rows = [
        (0, generate_text("base", 78)),
        *[(n, f"{generate_text('base', 100)} {n}") for n in range(1, 4000)],
    ]
    result = find_near_duplicate_groups(make_documents(spark, rows))
    assert_rows(result.groupBy("component_id").count(), [(0, 1), (1, 3999)])
    assert replication_factors and max(replication_factors) < 1.1


def test_prefix_filter_prunes_documents_sharing_only_boilerplate(spark):
    rows = [
        (n, f"{generate_text('boilerplate', 104)} {generate_text(n, 18)} {n}")
        for n in range(300)
    ]
    texts = create_small_table(
        spark, [*rows, (300, rows[7][1] + " too")], "id bigint, text string"
    )
    assert_rows(
        by_rare_shingles(texts.select("id"), texts, 5, 80).select("id"), [(7,), (300,)]
    )


@pytest.fixture
def text_copies(monkeypatch):
    """Record the number of text copies that each verification step sends to its tiles."""

    def spy_links(linker, tiles, original=linking.SimilarityLinker._links):
        if linker.bulk == "text":
            copy_counts.append(tiles.count())
        return original(linker, tiles)

    copy_counts = []
    monkeypatch.setattr(linking.SimilarityLinker, "_links", spy_links)
    return copy_counts


@pytest.mark.parametrize("n_pages", [3000, 6000])
def test_grouping_pages_with_their_template_scales_linearly(
    spark, text_copies, n_pages
):
    template = generate_text("template", 104)
    rows = [
        (n_pages, template),
        *[(n, f"{template} {n} {generate_text(n, 17)}") for n in range(n_pages)],
    ]
    assert_rows(
        find_near_duplicate_groups(make_documents(spark, rows))
        .groupBy("component_id")
        .count(),
        [(0, n_pages + 1)],
    )
    assert sum(text_copies) < 1.2 * n_pages


def test_pages_are_compared_only_with_template_despite_shorter_outlier(
    spark, text_copies
):
    rows = [(0, generate_text("template", 80)), (1, generate_text("template", 104))]
    rows += [(n, f"{rows[1][1]} {n} {generate_text(n, 17)}") for n in range(2, 3000)]
    result = find_near_duplicate_groups(
        make_documents(spark, rows), SimilarityConfig(block_documents=32)
    )
    assert_rows(result.groupBy("component_id").count(), [(0, 1), (1, 2999)])
    assert sum(text_copies) < 6 * len(rows)


def test_grouping_documents_of_varying_length_matches_brute_force(spark):
    rng = random.Random(3)
    parts = [generate_text(("part", n), 9) for n in range(12)]
    pages = [
        [
            generate_text("template", 80),
            *rng.sample(parts, 2),
            generate_text(n, rng.randrange(14)),
        ]
        for n in range(150)
    ]
    rows = list(enumerate(map(" ".join, pages)))
    expected = brute_force_near_duplicates(rows)
    assert 30 < sum(is_kept for *_, is_kept in expected) < 130
    config = SimilarityConfig(block_documents=3, max_stray_blocks=0)
    assert_rows(
        find_near_duplicate_groups(make_documents(spark, rows), config), expected
    )


def test_lsh_band_size_is_derived_from_threshold(spark):
    assert [
        SimilarityConfig(percent=percent).rows_per_band for percent in (50, 80, 100)
    ] == [2, 5, 160]
    with pytest.raises(ValueError, match="cannot find"):
        SimilarityConfig(percent=5)
    rows = [
        (n, f"{generate_text(n // 2, 54)} {generate_text((n, 'own'), 25)}")
        for n in range(120)
    ]
    expected = brute_force_near_duplicates(rows, percent=50)
    assert sum(is_kept for *_, is_kept in expected) == 60
    assert_rows(
        find_near_duplicate_groups(
            make_documents(spark, rows), SimilarityConfig(percent=50)
        ),
        expected,
    )


def test_handles_edge_case_rows_and_exact_threshold(spark):
    rows = [
        (1, generate_text("exact", 104)),
        (2, generate_text("exact", 84)),
        (3, generate_text("under", 104)),
        (4, generate_text("under", 83)),
    ]
    rows += [
        (5, "Two words"),
        (6, "two\n\nWORDS "),
        (7, "É"),
        (8, "é"),
        (9, ""),
        *make_edge_case_documents(),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    expected = brute_force_near_duplicates(deduplicate_by_id(rows))
    assert sorted(doc_id for doc_id, *_, is_kept in expected if not is_kept) == [2, 6]
    assert_rows(find_near_duplicate_groups(docs), expected)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [row[:2] for row in deduplicate_by_id(rows) if row[0] not in (2, 6)],
    )
    assert_rows(drop_near_duplicates(docs.limit(0)), [])


def test_sample_documents_match_reference_sql(spark, medium_dir, plan_log):
    assert_matches_sql(
        queries.near_duplicates(spark, medium_dir),
        queries_sql.NEAR_DUPLICATE_GROUPS,
        medium_dir,
    )
    plan_log.assert_scalable()


def test_sample_documents_match_brute_force(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").collect()
    assert_rows(
        queries.near_duplicates(spark, small_dir),
        brute_force_near_duplicates(rows, shingle_words=4),
    )
