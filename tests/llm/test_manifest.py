import json
from collections import Counter
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.sql.functions import expr, to_json

from starfit.llm import queries
from starfit.llm.manifest import (
    ManifestLayout,
    build_manifest,
    compute_root_from_proof,
    read_manifest,
)
from starfit.llm.manifest.forest import MerkleForest
from starfit.llm.tables import read_table
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, fail_first_attempt


def hash_parts(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = [row[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return hash_parts(
        "-" if value is None else f"{len(str(value).encode())}:{value}"
        for value in values
    )


def build_reference_merkle_tree(nodes, arity):
    """Return the Merkle root and each leaf's proof, as the left and right siblings at every level."""
    paths, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, path in enumerate(paths):
            node_index = leaf_index // span
            group_start = node_index - node_index % arity
            path.append(
                (
                    "".join(nodes[group_start:node_index]),
                    "".join(nodes[node_index + 1 : group_start + arity]),
                )
            )
        nodes, span = [
            hash_parts(nodes[offset : offset + arity])
            for offset in range(0, len(nodes), arity)
        ], span * arity
    return nodes[0], paths


def brute_force_manifest(rows, arity=8):
    """Return `(doc_id, leaf, subroot, root, witness)` for every row."""
    langs = sorted(
        {row.lang for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    partitions = [
        sorted(
            (r.doc_id is not None, r.doc_id, leaf_of(r)) for r in rows if r.lang == lang
        )
        for lang in langs
    ]
    trees = [
        build_reference_merkle_tree([leaf for *_, leaf in partition], arity)
        for partition in partitions
    ]
    root, upper_paths = build_reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return [
        (doc_id, leaf, subroot, root, path + upper_path)
        for partition, (subroot, paths), upper_path in zip(
            partitions, trees, upper_paths
        )
        for (_, doc_id, leaf), path in zip(partition, paths)
    ]


def brute_force_audit(rows, copied_rows):
    copied_leaves = {row["doc_id"]: leaf_of(row) for row in copied_rows}
    for doc_id, leaf, subroot, root, witness in brute_force_manifest(rows):
        node = copied_leaves[doc_id]
        for before, after in witness:
            node = hash_parts([before, node, after])
        yield doc_id, leaf, subroot, root, hash_parts(
            map("".join, witness)
        ), node, node == root


def assert_matches_brute_force(docs, forest):
    actual = build_manifest(docs, ManifestLayout(forest=forest)).witnesses()
    steps = expr("transform(witness, step -> array(step.before, step.after))")
    actual = actual.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        to_json(steps),
        compute_root_from_proof(actual.leaf, actual.witness),
    )
    expected = brute_force_manifest(docs.collect(), forest.arity)
    assert_rows(
        actual,
        [
            (*row, json.dumps(witness, separators=",:"), row[3])
            for *row, witness in expected
        ],
    )


@pytest.mark.parametrize(
    "forest", [MerkleForest(), MerkleForest(8, 1), MerkleForest(3, 2)], ids=str
)
def test_boundary_partition_sizes_match_brute_force_across_tiers(
    spark, plan_log, forest
):
    sizes = [1, 2, 3, 7, 8, 9, 10, 63, 64, 65, 81, 82, 513]
    rows = [
        (1000 * size - n, generate_text(n, 3), f"l{size}", "web", n)
        for size in sizes
        for n in range(size)
    ]
    rows += [(-n, "x", lang) for n, lang in enumerate(["", "Z", "é", "～", "😀"], 1)]
    assert_matches_brute_force(
        with_clashing_columns(
            make_documents(spark, rows + make_edge_case_documents())
        ).repartition(5),
        forest,
    )
    plan_log.assert_scalable()


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark):
    assert_matches_brute_force(make_documents(spark, [(1, None)]), MerkleForest())
    empty_manifest = build_manifest(make_documents(spark, []))
    assert empty_manifest.root is None
    assert_rows(empty_manifest.witnesses(), [])
    assert_rows(
        empty_manifest.verify(make_documents(spark, [(1, "a")])).select(
            "doc_id", "status"
        ),
        [(1, "unlisted")],
    )


def test_stored_manifest_detects_altered_removed_and_added_rows(
    spark, folder, plan_log
):
    unchanged = (
        [(n, generate_text(n, 5), "en") for n in range(10, 90)]
        + [(7, "thrice")] * 3
        + [(None, "no id")]
    )
    original = [
        (1, "text", "en"),
        (2, None, "en"),
        (3, "moved", "en"),
        (4, "gone", "de"),
        (5, "ab", "en", "c"),
    ]
    modified = [
        (1, "Text", "en"),
        (2, "", "en"),
        (3, "moved", "de"),
        (5, "b", "en", "ca"),
        (6, "new"),
        (7, "thrice"),
    ]
    manifest = build_manifest(
        fail_first_attempt(make_documents(spark, unchanged + original)),
        ManifestLayout(forest=MerkleForest(4, 2)),
    )
    assert (
        manifest.write(folder).facts["root"]
        == brute_force_manifest(
            make_documents(spark, unchanged + original).collect(), 4
        )[0][3]
    )

    plan_log.plans()
    actual = (
        read_manifest(spark, folder)
        .verify(make_documents(spark, modified + unchanged))
        .select("doc_id", "status", "verified")
    )
    changes = [(n, "altered") for n in (1, 2, 3, 5)] + [
        (4, "missing"),
        (6, "unlisted"),
        (7, "unlisted"),
    ]
    assert_rows(
        actual,
        [(*change, False) for change in changes]
        + [(row[0], "intact", True) for row in unchanged],
    )
    assert not [
        columns
        for columns in plan_log.shuffles()
        if "text" in columns or {"doc_id", "witness"} <= columns
    ]


def test_extended_manifest_matches_rebuild_and_proves_append_only(
    spark, folder, plan_log
):
    sizes_by_lang = {
        None: (1, 5),
        "a": (9, 10),
        "b": (10, 90),
        "c": (0, 4),
        "d": (7, 7),
        "e": (28, 29),
    }
    base_docs = make_documents(
        spark,
        [
            (n, generate_text(n, 3), lang)
            for lang, (old_size, _) in sizes_by_lang.items()
            for n in range(old_size)
        ],
    )
    new_docs = make_documents(
        spark,
        [
            (n, None, lang)
            for lang, sizes in sizes_by_lang.items()
            for n in range(*sizes)
        ],
    )
    build_manifest(base_docs, ManifestLayout(forest=MerkleForest(3, 2))).write(folder)
    base = read_manifest(spark, folder)

    extended = base.extended(with_clashing_columns(new_docs))
    expected = brute_force_manifest(base_docs.union(new_docs).collect(), 3)
    assert_rows(
        extended.witnesses().select("doc_id", "leaf", "subroot", "root"),
        [row[:4] for row in expected],
    )
    assert extended.root_at(base.sizes()) == base.root != extended.root
    assert base.root_at(extended.sizes()) is None
    assert base.root_at(base.sizes().limit(0)) is None
    plan_log.assert_scalable()

    out_of_order = base.extended(
        make_documents(spark, [(4, "a second row with an early id", "b")])
    )
    assert out_of_order.root_at(base.sizes()) not in (base.root, None)


def test_proves_subset_with_duplicates_from_its_own_blocks(spark, plan_log):
    rows = [
        (n, generate_text(n, 4), ["en", "de", None][n % 3]) for n in range(200)
    ] + make_edge_case_documents()
    manifest = build_manifest(
        make_documents(spark, rows), ManifestLayout(forest=MerkleForest(3, 2))
    )
    subset = make_documents(
        spark,
        [
            rows[5],
            *[rows[150]] * 40,
            *make_edge_case_documents(),
            (7, "not as committed", "de"),
        ],
    )
    reference_manifest = brute_force_manifest(make_documents(spark, rows).collect(), 3)
    witnesses = {leaf: witness for _, leaf, *_, witness in reversed(reference_manifest)}
    leaf_counts = Counter(map(leaf_of, subset.collect()))

    proofs = manifest.prove(with_clashing_columns(subset)).collect()
    assert (
        len(proofs) == len(leaf_counts)
        and {row.leaf: row.n_copies for row in proofs} == leaf_counts
    )
    assert all(row.witness == witnesses.get(row.leaf) for row in proofs)
    assert [row.doc_id for row in proofs if not row.verified] == [7]
    assert not [
        columns
        for columns in plan_log.shuffles()
        if "text" in columns or {"doc_id", "witness"} <= columns
    ]

    # Deliberately forge a leaf: appearing in the manifest must not be enough to pass verification.
    forged_docs = make_documents(spark, [(7, "not as committed", "de")])
    digests = expr(f"IF(doc_id = 7, '{leaf_of(forged_docs.first())}', digest)")
    forged_manifest = replace(
        manifest, leaves=manifest.leaves.withColumn("digest", digests)
    )
    assert_rows(
        forged_manifest.prove(forged_docs).selectExpr(
            "witness IS NOT NULL", "verified"
        ),
        [(True, False)],
    )
    assert_rows(manifest.prove(make_documents(spark, [])), [])
    assert_rows(
        build_manifest(make_documents(spark, [])).prove(forged_docs).select("verified"),
        [(False,)],
    )


def test_audit_of_sample_documents_matches_brute_force(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    # Deliberately corrupt some of the texts.
    corrupted_docs = docs.withColumn(
        "text", expr("if(doc_id % 4 = 0, reverse(text), text)")
    )
    assert_rows(
        queries.audit_copy(docs, corrupted_docs).drop("status"),
        brute_force_audit(docs.collect(), corrupted_docs.collect()),
    )
