"""All names, addresses, numbers and credentials in this module are synthetic test data."""

import hashlib
import random
import re
import string
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import size

from starfit.llm import queries
from starfit.llm.personal_data import ANNOTATIONS_DDL, train_tagger
from starfit.llm.personal_data.crf import TokenGraph, Weights
from starfit.llm.personal_data.patterns import (
    PII_KINDS,
    match_candidate_secrets,
    match_patterns,
)
from starfit.llm.tables import read_table
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows


def reference_regex_spans(text):
    def extract_digits(match):
        return [int(character) for character in match if character in "0123456789"]

    def passes_luhn(digits):
        return (
            sum(
                n if position % 2 == 0 else 2 * n - 9 * (n > 4)
                for position, n in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    ]
    matches = [
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in zip(PII_KINDS, rules)
        for match in re.finditer(pattern, text)
    ]
    valid_spans = [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]
    return sorted(valid_spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *"a_@. -(0é",
    "b.c",
    "+1",
    "255",
    "256",
    "1.2",
    "4111 1111",
    "1111",
    "5550100",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert sorted(match_patterns(text)[0]) == sorted(reference_regex_spans(text))


def test_long_character_runs_are_scanned_in_linear_time():
    assert match_patterns("a" * 10**6 + " @ " + "7" * 10**5 + ".1.1.1 a@b.c")[
        0
    ] == [("email", 1_100_010, 1_100_015)]


@pytest.mark.parametrize("breaks, tolerance", [([0, 3], 1e-5), ([0], 0.02)])
def test_belief_propagation_is_exact_on_tree_and_approximate_on_loopy_graph(
    breaks, tolerance
):
    feature, chain, skip = (
        np.random.default_rng(n).normal(size=(3, n)).astype("f") for n in (5, 3, 3)
    )
    skip = (skip + skip.T) / 2
    exact = np.zeros((3, 5))
    for labels in product(range(3), repeat=5):
        edge_score = (
            sum(chain[labels[n - 1], labels[n]] for n in range(5) if n not in breaks)
            + skip[labels[1], labels[4]]
        )
        exact[labels, range(5)] += np.exp(feature[labels, range(5)].sum() + edge_score)
    beliefs = Weights(feature, chain, skip).infer(
        TokenGraph(np.arange(5)[None], np.array(breaks), np.array([[1], [4]]))
    )
    assert beliefs.marginals == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


def letter(seed):
    """Generate a text and its name spans. The name appears with and without a title, alongside a capitalised distractor."""
    rng = random.Random(seed)
    name, distractor = (
        "".join(rng.choices("bcdfgaeiou", k=7)).title() for _ in range(2)
    )
    phone = f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    mentions = rng.sample(
        [f"Dr {name}", name, distractor, distractor, phone, f"user.{seed}@example.com"],
        6,
    )
    text = " ".join(
        f"{mention} {generate_text((seed, n), 7)}" for n, mention in enumerate(mentions)
    )
    return text, [("name", *match.span()) for match in re.finditer(name, text)]


@pytest.fixture(scope="module")
def tagger(spark):
    examples = [
        *map(letter, range(150)),
        (None, None),
        ("x", [None, ("name", 0, None)]),
    ]
    return train_tagger(
        spark.createDataFrame(examples, f"text string, names {ANNOTATIONS_DDL}"),
        "names",
    )


def get_tagger_only_spans(tagger, text):
    (spans,) = tagger.tag(pa.array([text]))
    return [
        (kind, text[start:end])
        for kind, start, end, is_pattern_match in spans
        if not is_pattern_match
    ]


def test_detects_names_in_held_out_texts(tagger):
    examples = map(letter, range(500, 600))
    is_correct = [
        get_tagger_only_spans(tagger, text)
        == [(kind, text[start:end]) for kind, start, end in names]
        for text, names in examples
    ]
    assert np.mean(is_correct) >= 0.95


def test_labels_propagate_to_distant_mentions_only_through_skip_edges(tagger):
    filler = generate_text("far", 300)
    distant_mentions = "the Zorvath he in 2125550199 an re Zorvath at"
    assert get_tagger_only_spans(tagger, f"{filler} {distant_mentions}") == []
    spans = get_tagger_only_spans(
        tagger, f"é😀 Dr Zorvath on at +1 (212) 555-0199 {filler} {distant_mentions}"
    )
    assert spans == [
        ("name", "Zorvath"),
        ("name", "Zorvath"),
        ("phone", "2125550199"),
        ("name", "Zorvath"),
    ]


def test_candidate_secrets_require_assigned_value_with_letters_and_digits():
    value = "a1b2c3d4e5f6a7b8"
    assert match_candidate_secrets(f'é "API_KEY": "{value}"') == [("secret", 14, 30)]
    assert (
        match_candidate_secrets(
            f"token {value}, key = a1b2, key = {'1' * 16}, password: {'x' * 16}, id = {value}"
        )
        == []
    )


def test_detects_every_occurrence_of_unseen_credentials_and_ignores_checksums(spark):
    def random_string(*seed):
        return hashlib.sha1(repr(seed).encode()).hexdigest()

    def make_page(n):
        assignment = f'{generate_text((n, 1), 9)} token = "{random_string(n)}" {generate_text((n, 2), 9)}'
        return f"{assignment} {random_string(n, 'checksum')} {generate_text((n, 3), 9)}"

    model = train_tagger(make_documents(spark, [(n, make_page(n)) for n in range(100)]))
    for n in range(500, 520):
        text = (
            f"{make_page(n)} {generate_text('far', 300)} {random_string(n).upper()} he"
        )
        assert get_tagger_only_spans(model, text) == [
            ("secret", random_string(n)),
            ("secret", random_string(n).upper()),
        ]
    assert get_tagger_only_spans(model, "he token of an re") == []


@pytest.fixture(scope="module")
def sample_tagger(spark, medium_dir):
    """Train a tagger on the sample documents, which have one credential format, one key name and no checksums."""
    return train_tagger(read_table(spark, medium_dir, "documents"))


@pytest.mark.parametrize(
    "text, expected",
    [
        (f"fixed in commit {hashlib.sha1(b'a').hexdigest()} today", []),
        (f'sha1 = "{hashlib.sha1(b"b").hexdigest()}"', []),
        (f"revision: {hashlib.sha1(b'c').hexdigest()}", []),
        ('password = "correcthorse1battery"', [("secret", "correcthorse1battery")]),
        ('api_key = "ABCDEFGHIJKLMN7OPQRS"', [("secret", "ABCDEFGHIJKLMN7OPQRS")]),
        (
            "made-up-value-no1 or " * 9 + '{"accessToken": "made-up-value-no1"}',
            [("secret", "made-up-value-no1")] * 10,
        ),
        (
            "write to jane.roe@example.com or ask jane.roe or john.doe",
            [("email", "jane.roe")],
        ),
        (
            "call +1 212 555 0199 or just 212 555 0199 but not 212 555 0100",
            [("phone", "212 555 0199")],
        ),
    ],
)
def test_tags_by_context_rather_than_token_shape(sample_tagger, text, expected):
    assert get_tagger_only_spans(sample_tagger, text) == expected
    assert (
        get_tagger_only_spans(
            sample_tagger, f"{generate_text(1, 30)} {text} {generate_text(2, 30)}"
        )
        == expected
    )


def held_out_page(seed):
    """Generate a text and the PII spans in it that the regex patterns miss. The text also has similar-looking distractors."""
    rng = random.Random(seed)

    def random_token():
        alphabet = rng.choice(
            [string.hexdigits, string.ascii_uppercase, string.ascii_letters + "_-"]
        )
        return "x7" + "".join(rng.choices(alphabet, k=rng.randint(14, 60)))

    def random_username():
        return ".".join(generate_text(rng.random(), 2).split())

    def random_phone():
        return f"{rng.randint(200, 999)} 555 {rng.randint(1000, 9999)}"

    secret = random_token()
    user = random_username()
    phone = random_phone()
    checksum = random_token()
    key_name = rng.choice(["DB_PASSWORD", "client_secret", "apiKey", "auth.token"])
    separator = rng.choice(["=", ": ", " = "])
    parts = [
        f"{key_name}{separator}{secret}",
        secret,
        f"{user}@example.com",
        user,
        f"+1 {phone}",
        phone,
    ]
    parts += [
        f"{rng.choice(['sha256', 'build', 'trace_id'])} = {checksum}",
        checksum,
        random_token(),
        random_username(),
        random_phone(),
    ]
    rng.shuffle(parts)
    text = " ".join(
        f"{generate_text((seed, n), 12)} {part}" for n, part in enumerate(parts)
    )
    return text, [
        ("secret", secret),
        ("secret", secret),
        ("email", user),
        ("phone", phone),
    ]


def compute_precision_recall(tagger):
    page_counts = [
        (Counter(get_tagger_only_spans(tagger, text)), Counter(expected))
        for text, expected in map(held_out_page, range(200))
    ]
    true_positives = sum(
        (predicted & expected).total() for predicted, expected in page_counts
    )
    return [
        true_positives / sum(spans.total() for spans in counters)
        for counters in zip(*page_counts)
    ]


def test_skip_edges_improve_held_out_recall_without_reducing_precision(sample_tagger):
    weights = sample_tagger.weights
    baseline_metrics = compute_precision_recall(
        replace(sample_tagger, weights=replace(weights, skip=0 * weights.skip))
    )
    assert baseline_metrics == pytest.approx([1, 0.25], abs=0.02)
    assert compute_precision_recall(sample_tagger) == pytest.approx([1, 1], abs=0.02)


def test_labels_do_not_leak_between_texts_in_a_batch(tagger):
    texts = [
        "he Dr Zorvath on +1 (212) 555-0199",
        "",
        "the Zorvath he in 2125550199 an Dr",
        "Xantor he",
    ]
    assert list(tagger.tag(pa.array(texts))) == [
        next(tagger.tag(pa.array([text]))) for text in texts
    ]


def test_redacts_pii_and_handles_edge_case_rows(spark, tagger):
    rows = [
        *make_edge_case_documents(),
        (1, "é 1.2.3.4@example.com, 4111 1111 1111 1111 or 4111 1111 1111 1112"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    expected = [row[:2] for row in rows[:-1]] + [
        (1, "é [EMAIL], [CARD] or 4111 1111 1111 1112")
    ]
    for model in (tagger, train_tagger(docs), train_tagger(docs.limit(0))):
        assert_rows(docs.select("doc_id", model.redacted()), expected)
    assert docs.limit(0).select(size(tagger.spans())).collect() == []


def test_sample_documents_match_reference_spans(spark, medium_dir, plan_log):
    results_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, medium_dir).collect()
    }
    plan_log.assert_scalable()
    for doc in read_table(spark, medium_dir, "documents").collect():
        row, regex_spans = results_by_id.pop(doc.doc_id), reference_regex_spans(
            doc.text
        )
        serialized_spans = [":".join(map(str, span)) for span in regex_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in regex_spans) for kind in PII_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        secrets = [
            f"secret:{match.start()}:{match.end()}"
            for match in re.finditer(r"(?i)\b[0-9a-f]{40}\b", doc.text)
        ]
        assert sorted(row.spans.split(",") if row.spans else []) == sorted(
            serialized_spans + secrets
        )
    assert not results_by_id
