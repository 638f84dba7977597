import base64
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from starfit.llm import queries
from starfit.llm.language import fit_language_profiles
from starfit.llm.tables import read_table
from starfit.operators.lookup import BROADCAST_SETTING
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, settings

ROWS = [
    (n, generate_text(n, 1 + 7 * n, lang).title(), lang)
    for n, lang in enumerate(["en", "de"] * 6)
]
UNKNOWN_LANGUAGE_ROW = (50, generate_text(50, 30, "el"), None)


def count_ngrams(text):
    normalized = re.sub(r"[\W\d_]+", " ", f" {text or ''} ".lower())
    return Counter(
        normalized[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(normalized) - n + 1)
    )


def rank_ngrams(counts, size):
    ordered = sorted(
        counts.keys() - {" "}, key=lambda gram: (-counts[gram], len(gram), gram)
    )
    return {gram: rank for rank, gram in enumerate(ordered[:size])}


def reference_language_predictions(rows, size):
    counts = [count_ngrams(text) for _, text, *_ in rows]
    totals = {
        lang: sum(
            (doc_counts for doc_counts, row in zip(counts, rows) if row[2] == lang),
            Counter(),
        )
        for lang in ("de", "en")
    }
    profiles = {lang: rank_ngrams(total, size) for lang, total in totals.items()}
    for row, doc_profile in zip(
        rows, (rank_ngrams(doc_counts, size) for doc_counts in counts)
    ):
        distance, lang = min(
            (
                sum(
                    abs(ranks[gram] - rank) if gram in ranks else size
                    for gram, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, ranks in profiles.items()
        )
        yield (
            (row[0], lang, 1 - distance / (size * len(doc_profile)))
            if doc_profile
            else (row[0], "und", 0.0)
        )


@pytest.mark.parametrize("broadcast_limit", [10**7, 0])
def test_edge_cases_match_reference_out_of_place_distance(spark, broadcast_limit):
    rows = [*ROWS, UNKNOWN_LANGUAGE_ROW, *make_edge_case_documents()]
    docs = with_clashing_columns(make_documents(spark, rows)).withColumn(
        "score", lit("theirs")
    )
    with settings(spark, {BROADCAST_SETTING: broadcast_limit}):
        actual = fit_language_profiles(docs, size=60).identify(docs)
        assert_rows(
            actual.select("doc_id", "lang_pred", "score"),
            reference_language_predictions(rows, 60),
        )


def test_drops_texts_without_letters_or_in_unknown_script(spark):
    docs = make_documents(
        spark, [*ROWS, UNKNOWN_LANGUAGE_ROW, (51, None), (52, "1 + 1"), (53, "he")]
    )
    expected_ids = [(n,) for n in range(len(ROWS))] + [(53,)]
    assert_rows(
        fit_language_profiles(docs).keep_identified(docs).select("doc_id"), expected_ids
    )

    empty_profiles = fit_language_profiles(docs.limit(0))
    assert_rows(
        empty_profiles.keep_identified(docs).select("doc_id"), [*expected_ids, (50,)]
    )
    assert_rows(
        empty_profiles.identify(docs).select("lang_pred", "score").distinct(),
        [("und", 0.0)],
    )
    assert_rows(empty_profiles.identify(docs.limit(0)), [])


def generate_gibberish(size):
    """Generate synthetic Latin-script texts that are in none of the trained languages."""
    rng = random.Random(size)
    finnish = "Järven rannalla seisoo pieni punainen mökki, jonka pihalla kasvaa vanha koivu. Kesällä lapset uivat. "
    minified_js = "!function(e,t){for(var n=0;n<t.length;n++)e.getElementById(t[n]).onclick=function(o){return!1}}(d,[]);"
    random_words = " ".join(
        "".join(rng.choices("asdfghjklqwertuiop", k=rng.randint(2, 9)))
        for _ in range(20 * size)
    )
    random_bytes = rng.randbytes(60 * size)
    return [
        random_bytes.hex(),
        base64.b64encode(random_bytes).decode(),
        finnish * size,
        random_words,
        minified_js * size,
    ]


def test_drops_latin_gibberish_even_if_labelled_and_keeps_sample_documents(
    spark, medium_dir
):
    sample = read_table(spark, medium_dir, "documents")
    texts = [text for size in (1, 3, 30) for text in generate_gibberish(size)]
    docs = sample.union(
        make_documents(
            spark,
            [(-1 - n, text, "en" if n % 2 else None) for n, text in enumerate(texts)],
        )
    )
    retained_ids = [
        doc_id
        for (doc_id,) in fit_language_profiles(docs)
        .keep_identified(docs)
        .select("doc_id")
        .collect()
    ]
    assert min(retained_ids) >= 0
    assert len(retained_ids) >= 0.99 * sample.count()


def test_held_out_accuracy_on_sample_documents(spark, medium_dir, plan_log):
    predictions = queries.document_languages(spark, medium_dir).collect()
    plan_log.assert_scalable()
    labels = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "lang").collect()
    )
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: zlib.crc32(str(n).encode()) % 3 == 1 for n in labels
    }
    assert all(0 <= row.score <= 1 for row in predictions)
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) >= 0.97
