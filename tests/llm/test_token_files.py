import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starfit.llm import queries
from starfit.llm.arrays import sizes_to_offsets
from starfit.llm.tables import read_table
from starfit.llm.token_files import (
    TokenFormat,
    storage_order,
    decode_id_range,
    read_tokens,
    simple8b,
    write_tokens,
)
from starfit.llm.token_files.tokenizing import load_encoder
from tests import support
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    with_clashing_columns,
)
from tests.support import assert_rows


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


bit_runs = st.builds(
    lambda value, n: [value] * n, st.integers(0, 1), st.integers(0, 300)
)
same_bit_width_lists = st.integers(0, 64).flatmap(
    lambda bits: st.lists(st.integers(2**bits // 2, 2**bits - 1), max_size=40)
)


@given(
    st.lists(
        st.lists(bit_runs | same_bit_width_lists, max_size=4).map(
            lambda parts: sum(parts, [])
        ),
        max_size=4,
    )
)
def test_simple8b_blocks_decode_independently(blocks):
    values = np.array(sum(blocks, []), np.uint64)
    words, offsets = simple8b.encode(
        values, sizes_to_offsets([len(block) for block in blocks])
    )
    assert [
        simple8b.decode(words[start:end])[0].tolist()
        for start, end in zip(offsets, offsets[1:])
    ] == blocks


@pytest.mark.parametrize(
    "values, words",
    [
        ([0] * 360, [0, 1 << 60]),
        ([1] * 60, [2 << 60 | 2**60 - 1]),
        ([1, 2, 50_000, 7], [13 << 60 | 50_000 << 40 | 2 << 20 | 1, 15 << 60 | 7]),
        ([5 << 60 | 9], [5, 15 << 60 | 9]),
    ],
)
def test_simple8b_encoding_matches_known_values(values, words):
    assert (
        simple8b.encode(np.array(values, np.uint64), np.array([0, len(values)]))[
            0
        ].tolist()
        == words
    )


TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2003\u3000'.!sA7é€中😀\u0301",
    "the",
    " the",
    "'ll",
    "  ",
    "<|endoftext|>",
    "<|",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_splitting_and_caching_preserve_token_ids(spark, name):
    encoder = load_encoder(spark, tokenizer_path(name))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    assert encoder.may_cut == name.startswith("byte")

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
            | st.text(),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        actual = encoder.encode(pa.array(texts)).to_pylist()
        assert [np.frombuffer(ids, np.uint32).tolist() for ids in actual] == expected

    assert_matches_tokenizer()


def test_edge_case_documents_round_trip_in_order_across_shards(spark, folder, ids_of):
    rows = make_edge_case_documents()
    docs_df = with_clashing_columns(make_documents(spark, rows))
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        version = write_tokens(docs_df, folder, TokenFormat(block_ids=100))
    assert version.n_rows("shards") > 3
    actual = read_tokens(spark, folder).orderBy("start").collect()
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in rows), key=lambda n: (n is None, n or 0)
    )
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    decoded = [
        (str(row.doc_id), np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ]
    assert sorted(decoded) == sorted(
        (str(doc_id), ids_of(text)) for doc_id, text, *_ in rows
    )

    long_record = version.table("records").where("doc_id = 904").first()
    all_ids = dict(decoded)["904"]
    for start, end in [
        (0, 1),
        (100, 200),
        (12_345, 13_001),
        (len(all_ids) - 5, len(all_ids) + 500),
    ]:
        assert (
            decode_id_range(
                long_record.words, long_record.block_offsets, 100, start, end
            ).tolist()
            == all_ids[start:end]
        )

    write_tokens(docs_df.limit(0), folder)
    assert_rows(read_tokens(spark, folder), [])


def test_specials_as_text_prevents_end_token_injection(spark, folder):
    text = "one <|endoftext|> two"
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    write_tokens(
        make_documents(spark, [(1, text)]),
        folder,
        TokenFormat(end_id=50256, specials_as_text=True),
    )
    *ids, last_id = np.frombuffer(
        read_tokens(spark, folder).first().ids, "<u4"
    ).tolist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids
    assert last_id == 50256 and last_id not in ids


def test_storage_order_handles_part_numbers_over_five_digits(spark, tmp_path, folder):
    input_dir = tmp_path / "stored"
    input_dir.mkdir()
    for part, doc_ids in {
        9_999: [8, 1],
        99_999: [7, 2],
        100_000: [6, 3],
        1_000_000: [5, 4],
    }.items():
        pq.write_table(
            pa.table({"doc_id": doc_ids, "text": ["a", "b"]}),
            input_dir / f"part-{part:05d}-c000.parquet",
        )
    write_tokens(spark.read.parquet(str(input_dir)), folder, order=storage_order())
    assert [
        row.doc_id for row in read_tokens(spark, folder).orderBy("start").collect()
    ] == [8, 1, 7, 2, 6, 3, 5, 4]


def test_packed_tokens_match_tokenizer_on_sample_documents(
    spark, small_dir, plan_log, ids_of
):
    expected, start = [], 0
    for doc in read_table(spark, small_dir, "documents").orderBy("doc_id").collect():
        ids = ids_of(doc.text)
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert_rows(queries.packed_tokens(spark, small_dir), expected)
    plan_log.assert_scalable()
