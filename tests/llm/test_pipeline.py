from collections import Counter

import pytest

import corpus_pipeline
from starfit.llm.tables import SCHEMAS, read_table
from starfit.llm.token_files import read_tokens
from starfit.sources.tables import create_small_table
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, list_finished_stages, settings

CLEAN_DOCS = [
    (n, generate_text(n, 200, lang), lang, "web")
    for n, lang in enumerate(["en", "de"] * 10)
]
BAD_DOCS = [
    (100, generate_text(100, 50, "el"), None, "web"),
    (101, CLEAN_DOCS[0][1], "en", "web"),
    (102, CLEAN_DOCS[1][1] + " and two more", "de", "web"),
    (
        103,
        f"{generate_text(103, 80)} {generate_text('question', 12)} {generate_text(104, 80)}",
        "en",
        "web",
    ),
]


def write_tables(spark, docs, data_dir):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_small_table(
        spark, [(1, generate_text("question", 30))], SCHEMAS["benchmark"]
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_stages_drop_expected_documents_and_write_files_in_training_order(
    spark, tmp_path, folder
):
    docs = with_clashing_columns(
        make_documents(spark, CLEAN_DOCS + BAD_DOCS + make_edge_case_documents())
    )
    data_dir = write_tables(spark, docs, tmp_path)
    columns = docs.columns
    ids_by_stage = [[row.doc_id for row in docs.collect()]]
    with settings(spark, {corpus_pipeline.TOKEN_FOLDER_SETTING: folder}):
        for name, stage in corpus_pipeline.STAGES:
            assert docs.columns == columns
            stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
            docs = spark.read.parquet(str(tmp_path / name))
            ids_by_stage.append(
                [
                    row.doc_id
                    for row in docs.orderBy(
                        "_metadata.file_name", "_metadata.row_index"
                    ).collect()
                ]
            )

    dropped_ids = [
        set(before) - set(after)
        for before, after in zip(ids_by_stage, ids_by_stage[1:4])
    ]
    assert dropped_ids == [{100, 900, 901, 902, 903, 905}, {101, 102}, {103}]
    assert len(ids_by_stage[4]) > len(ids_by_stage[3]) and set(ids_by_stage[4]) == set(
        ids_by_stage[3]
    )
    assert [
        row.doc_id for row in read_tokens(spark, folder).orderBy("start").collect()
    ] == ids_by_stage[4]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, stage):
    rows = CLEAN_DOCS + make_edge_case_documents()
    docs = with_clashing_columns(make_documents(spark, rows))
    data_dir = write_tables(spark, docs, tmp_path)
    result = stage(spark, read_table(spark, data_dir, "documents"), data_dir)
    output_rows = result.collect()
    input_counts, output_counts = (
        Counter(row[0] for row in table) for table in (rows, output_rows)
    )

    if name == "source_mixing":
        assert (
            not output_counts.keys() & {900, 901, 902}
            and Counter([904]) <= output_counts <= input_counts + input_counts
        )
    else:
        dropped_ids = {
            "language_id": [900, 901, 902, 903, 905],
            "near_dedup": [906, 906, 907],
        }
        assert output_counts + Counter(dropped_ids.get(name)) == input_counts
    if name == "token_output":
        assert [row.n_tokens for row in output_rows if row.doc_id in (900, 901)] == [
            1,
            1,
        ]
    else:
        assert result.columns == docs.columns
        assert {(row.doc_id, row.text) for row in output_rows} <= {
            row[:2] for row in rows
        }


def test_interrupted_run_resumes_and_benchmark_change_reruns_only_dependent_stages(
    spark, tmp_path, folder, monkeypatch
):
    def interrupt(_docs):
        raise InterruptedError

    data_dir = write_tables(
        spark, make_documents(spark, CLEAN_DOCS + BAD_DOCS), tmp_path / "tables"
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corpus_pipeline, "mix", interrupt)
        corpus_pipeline.run_stages(spark, data_dir, folder)
    assert list_finished_stages(folder) == [
        "decontamination",
        "language_id",
        "near_dedup",
    ]

    new_benchmark_df = create_small_table(
        spark, [(2, CLEAN_DOCS[5][1])], SCHEMAS["benchmark"]
    )
    new_benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet", mode="append")
    for _ in range(2):
        stage_outputs = corpus_pipeline.run_stages(spark, data_dir, folder)
        assert list_finished_stages(folder) == sorted(
            [*stage_outputs, "decontamination"]
        )
    mixed = (
        stage_outputs["source_mixing"]
        .table("result")
        .orderBy("_metadata.file_name", "_metadata.row_index")
    )
    packed_ids = [
        row.doc_id
        for row in stage_outputs["token_output"]
        .table("result")
        .orderBy("start")
        .collect()
    ]
    assert packed_ids == [row.doc_id for row in mixed.collect()]
    assert packed_ids == [
        row.doc_id
        for row in corpus_pipeline.mix(
            stage_outputs["decontamination"].table("result")
        ).collect()
    ]
    assert set(packed_ids) == set(range(len(CLEAN_DOCS))) - {5}


def test_empty_input_produces_no_tokens(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_tables(spark, make_documents(spark, []), tmp_path)
    )
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert_rows(result, [])
