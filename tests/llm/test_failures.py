"""Test that results are unchanged when every input task fails once and broadcast joins are disabled."""

import pytest

from starfit.llm.chat import format_chats
from starfit.llm.decontamination import drop_contaminated
from starfit.llm.language import fit_language_profiles
from starfit.llm.manifest import build_manifest
from starfit.llm.mixing import mix
from starfit.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from starfit.llm.repeats import SuffixSamplingConfig, remove_repeated_spans
from starfit.llm.simhash import drop_simhash_duplicates
from starfit.llm.token_files import read_tokens, write_tokens
from starfit.operators.lookup import BROADCAST_SETTING
from starfit.sources.scratch import new_scratch_path
from tests.llm.support import make_documents, generate_text
from tests.support import assert_rows, collect_sorted_rows, settings, fail_first_attempt


def written_and_read(docs):
    path = new_scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, path)
    return read_tokens(docs.sparkSession, path)


JOBS = {
    "near duplicates": lambda docs: drop_near_duplicates(
        docs, SimilarityConfig(block_documents=16)
    ),
    "repeats": lambda docs: remove_repeated_spans(
        docs, SuffixSamplingConfig(slice_suffixes=500)
    ).drop("repeats", "cuts"),
    "decontamination": lambda docs: drop_contaminated(
        docs, docs.where("doc_id = 7").selectExpr("1 item_id", "text")
    ),
    "mixing": mix,
    "chat": lambda docs: format_chats(
        docs.toDF("conv_id", "text", "role", "source", "turn")
    ).drop("loss_spans"),
    "token files": written_and_read,
    "language": lambda docs: fit_language_profiles(docs).keep_identified(docs),
    "simhash": drop_simhash_duplicates,
    "manifest": lambda docs: build_manifest(docs)
    .verify(docs.where("doc_id != 7"))
    .drop("witness"),
}


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_task_retries_do_not_change_results_on_skewed_input(spark, job):
    rows = [(n, generate_text("copied", 60), "en", "web") for n in range(3000)]
    rows += [(-1, generate_text("same row", 60), "en", "web")] * 3000
    rows += [
        (5000 + n, f"{generate_text(n % 2, 60)} {n}", "en", "books") for n in range(100)
    ]
    docs = make_documents(spark, rows).coalesce(2)
    expected = collect_sorted_rows(job(docs))
    with settings(
        spark, {BROADCAST_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert_rows(job(fail_first_attempt(docs)), expected)
