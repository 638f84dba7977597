"""Pipeline that turns raw documents into token files in training order.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input tables directory, and processes
the full output of the previous stage. Every stage except the last preserves the input columns.

In all stages, texts are never truncated, extra columns of any name are allowed, and empty input
produces empty output. Other edge cases are documented on each stage.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from starfit import __version__
from starfit.llm.decontamination import drop_contaminated
from starfit.llm.language import fit_language_profiles
from starfit.llm.mixing import mix
from starfit.llm.near_duplicates import drop_near_duplicates
from starfit.llm.queries import token_checksums
from starfit.llm.tables import read_table
from starfit.llm.token_files import TokenFormat, storage_order, write_tokens
from starfit.session import build_session
from starfit.sources.files import fingerprint
from starfit.sources.outputs import DraftVersion, VersionedOutput, Version
from starfit.sources.scratch import new_scratch_path

# Output directory for the token files. Defaults to a new directory under `spark.checkpoint.dir`.
TOKEN_FOLDER_SETTING = "spark.starfit.tokenFolder"

# With Spark's 64 MB default, every core holds several copies of a batch that size in off-heap memory.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_small_arrow_batches(stage: Stage) -> Stage:
    """Decorate a stage to use small Arrow batches unless the session already sets a size. Does not affect results."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_BYTES))
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_arrow_batches
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the labelled documents and drop documents that match no profile.

    Texts that are null or contain no letters are dropped. Rows with a null `lang` are excluded from fitting
    but are not dropped for that reason. Identical texts get the same result, and ties are broken by language name.
    """
    return fit_language_profiles(docs).keep_identified(docs)


@_with_small_arrow_batches
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the first of each group of documents that share 80% of their five-word shingles.

    Rows with null or blank text, or a null `doc_id`, are always kept. For a duplicated `doc_id`, the text
    that sorts first is used. Among identical texts, the lowest `doc_id` is kept.
    """
    return drop_near_duplicates(docs)


@_with_small_arrow_batches
def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a 10-word n-gram from a benchmark item, or an entire item shorter than that.

    Null and empty texts are kept, and null or empty benchmark items match nothing. IDs are ignored, so
    identical texts get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to its source weight, and sort into training order.

    Null and blank texts are excluded. A null `source` is treated as a separate source. Rows with a null
    or duplicate `doc_id` are included, and ties are broken by content so that reruns are deterministic.
    """
    return mix(docs)


@_with_small_arrow_batches
def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in the storage order of `docs` and return each document's position in them.

    A null or empty text is encoded as just the end-of-document token. All rows are written, including those
    with a null or duplicate `doc_id`. Storage positions are unique, so the ordering has no ties.
    """
    folder = spark.conf.get(TOKEN_FOLDER_SETTING, None) or new_scratch_path(
        spark, "tokens"
    )
    write_tokens(docs, folder, order=storage_order())
    return token_checksums(spark, folder)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate, decontaminate, mix and tokenize the documents, storing each stage's result as Parquet."""
    *_, final_version = run_stages(
        spark, sf_dir, new_scratch_path(spark, "pipeline")
    ).values()
    return final_version.table("result")


def run_stages(spark: SparkSession, sf_dir: str, folder: str) -> dict[str, Version]:
    """Publish each stage's `result` to `folder/<stage>`, reusing completed stages whose inputs are unchanged.

    An interrupted run therefore resumes, and changing the benchmark does not rerun language ID or deduplication.
    """
    stage_inputs = {
        "language_id": fingerprint(spark, [f"{sf_dir}/documents.parquet"]),
        "decontamination": fingerprint(spark, [f"{sf_dir}/benchmark.parquet"]),
        "token_output": [
            spark.conf.get(TOKEN_FOLDER_SETTING, None),
            TokenFormat().tokenizer_path,
        ],
    }

    def write_stage_result(stage: Stage, docs: DataFrame, draft: DraftVersion) -> None:
        draft.write("result", stage(spark, docs, sf_dir))

    docs, previous_version_name, versions = (
        read_table(spark, sf_dir, "documents"),
        None,
        {},
    )
    for name, stage in STAGES:
        dependencies = {
            "library": __version__,
            "previous": previous_version_name,
            "inputs": stage_inputs.get(name),
        }
        versions[name] = VersionedOutput(spark, f"{folder}/{name}").reuse_or_build(
            partial(write_stage_result, stage, docs), **dependencies
        )
        docs, previous_version_name = (
            versions[name].table("result"),
            versions[name].name,
        )
    return versions


def main() -> None:
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder to publish the token files to"
    )
    parser.add_argument(
        "--stages",
        help="folder for the stages' results; a run with the same one resumes",
    )
    args = parser.parse_args()
    spark = build_session(settings={TOKEN_FOLDER_SETTING: args.output})
    versions = run_stages(
        spark, args.tables, args.stages or new_scratch_path(spark, "pipeline")
    )
    for name, version in versions.items():
        print(
            f"{name}: {version.n_rows('result')} documents in {', '.join(version.paths('result'))}"
        )
    versions["token_output"].table("result").selectExpr(
        "sum(n_tokens) AS n_tokens"
    ).show()


if __name__ == "__main__":
    main()
