"""Queries that run each corpus operator on a directory of tables and return a compact summary of its output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from starfit.llm import spans
from starfit.llm.decontamination import find_contamination
from starfit.llm.infilling import InfillingConfig
from starfit.llm.language import fit_language_profiles
from starfit.llm.manifest import build_manifest
from starfit.llm.mixing import plan_mix
from starfit.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from starfit.llm.neighbours import find_nearest_neighbours
from starfit.llm.personal_data import train_tagger
from starfit.llm.personal_data.patterns import PII_KINDS
from starfit.llm.repeats import remove_repeated_spans
from starfit.llm.simhash import find_simhash_groups
from starfit.llm.tables import read_table
from starfit.llm.token_files import read_tokens, write_tokens
from starfit.sources.scratch import new_scratch_path


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts and digest, and all its PII spans including model predictions."""
    docs = read_table(spark, data_dir, "documents")
    tagged = docs.select("doc_id", train_tagger(docs).spans().alias("found"))
    tagged = tagged.withColumn("base", expr("filter(found, span -> span.by_pattern)"))

    def format_spans(column: str) -> Column:
        return expr(
            f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    return tagged.select(
        "doc_id",
        *[
            expr(
                f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in PII_KINDS
        ],
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
        expr("bigint(size(found) - size(base)) AS n_added"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicated passages of 50 or more words, and its text with only first occurrences kept."""
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        (size("repeats") > 0).alias("has_repeat"),
        spans.total_span_length("repeats").alias("n_repeated_words"),
        spans.total_span_length("cuts").alias("n_removed_words"),
        "repeats",
        "cuts",
        "text",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus; `held_out` flags the other third."""
    held_out = expr("crc32(CAST(doc_id AS string)) % 3 <=> 1").alias("held_out")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out
    )
    profiles = fit_language_profiles(docs.where("NOT held_out"))
    return profiles.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        spans.total_span_length("hits").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hits") > 0).alias("contaminated"),
    )


def token_checksums(spark: SparkSession, token_dir: str) -> DataFrame:
    """Return each document's offset and length in the token files of `token_dir`, with a checksum of its decoded ids."""
    return read_tokens(spark, token_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the documents through packed token files and return each one's offset, length and checksum."""
    token_dir = new_scratch_path(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), token_dir)
    return token_checksums(spark, token_dir)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose four-word shingles have a Jaccard similarity of at least 0.8."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and training positions in a mix of 150% of the corpus size."""
    plan = plan_mix(read_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * size("positions")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "positions"
    )


def audit_copy(docs: DataFrame, docs_copy: DataFrame) -> DataFrame:
    """Verify `docs_copy` against the manifest of `docs`, returning each document's leaf, Merkle proof digest and status."""
    siblings = expr(
        "array_join(transform(witness, step -> concat(step.before, step.after)), '')"
    )
    verification = (
        build_manifest(docs)
        .verify(docs_copy)
        .withColumn("proof_sha256", sha2(siblings, 256))
    )
    return verification.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        "proof_sha256",
        "folded_root",
        "verified",
        "status",
    )


def close_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and group, linking fingerprints with a Hamming distance of at most three."""
    groups = find_simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply line-level fill-in-the-middle and return part lengths, with digests of the rearranged and restored text."""
    infilling = InfillingConfig()
    return infilling.rearrange(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        *[
            length(infilling.part(name)).cast("long").alias(f"{name}_chars")
            for name in ("prefix", "middle")
        ],
        sha2("text", 256).alias("output_sha256"),
        sha2(infilling.restored(), 256).alias("restored_sha256"),
    )
