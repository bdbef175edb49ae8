"""Queries that run each corpus operator on a full table in a data directory and return the columns needed for audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
)

from tallygrove.llm import bpe
from tallygrove.llm.credentials import DETECTORS, find_secrets
from tallygrove.llm.decontamination import find_contamination
from tallygrove.llm.host_quality import evaluate_document_quality
from tallygrove.llm.line_dedup import delete_repeated_runs
from tallygrove.llm.near_dedup import cluster_near_duplicates
from tallygrove.llm.perspectives import rotate_perspectives
from tallygrove.llm.sharding import assign_shards
from tallygrove.llm.tables import (
    document_sort_key,
    join_aggregate,
    select_with_document_key,
    read_corpus_table,
)
from tallygrove.llm.toxicity import score_toxicity, train_toxicity_model
from tallygrove.operators.joins import lookup_join
from tallygrove.storage import stage_to_parquet

N_SHARDS = 8
NEAR_DUPLICATE_THRESHOLD = 0.85
N_FOLDS = 5


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).drop(
        "text_hash"
    )


def rotated_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with its loss mask."""
    return rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of one fifth of the documents for evaluation.

    Documents with a null id are scored but never used for training, and their ``held_out`` is null.
    """
    docs = _read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % N_FOLDS == 0
    train_labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", "toxic")
        .distinct()
    )
    model = train_toxicity_model(
        lookup_join(docs.select("doc_id", "text"), train_labels, ["doc_id"])
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "worst_word"
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and position in eight row-balanced shards stratified by source."""
    text = coalesce("text", lit(""))
    size = (octet_length(text).cast("bigint") + 1).alias("size")
    manifest = _read_documents(spark, data_dir).select(
        "doc_id", size, crc32(text).alias("text_crc32"), "source"
    )
    sharded = assign_shards(
        stage_to_parquet(manifest, "manifest"), N_SHARDS, key=["doc_id", "text_crc32"]
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a similarity threshold of 0.85, and whether it is kept."""
    clusters = cluster_near_duplicates(
        _read_documents(spark, data_dir), NEAR_DUPLICATE_THRESHOLD
    )
    return clusters.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the secrets detected in each document.

    The counts and digest cover only secrets identified by their format. ``spans`` also includes linked weak matches.
    """
    docs = _read_documents(spark, data_dir)
    kinds = [detector.kind for detector in DETECTORS]
    span = struct(
        "start",
        array_position(lit(kinds), col("kind")).alias("kind_no"),
        "kind",
        "end",
        "weak",
    )
    findings = (
        find_secrets(docs)
        .groupBy(document_sort_key().alias("document"))
        .agg(collect_list(span).alias("found"))
    )
    joined = join_aggregate(
        select_with_document_key(docs).withColumn("document", document_sort_key()),
        findings,
        "document",
        "left",
    )
    spans = sort_array(coalesce("found", array()))

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(spans, lambda s: s["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return joined.select(
        "doc_id",
        *[count_spans(detector.kind) for detector in DETECTORS if not detector.weak],
        sha2(format_spans(F.filter(spans, lambda s: ~s["weak"])), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus and return each document's remaining text and deleted runs."""
    n_deleted = aggregate(
        "deleted_runs", lit(0).cast("bigint"), lambda total, run: total + run["n_lines"]
    )
    runs = transform(
        "deleted_runs", lambda run: concat_ws("+", run["first_line"], run["n_lines"])
    )
    return delete_repeated_runs(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "text",
        n_deleted.alias("n_lines_deleted"),
        array_join(runs, ",").alias("deleted_runs"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.read(spark)
    return bpe.tokenize_documents(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2(bpe.pack_token_ids("token_ids"), 256).alias("ids_sha256"),
        sha2(bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and host-level result, and whether it is kept."""
    return evaluate_document_quality(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(broken_rules, array('too_short', 'repeated_words')) AS base_failed",
        "kept",
        "array_join(broken_rules, ',') AS broken_rules",
        "host_failure_rate",
        "host_rejected",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
