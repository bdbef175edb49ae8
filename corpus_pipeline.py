"""Convert raw documents to token ids: quality filtering, line and near-duplicate removal, decontamination and encoding.

Run with ``python corpus_pipeline.py <data folder> <new output folder>``. The data folder contains the Parquet tables
``documents`` and ``benchmark``. Every stage except the last preserves its input columns, including extra ones.
See each stage's operator for how it handles nulls, empty and long texts, ties, duplicate rows and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, when

from tallygrove.llm import bpe
from tallygrove.llm.decontamination import drop_contaminated
from tallygrove.llm.host_quality import drop_low_quality
from tallygrove.llm.line_dedup import delete_repeated_runs
from tallygrove.llm.near_dedup import drop_near_duplicates
from tallygrove.llm.tables import read_corpus_table, unpack_row, pack_row
from tallygrove.session import build_session
from tallygrove.storage import stage_to_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) or come from a rejected source."""
    return drop_low_quality(docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified documents. All others pass through, even if their text is null or empty.
    """
    metadata = pack_row().withField("text", lit("")).alias("row")
    deduped_df = delete_repeated_runs(docs.select("doc_id", "text", metadata))
    is_unchanged = size("deleted_runs") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return unpack_row(
        deduped_df.filter(is_unchanged | col("text").rlike(r"\S")).select(
            updated_row.alias("row")
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and the round-trip check ``decodes_to_text``.

    Null text is encoded as an empty string. Existing columns with these three names are overwritten.
    """
    return bpe.tokenize_documents(docs, bpe.Vocabulary.read(spark), check=True)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each output as Parquet in the shared folder for the next to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage_to_parquet(transform(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on the folders given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
