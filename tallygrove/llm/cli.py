"""Corpus preparation CLI: apply one operator to Parquet tables and write the result to a new folder."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tallygrove.llm import bpe, warc
from tallygrove.llm.credentials import MAX_LINK_DISTANCE, find_secrets
from tallygrove.llm.decontamination import drop_contaminated
from tallygrove.llm.host_quality import drop_low_quality
from tallygrove.llm.line_dedup import MIN_RUN_CHARS, delete_repeated_runs
from tallygrove.llm.near_dedup import drop_near_duplicates
from tallygrove.llm.perspectives import rotate_perspectives
from tallygrove.llm.sharding import assign_shards, write_shards
from tallygrove.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tallygrove.session import build_session
from tallygrove.storage import find


def filter_quality(
    spark: SparkSession, documents: str, output: str, host: str = "source"
) -> None:
    """Drop documents that fail a quality rule or come from a rejected host."""
    drop_low_quality(spark.read.parquet(documents), host).write.parquet(output)


def dedup_lines(
    spark: SparkSession, documents: str, output: str, min_chars: int = MIN_RUN_CHARS
) -> None:
    """Deduplicate runs of lines, keeping the first occurrence."""
    delete_repeated_runs(spark.read.parquet(documents), min_chars).write.parquet(output)


def dedup_documents(
    spark: SparkSession, documents: str, output: str, threshold: float = 0.8
) -> None:
    """Keep one document per near-duplicate cluster."""
    drop_near_duplicates(spark.read.parquet(documents), threshold).write.parquet(output)


def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    threshold: float = 0.8,
) -> None:
    """Drop documents that contain a benchmark item."""
    drop_contaminated(
        spark.read.parquet(documents), spark.read.parquet(benchmark), threshold
    ).write.parquet(output)


def tokenize(spark: SparkSession, documents: str, vocabulary: str, output: str) -> None:
    """Replace each text with its token ids, using a JSON vocabulary file from the tokenizers library."""
    bpe.tokenize_documents(
        spark.read.parquet(documents), bpe.Vocabulary.read(spark, vocabulary)
    ).write.parquet(output)


def train_toxicity(
    spark: SparkSession, labelled_texts: str, output: str, label: str = "toxic"
) -> None:
    """Train a toxicity model on labelled texts and save it."""
    train_toxicity_model(spark.read.parquet(labelled_texts), label).save(spark, output)


def rate_toxicity(spark: SparkSession, documents: str, model: str, output: str) -> None:
    """Score every document with a saved toxicity model."""
    score_toxicity(
        spark.read.parquet(documents), ToxicityModel.load(spark, model)
    ).write.parquet(output)


def scan_secrets(
    spark: SparkSession, documents: str, output: str, reach: int = MAX_LINK_DISTANCE
) -> None:
    """Report the locations of secrets and credential components in documents, omitting the secret values."""
    find_secrets(spark.read.parquet(documents), reach=reach).write.parquet(output)


def format_chats(
    spark: SparkSession, conversations: str, output: str, speaker: str = "role"
) -> None:
    """Render every conversation once per participant, with the spans to train on."""
    rotate_perspectives(spark.read.parquet(conversations), speaker).write.parquet(
        output
    )


def shard(
    spark: SparkSession,
    documents: str,
    output: str,
    shards: int = 8,
    source: str = "source",
) -> None:
    """Split raw or tokenized documents into shards stratified by source."""
    docs = spark.read.parquet(documents)
    key_columns = [
        name for name in ("doc_id", "text", "token_ids") if name in docs.columns
    ]
    write_shards(assign_shards(docs, shards, source, key_columns), output)


def normalise_archives(
    spark: SparkSession, archives: str, output: str, level: int = 6
) -> None:
    """Write seekable copies of web archives to <output>/archives and a per-archive status table to <output>/report."""
    warc.normalise_archives(spark, archives, f"{output}/archives", level).write.parquet(
        f"{output}/report"
    )


JOBS: tuple[Callable[..., None], ...] = (
    filter_quality,
    dedup_lines,
    dedup_documents,
    decontaminate,
    tokenize,
    train_toxicity,
    rate_toxicity,
    scan_secrets,
    format_chats,
    shard,
    normalise_archives,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Required parameters become positional paths, and the rest options."""
    parser = argparse.ArgumentParser(prog="tallygrove.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(name)
            else:
                option = f"--{name.replace('_', '-')}"
                default = parameter.default
                subparser.add_argument(
                    option,
                    type=type(default),
                    default=default,
                    help="default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job selected by ``argv``, failing fast if the output path already exists."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    spark = spark or build_session()
    if find(spark, args["output"]):
        parser.error(f"{args['output']} already exists")
    job(spark, **args)
