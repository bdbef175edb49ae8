"""Tests for the LLM data preparation CLI. The insults, credential and chat turns are synthetic."""

import os

import pytest

from tallygrove.datasets import get_table_path
from tallygrove.llm import bpe, cli, warc
from tallygrove.llm.tables import SCHEMAS
from tests.llm.corpus import (
    LEAKED_ITEM,
    document_rows,
    replace_words,
    generate_text,
    write_corpus,
)
from tests.support import rows, table

ORIGINAL = generate_text(0, 150)
TEXTS = [
    ORIGINAL,
    ORIGINAL,
    replace_words(ORIGINAL, 70),
    "you nitwit",
    f"{generate_text(1, 30)} {LEAKED_ITEM} token=made-up-value",
]


@pytest.fixture
def inputs(spark, tmp_path):
    tables = {
        "documents": document_rows(TEXTS),
        "benchmark": [(0, LEAKED_ITEM)],
        "conversations": [(0, 0, "ann", "hello"), (0, 1, "bo", "good day")],
    }
    folder = write_corpus(tmp_path, tables)
    return {name: get_table_path(folder, name) for name in tables}


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, *args):
        cli.main([command, *args, f"{tmp_path}/{command}"], spark)
        return f"{tmp_path}/{command}"

    return run_command


@pytest.mark.parametrize(
    ("command", "condition", "doc_ids"),
    [
        ("filter-quality {documents}", "true", [0, 1, 2, 4]),
        ("dedup-lines {documents}", "text = ''", [1]),
        ("dedup-documents --threshold 0.99 {documents}", "true", [0, 2, 3, 4]),
        ("decontaminate {documents} {benchmark}", "true", [0, 1, 2, 3]),
        ("scan-secrets {documents}", "kind = 'assign'", [4]),
    ],
)
def test_document_commands_write_expected_doc_ids(
    spark, run, inputs, command, condition, doc_ids
):
    output_df = spark.read.parquet(
        run(*[arg.format(**inputs) for arg in command.split()])
    )
    assert rows(output_df.filter(condition).select("doc_id")) == [
        (doc_id,) for doc_id in doc_ids
    ]


def test_token_ids_can_be_sharded(spark, run, inputs):
    tokenized_path = run(
        "tokenize",
        inputs["documents"],
        f"{os.environ['TOKENIZER_DIR']}/{bpe.DEFAULT_VOCABULARY}",
    )
    sharded = spark.read.parquet(run("shard", "--shards", "2", tokenized_path))
    assert rows(sharded.select("shard", "slot")) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 1),
    ]
    assert rows(
        sharded.select("doc_id", bpe.decode("token_ids", bpe.Vocabulary.read(spark)))
    ) == list(enumerate(TEXTS))


def test_rate_toxicity_uses_model_saved_by_train_toxicity(spark, run, inputs, tmp_path):
    labelled_rows = [
        (f"{generate_text(100 + n, 8)} {'nitwit' * (n % 2)}", n % 2) for n in range(60)
    ]
    table(spark, labelled_rows, "text string, rude int").write.parquet(
        f"{tmp_path}/labelled"
    )
    model_path = run("train-toxicity", "--label", "rude", f"{tmp_path}/labelled")
    scores = spark.read.parquet(run("rate-toxicity", inputs["documents"], model_path))
    assert rows(scores.select("doc_id", "predicted")) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 0),
    ]


def test_format_chats_writes_one_row_per_perspective(spark, run, inputs):
    output_df = spark.read.parquet(run("format-chats", inputs["conversations"]))
    assert rows(output_df.select("perspective", "n_turns")) == [("ann", 2), ("bo", 2)]


def test_normalise_archives_writes_archives_and_report(spark, run, tmp_path):
    pages = table(
        spark,
        [(n, "http://example.org/", f"<p>{n}") for n in range(3)],
        SCHEMAS["pages"],
    )
    warc.write_records(
        warc.build_page_records(pages).repartition(1),
        f"{tmp_path}/crawl",
        compression="gzip",
    )
    output_path = run("normalise-archives", f"{tmp_path}/crawl")
    assert rows(
        spark.read.parquet(f"{output_path}/report").select("n_records", "error")
    ) == [(3, None)]
    assert warc.read_index(spark, f"{output_path}/archives").count() == 3


def test_rejects_existing_output_before_reading_input(run, tmp_path, capsys):
    (tmp_path / "dedup-lines").mkdir()
    with pytest.raises(SystemExit):
        run("dedup-lines", f"{tmp_path}/absent")
    assert "already exists" in capsys.readouterr().err
