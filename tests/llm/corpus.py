"""Small test corpora and helpers for building them. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallygrove.datasets import get_table_path
from tallygrove.llm.tables import SCHEMAS
from tallygrove.queries import Query, equivalent_sql
from tests.support import arrow_table, assert_same_rows, table

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_NAMES = (
    "row",
    "text_hash",
    "_key_0",
    "_task",
    "count",
    "node",
    "group",
    "rank",
    "host",
    "digest",
    "a.b",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bcdfghkmnprvaeu", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, prefix: str = "changed") -> str:
    """Replace the word at each of ``positions`` with ``prefix`` followed by its index."""
    return " ".join(
        f"{prefix}{index}" if index in positions else word
        for index, word in enumerate(text.split(" "))
    )


def document_rows(
    texts: Iterable[str | None], source: str | None = "site"
) -> list[tuple]:
    """Build rows for the documents table, with ids starting at 0."""
    return [
        (doc_id, text, "en", source, text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with ids starting at 0 and rows in reverse order."""
    return documents_table(spark, document_rows(texts)[::-1])


def documents_table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from the given rows."""
    return table(spark, rows, SCHEMAS["documents"])


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column for each of ``CLASHING_NAMES`` and ``extra_names``, with its own name as the value."""
    return df.select(
        "*", *[lit(name).alias(name) for name in (*CLASHING_NAMES, *extra_names)]
    )


LEAKED_ITEM = generate_text(900, 25)

EDGE_CASE_DOCUMENTS = [
    (0, generate_text(0, 120), "en", "a", 1),
    (1, None, "en", "a", None),
    (2, "", None, "a", 0),
    (3, " \t\n\r\x0b\x0c ", "en", None, 7),
    (4, "Two words", "en", "b", 9),
    (5, "two  WORDS", "en", "b", 10),
    (6, generate_text(6, 80), "en", "b", 1),
    (6, generate_text(6, 80), "en", "b", 1),
    (6, generate_text(66, 80), "en", "a", 1),
    (None, generate_text(7, 80), "en", "a", 1),
    (None, generate_text(0, 120), "en", None, 1),
    (None, None, None, None, None),
    (-8, replace_words(generate_text(0, 120), 119), "en", "a", 1),
    (
        9,
        f"{generate_text(9, 15_000)}\n{LEAKED_ITEM.upper()}!\n{generate_text(99, 15_000)}",
        "en",
        "b",
        1,
    ),
    (10, "x" * 100_000, "en", "b", 1),
    (
        11,
        f"É é \x1c\x85 😀\x00￿ <|endoftext|> {generate_text(11, 40)} token=made-up-value",
        "fr",
        "c",
        1,
    ),
    (12, "again and\n" * 300, "en", "c", 1),
    (13, " | ".join(generate_text(13, 40).split()), "en", "c", 1),
    (2**62, generate_text(14, 30), "en", None, 1),
]

EDGE_CASE_TABLES = {
    "documents": EDGE_CASE_DOCUMENTS,
    "benchmark": [
        (0, LEAKED_ITEM),
        (0, LEAKED_ITEM),
        (None, generate_text(6, 20)),
        (1, None),
        (2, ""),
        (3, "two words"),
    ],
    "labels": [
        (0, 1, 0),
        (6, 1, 1),
        (6, 1, 1),
        (1, None, 1),
        (2, 0, 0),
        (11, 1, None),
        (None, 1, 1),
        (12, 0, 0),
    ],
    "conversations": [
        (0, 0, "user", "hi"),
        (0, 1, "assistant", None),
        (None, None, None, None),
        (1, 0, "system", ""),
    ],
    "pages": [],
}


def write_corpus(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all corpus tables to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), get_table_path(str(folder), name)
        )
    return str(folder)


def assert_query_matches_sql(spark: SparkSession, query: Query, data_dir: str) -> None:
    """Assert that the query returns the same columns and rows as its equivalent SQL in DuckDB."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{get_table_path(data_dir, name)}')"
            )
        actual = query(spark, data_dir)
        expected = connection.sql(equivalent_sql(query))
        assert actual.columns == list(expected.columns)
        assert_same_rows(actual, expected.fetchall())


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
