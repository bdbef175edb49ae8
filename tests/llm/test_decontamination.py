"""Tests for containment-based benchmark decontamination. All benchmark items here are synthetic."""

import random

from tallygrove.llm.decontamination import drop_contaminated, find_contamination
from tallygrove.llm.queries import benchmark_contamination
from tallygrove.llm.tables import SCHEMAS
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TABLES,
    assert_query_matches_sql,
    documents,
    documents_table,
    replace_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import sort_rows, rows, table


def benchmark(spark, texts):
    return table(spark, enumerate(texts), SCHEMAS["benchmark"])


def shingles(text):
    words = text.split()
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def test_query_matches_sql(spark, corpus_dir):
    assert_query_matches_sql(spark, benchmark_contamination, corpus_dir)


def test_matching_uses_exact_threshold_and_ignores_case_and_punctuation(spark):
    item = generate_text(1, 14)
    reformatted = item.title().replace(" ", ",\n")
    texts = [
        f"{generate_text(2, 500)} ({reformatted}) {generate_text(3, 500)}",
        replace_words(item, 0, 13),
        replace_words(item, 1, 13),
        generate_text(4, 50),
    ]
    matches = find_contamination(
        documents(spark, texts), benchmark(spark, [item])
    ).drop("text_hash")
    assert rows(matches) == [(0, 0, 10, 10, 1.0), (1, 0, 8, 10, 0.8)]


def test_matches_brute_force_with_varied_item_lengths_and_boilerplate(
    spark, either_plan
):
    rng = random.Random(5)
    boilerplate = generate_text(50, 12)
    threshold = 0.5
    items = [
        generate_text(100 + n, size)
        for n, size in enumerate([5, 6, 9, 20, 45, 120, 400])
    ]
    items += [f"{boilerplate} {generate_text(200 + n, n)}".strip() for n in range(25)]
    texts = []
    for n in range(120):
        item = rng.choice(items[:7] if n % 2 else items)
        leaked_text = replace_words(
            item,
            *rng.choices(range(len(item.split())), k=rng.randint(0, len(item) // 30)),
        )
        texts.append(
            f"{generate_text(1000 + n, rng.choice([0, 30, 2000]))} {leaked_text} {generate_text(2000 + n, 10)}"
        )
    item_shingle_sets = list(map(shingles, items))
    expected = [
        (doc_id, item_id, len(item_shingles & doc_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in enumerate(item_shingle_sets)
        if len(item_shingles & doc_shingles) >= threshold * len(item_shingles)
    ]
    matches = find_contamination(
        documents(spark, texts), benchmark(spark, items), threshold
    )
    assert rows(matches.select("doc_id", "item_id", "n_shared")) == expected


def test_drops_only_contaminated_rows(spark):
    docs = with_clashing_columns(documents_table(spark, EDGE_CASE_DOCUMENTS), "item")
    items = with_clashing_columns(
        table(spark, EDGE_CASE_TABLES["benchmark"], SCHEMAS["benchmark"]),
        "doc_id",
        "item",
    )
    clean_rows = [
        row
        for row in EDGE_CASE_DOCUMENTS
        if row[0] not in (4, 5, 9) and row[1] != generate_text(6, 80)
    ]
    assert rows(drop_contaminated(docs, items)) == sort_rows(
        (*row, *CLASHING_NAMES, "item") for row in clean_rows
    )
