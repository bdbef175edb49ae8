"""Tests for near-duplicate clustering with tensored MinHash."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallygrove.llm.minhash import (
    HASHES_PER_HALF,
    TensoredMinHash,
    miss_probability,
    shares_lsh_bucket,
)
from tallygrove.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from tallygrove.llm.queries import near_duplicate_components
from tallygrove.llm.tiles import BLOCK_SHINGLES_CONF
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_DOCUMENTS,
    assert_query_matches_sql,
    documents,
    documents_table,
    replace_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import sort_rows, rows, settings


def brute_force_clusters(texts, threshold):
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in map(str.split, texts)
    ]
    components = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            Fraction(
                len(shingle_sets[a] & shingle_sets[b]),
                len(shingle_sets[a] | shingle_sets[b]),
            )
            >= threshold
        ):
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    return list(enumerate(components))


def test_query_matches_sql(spark, corpus_dir):
    assert_query_matches_sql(spark, near_duplicate_components, corpus_dir)


def test_lsh_miss_rate_matches_theoretical_probability():
    rng = np.random.default_rng(1)
    minhash = TensoredMinHash.for_threshold(0.8, 1e-5)
    n_halves = len(minhash.multipliers) // HASHES_PER_HALF
    assert miss_probability(0.8, n_halves) <= 1e-5 < miss_probability(0.8, n_halves - 1)
    for n_common in (20, 40, 80):
        n_misses = 0
        for union in rng.integers(-(2**63), 2**63, (1500, 100)):
            a = union[: 50 + n_common // 2]
            b = union[50 - n_common // 2 :]
            n_misses += not shares_lsh_bucket(
                minhash.half_keys(a), minhash.half_keys(b)[None]
            )[0]
        assert n_misses / 1500 == pytest.approx(
            miss_probability(n_common / 100, n_halves), abs=0.04
        )


@pytest.mark.parametrize("block_shingles", [3_000, 400_000])
def test_skewed_buckets_chains_and_borderline_pairs_match_brute_force(
    spark, block_shingles
):
    rng = random.Random(7)
    original = generate_text(1, 104)
    passage = generate_text(2, 60)
    texts = [
        replace_words(original, *rng.sample(range(0, 104, 8), rng.randint(1, 4)))
        for _ in range(120)
    ]
    texts += [f"{passage} {generate_text(100 + n, 4 + n % 25)}" for n in range(80)]
    texts += [
        " ".join(generate_text(3, 400).split()[start : start + 100])
        for start in range(0, 200, 10)
    ]
    texts += [
        generate_text(4, 104),
        generate_text(4, 84),
        generate_text(5, 104),
        generate_text(5, 83),
        *texts[:10],
    ]
    with settings(spark, {BLOCK_SHINGLES_CONF: block_shingles}):
        clusters = cluster_near_duplicates(documents(spark, texts))
    assert rows(clusters.select("doc_id", "component_id")) == brute_force_clusters(
        texts, Fraction(4, 5)
    )


def test_keeps_one_row_per_cluster(spark, either_plan):
    deduplicated = drop_near_duplicates(
        with_clashing_columns(documents_table(spark, EDGE_CASE_DOCUMENTS))
    )
    expected = {
        row
        for row in EDGE_CASE_DOCUMENTS
        if row[0] != 5 and row[1] != generate_text(0, 120)
    }
    assert rows(deduplicated) == sort_rows((*row, *CLASHING_NAMES) for row in expected)
