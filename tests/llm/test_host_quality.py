"""Tests for document quality rules and host-level verdicts."""

import numpy as np
import pytest

from tallygrove.llm.host_quality import (
    BetaPrior,
    drop_low_quality,
    evaluate_document_quality,
    measure_text,
    extract_host,
)
from tallygrove.llm.queries import quality_verdicts
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_DOCUMENTS,
    assert_query_matches_sql,
    documents_table,
    generate_text,
    with_clashing_columns,
)
from tests.support import sort_rows, rows, table


@pytest.mark.parametrize(
    "text, measures",
    [
        ("", (0, 0, 0, 0, 0, 0)),
        ("é é <b>\n \n\n\né é <b>\n \n", (4, 12, 4, 2, 1, 0)),
        ("a b c d e x a b c d e y", (12, 12, 0, 1, 0, 10)),
        ("a a a a a", (5, 5, 0, 1, 0, 0)),
        ("a a a a a a", (6, 6, 0, 1, 0, 6)),
        ("a\na\r\na\nA", (4, 4, 0, 4, 1, 0)),
    ],
)
def test_text_metrics_match_hand_computed_values(text, measures):
    assert measure_text(text.encode()) == measures


def test_query_matches_sql(spark, corpus_dir):
    assert_query_matches_sql(spark, quality_verdicts, corpus_dir)


def test_prior_fit_recovers_beta_parameters(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 60, 4000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    prior = BetaPrior.fit(
        table(
            spark,
            zip(sizes.tolist(), failures.tolist()),
            "n_docs bigint, n_failed bigint",
        )
    )
    assert (prior.mean, prior.weight) == pytest.approx((0.2, 10), rel=0.1)


def test_host_is_rejected_only_with_sufficient_evidence(spark, either_plan):
    counts_by_host = {"spam": (5, 25), "unlucky": (1, 2), None: (1, 20)} | {
        f"site{n}": (20, n % 5) for n in range(40)
    }
    outcomes = [
        (host, ok)
        for host, (good, bad) in counts_by_host.items()
        for ok in [True] * good + [False] * bad
    ]
    docs = [
        (n, generate_text(n, 20 if ok else 3), "en", host, 0)
        for n, (host, ok) in enumerate(outcomes)
    ]
    retained_counts = dict(
        drop_low_quality(documents_table(spark, docs))
        .groupBy("source")
        .count()
        .collect()
    )
    assert retained_counts == {
        host: good for host, (good, _) in counts_by_host.items() if host != "spam"
    }


def test_extracts_hosts_from_urls(spark):
    urls = ["https://WWW.Example.org/a", "http://example.org:80", "no url at all", None]
    docs = table(
        spark,
        [(n, "text", url) for n, url in enumerate(urls)],
        "doc_id bigint, text string, url string",
    )
    hosts = evaluate_document_quality(docs, extract_host("url")).select(
        "doc_id", "host"
    )
    assert rows(hosts) == [(0, "example.org"), (1, "example.org"), (2, None), (3, None)]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    filtered = drop_low_quality(
        with_clashing_columns(documents_table(spark, EDGE_CASE_DOCUMENTS), "kept")
    )
    expected = [
        row
        for row in EDGE_CASE_DOCUMENTS
        if row[0] in (0, 6, None, -8, 9, 11, 2**62) and row[1]
    ]
    assert rows(filtered) == sort_rows(
        (*row, *CLASHING_NAMES, "kept") for row in expected
    )
