"""Rule-based quality filtering for documents and their source hosts.

If most of a host's documents fail the rules, even those that pass are treated as low quality. Raw failure rates are
noisy for hosts with few documents, so each rate is shrunk towards a beta prior fitted across all hosts (empirical
Bayes, using the moment estimator of Kleinman 1973).
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    lit,
    lower,
    regexp_replace,
    size,
    try_parse_url,
    when,
)

from tallygrove.llm.batches import map_texts
from tallygrove.llm.tables import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_with_document_key,
)
from tallygrove.operators.joins import lookup_join
from tallygrove.storage import materialize, stage_to_parquet

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 5

# Bounds on the prior's weight, in documents. The maximum applies when hosts differ only by sampling noise.
_MIN_PRIOR_WEIGHT = 2.0
_MAX_PRIOR_WEIGHT = 1e6


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document metrics (word counts or percentages) and for a host's smoothed failure rate."""

    min_words: int = 10
    max_repeated_words_percent: int = 20
    max_symbols_per_100_words: int = 30
    max_repeated_lines_percent: int = 50
    max_host_failure_rate: float = 0.5

    def checks(self) -> dict[str, Column]:
        """Map each rule name to a condition on :data:`QUALITY_METRICS` that is true when a row fails the rule."""
        n_words = col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * col("n_repeat_words")
            > self.max_repeated_words_percent * n_words,
            "symbols": 100 * col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "repeated_lines": 100 * col("n_dup_lines")
            > self.max_repeated_lines_percent * col("n_lines"),
        }


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on failure rates, parameterized by its mean and weight (effective sample size in documents)."""

    mean: float
    weight: float

    @classmethod
    def fit(cls, host_counts: DataFrame) -> BetaPrior:
        """Fit the prior to the variance of ``n_failed / n_docs`` across hosts, corrected for sampling noise."""
        n_hosts, n_docs, n_failed, squared_failures, squared_sizes = (
            host_counts.selectExpr(
                "count(*)",
                "sum(n_docs)",
                "sum(n_failed)",
                "sum(pow(n_failed, 2) / n_docs)",
                "sum(pow(n_docs, 2))",
            ).first()
        )
        mean = n_failed / n_docs if n_hosts else 0.0
        if n_hosts < 2 or n_hosts == n_docs or mean in (0, 1):
            return cls(mean, _MAX_PRIOR_WEIGHT)
        chi_square = (squared_failures - n_failed * mean) / (mean * (1 - mean))
        correlation = (chi_square - (n_hosts - 1)) / (
            n_docs - squared_sizes / n_docs - (n_hosts - 1)
        )
        weight = 1 / correlation - 1 if correlation > 0 else _MAX_PRIOR_WEIGHT
        return cls(mean, min(max(weight, _MIN_PRIOR_WEIGHT), _MAX_PRIOR_WEIGHT))

    def posterior_mean(self, n_failed: Column, n_docs: Column) -> Column:
        """Return the posterior mean failure rate for a host with the given counts."""
        return (n_failed + self.mean * self.weight) / (n_docs + self.weight)


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercased host without a leading ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def evaluate_document_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's key, ``host``, :data:`QUALITY_METRICS`, ``broken_rules``, host-level results and ``kept``.

    A row is kept if it passes every rule and its host is not rejected. Texts are read once and never shuffled.

    Null and empty texts have no words and fail as too short. Long texts are not truncated. Rows with a null host have
    a null ``host_failure_rate`` and are evaluated on the document rules only. Duplicate rows are each counted and
    returned, regardless of ID. Other columns are ignored, and empty input returns an empty result.
    """
    schema = ", ".join(f"{name} bigint" for name in QUALITY_METRICS)
    metrics = stage_to_parquet(
        map_texts(
            select_with_document_key(docs, _to_column(host).alias("host"), "text"),
            measure_text,
            schema,
        ),
        "measures",
    )
    failed_rules = array_compact(
        array(*[when(check, name) for name, check in rules.checks().items()])
    )
    checked_docs = metrics.withColumn("broken_rules", failed_rules)
    host_results = evaluate_host_quality(checked_docs, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    evaluated_docs = lookup_join(checked_docs, host_results, ["host"], "left").fillna(
        False, ["host_rejected"]
    )
    return evaluated_docs.withColumn(
        "kept", (size("broken_rules") == 0) & ~col("host_rejected")
    )


def evaluate_host_quality(
    checked_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``broken_rules`` by non-null ``host`` into counts, ``host_failure_rate`` and ``host_rejected``."""
    agg_exprs = [
        count("*").alias("n_docs"),
        count_if(size("broken_rules") > 0).alias("n_failed"),
    ]
    host_counts = materialize(
        checked_docs.filter(col("host").isNotNull()).groupBy("host").agg(*agg_exprs)
    )
    failure_rate = BetaPrior.fit(host_counts).posterior_mean(
        col("n_failed"), col("n_docs")
    )
    return host_counts.withColumns(
        {
            "host_failure_rate": failure_rate,
            "host_rejected": failure_rate > rules.max_host_failure_rate,
        }
    )


def drop_low_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop the rows rejected by :func:`evaluate_document_quality`, leaving all columns unchanged."""
    rejected = (
        evaluate_document_quality(docs, host, rules)
        .filter(~col("kept"))
        .select(*DOCUMENT_KEY, "host")
        .distinct()
    )
    return join_on_document_key(
        docs, rejected, "left_anti", also_on={"host": _to_column(host)}
    )


def measure_text(text: bytes) -> tuple[int, ...]:
    """Compute :data:`QUALITY_METRICS` for UTF-8 text, splitting words on ASCII whitespace and ignoring blank lines."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(b"".join(words).decode())
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by an n-gram that occurs more than once."""
    shifted = [words[offset:] for offset in range(_WINDOW_WORDS)]
    ngram_counts = Counter(zip(*shifted))
    if len(ngram_counts) == len(shifted[-1]):
        return 0
    n_covered = covered_end = 0
    for end, ngram in enumerate(zip(*shifted), _WINDOW_WORDS):
        if ngram_counts[ngram] > 1:
            n_covered += min(_WINDOW_WORDS, end - covered_end)
            covered_end = end
    return n_covered


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column
