"""Secret detection, including multi-part credentials that are recognizable only when their parts occur together.

A credential has up to three roles: an *identifier*, a *secret* and an *endpoint*. Strong matches are reported based on
their format alone. Weak matches, such as a high-entropy token, a user name or a host, are common in ordinary text and
are reported only near a complementary part: a secret near an identifier or endpoint, or vice versa.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, floor, inline, sequence

from tallygrove.llm.batches import map_text_batches
from tallygrove.llm.tables import document_sort_key, select_with_document_key
from tallygrove.storage import stage_to_parquet

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 200

_MIN_ENTROPY_BITS_PER_CHAR = 3.5
_PARTS_SCHEMA = "parts array<struct<kind: string, role: string, weak: boolean, scope: int, start: int, end: int>>"

# A scope ends at a blank line, an INI section header or a YAML document separator.
_SCOPE_BOUNDARY_PATTERN = re.compile(
    r"\n(?=[ \t\r]*\n|\[[^\[\]\n]+\][ \t\r]*\n|---[ \t\r]*\n)"
)


@dataclass(frozen=True)
class SecretDetector:
    """A detection rule that selects the leftmost non-overlapping matches of ``pattern`` that satisfy ``accepts``.

    The pattern must behave the same in RE2, which prefilters the texts, and in Python's ``re`` in ASCII mode.
    """

    kind: str
    role: str
    pattern: str
    weak: bool = False
    accepts: Callable[[re.Match], bool] = bool


def _has_high_entropy(match: re.Match) -> bool:
    token = match[0]
    entropy = -sum(
        n / len(token) * math.log2(n / len(token)) for n in Counter(token).values()
    )
    has_all_char_classes = all(
        any(map(predicate, token))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )
    return has_all_char_classes and entropy >= _MIN_ENTROPY_BITS_PER_CHAR


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"""[^\x00-\x20"',;<>]+"""

DETECTORS = (
    SecretDetector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        accepts=lambda match: len(match[2]) >= 6,
    ),
    SecretDetector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    SecretDetector("hex", SECRET, r"[0-9a-f]{24,}"),
    SecretDetector(
        "account",
        IDENTIFIER,
        rf"(?i)(?:\b|_)(?:user(?:_?name|_?id)?|uid|login|(?:client|account|app|key)_?s?id){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        weak=True,
    ),
    SecretDetector(
        "passphrase",
        SECRET,
        rf"(?i)(?:\b|_)(?:pwd|pass|passphrase|pin|(?:secret|access|account)_?key){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        weak=True,
    ),
    SecretDetector(
        "random",
        SECRET,
        r"[A-Za-z0-9+/_-]{20,}={0,2}",
        weak=True,
        accepts=_has_high_entropy,
    ),
    SecretDetector(
        "url",
        ENDPOINT,
        r"\b[a-z][a-z0-9+]{1,15}://[A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{1,5})?",
        weak=True,
    ),
    SecretDetector(
        "address",
        ENDPOINT,
        r"\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]{1,5})?\b",
        weak=True,
    ),
    SecretDetector(
        "host",
        ENDPOINT,
        rf"(?i)(?:\b|_)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        weak=True,
    ),
)


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[SecretDetector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return one row per document and finding.

    Each finding has ``kind``, ``role``, ``weak``, ``scope``, ``start``, ``end`` and ``linked``. Offsets are zero-based
    code point positions, and ``end`` is exclusive. A span is ``linked`` if a complementary span in the same scope is at
    most ``reach`` characters away. Weak spans are reported only if linked; strong spans are always reported. Secret
    values are never shuffled, stored or returned.

    Null and empty texts have no findings, and long texts are not truncated. Spans of different kinds may overlap or
    coincide. IDs may be null or duplicated; rows with the same ID and text are reported once. Other columns are
    ignored, and empty input returns an empty result.
    """
    if reach < 1:
        raise ValueError("The reach must be at least one character")
    scanned = map_text_batches(
        select_with_document_key(docs, "text"),
        partial(_find_candidate_parts, detectors=detectors),
        _PARTS_SCHEMA,
    )
    parts = stage_to_parquet(
        scanned.select(
            document_sort_key().alias("document"), inline("parts")
        ).distinct(),
        "credential-parts",
    )
    findings = _link_nearby_parts(parts, reach).filter(col("linked") | ~col("weak"))
    return findings.select(
        "document.doc_id", "document.text_hash", *parts.columns[1:], "linked"
    )


def _find_candidate_parts(
    texts: pa.Array, detectors: Sequence[SecretDetector]
) -> list[list]:
    """Return the candidate credential parts of each text as a single output column."""
    parts = [[] for _ in range(len(texts))]
    scope_boundaries = {}
    for detector in detectors:
        pattern = re.compile(detector.pattern, re.ASCII)
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.pattern)
        ).to_pylist():
            text = texts[row_index].as_py()
            for match in filter(detector.accepts, pattern.finditer(text)):
                if row_index not in scope_boundaries:
                    scope_boundaries[row_index] = [
                        boundary.end()
                        for boundary in _SCOPE_BOUNDARY_PATTERN.finditer(text)
                    ]
                scope = bisect_right(scope_boundaries[row_index], match.start())
                parts[row_index].append(
                    (detector.kind, detector.role, detector.weak, scope, *match.span())
                )
    return [parts]


def _link_nearby_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Add ``linked`` using a binned range join between complementary parts in the same scope.

    Bins are ``reach`` characters wide. A part's search range is wider, so it covers an edge of every bin it overlaps.
    Each bin's minimum start and maximum end are therefore enough to test for overlap without enumerating pairs.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return explode(sequence(floor(start / reach), floor(end / reach)))

    is_secret = col("role") == SECRET
    join_keys = ["document", "scope", "bin", "of_secrets"]
    bin_bounds = (
        parts.withColumn("bin", explode_bins(col("start"), col("end")))
        .withColumn("of_secrets", is_secret)
        .groupBy(*join_keys)
        .agg(F.min("start").alias("first_start"), F.max("end").alias("last_end"))
    )
    range_start = col("start") - reach
    range_end = col("end") + reach
    search_bins = parts.withColumn(
        "bin", explode_bins(range_start, range_end)
    ).withColumn("of_secrets", ~is_secret)
    overlaps = (col("first_start") <= range_end) & (col("last_end") >= range_start)
    joined = search_bins.join(bin_bounds, join_keys, "left")
    return joined.groupBy(*parts.columns).agg((count_if(overlaps) > 0).alias("linked"))
