"""Brute-force reference implementations used to verify the library's results."""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections import Counter
from collections.abc import Iterable, Sequence


def members(zip_bytes: bytes) -> dict[str, bytes] | None:
    """Return an archive's file contents keyed by name, or ``None`` if it is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        return {
            info.filename: archive.read(info)
            for info in archive.infolist()
            if not info.filename.endswith("/")
        }
    except zipfile.BadZipFile:
        return None


def read_member_texts(zip_bytes: bytes, prefix: str) -> dict[str, str]:
    """Return the decoded text of the archive members matching ``<prefix>*.csv``."""
    files = members(zip_bytes) or {}
    return {
        name: files[name].decode()
        for name in files
        if name.startswith(prefix) and name.endswith(".csv")
    }


def deduplicate_uploads(uploads: Iterable[dict]) -> dict[bytes, int]:
    """Map each distinct archive to its lowest upload id."""
    return {
        upload["zip_bytes"]: upload["upload_id"]
        for upload in sorted(uploads, key=lambda row: -row["upload_id"])
    }


def data_lines(text: str) -> list[str]:
    """Return the non-blank lines, excluding the header and any repeats of it."""
    header, *lines = re.split("\r?\n", text)
    return [line for line in lines if line != header and line.strip(" ")]


def parse_quoted_records(text: str, separator: str) -> list[list[str]]:
    """Parse delimited text into records one character at a time, allowing multiline quoted fields."""
    records = []
    fields = []
    field = ""
    state = "start"
    for token in re.findall("\r\n|.", text + "\n", re.DOTALL):
        if state == "quoted":
            field, state = (field, "closed") if token == '"' else (field + token, state)
        elif token == '"' and state in ("start", "closed"):
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif token in (separator, "\n", "\r\n"):
            fields = [*fields, field]
            field = ""
            state = "start"
            if token != separator:
                records, fields = [*records, fields], []
        else:
            field, state = field + token, "plain"
    return records


def parse_csv_fields(
    line: str, separator: str, n_fields: int
) -> tuple[str | None, ...]:
    """Parse a line's first ``n_fields`` fields with ``csv.reader``, using ``None`` for empty or missing ones."""
    return pad_or_truncate_fields(
        next(csv.reader([line], delimiter=separator), []), n_fields
    )


def pad_or_truncate_fields(
    fields: Sequence[str], n_fields: int
) -> tuple[str | None, ...]:
    """Return exactly ``n_fields`` fields, using ``None`` for empty or missing ones."""
    return tuple(field or None for field in [*fields, *[""] * n_fields][:n_fields])


def rank_by_frequency(values: Iterable[str | None]) -> list[tuple]:
    """Return (rank, value, count) tuples by descending count, breaking ties in code point order with nulls last."""
    sorted_counts = sorted(
        Counter(values).items(), key=lambda item: (-item[1], item[0] is None, item[0])
    )
    return [(rank, *item) for rank, item in enumerate(sorted_counts, 1)]


def auc(scored: Iterable[tuple[float, int]]) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    scored = list(scored)
    positives, negatives = (
        [score for score, label in scored if label == target_label]
        for target_label in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / len(positives) / len(negatives)


def trapezoid_area(points: Sequence[tuple[float, float]]) -> float:
    """Compute the area under a curve of ordered (x, y) points using the trapezoidal rule."""
    return sum(
        (x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(points, points[1:])
    )


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance in code points."""
    previous = list(range(len(right) + 1))
    for row, a in enumerate(left, 1):
        current = [row]
        for column, b in enumerate(right, 1):
            current.append(
                min(
                    previous[column] + 1,
                    current[-1] + 1,
                    previous[column - 1] + (a != b),
                )
            )
        previous = current
    return previous[-1]


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components as sets of nodes, ignoring null nodes."""
    components = set()
    for edge in edges:
        endpoints = frozenset(edge) - {None}
        overlapping = {component for component in components if component & endpoints}
        components = (components - overlapping) | {endpoints.union(*overlapping)}
    return components - {frozenset()}
