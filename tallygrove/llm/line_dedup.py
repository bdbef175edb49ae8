"""Deduplication of repeated runs of lines using a suffix array over line IDs.

A run of consecutive lines is deleted if it has at least ``min_chars`` characters, counting one per line ending, and
the same run starts earlier in the corpus. Headings, closing braces and other short lines are therefore kept unless
they are part of a longer repeat. The first occurrence of every line is always kept.

1. Assign the same ID to identical lines. A unique line cannot be in a repeat, so it ends a sequence, as does the end
   of a document.
2. Sort the suffixes of these sequences by prefix doubling, which also gives the longest common prefix (LCP) of
   adjacent suffixes.
3. Group the occurrences of each run of d lines into an *LCP interval*: adjacent suffixes with an LCP of at least d.
   All but the earliest suffix of an interval are duplicates.
4. Merge overlapping or adjacent duplicates into maximal runs.

A long repeat is covered by its *minimal* runs, which would be too short without their first line or without their last.
There are at most two per line, and only their intervals are enumerated. The work is therefore linear even for deeply
nested intervals, and prefix doubling can stop at the length of the longest minimal run, regardless of repeat length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tallygrove.llm.suffix_array import SuffixArray, build_suffix_array
from tallygrove.llm.tables import (
    DOCUMENT_KEY,
    document_sort_key,
    join_on_document_key,
    join_aggregate,
    select_with_document_key,
)
from tallygrove.operators.ordering import add_running_totals
from tallygrove.session import shuffle_partitions
from tallygrove.storage import materialize, stage_to_parquet

MIN_RUN_CHARS = 100

_RUNS_TYPE = "array<struct<first_line: int, n_lines: int>>"


def find_repeated_runs(docs: DataFrame, min_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """Return one row per document and maximal run to delete, with a zero-based ``first_line`` and ``n_lines``."""
    if min_chars < 1:
        raise ValueError("A run has at least one character")
    symbols = materialize(_with_minimal_runs(_find_repeated_lines(docs), min_chars))
    longest_minimal_run = symbols.agg(F.max("longest")).first()[0]
    runs = _merge_overlapping_runs(
        _find_duplicate_occurrences(
            build_suffix_array(symbols.drop("document"), longest_minimal_run or 1)
        )
    )
    sequence_docs = symbols.filter("n_left = 1").select(
        "sequence", "document.doc_id", "document.text_hash"
    )
    return sequence_docs.join(runs, "sequence").drop("sequence")


def delete_repeated_runs(docs: DataFrame, min_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """Remove the runs found by :func:`find_repeated_runs` from ``text`` and record them in ``deleted_runs``.

    Lines are split on ``\\n`` and compared exactly. If every line is removed, the row is kept with an empty text.

    Null and empty texts are unchanged, and long texts are not truncated. Occurrences are ordered by ``doc_id`` (nulls
    last), then text hash, then line number. Rows with the same ID and text count as one document: all are returned,
    with the same text. Other columns pass through, but an existing ``deleted_runs`` column is overwritten. Empty
    input returns an empty result.
    """
    runs = sort_array(collect_list(struct("first_line", "n_lines"))).alias(
        "deleted_runs"
    )
    docs_with_runs = join_on_document_key(
        docs,
        find_repeated_runs(docs, min_chars).groupBy(*DOCUMENT_KEY).agg(runs),
        "left",
    )
    text = col("text")
    deleted_runs = col("deleted_runs")
    return docs_with_runs.withColumns(
        {
            "text": when(deleted_runs.isNull(), text).otherwise(
                _remove_runs(text, deleted_runs)
            ),
            "deleted_runs": coalesce(deleted_runs, array().cast(_RUNS_TYPE)),
        }
    )


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return ``document``, ``position``, ``n_chars`` and ``symbol`` (line ID) for lines that occur more than once."""
    texts = select_with_document_key(docs, "text").select(
        document_sort_key().alias("document"), "text"
    )
    lines = texts.select(
        "document", posexplode(split("text", "\n")).alias("position", "line")
    )
    digests = lines.selectExpr(
        "document",
        "position",
        "length(line) + 1 AS n_chars",
        "unhex(md5(line)) AS digest",
    )
    digests = stage_to_parquet(digests, "line-digests")
    duplicate_digests = digests.groupBy("digest").count().filter("count > 1")
    line_ids = duplicate_digests.select(
        "digest", monotonically_increasing_id().alias("symbol")
    )
    return join_aggregate(digests, line_ids, "digest").drop("digest").distinct()


def _with_minimal_runs(lines: DataFrame, min_chars: int) -> DataFrame:
    """Return the symbols to sort, with line counts for the ``shortest`` and ``longest`` minimal run starting at each.

    A ``sequence`` is a segment of consecutive repeated lines long enough to contain a run. Sequences are numbered in
    corpus order so that the sort does not need to carry document keys.
    """
    n_skipped = col("position") - row_number().over(
        Window.partitionBy("document").orderBy("position")
    )
    segment_window = Window.partitionBy("document", "stretch")
    ordered_window = segment_window.orderBy("position")
    segments = lines.repartitionByRange("document").withColumn("stretch", n_skipped)
    with_offsets = segments.withColumns(
        {
            "offset": F.sum("n_chars").over(ordered_window) - col("n_chars"),
            "stretch_chars": F.sum("n_chars").over(segment_window),
            "n_left": F.max("position").over(segment_window) - col("position") + 1,
        }
    )
    min_run_lines = (
        count("*")
        .over(segment_window.orderBy("offset").rangeBetween(0, min_chars - 1))
        .cast("int")
    )
    starts_run = col("stretch_chars") - col("offset") >= min_chars
    max_run_lines = greatest(
        "shortest", coalesce(lead("shortest").over(ordered_window), "n_left")
    )
    return (
        with_offsets.filter(col("stretch_chars") >= min_chars)
        .withColumn("shortest", when(starts_run, min_run_lines))
        .withColumn("longest", when(starts_run, max_run_lines))
        .sortWithinPartitions("document", "stretch", "position")
        .withColumn("sequence", monotonically_increasing_id() + col("n_left"))
        .select(
            "document",
            "sequence",
            "position",
            "symbol",
            "n_left",
            "shortest",
            "longest",
        )
    )


def _find_duplicate_occurrences(suffix_array: SuffixArray) -> DataFrame:
    """Return ``sequence``, ``position`` and ``n_lines`` for all but the earliest minimal run in each LCP interval.

    Whether a run is minimal depends only on its lines, so each interval is either fully enumerated or skipped.
    """
    start = struct("sequence", "position")
    n_lines = explode(sequence("shortest", "longest"))
    runs = suffix_array.entries.select(
        "place", "lcp", start.alias("start"), n_lines.alias("n_lines")
    )
    with_start_flags = runs.withColumn(
        "opens", (col("lcp") < col("n_lines")).cast("int")
    )
    slice_size = suffix_array.n_entries // shuffle_partitions(runs.sparkSession) + 1
    slice_id = expr(f"int(place div {slice_size})")
    with_interval_ids = materialize(
        add_running_totals(
            with_start_flags, ["opens"], ["place"], by=["n_lines"], slices=slice_id
        )
    )

    interval_keys = ["n_lines", "opens_so_far"]
    first_occurrences = join_aggregate(
        with_interval_ids,
        with_interval_ids.groupBy(*interval_keys).agg(F.min("start").alias("original")),
        interval_keys,
    )
    occurrences = suffix_array.suffixes.join(
        first_occurrences.select("place", "n_lines", "original"), "place"
    )
    return occurrences.filter(start != col("original")).select(
        "sequence", "position", "n_lines"
    )


def _merge_overlapping_runs(duplicate_runs: DataFrame) -> DataFrame:
    sequence_window = Window.partitionBy("sequence").orderBy("position", "n_lines")
    end = col("position") + col("n_lines")
    previous_max_end = F.max(end).over(
        sequence_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_run = col("position") > coalesce(previous_max_end, lit(-1))
    with_run_starts = duplicate_runs.withColumn(
        "opens_at", when(starts_run, col("position"))
    )
    runs = with_run_starts.withColumn(
        "first_line", F.max("opens_at").over(sequence_window)
    )
    return runs.groupBy("sequence", "first_line").agg(
        (F.max(end) - col("first_line")).alias("n_lines")
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    """Return the text without the lines covered by ``runs``, which must be sorted and disjoint."""

    def get_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(
            transform(runs, lambda run: run["first_line"] + run["n_lines"]), 0
        )
        ends = array_append(runs["first_line"], size(lines))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    return array_join(
        flatten(transform(array(split(text, "\n")), get_remaining_lines)), "\n"
    )
