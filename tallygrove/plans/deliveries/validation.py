"""Load trial files with line-level validation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from tallygrove.datasets import TRIAL_FIELDS, TRIAL_LAYOUT, read_table
from tallygrove.functions.months import is_month
from tallygrove.functions.quoting import has_valid_quoting
from tallygrove.functions.text import is_blank
from tallygrove.operators.joins import lookup_join
from tallygrove.sources.delimited import LINE_SCHEMA, flag_headers, parse_lines
from tallygrove.storage import find, read_parquet, new_scratch_path

_LINE_KEY = ["file_name", "line_no"]
_TEXT_COLUMNS = [f"{name} string" for name in (*TRIAL_FIELDS, "outcome", "destination")]
_STORED_SCHEMA = ", ".join(
    [LINE_SCHEMA, "digest bigint", "revision int", *_TEXT_COLUMNS]
)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into trial fields and set ``outcome`` to the first of the following that applies.

    ``header``, ``blank``, ``bad_quoting`` (an unclosed quote, or text after a closing quote), ``wrong_field_count``,
    ``missing_id``, ``bad_completion`` (neither empty nor a valid month), ``accepted``.
    """
    line_text = col("line_text")
    separator = TRIAL_LAYOUT.separator
    malformed_reason = when(
        has_valid_quoting(line_text, separator), "wrong_field_count"
    ).otherwise("bad_quoting")
    outcome = (
        when(col("is_header"), "header")
        .when(is_blank(line_text), "blank")
        .when(
            ~has_valid_quoting(line_text, separator, len(TRIAL_FIELDS)),
            malformed_reason,
        )
        .when(col("id").isNull(), "missing_id")
        .when(~is_month(col("completion")), "bad_completion")
        .otherwise("accepted")
    )
    flagged_df = flag_headers(lines)
    return (
        parse_lines(flagged_df, separator, TRIAL_FIELDS, flagged_df.columns)
        .withColumn("outcome", outcome)
        .drop("is_header")
    )


@dataclass(frozen=True)
class TrialStore:
    """A Parquet table of validated lines, partitioned into ``accepted``, ``quarantine`` and ``skipped``.

    All three partitions are written in one pass. Loads are idempotent: only lines not yet stored are appended, so
    a rerun after an interrupted load adds exactly the missing lines. When a corrected file is redelivered, each
    changed or deleted line is appended as a new ``revision``, and readers see only the latest.
    """

    spark: SparkSession
    location: str

    def load(self, lines: DataFrame) -> None:
        """Validate ``lines`` and append new, changed and deleted ones. The input must contain complete files."""
        validated_df = validate_lines(lines).withColumns(
            {"digest": xxhash64("line_text", "outcome"), "revision": lit(0)}
        )
        if find(self.spark, self.location):
            existing_df = lookup_join(
                self._latest(),
                lines.select("file_name").distinct(),
                ["file_name"],
                "left_semi",
            )
            existing_digests = existing_df.selectExpr(
                *_LINE_KEY, "digest AS held_digest", "revision + 1 AS next_revision"
            )
            changed_df = validated_df.join(existing_digests, _LINE_KEY, "full").filter(
                "NOT digest <=> held_digest"
            )
            validated_df = changed_df.withColumn(
                "revision", coalesce("next_revision", "revision")
            ).select(*validated_df.columns)
        is_accepted = col("outcome") == "accepted"
        is_skipped = col("outcome").isNull() | col("outcome").isin("header", "blank")
        routed_df = validated_df.withColumns(
            {
                "line_text": when(~is_accepted, col("line_text")),
                "destination": when(is_accepted, "accepted")
                .when(is_skipped, "skipped")
                .otherwise("quarantine"),
            }
        )
        routed_df.write.partitionBy("destination").mode("append").parquet(self.location)

    def accepted(self) -> DataFrame:
        """Return the valid records with their source file name and line number."""
        return (
            self._stored()
            .filter("destination = 'accepted'")
            .select(*_LINE_KEY, *TRIAL_FIELDS)
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their raw text and rejection ``reason``."""
        quarantined_df = self._stored().filter("destination = 'quarantine'")
        return quarantined_df.select(
            *_LINE_KEY, "line_text", col("outcome").alias("reason")
        )

    def outcomes(self) -> DataFrame:
        """Return the validation outcome of every line."""
        return self._stored().select("line_id", "file_name", "outcome")

    def _stored(self) -> DataFrame:
        """Return the current lines, excluding deleted ones, whose latest revision is a tombstone (null outcome)."""
        return self._latest().filter(col("outcome").isNotNull())

    def _latest(self) -> DataFrame:
        """Return each line's latest revision. Corrections are rare, so an anti join avoids shuffling the lines."""
        revisions = read_parquet(
            self.spark, find(self.spark, self.location), _STORED_SCHEMA
        )
        superseded_df = revisions.filter("revision > 0").selectExpr(
            *_LINE_KEY, "revision - 1 AS revision"
        )
        return lookup_join(revisions, superseded_df, superseded_df.columns, "left_anti")


def load_validated_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid trial records, quarantine invalid lines, and return each line's validation outcome."""
    store = TrialStore(spark, new_scratch_path(spark, "validated-trials"))
    store.load(read_table(spark, data_dir, "trial_lines"))
    return store.outcomes()
