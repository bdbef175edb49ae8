"""Build training samples from multi-speaker conversations by rotating the assistant role.

Each conversation is rendered once per participant. That participant's turns take the assistant role and are included
in the loss mask. All other participants are rendered as named users and are masked out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from tallygrove.operators.joins import LookupTable, lookup_join
from tallygrove.operators.ordering import (
    SLICE_COLUMN,
    assign_range_slices,
    add_running_totals,
)
from tallygrove.storage import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
PART_BYTES = 2**20

_TURN_FIELDS = ("turn", "speaker", "text")

# Minimum size counted for each turn, which also caps the number of turns per part.
_MIN_TURN_BYTES = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``<start><role>[ name=<speaker>]``, a newline, the text and ``<end>``."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def header(self, speaker: Column, assistant: Column) -> Column:
        """Build the header for a turn by ``speaker``, with ``assistant`` in the assistant role."""
        name = regexp_replace(coalesce(speaker, lit(UNKNOWN_SPEAKER)), r"\s", "_")
        named_user = concat(lit("user name="), self._defuse(name))
        role = (
            when(speaker == SYSTEM, SYSTEM)
            .when(speaker == assistant, "assistant")
            .otherwise(named_user)
        )
        return concat(lit(self.start), role, lit("\n"))

    def body(self, text: Column) -> Column:
        """Return the escaped text followed by the end marker, which the model must also learn to generate."""
        return concat(self._defuse(text), lit(self.end))

    def _defuse(self, text: Column) -> Column:
        """Escape markers in ``text`` by inserting a space, so they cannot be parsed as turn boundaries."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def rotate_perspectives(
    conversations: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    Returns one row per ``conv_id``, participant (``perspective``) and ``part_no``, with ``n_turns``, ``text`` and
    ``mask``. ``mask`` lists the spans of ``text`` to train on, as zero-based code point offsets ``start`` (inclusive)
    and ``end`` (exclusive).

    Conversations larger than ``part_bytes`` are split at turn boundaries into parts of roughly that size, which are
    rendered by separate tasks. Concatenating the parts in ``part_no`` order gives the full text. All other
    conversations have a single part, numbered 0.

    System turns keep their role, and turns with a null speaker are attributed to a user named ``unknown``. Neither
    counts as a participant, so a conversation with only such turns produces no rows. Empty input gives an empty result.
    Null text is treated as empty, and text is never truncated. Turns are sorted by ``turn``, speaker and text, nulls
    first, and exact duplicates are dropped. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored.
    """
    text = coalesce("text", lit(""))
    size = greatest(octet_length(text), lit(_MIN_TURN_BYTES))
    turns = conversations.select(
        "conv_id",
        "turn",
        col(speaker_col).cast("string").alias("speaker"),
        text.alias("text"),
        size.alias("size"),
    )
    oversized = (
        turns.groupBy("conv_id")
        .agg(F.sum("size").alias("size"))
        .filter(col("size") > part_bytes)
    )
    oversized_ids = LookupTable(oversized.select("conv_id"), ["conv_id"])
    views = _build_short_conversation_views(
        oversized_ids.join(turns, how="left_anti", null_safe=True)
    )
    if not oversized_ids.table.isEmpty():
        views = views.unionByName(
            _build_long_conversation_views(
                oversized_ids.join(turns, how="left_semi", null_safe=True), part_bytes
            )
        )
    return _apply_chat_template(views, template)


def _build_short_conversation_views(turns: DataFrame) -> DataFrame:
    """Collect each conversation's ``turns`` and return one row per participant."""
    conversations = turns.groupBy("conv_id").agg(_collect_sorted_turns())
    participants = F.filter(
        array_distinct("turns.speaker"), lambda speaker: speaker != SYSTEM
    )
    return conversations.withColumn("part_no", lit(0).cast("bigint")).withColumn(
        "perspective", explode(participants)
    )


def _build_long_conversation_views(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Split ``turns`` into parts and return one row per part and participant of the full conversation."""
    sliced = materialize(
        assign_range_slices(turns.distinct(), _TURN_FIELDS, by=["conv_id"])
    )
    with_totals = add_running_totals(
        sliced, ["size"], _TURN_FIELDS, by=["conv_id"], slices=col(SLICE_COLUMN)
    )
    part_no = expr(f"(size_so_far - size) div {part_bytes}").alias("part_no")
    parts = with_totals.groupBy("conv_id", part_no).agg(_collect_sorted_turns())
    participants = sliced.filter(col("speaker") != SYSTEM).select(
        "conv_id", col("speaker").alias("perspective")
    )
    return lookup_join(parts, participants.distinct(), ["conv_id"], null_safe=True)


def _collect_sorted_turns() -> Column:
    return sort_array(collect_set(struct(*_TURN_FIELDS))).alias("turns")


def _apply_chat_template(views: DataFrame, template: ChatTemplate) -> DataFrame:
    def build_segment(turn: Column) -> Column:
        return struct(
            template.header(turn["speaker"], col("perspective")).alias("header"),
            template.body(turn["text"]).alias("body"),
            turn["speaker"].eqNullSafe(col("perspective")).alias("trained"),
        )

    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc["offset"] + length(segment["header"])
        end = start + length(segment["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(segment["trained"], extended_spans).otherwise(acc["spans"])
        return struct((end + 1).alias("offset"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    mask = aggregate(
        "segments",
        struct(lit(0).alias("offset"), empty_spans.alias("spans")),
        accumulate_spans,
    )["spans"]
    rendered = transform(
        "segments",
        lambda segment: concat(segment["header"], segment["body"], lit("\n")),
    )
    return views.withColumn("segments", transform("turns", build_segment)).select(
        "conv_id",
        "perspective",
        "part_no",
        F.size("segments").alias("n_turns"),
        array_join(rendered, "").alias("text"),
        mask.alias("mask"),
    )
