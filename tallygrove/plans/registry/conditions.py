"""Queries on study conditions, which are stored as a comma-separated list in each trial row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    posexplode,
)

from tallygrove.datasets import read_table
from tallygrove.functions.text import fold, split_literal
from tallygrove.operators.cooccurrence import count_cooccurrences
from tallygrove.operators.frequency import count_entities, group_count, explode_entries
from tallygrove.operators.joins import anti_join
from tallygrove.operators.ranking import top_k
from tallygrove.operators.sketches import frequent_items
from tallygrove.plans.registry.questions import TOP_CONDITIONS

# Minimum share of all occurrences for a frequent condition. Conditions within the tolerance below it may also appear.
DOMINANT_SHARE = 0.005
SHARE_TOLERANCE = 0.001


def conditions_after_first_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conditions ranked second to sixth across all snapshots.

    Empty entries and null lists are counted as an empty string, which usually ranks first.
    """
    entries = explode(split_literal(coalesce("conditions", lit("")), ","))
    counts = group_count(
        read_table(spark, data_dir, "trials").select(entries.alias("condition_name")),
        "condition_name",
    )
    return top_k(counts, "condition_name", TOP_CONDITIONS, skip=1).select(
        "place", "condition_name", "n"
    )


def trial_condition_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each condition list into one row per entry, with its 1-based position.

    Empty entries are kept so that the original list can be reconstructed.
    """
    entries = posexplode(split_literal("conditions", ",")).alias(
        "piece_no", "condition_name"
    )
    exploded = read_table(spark, data_dir, "trials").select("id", "file_year", entries)
    return exploded.withColumn("piece_no", col("piece_no") + 1)


def cleaned_condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and distinct studies per snapshot and condition, ignoring case and surrounding whitespace."""
    entries = explode_entries(
        read_table(spark, data_dir, "trials"),
        "conditions",
        "condition_name",
        clean=fold,
    )
    counts = count_entities(entries, "id", by=["file_year", "condition_name"])
    return counts.drop("n_ids").withColumnsRenamed(
        {"n_rows": "n", "n_distinct": "n_studies"}
    )


def top_conditions_per_sponsor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sponsor's top five conditions by distinct study count, excluding pharma parent companies."""
    trials = read_table(spark, data_dir, "trials").filter(
        "id IS NOT NULL AND sponsor IS NOT NULL"
    )
    non_pharma = anti_join(
        trials,
        "sponsor",
        read_table(spark, data_dir, "pharma").select("parent_company"),
    )
    counts = (
        explode_entries(non_pharma, "conditions", "condition_name")
        .groupBy("sponsor", "condition_name")
        .agg(count_distinct("id").alias("n_studies"))
    )
    ranked = top_k(
        counts, "condition_name", TOP_CONDITIONS, count="n_studies", by=["sponsor"]
    )
    return ranked.select("sponsor", "place", "condition_name", "n_studies")


def condition_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct studies for each pair of co-occurring conditions."""
    pairs = count_cooccurrences(
        read_table(spark, data_dir, "trials"), "id", "conditions"
    )
    return pairs.toDF("condition_a", "condition_b", "n_studies")


def approx_frequent_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conditions that make up at least 0.5% of all occurrences, without counting every rare condition."""
    entries = explode_entries(
        read_table(spark, data_dir, "trials"), "conditions", "condition_name"
    )
    return frequent_items(entries, "condition_name", DOMINANT_SHARE, SHARE_TOLERANCE)
