"""Queries that match trial sponsors against the pharma company list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, zeroifnull

from tallygrove.datasets import read_table
from tallygrove.functions.text import clean_name, empty_to_null, strip_quotes
from tallygrove.operators.components import connected_components
from tallygrove.operators.frequency import counts_excluding, group_count
from tallygrove.operators.joins import (
    anti_join,
    distinct_values,
    lookup_join,
    subtract_keep_duplicates,
)
from tallygrove.operators.near_matches import one_edit_join
from tallygrove.operators.ranking import top_k
from tallygrove.plans.registry.questions import TOP_SPONSORS
from tallygrove.storage import materialize


def ownership_groups(pharma: DataFrame, trials: DataFrame) -> DataFrame:
    """Group company names by connected component of the undirected ownership graph.

    A group is named after its first member in code point order. ``group_size`` is the number of names in the group,
    and ``group_trials`` is the number of trial rows they sponsor.
    """
    edges = pharma.select(
        *[empty_to_null(name).alias(name) for name in ("company", "parent_company")]
    )
    members = materialize(connected_components(edges, "company", "parent_company"))
    trial_counts = group_count(trials, col("sponsor").alias("node"))
    groups = (
        members.join(trial_counts, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("group_name"),
            count("*").alias("group_size"),
            zeroifnull(F.sum("n")).alias("group_trials"),
        )
    )
    return (
        lookup_join(members, groups, ["component"])
        .drop("component")
        .withColumnRenamed("node", "company_name")
    )


def non_pharma_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trial rows whose sponsor is not a pharma parent company. Rows with a null sponsor are kept."""
    trials = read_table(spark, data_dir, "trials").select(
        "id", "sponsor", "status", "file_year"
    )
    return anti_join(
        trials,
        "sponsor",
        read_table(spark, data_dir, "pharma").select("parent_company"),
    )


def subtract_pharma_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial row's sponsor, excluding any that match a parent company name with its quotes stripped."""
    sponsors = read_table(spark, data_dir, "trials").select("sponsor")
    parents = read_table(spark, data_dir, "pharma").select(
        strip_quotes("parent_company")
    )
    return subtract_keep_duplicates(sponsors, parents)


def top_non_pharma_sponsors_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's top ten sponsors, excluding pharma parent companies and subsidiaries.

    Matching ignores case, quotes and spacing. Rows are pre-aggregated by raw name to avoid cleaning once per row.
    The cleaning is wrapped in a generator to block predicate pushdown: otherwise Spark would push the filters on the
    cleaned name, and the cleaning expression with them, below that aggregation.
    """
    raw_counts = group_count(
        read_table(spark, data_dir, "trials"), "file_year", "sponsor"
    )
    cleaned = raw_counts.withColumn(
        "sponsor", _explode_cleaned_names("sponsor")
    ).filter(col("sponsor") != "")
    counts = cleaned.groupBy("file_year", "sponsor").agg(F.sum("n").alias("n"))
    companies = read_table(spark, data_dir, "pharma").select(
        _explode_cleaned_names("company", "parent_company")
    )
    non_pharma = counts.join(
        distinct_values(companies, "sponsor"), "sponsor", "left_anti"
    )
    return top_k(non_pharma, "sponsor", TOP_SPONSORS, by=["file_year"]).select(
        "file_year", "place", "sponsor", "n"
    )


def sponsor_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched sponsors at edit distance 1 from a pharma parent company, with that parent and a row count."""
    trials = read_table(spark, data_dir, "trials").filter(col("sponsor") != "")
    parents = (
        read_table(spark, data_dir, "pharma")
        .select("parent_company")
        .filter(col("parent_company") != "")
    )
    unmatched = counts_excluding(trials, "sponsor", parents)
    matches = one_edit_join(unmatched, "sponsor", parents.distinct(), "parent_company")
    return matches.select("sponsor", "parent_company", "n")


def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pharma company with its ownership group and that group's size and trial row count."""
    return ownership_groups(
        read_table(spark, data_dir, "pharma"), read_table(spark, data_dir, "trials")
    )


def _explode_cleaned_names(*columns: str) -> Column:
    return explode(array(*map(clean_name, columns)))
