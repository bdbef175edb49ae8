"""Reconcile three naive implementations of the registry queries that give different results for the same input.

``dataframe``
    Parses the files as CSV, so repeated headers are treated as records. Uses row counts everywhere, even for studies.
    Empty entries in a condition list count as a condition.
``sql``
    Reads the same records but counts non-null values: ids for studies, study types for types and sponsors for months,
    so rows with a null in the counted column are excluded.
``positional``
    Splits lines on every separator and drops repeated headers. Counts distinct ids. Missing values are empty strings,
    company names are truncated at the first comma, the top condition is assumed to be blank and skipped,
    and any string ending in the year is accepted as a month.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    exists,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tallygrove.datasets import (
    COMPLETED,
    PHARMA_LAYOUT,
    REPORT_YEAR,
    TRIAL_LAYOUT,
    get_table_path,
)
from tallygrove.functions.months import is_month_in_year, parse_month
from tallygrove.functions.text import split_literal, strip_quotes
from tallygrove.operators.crosstab import pivot_counts
from tallygrove.operators.frequency import count_in_one_pass
from tallygrove.operators.joins import distinct_values
from tallygrove.operators.ranking import top_k
from tallygrove.plans.registry.completions import is_completed_in_year
from tallygrove.plans.registry.questions import TOP_CONDITIONS, TOP_SPONSORS
from tallygrove.sources.delimited import (
    drop_headers,
    drop_first_and_blank_lines,
    parse_lines,
    read_lines,
    split_lines,
)


def reconcile(
    spark: SparkSession, trial_location: str, pharma_location: str, year: int
) -> dict[str, DataFrame]:
    """Run all three versions of the five registry queries and report the mismatches.

    ``answers`` has one row per ``question`` and ``item`` with each version's count, or null if that version omits the
    item. ``difference`` is ``listing`` if any version omits the item, ``count`` if all include it but the counts
    differ, and null if they match. ``disagreements`` has only the rows with a difference.
    """
    trial_lines = read_lines(spark, trial_location)
    pharma_lines = read_lines(spark, pharma_location)
    reports = _build_csv_reports(trial_lines, pharma_lines, year)
    reports["positional"] = _build_positional_report(trial_lines, pharma_lines, year)

    labelled = (
        result.select(
            lit(version), struct(lit(question).alias("question"), "item"), "n"
        )
        for version, report in reports.items()
        for question, result in report.items()
    )
    entries = reduce(DataFrame.union, labelled).toDF("version", "entry", "n")
    count_cols = [f"n_{version}" for version in reports]
    pivoted = (
        pivot_counts(entries, "entry", "version", list(reports))
        .wide("n_")
        .select("entry.*", *count_cols)
    )
    any_missing = exists(array(*count_cols), lambda count: count.isNull())
    difference = when(any_missing, "listing").when(
        least(*count_cols) != greatest(*count_cols), "count"
    )
    comparison = pivoted.withColumn("difference", difference)
    return {
        "answers": comparison,
        "disagreements": comparison.filter("difference IS NOT NULL"),
    }


def reconcile_report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatches between the three versions of the 2021 report on the raw input files."""
    locations = get_table_path(data_dir, "trial_lines"), get_table_path(
        data_dir, "pharma_lines"
    )
    return reconcile(spark, *locations, REPORT_YEAR)["disagreements"]


def _build_csv_reports(
    trial_lines: DataFrame, pharma_lines: DataFrame, year: int
) -> dict[str, dict[str, DataFrame]]:
    is_completed = (col("status") == COMPLETED) & is_month_in_year(
        col("completion"), year
    )
    month_key = when(
        is_completed, array(date_format(parse_month(col("completion")), "MMM yyyy"))
    )
    total_key = array(lit(None).cast("string"))
    counts = count_in_one_pass(
        parse_lines(
            drop_first_and_blank_lines(trial_lines),
            TRIAL_LAYOUT.separator,
            TRIAL_LAYOUT.fields,
        ),
        {
            "rows": total_key,
            "rows with id": when(col("id").isNotNull(), total_key),
            "types": array("study_type"),
            "conditions": split_literal("conditions", ","),
            "sponsors": array("sponsor"),
            "months": month_key,
            "months with sponsor": when(col("sponsor").isNotNull(), month_key),
        },
    )
    companies = parse_lines(
        drop_first_and_blank_lines(pharma_lines),
        PHARMA_LAYOUT.separator,
        PHARMA_LAYOUT.fields,
    )
    row_counts = {
        "studies": counts["rows"],
        "types": counts["types"],
        "conditions": top_k(counts["conditions"], "item", TOP_CONDITIONS),
        "sponsors": _top_non_pharma_sponsors(
            counts["sponsors"], companies.select("parent_company")
        ),
        "months": counts["months"],
    }
    non_null_counts = {
        "studies": counts["rows with id"],
        "types": counts["types"].withColumn(
            "n", when(col("item").isNull(), 0).otherwise(col("n"))
        ),
        "months": counts["months"]
        .drop("n")
        .join(counts["months with sponsor"], "item", "left")
        .fillna(0),
    }
    return {"dataframe": row_counts, "sql": row_counts | non_null_counts}


def _build_positional_report(
    trial_lines: DataFrame, pharma_lines: DataFrame, year: int
) -> dict[str, DataFrame]:
    trials = split_lines(
        drop_headers(trial_lines), TRIAL_LAYOUT.separator, TRIAL_LAYOUT.positions()
    )
    counts = count_in_one_pass(
        trials.filter(col("n_fields") >= len(TRIAL_LAYOUT.fields)),
        {
            "studies": array("id"),
            "types": array("study_type"),
            "conditions": split_literal("conditions", ","),
            "sponsors": array("sponsor"),
            "months": when(is_completed_in_year(year), array("completion")),
        },
        only_distinct=["studies"],
    )
    companies = split_lines(
        drop_headers(pharma_lines), PHARMA_LAYOUT.separator, PHARMA_LAYOUT.positions()
    )
    return counts | {
        "conditions": top_k(counts["conditions"], "item", TOP_CONDITIONS, skip=1),
        "sponsors": _top_non_pharma_sponsors(
            counts["sponsors"], companies.select(strip_quotes("parent_company"))
        ),
    }


def _top_non_pharma_sponsors(counts: DataFrame, parents: DataFrame) -> DataFrame:
    return top_k(
        counts.join(distinct_values(parents, "item"), "item", "left_anti"),
        "item",
        TOP_SPONSORS,
    )
