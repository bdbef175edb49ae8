"""Build the yearly trial registry report from text files or zip archives.

The report has five sections, each an ordered DataFrame of ``place``, ``item`` and ``n``: the number of distinct
``studies``, all study ``types``, the top five ``conditions``, the top ten ``sponsors`` that are not pharmaceutical
companies, and completed studies by month (``months``).

Decompression and parsing cost far more than counting, so all five sections are aggregated in a single pass.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, col, concat_ws, lit, month, when

from tallygrove.datasets import (
    COMPLETED,
    PHARMA_LAYOUT,
    REPORT_YEAR,
    TRIAL_LAYOUT,
    FileLayout,
    get_table_path,
)
from tallygrove.functions.months import is_month_in_year, month_name, parse_month
from tallygrove.functions.quoting import parse_fields
from tallygrove.functions.text import empty_to_null, split_literal
from tallygrove.operators.frequency import count_in_one_pass
from tallygrove.operators.ranking import rank_all, top_k
from tallygrove.plans.deliveries.files import QUESTION_FIELDS, named_fields
from tallygrove.plans.registry.completions import is_completed_in_year
from tallygrove.plans.registry.questions import TOP_CONDITIONS, TOP_SPONSORS
from tallygrove.sources.archives import read_uploads, unpack_distinct
from tallygrove.sources.delimited import read_lines, split_lines
from tallygrove.sources.titled import HeaderMappedFiles
from tallygrove.storage import materialize

QUESTIONS = ("studies", "types", "conditions", "sponsors", "months")

logger = logging.getLogger(__name__)


def report_from_files(
    spark: SparkSession,
    trial_location: str,
    pharma_location: str,
    year: int,
    by_header: bool = False,
) -> dict[str, DataFrame]:
    """Build the report from a yearly snapshot of trial and company files, with months in calendar order.

    With ``by_header``, columns are resolved by header name, so their order may vary between files. Files missing a
    required column are then excluded and listed in ``skipped``, with the missing column names in ``lacks``.
    """
    inputs = [
        (trial_location, TRIAL_LAYOUT, QUESTION_FIELDS),
        (pharma_location, PHARMA_LAYOUT, ["parent_company"]),
    ]
    if not by_header:
        return _build_report(
            *[
                named_fields(read_lines(spark, path), layout, names)
                for path, layout, names in inputs
            ],
            year,
        )
    trials, companies = (
        _read_files_by_header(spark, *input_spec) for input_spec in inputs
    )
    skipped = trials.skipped().union(companies.skipped())
    return _build_report(trials.records(), companies.records(), year) | {
        "skipped": skipped
    }


def report_from_archives(
    spark: SparkSession, location: str, year: int
) -> dict[str, DataFrame]:
    """Build the report from zip archives, listing any that could not be read in ``unreadable``.

    Trial fields are extracted by position, ignoring quotes. Months are the raw completion strings that end in
    ``year``, ranked by count. Nothing is extracted to disk, so stale files from earlier runs cannot interfere.
    """
    patterns = [TRIAL_LAYOUT.member_pattern, PHARMA_LAYOUT.member_pattern]
    lines = unpack_distinct(
        read_uploads(spark, location), patterns
    ).lines_and_failures()
    split_df = split_lines(
        lines,
        TRIAL_LAYOUT.separator,
        TRIAL_LAYOUT.positions(QUESTION_FIELDS),
        keep=lines.columns,
    )
    is_trial = _matches_member_pattern(TRIAL_LAYOUT) & (
        col("n_fields") >= len(TRIAL_LAYOUT.fields)
    )
    parsed_df = split_df.withColumns(
        {"is_trial": is_trial} | {name: empty_to_null(name) for name in QUESTION_FIELDS}
    )

    company = parse_fields(
        col("line_text"), PHARMA_LAYOUT.separator, PHARMA_LAYOUT.fields
    )
    occurrences = {
        name: when(col("is_trial"), items)
        for name, items in _items_by_question(is_completed_in_year(year)).items()
    }
    occurrences["parents"] = when(
        _matches_member_pattern(PHARMA_LAYOUT), array(company["parent_company"])
    )
    occurrences["unreadable"] = when(
        ~col("readable"), array(concat_ws(" #", "zip_name", "upload_id"))
    )
    counts = count_in_one_pass(parsed_df, occurrences, only_distinct=["studies"])

    unreadable = counts["unreadable"].select(col("item").alias("upload"))
    if n_unreadable := unreadable.count():
        logger.warning(
            "%d unreadable archives at %s are left out of the report",
            n_unreadable,
            location,
        )
    return _rank_answers(
        counts, counts["parents"], rank_all(counts["months"], "item")
    ) | {"unreadable": unreadable}


def union_answers(report: Mapping[str, DataFrame]) -> DataFrame:
    """Union the five report sections, labelling each row with its ``question``."""
    return reduce(
        DataFrame.union,
        (report[name].select(lit(name).alias("question"), "*") for name in QUESTIONS),
    )


def trial_report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 2021 report from the trial and company files."""
    locations = get_table_path(data_dir, "trial_lines"), get_table_path(
        data_dir, "pharma_lines"
    )
    return union_answers(report_from_files(spark, *locations, REPORT_YEAR))


def trial_report_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 2021 report from the trial and company files, resolving each file's columns by header name."""
    locations = get_table_path(data_dir, "trial_lines"), get_table_path(
        data_dir, "pharma_lines"
    )
    return union_answers(
        report_from_files(spark, *locations, REPORT_YEAR, by_header=True)
    )


def trial_report_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 2021 report from the uploaded archives."""
    return union_answers(
        report_from_archives(
            spark, get_table_path(data_dir, "zip_uploads"), REPORT_YEAR
        )
    )


def _read_files_by_header(
    spark: SparkSession, location: str, layout: FileLayout, names: Sequence[str]
) -> HeaderMappedFiles:
    files = HeaderMappedFiles(
        read_lines(spark, location), layout.separator, layout.titles_of(names)
    )
    files.warn_of_skipped(location)
    return files


def _build_report(
    trials: DataFrame, companies: DataFrame, year: int
) -> dict[str, DataFrame]:
    """Build the five report sections from parsed records."""
    is_completed = (col("status") == COMPLETED) & is_month_in_year(
        col("completion"), year
    )
    counts = count_in_one_pass(
        trials, _items_by_question(is_completed), only_distinct=["studies"]
    )
    parent_companies = materialize(
        companies.select(col("parent_company").alias("item")).distinct()
    )
    months = (
        counts["months"]
        .groupBy(month(parse_month(col("item"))).alias("place"))
        .agg(F.sum("n").alias("n"))
    )
    return _rank_answers(
        counts, parent_companies, months.withColumn("item", month_name(col("place")))
    )


def _items_by_question(is_completed: Column) -> dict[str, Column]:
    """Map each report section to an array expression of the values to count for a trial record."""
    return {
        "studies": array("id"),
        "types": array("study_type"),
        "conditions": array_remove(split_literal("conditions", ","), ""),
        "sponsors": array("sponsor"),
        "months": when(is_completed, array("completion")),
    }


def _rank_answers(
    counts: Mapping[str, DataFrame], parent_companies: DataFrame, months: DataFrame
) -> dict[str, DataFrame]:
    ranked = {
        "studies": counts["studies"].withColumn("place", lit(1)),
        "types": rank_all(counts["types"], "item"),
        "conditions": top_k(counts["conditions"], "item", TOP_CONDITIONS),
        "sponsors": top_k(
            counts["sponsors"].join(parent_companies, "item", "left_anti"),
            "item",
            TOP_SPONSORS,
        ),
        "months": months,
    }
    return {
        question: df.select("place", "item", "n").orderBy("place")
        for question, df in ranked.items()
    }


def _matches_member_pattern(layout: FileLayout) -> Column:
    return col("member_name").like(layout.member_pattern.replace("*", "%"))
