"""Tests for physical plan properties that affect performance at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest

from tallygrove.datasets import read_table
from tallygrove.plans.deliveries import uploads
from tallygrove.plans.faults import preparation, profile
from tallygrove.plans.registry import conditions, questions, records, sponsors
from tallygrove.sources.delimited import get_headers
from tallygrove.sources.titled import HeaderMappedFiles


def explain_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def test_scans_prune_unused_columns(spark, sample_dir):
    read_schemas = re.findall(
        "ReadSchema: struct<(.*)>",
        explain_plan(questions.top_non_pharma_sponsors(spark, sample_dir)),
    )
    assert read_schemas == ["sponsor:string,file_year:string", "parent_company:string"]


def test_cohort_filters_are_pushed_down(spark, sample_dir):
    (pushed_filters,) = re.findall(
        "PushedFilters: (.*)",
        explain_plan(records.filter_trial_cohort(spark, sample_dir)),
    )
    assert all(
        predicate in pushed_filters
        for predicate in ("In(file_year", "EqualTo(study_type", "EqualNullSafe(status")
    )


@pytest.mark.parametrize(
    "query", [questions.top_conditions, conditions.top_conditions_per_sponsor]
)
def test_grouped_ranking_applies_window_group_limit_before_shuffle(
    spark, sample_dir, query
):
    assert re.search(
        r"row_number\(\), 5, Partial", explain_plan(query(spark, sample_dir))
    )


def test_global_ranking_avoids_full_sort(spark, sample_dir):
    assert "TakeOrderedAndProject" in explain_plan(
        conditions.conditions_after_first_rank(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        records.parse_trial_fields,
        conditions.trial_condition_rows,
        sponsors.non_pharma_trials,
        preparation.prepare_features,
    ],
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(spark, sample_dir, query):
    assert not re.search(
        r"\) Exchange|Python|MapIn", explain_plan(query(spark, sample_dir))
    )


def test_header_mapping_avoids_join_when_headers_match(spark, sample_dir):
    files = HeaderMappedFiles(
        read_table(spark, sample_dir, "trial_lines"),
        "|",
        {"id": "Id", "study_type": "Type"},
    )
    assert "Join" not in explain_plan(files.records())


def test_get_headers_pushes_down_filter_and_avoids_sort(spark, sample_dir):
    plan = explain_plan(get_headers(read_table(spark, sample_dir, "trial_lines")))
    assert "Sort" not in plan and "EqualTo(line_no" in plan


def test_archives_are_extracted_in_one_scan_without_shuffle_or_sort(spark, sample_dir):
    plan = explain_plan(uploads.read_zipped_trials(spark, sample_dir))
    assert not re.search(r"\) (Exchange|Sort)", plan) and plan.count("ReadSchema") == 1


def test_all_columns_are_described_in_one_scan(spark, sample_dir):
    assert (
        explain_plan(profile.describe_fault_columns(spark, sample_dir)).count(
            "ReadSchema"
        )
        == 1
    )


def test_overall_estimate_reuses_snapshot_sketches(spark, sample_dir):
    estimates_df = records.approx_distinct_studies(spark, sample_dir)
    estimates_df.collect()
    assert "ReusedExchange" in explain_plan(estimates_df)
