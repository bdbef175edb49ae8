"""Test the named queries on small synthetic tables against hand-computed results."""

import math
from datetime import datetime

import pytest

from tallygrove.datasets import SCHEMAS
from tallygrove.plans.registry import crosstabs
from tests.awkward_tables import PHARMA_HEADER, TRIAL_HEADER
from tests.support import assert_same_rows, line_rows, table, write_tables

DONE = "Completed"
OPEN = "Recruiting"
TRIED = "Interventional"
WATCHED = "Observational"


def make_trial(
    study_id, sponsor, status, completion, study_type, conditions, year
) -> tuple:
    return (
        study_id,
        sponsor,
        status,
        None,
        completion,
        study_type,
        " 12",
        conditions,
        str(year),
        datetime(year, 11, 1),
    )


def make_reading(reading_id, machine_id, minute_offset, s01, s02, label) -> tuple:
    return (
        reading_id,
        machine_id,
        datetime(2021, 3, 1, *divmod(minute_offset, 60)),
        s01,
        s02,
        *[0.0] * 10,
        label,
    )


TABLES = dict.fromkeys(SCHEMAS, []) | {
    "trials": [
        make_trial("T1", "Clinic", OPEN, "Mar 2021", TRIED, "Flu,Gout", 2020),
        make_trial("T2", "Acme", DONE, "Dec 2020", WATCHED, "Flu", 2020),
        make_trial("T3", "Clinic", "Withdrawn", None, TRIED, None, 2020),
        make_trial("T1", "Clinic", DONE, "Mar 2021", TRIED, "Flu,Gout", 2021),
        make_trial("T1", "Clinic", DONE, "Mar 2021", TRIED, "Flu,Gout", 2021),
        make_trial("T2", "Acme", DONE, "Dec 2020", WATCHED, "Flu", 2021),
        make_trial("T4", "Acne", DONE, "late 2021", None, " flu,", 2021),
    ],
    "pharma": [
        ("Acme Labs", "Acme", 2020, None),
        ("Acme", "Holding", 2021, None),
        ("ACNE", '"Other"', None, None),
    ],
    "fault_readings": [
        make_reading(1, 7, 0, 0.1, 0.0, 0),
        make_reading(2, 7, 10, 0.3, 0.4, 1),
        make_reading(3, 7, 59, 0.5, 0.0, 0),
        make_reading(4, 8, 60, 0.7, 2.4, 1),
        make_reading(5, 8, 70, 8.4, math.nan, None),
    ],
    "trial_lines": line_rows(
        {
            "a": [
                TRIAL_HEADER,
                'T1|"A|B"|Completed||Jan 2021|X||Flu',
                "",
                TRIAL_HEADER,
                "T2|Acme",
            ]
        }
    ),
    "pharma_lines": line_rows(
        {"a": [PHARMA_HEADER, '"Labs, ""A""","Acme","2020",', '"B",,"soon"']}
    ),
    "fault_lines": line_rows({"a": ["x,y", "1,2.5" + "," * 11 + "1", "3,OVERLOAD"]}),
}


def test_snapshot_crosstabs_derive_year_columns_from_data(spark, tmp_path):
    trials = [
        make_trial("T1", "North", DONE, "Oct 2018", TRIED, "Flu,Flu,Gout", 2018),
        make_trial("T2", "South", DONE, "Feb 2022", TRIED, "Gout", 2022),
        make_trial("T3", "South", OPEN, "Feb 2022", TRIED, "Gout,Flu", 2022),
        make_trial("T1", "North", DONE, "Oct 2018", TRIED, "", 2022),
    ]
    data_dir = write_tables(tmp_path, {"trials": trials, "pharma": []})

    def check_years_and_collect(query) -> list[tuple]:
        result_df = query(spark, data_dir)
        assert [name for name in result_df.columns if name.startswith("year_")] == [
            "year_2018",
            "year_2022",
        ]
        return list(map(tuple, result_df.collect()))

    assert check_years_and_collect(crosstabs.top_conditions_across_snapshots) == [
        ("Gout", 1, 2, 1),
        ("Flu", 2, 1, 2),
    ]
    assert check_years_and_collect(crosstabs.top_sponsors_across_snapshots) == [
        ("South", None, 2, 1),
        ("North", 1, 1, 2),
    ]
    monthly_rows = check_years_and_collect(crosstabs.completed_months_across_snapshots)
    assert [row[0] for row in monthly_rows] == list(range(1, 13))
    assert [row for row in monthly_rows if any(row[2:])] == [
        (2, "Feb", None, 1),
        (10, "Oct", 1, None),
    ]


def test_top_k_can_rank_by_earlier_snapshot(spark):
    count_rows = [("a", "2018", 5), ("a", "2022", 1), ("b", "2022", 9)]
    counts_df = table(spark, count_rows, "item string, file_year string, n int")
    top_k_df = crosstabs.top_k_with_snapshot_counts(
        counts_df, "item", 1, ["2018", "2022"], ranked_in="2018"
    )
    assert_same_rows(top_k_df, [("a", 5, 1, 1)])
