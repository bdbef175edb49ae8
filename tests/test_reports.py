"""End-to-end tests for report jobs, run on raw input files."""

import pytest

from tallygrove.cli import main
from tallygrove.plans.reports.catalog_report import MONTHLY_VIEW, report_from_catalog
from tallygrove.plans.reports.fault_profile import profile_fault_files
from tallygrove.plans.reports.reconciliation import reconcile, reconcile_report_versions
from tallygrove.plans.reports.table_profile import profile_files
from tallygrove.plans.reports.trial_report import (
    QUESTIONS,
    report_from_archives,
    report_from_files,
)
from tests.awkward_tables import PHARMA_HEADER, TRIAL_HEADER
from tests.support import assert_same_rows, rows, build_zip

# Synthetic records with duplicate and missing IDs, blank fields, an invalid date, and duplicate, empty and padded conditions.
RECORDS = [
    "T1|North Clinic|Completed||Jan 2021|Interventional||Asthma,Obesity",
    "T1|North Clinic|Completed||Jan 2021|Interventional||Asthma,Obesity",
    "T2|Acme Pharma|Completed||Apr 2021|Observational||Asthma,Asthma",
    "T3|Beta, Inc.|Recruiting||Feb 2021|Interventional||Stroke, Asthma",
    "T4|acme pharma|Completed||Dec 2020|||",
    "T5||Completed||Feb 2021|Observational||Obesity,,Stroke",
    "|West University|Completed||late 2021|Interventional||",
]
TRIALS = "\n".join([TRIAL_HEADER, *RECORDS[:4], TRIAL_HEADER, *RECORDS[4:]])
COMPANIES = "\n".join(
    [
        PHARMA_HEADER,
        '"a","Acme Pharma"',
        '"b","Acme Pharma"',
        '"c","Beta, Inc."',
        '"d",',
    ]
)
ANSWERS = {
    "studies": [(1, None, 5)],
    "types": [(1, "Interventional", 4), (2, "Observational", 2), (3, None, 1)],
    "conditions": [
        (1, "Asthma", 4),
        (2, "Obesity", 3),
        (3, "Stroke", 2),
        (4, " Asthma", 1),
    ],
    "sponsors": [
        (1, "North Clinic", 2),
        (2, "West University", 1),
        (3, "acme pharma", 1),
        (4, None, 1),
    ],
    "months": [(1, "Jan", 2), (2, "Feb", 1), (4, "Apr", 1)],
}


@pytest.fixture
def delivery(tmp_path) -> tuple[str, str]:
    (tmp_path / "trials.csv").write_text(TRIALS)
    (tmp_path / "pharma.csv").write_text(COMPANIES)
    return str(tmp_path / "trials.csv"), str(tmp_path / "pharma.csv")


def collect_report(report) -> dict[str, list[tuple]]:
    return {
        question: list(map(tuple, report[question].collect())) for question in QUESTIONS
    }


def test_report_from_files(spark, delivery):
    assert collect_report(report_from_files(spark, *delivery, 2021)) == ANSWERS
    assert rows(report_from_files(spark, *delivery, 2020)["months"]) == [(12, "Dec", 1)]


@pytest.mark.parametrize("report", [report_from_files, report_from_catalog])
def test_reordered_columns_are_resolved_by_name(spark, tmp_path, report):
    (tmp_path / "trials.csv").write_text(
        "\n".join("|".join(line.split("|")[::-1]) for line in TRIALS.split("\n"))
    )
    (tmp_path / "pharma.csv").write_text(
        'PARENT_COMPANY,Other\nAcme Pharma,x\n"Beta, Inc.",y'
    )
    results = report(
        spark, f"{tmp_path}/trials.csv", f"{tmp_path}/pharma.csv", 2021, by_header=True
    )
    assert collect_report(results) == ANSWERS


def test_report_combines_layouts_and_lists_files_with_missing_columns(spark, tmp_path):
    reordered_lines = [
        "|".join(line.split("|")[::-1]) for line in [TRIAL_HEADER.upper(), *RECORDS[3:]]
    ]
    (tmp_path / "trials-1.csv").write_text("\n".join([TRIAL_HEADER, *RECORDS[:3]]))
    (tmp_path / "trials-2.csv").write_text("\n".join(reordered_lines))
    (tmp_path / "trials-3.csv").write_text(
        "Id|Sponsor|Status|Completion\nT9|South Clinic|Completed|May 2021"
    )
    (tmp_path / "pharma-1.csv").write_text(COMPANIES)
    (tmp_path / "pharma-2.csv").write_text("Company,Owner\ne,North Clinic")
    report = report_from_files(
        spark, f"{tmp_path}/trials*", f"{tmp_path}/pharma*", 2021, by_header=True
    )
    assert collect_report(report) == ANSWERS
    skipped = [
        (path.rpartition("/")[2], missing_columns)
        for path, missing_columns in rows(report["skipped"])
    ]
    assert skipped == [
        ("pharma-2.csv", ["Parent_Company"]),
        ("trials-3.csv", ["Type", "Conditions"]),
    ]


def test_fault_profile_treats_all_but_last_column_as_sensors(spark, tmp_path):
    lines = [
        [f"sensor {i}" for i in range(20)] + ["fault"],
        ["7.5"] * 20 + ["1"],
        ["8.5"] * 20 + ["0"],
    ]
    (tmp_path / "wide.csv").write_text("\n".join(map(",".join, lines)))
    means = dict(
        profile_fault_files(spark, str(tmp_path))["summary"]
        .select("column_name", "mean")
        .collect()
    )
    assert means == {f"s{i:02d}": 8.0 for i in range(1, 21)} | {"fault_detected": 0.5}
    (tmp_path / "narrow.csv").write_text("a,fault\n1,0")
    with pytest.raises(ValueError, match="2 to 21 columns"):
        profile_fault_files(spark, str(tmp_path))


def test_report_deduplicates_archives_and_lists_unreadable_files(
    spark, tmp_path, caplog
):
    trials_zip = build_zip(("trials_2021.csv", TRIALS))
    archives = {
        "trials": trials_zip,
        "again": trials_zip,
        "cut off": trials_zip[:-9],
        "pharma": build_zip(("pharma.csv", COMPANIES)),
    }
    for name, data in archives.items():
        (tmp_path / f"{name}.zip").write_bytes(data)

    report = report_from_archives(spark, str(tmp_path), 2021)
    expected_months = [
        (1, "Jan 2021", 2),
        (2, "Apr 2021", 1),
        (3, "Feb 2021", 1),
        (4, "late 2021", 1),
    ]
    assert collect_report(report) == ANSWERS | {"months": expected_months}
    assert [
        row.upload.partition(" #")[0] for row in report["unreadable"].collect()
    ] == ["cut off.zip"]
    assert "1 unreadable" in caplog.text


def test_report_from_catalog_can_be_rerun_and_registers_tables_and_view(
    spark, delivery
):
    report_from_catalog(spark, *delivery, 2020, "registry")
    assert (
        collect_report(report_from_catalog(spark, *delivery, 2021, "registry"))
        == ANSWERS
    )
    table_types = {
        entry.name: entry.tableType
        for entry in spark.catalog.listTables("registry")
        if not entry.isTemporary
    }
    assert table_types == {
        "trials": "EXTERNAL",
        "pharma": "EXTERNAL",
        "months": "MANAGED",
    }
    assert spark.table("registry.months").count() == 12
    assert rows(spark.table(MONTHLY_VIEW)) == ANSWERS["months"]


def test_reconciliation_reports_all_mismatches_between_versions(spark, delivery):
    expected = [
        ("studies", None, 8, 7, 6, "count"),
        ("types", "Type", 1, 1, None, "listing"),
        ("types", None, 1, 0, None, "listing"),
        ("types", "", None, None, 1, "listing"),
        ("conditions", "Asthma", 4, 4, None, "listing"),
        ("conditions", "", 1, 1, 3, "count"),
        ("sponsors", "Sponsor", 1, 1, None, "listing"),
        ("sponsors", None, 1, 1, None, "listing"),
        ("sponsors", "Beta, Inc.", None, None, 1, "listing"),
        ("months", "Feb 2021", 1, 0, 1, "count"),
        ("months", "late 2021", None, None, 1, "listing"),
    ]
    report = reconcile(spark, *delivery, 2021)
    assert_same_rows(report["disagreements"], expected)
    assert ("months", "Jan 2021", 2, 2, 2, None) in rows(report["answers"])


def test_reconciliation_returns_only_unique_mismatches(spark, data_dir):
    mismatches = rows(reconcile_report_versions(spark, data_dir))
    assert all(len(set(row[2:5])) > 1 for row in mismatches)
    assert len({row[:2] for row in mismatches}) == len(mismatches)


def test_fault_profile_with_custom_sensor_columns(spark, tmp_path):
    (tmp_path / "faults.csv").write_text(
        "left,right,fault\n1,OVERLOAD,0\n3,NaN,0\n\nleft,right,fault\n5,4,1\n"
    )
    report = profile_fault_files(spark, str(tmp_path), sensors=["left", "right"])
    label_stats = ("fault_detected", 3, 0, 1 / 3, 3**-0.5, 0.0, 1.0)
    sensor_stats = [
        ("left", 3, 0, 3.0, 2.0, 1.0, 5.0),
        ("right", 3, 2, 4.0, None, 4.0, 4.0),
    ]
    assert_same_rows(report["summary"], [*sensor_stats, label_stats])
    assert ("right", "double", 3, 1, 1, 2) in rows(report["schema"])
    assert_same_rows(report["class_balance"], [(0.0, 2, 2 / 3), (1.0, 1, 1 / 3)])
    assert rows(report["label_box"]) == [
        ("fault_detected", 3, 0.0, 0.0, 0.5, 0.0, 1.0, 0)
    ]
    assert (report["label_histogram"].count(), report["label_density"].count()) == (
        36,
        101,
    )


def test_profile_files_infers_schema(spark, tmp_path):
    (tmp_path / "any.csv").write_text("name;weight (kg);n.o\nx;1.5;1\n;NaN;3\n")
    report = profile_files(spark, str(tmp_path), separator=";")
    expected_schema = [
        ("n.o", "int", 0),
        ("name", "string", 1),
        ("weight (kg)", "double", 1),
    ]
    assert (
        rows(report["schema"].select("column_name", "data_type", "n_missing"))
        == expected_schema
    )
    assert rows(report["box"].select("column_name", "median")) == [
        ("n.o", 2.0),
        ("weight (kg)", 1.5),
    ]
    assert [report[name].count() for name in ("summary", "histogram", "density")] == [
        2,
        36 + 1,
        101 + 1,
    ]
