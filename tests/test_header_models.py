"""Tests for classifiers that infer their feature and label columns from file headers."""

import hashlib
import math
import random

import pytest

from tallygrove.datasets import get_table_path
from tallygrove.plans.reports.header_models import (
    MODELS,
    fault_models_by_header,
    score_by_header,
    train_by_header,
)
from tests.support import line_rows, rows, write_tables

# Names that could collide with internal columns or be parsed as nested fields, in a wider schema than a typical machine has.
COLUMN_NAMES = [
    "label",
    "rms.x",
    "a `b`",
    "",
    "Größe: 5%",
    "features",
    *(f"band {i}" for i in range(14)),
]


def expected_split(line_id):
    hash_fraction = (
        int(hashlib.md5(f"101:{line_id}".encode()).hexdigest()[:8], 16) / 2**32
    )
    return (
        "train"
        if hash_fraction < 0.7
        else "predict" if hash_fraction >= 0.9997 else "test"
    )


def compute_test_auc(scores, model_name):
    test_rows = [row for row in scores if row.split_name == "test"]
    negatives, positives = (
        [row[f"{model_name}_probability"] for row in test_rows if row.label == label]
        for label in (0, 1)
    )
    return (
        sum((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        / len(negatives)
        / len(positives)
    )


def write_fault_lines(output_dir, files):
    output_dir.mkdir()
    return get_table_path(
        write_tables(output_dir, {"fault_lines": line_rows(files)}), "fault_lines"
    )


def test_trains_and_scores_files_with_different_schemas(spark, tmp_path):
    rng = random.Random(3)
    readings = [
        [round(rng.uniform(-1, 1), 3) for _ in COLUMN_NAMES] for _ in range(400)
    ]
    records = [[*map(str, values), str(int(values[1] > 0))] for values in readings]
    header = [*COLUMN_NAMES, "Broken"]
    invalid_records = [
        ["NaN", *records[0][1:]],
        ["1e999", *records[0][1:]],
        [*records[0][:-1], "01"],
        records[0][:-1],
    ]
    reordered_lines = [
        ["note", *fields[::-1]]
        for fields in [[*COLUMN_NAMES[:-1], "BAND 13", "broken"], *records[200:]]
    ]
    files = {
        "b": reordered_lines,
        "a": [header, *records[:200], header, [" "], *invalid_records],
        "c": [header[2:], records[0][2:]],
    }
    input_path = write_fault_lines(
        tmp_path / "first",
        {name: list(map(",".join, lines)) for name, lines in files.items()},
    )
    report = train_by_header(spark, input_path, f"{tmp_path}/models")

    assert rows(report["columns"]) == [
        *((*indexed_name, "feature") for indexed_name in enumerate(COLUMN_NAMES)),
        (20, "Broken", "label"),
    ]
    assert rows(report["skipped"]) == [("c", ["label", "rms.x"])]
    assert rows(report["lines"]) == [
        ("blank", 1),
        ("header", 3),
        ("skipped", 2),
        ("unusable", 4),
        ("usable", 400),
    ]
    scores = sorted(report["scores"].collect())
    ordered_readings = readings[200:] + readings[:200]
    assert [row.norm for row in scores] == pytest.approx(
        [math.hypot(*values) for values in ordered_readings]
    )
    assert [row.label for row in scores] == [
        values[1] > 0 for values in ordered_readings
    ]
    assert all(
        (row.split_name, row.n_features) == (expected_split(row.line_id), 20)
        for row in scores
    )

    unlabelled_path = write_fault_lines(
        tmp_path / "next",
        {"d": [",".join(fields[2:]) for fields in reordered_lines], "e": ["rms.x"]},
    )
    for name in MODELS:
        assert compute_test_auc(scores, name) > 0.95
        scoring_report = score_by_header(
            spark, unlabelled_path, f"{tmp_path}/models/{name}"
        )
        probabilities = [
            row.probability for row in sorted(scoring_report["predictions"].collect())
        ]
        assert probabilities == pytest.approx(
            [row[f"{name}_probability"] for row in scores[:200]]
        )
        assert [row.file_name for row in scoring_report["skipped"].collect()] == ["e"]
    with pytest.raises(FileExistsError):
        train_by_header(spark, input_path, f"{tmp_path}/models")


@pytest.mark.parametrize(
    ("files", "expected"),
    [
        ({}, []),
        ({"a": ["x,y", "OVERLOAD,1"]}, []),
        ({"a": ["y", "1"]}, [(2, expected_split(2), 1, 0, 0.0, None, None)]),
    ],
    ids=["no files", "no usable line", "no features"],
)
def test_no_training_data_returns_report_without_saving_model(
    spark, tmp_path, files, expected
):
    report = train_by_header(
        spark, write_fault_lines(tmp_path / "files", files), f"{tmp_path}/models"
    )
    assert rows(report["scores"]) == expected
    assert sum(n for _, n in rows(report["lines"])) == sum(map(len, files.values()))
    assert not (tmp_path / "models").exists()


def test_query_detects_faults_on_test_split(spark, sample_dir):
    result_df = fault_models_by_header(spark, sample_dir)
    assert result_df.schema.simpleString() == (
        "struct<line_id:bigint,split_name:string,label:int,n_features:int,norm:double,"
        "forest_probability:double,boosted_probability:double>"
    )
    scores = result_df.collect()
    assert len({row.line_id for row in scores}) == len(scores)
    assert min(compute_test_auc(scores, name) for name in MODELS) >= 0.9
