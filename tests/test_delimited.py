"""Tests for delimited files and line tables."""

import gzip

from tallygrove.sources.delimited import (
    LINE_SCHEMA,
    drop_headers,
    get_header_names,
    flag_first_lines,
    read_delimited,
    read_text_lines,
    write_delimited,
)
from tallygrove.sources.titled import HeaderMappedFiles, get_first_file_columns
from tests.support import line_table, rows, settings, table


def test_delimited_files_round_trip(spark, tmp_path):
    values = [
        (1, " padded ", 0.5),
        (2, 'a "b" | c', None),
        (3, "ends in \\", -1e-7),
        (None, None, None),
        (5, "#", 2.0),
    ]
    original = table(spark, values, "Id int, Name string, Amount double")
    write_delimited(original.repartition(3), f"{tmp_path}/files", "|")
    inferred = read_delimited(spark, f"{tmp_path}/files", "|")
    assert inferred.dtypes == original.dtypes
    assert rows(inferred) == rows(original)
    assert rows(
        read_delimited(spark, f"{tmp_path}/files", "|", schema=original.schema)
    ) == rows(original)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, either_plan):
    input_lines = [f"line {number}" * (number % 4) for number in range(500)]
    (tmp_path / "long.csv").write_text("\n".join(input_lines) + "\n")
    (tmp_path / "short.csv.gz").write_bytes(gzip.compress(b"header\r\nlast"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines = (
            read_text_lines(spark, str(tmp_path))
            .orderBy("file_name", "line_no")
            .collect()
        )
    assert [(line.line_no, line.line_text) for line in lines] == [
        *enumerate(input_lines, 1),
        (1, "header"),
        (2, "last"),
    ]
    assert len({line.line_id for line in lines}) == len(lines)
    assert set(read_text_lines(spark, f"{tmp_path}/short.csv.gz").collect()) < set(
        lines
    )


def test_same_file_name_in_different_directories_gets_distinct_line_ids(
    spark, tmp_path
):
    for subdir in ("first/a", "first/b", "moved/a", "moved/b"):
        (tmp_path / subdir).mkdir(parents=True)
        (tmp_path / subdir / "faults.csv").write_text("header\n1\n2")
    first, moved = (
        rows(read_text_lines(spark, f"{tmp_path}/{root}/*").select("line_id"))
        for root in ("first", "moved")
    )
    assert len(set(first)) == 6 and first == moved


def test_columns_are_resolved_from_each_file_header(spark, either_plan):
    lines_by_file = {
        "a": ["Id,Name", "1,x", "Id,Name", " "],
        "b": ['other,"NAME",id,Id', 'o,"y,z",2,3', "o", "Id,Name"],
        "c": ["Id,Name", ",w"],
        "padded title": ["Name, Id", "v,4"],
        "no titles": ["", "5,u"],
    }
    files = HeaderMappedFiles(
        line_table(spark, lines_by_file), ",", {"key": "Id", "name": "Name"}
    )
    assert rows(files.records()) == [
        ("1", "x"),
        ("2", "y,z"),
        (None, "Name"),
        (None, "w"),
        (None, None),
    ]
    assert rows(files.skipped()) == [
        ("no titles", ["Id", "Name"]),
        ("padded title", ["Id"]),
    ]


def test_files_missing_a_column_are_skipped_even_with_most_common_header(spark, caplog):
    files = HeaderMappedFiles(
        line_table(spark, {"a": ["x", "1"], "b": ["x", "2"], "c": ["x,y", "3,4"]}),
        ",",
        {"y": "Y"},
    )
    files.warn_of_skipped("here")
    assert rows(files.records()) == [("4",)]
    assert "2 files at here are skipped for lack of a column; a lacks Y" in caplog.text


def test_files_may_start_at_different_line_numbers(spark, either_plan):
    records = [
        (1, "b", 0, "y,x"),
        (2, "b", 5, "1,2"),
        (3, "a", 9, "3,4"),
        (4, "a", 5, "X,Y"),
        (5, "a", 11, "X,Y"),
    ]
    lines = table(spark, records, LINE_SCHEMA)
    assert get_first_file_columns(lines, ",") == ["X", "Y"]
    assert rows(
        flag_first_lines(lines, lines).filter("is_first").select("line_id")
    ) == [(1,), (4,)]
    assert rows(HeaderMappedFiles(lines, ",", {"x": "x"}, quoted=False).records()) == [
        ("2",),
        ("3",),
    ]


def test_headers_are_dropped_per_file(spark, either_plan):
    lines = line_table(spark, {"a": ["A", "x", "A", "B", ""], "b": ["B", "A", "B"]})
    assert rows(drop_headers(lines).select("file_name", "line_text")) == [
        ("a", ""),
        ("a", "B"),
        ("a", "x"),
        ("b", "A"),
    ]


def test_invalid_header_falls_back_to_default_names(spark):
    def resolve_names(header):
        return get_header_names(
            line_table(spark, {"a": [header, "1,2"], "b": ["p,q"]}), ",", ["x", "y"]
        )

    assert resolve_names('"A, a",B,extra') == ["A, a", "B"]
    assert (
        resolve_names("A,a") == resolve_names("A,") == resolve_names("") == ["x", "y"]
    )
