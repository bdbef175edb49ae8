"""Tests for column expression helpers."""

import hashlib
import math
import re
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col, concat, lit, repeat, substr

from tallygrove.functions import months, numbers, quoting, text
from tallygrove.functions.draws import hash_to_uniform
from tallygrove.functions.names import identifier, string_array_literal
from tests import brute_force
from tests.support import assert_same_rows, table


def assert_function_outputs(spark, function, expected: dict, data_type: str = "string"):
    input_df = table(spark, [(value,) for value in expected], f"value {data_type}")
    assert_same_rows(input_df.select("value", function(col("value"))), expected.items())


def test_parse_month_is_case_insensitive_and_returns_null_for_invalid_input(spark):
    valid = {
        "Mar 2021": date(2021, 3, 1),
        "dEC 9999": date(9999, 12, 1),
        "JAN 0001": date(1, 1, 1),
    }
    invalid = [
        None,
        "",
        "March 2021",
        " Mar 2021",
        "Mar 2021\n",
        "Mar 0000",
        "Mar 21",
        "Mar 12021",
        "Mar -202",
    ]
    assert_function_outputs(spark, months.parse_month, valid | dict.fromkeys(invalid))


def test_is_month_in_year(spark):
    expected = {"Mar 0021": True, "Mar 2021": False, "late 0021": False, None: None}
    assert_function_outputs(
        spark, lambda value: months.is_month_in_year(value, 21), expected
    )


def test_month_names(spark):
    assert_function_outputs(
        spark,
        months.month_name,
        {1: "Jan", 12: "Dec", 0: None, 13: None, None: None},
        "int",
    )


def test_parse_int(spark):
    valid = {"+7": 7, "-2147483648": -(2**31), "000000000000012": 12}
    assert_function_outputs(
        spark,
        numbers.parse_int,
        valid | dict.fromkeys([None, "", "2147483648", "1.0", " 1", "1e2", "１"]),
    )


def test_parse_double(spark):
    valid = {"-1.5e2": -150.0, ".5": 0.5, "5.": 5.0, "NaN": math.nan, "1e999": math.inf}
    assert_function_outputs(
        spark,
        numbers.parse_double,
        valid | dict.fromkeys([None, "", ".", "nan", "Infinity", "1d", "0x1p3", "1 "]),
    )


def test_narrowest_type(spark):
    assert_function_outputs(
        spark,
        numbers.narrowest_type,
        {"1": 0, str(2**31): 1, str(2**63): 2, "1.0": 2, "NaN": 2, " 1": 3},
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (numbers.all_finite, [True, False, False, False]),
        (numbers.any_missing, [False, False, True, True]),
    ],
)
def test_detects_non_finite_and_missing_values(spark, function, expected):
    df = table(
        spark,
        [(1, 1.0), (1, -math.inf), (1, math.nan), (None, 1.0)],
        "a int, `b.c` double",
    )
    assert [row[0] for row in df.select(function(["a", "b.c"])).collect()] == expected


@pytest.mark.parametrize("separator", ["|", ".", ",", "\t", "\\", "||"])
def test_split_literal_does_not_treat_separator_as_regex(spark, separator):
    fields = ["", "a", "", " b", ""]
    assert (
        spark.range(1)
        .select(text.split_literal(lit(separator.join(fields)), separator))
        .first()[0]
        == fields
    )


def test_clean_name_preserves_accents_and_tabs(spark):
    assert_function_outputs(
        spark,
        text.clean_name,
        {' "É"  " x ': "é x", "A\t B": "a\t b", '""': "", None: None},
    )


def test_hash_to_uniform_uses_leading_md5_bits(spark):
    keys = [0, -5, 2**62]
    expected = {
        key: int(hashlib.md5(f"9:{key}".encode()).hexdigest()[:8], 16) / 2**32
        for key in keys
    }
    assert_function_outputs(
        spark, lambda key: hash_to_uniform(key, seed=9), expected, "bigint"
    )


def test_parse_fields_matches_reference_parser_on_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product('a"| \\', repeat=length)
    ]
    parsed = (
        table(spark, [(line,) for line in lines if line.strip()], "line string")
        .filter(quoting.has_valid_quoting(quoting.close_quote(col("line"), "|"), "|"))
        .select("line", quoting.parse_fields(col("line"), "|", ["x", "y", "z"]))
        .collect()
    )
    assert len(parsed) > len(lines) * 0.8
    assert [tuple(fields) for _, fields in parsed] == [
        brute_force.parse_csv_fields(line, "|", 3) for line, _ in parsed
    ]


def test_special_characters_parse_as_text_without_affecting_next_line(spark):
    special_chars = "\uffff\ufeff\r\x00"
    to_letters = str.maketrans("\uffff\ufeff\r\x00", "wxyz")
    lines = [
        line
        for chars in product(f'a"|{special_chars}', repeat=4)
        for line in ("".join(chars), "clean|b|c")
    ]
    fields = quoting.parse_fields(col("line"), "|", ["x", "y", "z"])
    parsed = (
        table(spark, zip(lines), "line string").coalesce(1).select(fields).collect()
    )
    actual = [
        tuple(value and value.translate(to_letters) for value in fields)
        for (fields,) in parsed
    ]
    expected = [
        brute_force.parse_csv_fields(line.translate(to_letters), "|", 3)
        for line in lines
    ]
    # Behavior is unspecified for a quote in the text that follows a closing quote.
    assert all(
        a == b or re.fullmatch('""[^"|]"', line)
        for a, b, line in zip(actual, expected, lines, strict=True)
    )


def test_has_valid_quoting_rejects_malformed_lines(spark):
    expected = {
        'a|"b|""c"""': True,
        'a"b|': True,
        '"a': False,
        '"a""': False,
        '"a"b|c': False,
        'a|"': False,
    }
    assert_function_outputs(
        spark, lambda line: quoting.has_valid_quoting(line, "|"), expected
    )
    assert_function_outputs(
        spark,
        lambda line: quoting.has_valid_quoting(line, "|", 2),
        {'a|"b|c"': True, "|": True, "a|b|c": False},
    )


def test_very_long_line_is_not_truncated(spark):
    value = 'a"|' * 100_000
    line = lit("|" * 50_000 + '"' + value.replace('"', '""'))
    assert (
        spark.range(1).select(quoting.has_valid_quoting(line, "|")).first()[0] is False
    )
    assert (
        spark.range(1)
        .select(quoting.parse_fields(substr(line, lit(50_001)), "|", ["x"]).x)
        .first()[0]
        == value
    )


def test_parse_fields_ignores_extra_fields(spark):
    line = concat(lit('a|"b|c"'), repeat(lit("|x"), 100_000))
    assert tuple(
        spark.range(1).select(quoting.parse_fields(line, "|", ["x", "y"])).first()[0]
    ) == ("a", "b|c")


def test_sql_identifiers_and_literals_are_escaped(spark):
    special_strings = ["it's", "a.b`c", "back\\slash\\", "${spark.master}"]
    assert (
        spark.range(1).select(string_array_literal(special_strings)).first()[0]
        == special_strings
    )
    assert spark.range(1).selectExpr(
        f"id AS {identifier(special_strings[1])}"
    ).columns == [special_strings[1]]
