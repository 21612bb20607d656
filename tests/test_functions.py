"""Unit tests for column expressions on individual input values."""

import re
import sys
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from islario.functions import codes, dates, numbers, text
from tests.builders import table


def evaluate(spark, expression, values, dtype="string"):
    return [
        row[0]
        for row in table(spark, [(value,) for value in values], f"v {dtype}")
        .select(expression)
        .collect()
    ]


def assert_evaluates_to(spark, expression, cases, dtype="string"):
    assert (
        dict(zip(cases, evaluate(spark, expression, cases, dtype), strict=True))
        == cases
    )


def test_whitespace_chars_match_python_isspace():
    assert set(text.WHITESPACE_CHARS) == {
        chr(codepoint)
        for codepoint in range(sys.maxunicode)
        if chr(codepoint).isspace()
    }


def test_clean_label_removes_unicode_digits_and_trims_whitespace(spark):
    labels = [
        "35028 Tías",
        "\t３５\N{NO-BREAK SPACE}Villa 2 Alta ٣\x1c",
        "12",
        "",
        "a\N{ZERO WIDTH SPACE}",
        "à",
        None,
    ]
    expected = [
        re.sub(r"\d", "", "nan" if label is None else label).strip() for label in labels
    ]
    assert evaluate(spark, text.clean_label("v", null_as="nan"), labels) == expected


def test_to_text_formats_integers_without_decimals(spark):
    assert_evaluates_to(
        spark, text.to_text("v", null_as="nan"), {2023: "2023", None: "nan"}, "long"
    )
    assert_evaluates_to(spark, text.to_text("v"), {None: None}, "long")


def test_first_token(spark):
    assert_evaluates_to(
        spark, text.first_token("v"), {"a_b_c": "a", "a": "a", "_a": "", None: None}
    )


def test_has_prefix_is_literal_and_never_null(spark):
    assert_evaluates_to(
        spark,
        text.has_prefix("v", "E."),
        {"E.1": True, "ES1": False, "e.1": False, None: False},
    )


def test_recode_replaces_exact_matches_without_chaining(spark):
    assert_evaluates_to(
        spark,
        text.recode("v", {"a": "b", "b": "a"}),
        {"a": "b", "b": "a", "ab": "ab", "A": "A", None: None},
    )


def test_null_markers_require_exact_match(spark):
    cases = {**dict.fromkeys(text.NULL_MARKERS), " NA": " NA", "Na": "Na", "..": ".."}
    assert_evaluates_to(spark, text.null_if_missing_marker("v"), cases)


def test_normalize_place_name(spark):
    cases = {
        " AGÜÍMEÑ ": "aguimen",
        "Ti\N{COMBINING ACUTE ACCENT}as": "tias",
        "\tÇà": "\tÇà",
    }
    assert_evaluates_to(spark, text.normalize_place_name("v"), cases)


def test_to_int_is_strict_by_default(spark):
    assert_evaluates_to(spark, numbers.to_int("v"), {"035001": 35001})
    assert_evaluates_to(
        spark, numbers.to_int("v", strict=False), {"ES70": None, None: None}
    )
    for invalid_value in ("ES70", None):
        with pytest.raises(SparkRuntimeException, match="Not an integer"):
            evaluate(spark, numbers.to_int("v"), [invalid_value])


def test_percent_of_a_zero_total_is_null(spark):
    assert_evaluates_to(
        spark,
        numbers.percent(F.lit(1), "v"),
        {3: 1 / 3 * 100, 0: None, None: None},
        "long",
    )


def test_municipal_codes(spark):
    cases = {
        "35002_2007": 35002,
        "007": 7,
        "9" * 18: int("9" * 18),
        **dict.fromkeys(["9" * 19, "ES70", "1\n", "+1"]),
    }
    assert_evaluates_to(spark, codes.extract_municipal_code("v"), cases)
    assert_evaluates_to(
        spark, codes.extract_code_suffix("v"), {"1": None, "1_": "", "1_a_b": "a_b"}
    )
    assert_evaluates_to(
        spark,
        codes.is_malformed_code("v"),
        {"1_x": False, "ES": False, "es": True, "": True, None: True},
    )


def test_label_code_is_the_first_run_of_ascii_digits(spark):
    cases = {
        "035 Tías 2": 35,
        "３ x\n7": 7,
        "9" * 19 + " 5": None,
        "Tías": None,
        None: None,
    }
    assert_evaluates_to(spark, codes.extract_label_code("v"), cases)


def test_period_parsing_returns_null_for_invalid_or_ambiguous_values(spark):
    valid_periods = {
        "2023": datetime(2023, 1, 1),
        "2024-02-29": datetime(2024, 2, 29),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
        "2023-12-31T23:59:59": datetime(2023, 12, 31, 23, 59, 59),
    }
    invalid_periods = [
        "2023-02-29",
        "2023-01",
        "01/02/2023",
        "2023 ",
        "2023-01-01 23:59:60",
        "0000",
        "２０２３",
        None,
    ]
    cases = {**valid_periods, **dict.fromkeys(invalid_periods)}
    assert_evaluates_to(spark, dates.parse_timestamp("v"), cases)
    assert_evaluates_to(
        spark,
        dates.extract_period_year("v"),
        {period: ts and ts.year for period, ts in cases.items()},
    )
    assert_evaluates_to(
        spark, dates.parse_timestamp("v"), {2023: datetime(2023, 1, 1)}, "long"
    )


def test_explicit_format_parses_timestamp_in_daylight_saving_gap(spark):
    cases = {
        "12/03/2023 02:30": datetime(2023, 3, 12, 2, 30),
        "30/02/2023 00:00": None,
        "sin fecha": None,
    }
    assert_evaluates_to(spark, dates.parse_timestamp("v", "dd/MM/yyyy HH:mm"), cases)


def test_serial_to_date_supports_1900_and_1904_date_systems(spark):
    cases_1900 = {
        1.0: date(1900, 1, 1),
        61.0: date(1900, 3, 1),
        44927.9: date(2023, 1, 1),
        -1.0: None,
        1e300: None,
    }
    assert_evaluates_to(
        spark, dates.serial_to_date("v", F.lit(False)), cases_1900, "double"
    )
    cases_1904 = {
        0.0: date(1904, 1, 1),
        43465.0: date(2023, 1, 1),
        2_958_465.0: None,
        1e300: None,
    }
    assert_evaluates_to(
        spark, dates.serial_to_date("v", F.lit(True)), cases_1904, "double"
    )
