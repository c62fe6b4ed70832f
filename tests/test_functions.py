"""Tests for column expressions on edge cases that a plain cast or operator would mishandle."""

import math
from datetime import date, datetime
from decimal import Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import get, parse_json

from ledgerlake.functions import dates, identifiers, json_values, numbers
from ledgerlake.functions.json_levels import json_type
from ledgerlake.functions.statistics import fit_least_squares
from tests.rows import frame

MAX_AMOUNT = Decimal("9" * 29 + "." + "9" * 9)
AMOUNTS = st.decimals(MAX_AMOUNT.copy_negate(), MAX_AMOUNT, places=9) | st.decimals(
    -9, 9, places=9
)


def assert_expression_results(spark, expression, expected, input_type="string"):
    input_df = frame(spark, f"x {input_type}", [(value,) for value in expected])
    assert dict(input_df.select("x", expression).collect()) == expected


@pytest.mark.parametrize("text", ["2026-01-05", "2024-02-29", "0001-01-01"])
def test_valid_processing_dates_are_accepted(text):
    assert dates.validate_processing_date(text).isoformat() == text


@pytest.mark.parametrize(
    "text",
    [
        "05-01-2026",
        "2026-31-01",
        "2025-02-29",
        "20260105",
        "2026-W01-1",
        "2026-1-5",
        "",
    ],
)
def test_invalid_processing_dates_are_rejected(text):
    with pytest.raises(ValueError, match="processing date"):
        dates.validate_processing_date(text)


def test_parse_strict_date_accepts_only_valid_full_iso_dates(spark):
    invalid_inputs = [
        "2025",
        "2025-3-7",
        "2025-03-07 ",
        "2025-03-07\n",
        "2025-02-30",
        "0000-01-01",
        None,
    ]
    expected = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_inputs)}
    assert_expression_results(spark, dates.parse_strict_date("x"), expected)


def test_ingest_stamp_handles_dst_and_truncates_fractional_seconds(spark):
    expected = {
        datetime(2026, 3, 29, 0, 59, 59, 999999): "2026-03-29 01_59_59",
        datetime(2026, 3, 29, 1): "2026-03-29 03_00_00",
        datetime(2026, 3, 8, 1, 30): "2026-03-08 02_30_00",
    }
    assert_expression_results(
        spark, dates.ingest_stamp("x", "Europe/Warsaw"), expected, "timestamp_ntz"
    )


def test_hour_start_ignores_session_time_zone_dst_gaps(spark):
    expected = {datetime(2026, 3, 8, 2, 30): datetime(2026, 3, 8, 2)}
    assert_expression_results(spark, dates.hour_start("x"), expected, "timestamp_ntz")


def test_pad_cik_does_not_truncate(spark):
    expected = {"7": "0000000007", "12345678901": "12345678901", None: None}
    assert_expression_results(spark, identifiers.pad_cik("x"), expected)


def test_cik_to_long_accepts_only_ascii_digits(spark):
    invalid_inputs = ["", " 7", "7\n", "-7", "+7", "7.0", "٧", "1" * 19]
    assert_expression_results(
        spark,
        identifiers.cik_to_long("x"),
        {"0007": 7, **dict.fromkeys(invalid_inputs)},
    )


def test_amendments_require_exact_slash_a_suffix(spark):
    expected = {"10-K/A": 1, "10-k/a": 0, "10-K/A ": 0, "10-K": 0, None: 0}
    assert_expression_results(spark, identifiers.is_amendment("x"), expected)
    assert_expression_results(
        spark, identifiers.amended_form("x"), {"10-K/A/A": "10-K/A", "10-K": None}
    )


def test_safe_cast_rejects_java_specific_numeric_literals(spark):
    invalid_inputs = dict.fromkeys(["12d", "1.5f", "0x1p3", "1,204", "n/a", ""])
    expected = {"1.50": 1.5, "1e3": 1000.0, "Infinity": math.inf, **invalid_inputs}
    assert_expression_results(spark, numbers.safe_cast("x", "double"), expected)
    assert_expression_results(
        spark, numbers.safe_cast("x", "bigint"), {"-3": -3, "1.5": None, "9" * 20: None}
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS, AMOUNTS), min_size=20, max_size=40))
def test_exact_sum_preserves_nine_decimal_places(spark, triples):
    edge_cases = [(MAX_AMOUNT,) * 3, (MAX_AMOUNT, Decimal("1e-9"), Decimal(0))]
    amounts_df = frame(
        spark,
        ", ".join(f"{name} {numbers.AMOUNT_TYPE}" for name in "abc"),
        triples + edge_cases,
    )
    rows = amounts_df.select("*", numbers.exact_sum(["a", "b"], ["c"])).collect()
    with localcontext(prec=60):
        for a, b, c, total in rows:
            assert total == (a + b - c if abs(a + b - c) <= MAX_AMOUNT else None)


def test_is_json_requires_single_standard_json_value(spark):
    valid_inputs = ["{}", " [1] ", "null", '"text"', '{"a": "mistyped"}']
    # Synthetic invalid JSON: truncation, trailing text, and extensions that Spark's parser allows.
    invalid_inputs = [
        None,
        "",
        '{"a":',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    is_json = get(json_values.parsed_json("x", "struct<a: int>"), 0)["is_json"]
    assert_expression_results(
        spark,
        is_json,
        dict.fromkeys(valid_inputs, True) | dict.fromkeys(invalid_inputs, False),
    )


def test_json_integer_rejects_quoted_and_fractional_values(spark):
    expected = {"7": 7, "-7": -7, '"7"': None, "7.0": None, "7e0": None, "9" * 19: None}
    assert_expression_results(
        spark, json_values.json_integer(parse_json("x")), expected
    )


def test_json_type_identifies_all_value_types(spark):
    expected_types = {
        "{}": "object",
        "[1]": "array",
        '"{}"': "string",
        "1e3": "number",
        "true": "boolean",
    }
    assert_expression_results(
        spark,
        json_type(json_values.parse_to_tagged_json("x").document),
        expected_types | {"null": "null"},
    )


def test_least_squares_handles_zero_variance(spark):
    points = [("rising", x, 2 * x + 1) for x in (1.0, 2.0, 4.0)]
    points += [("flat", x, 0.1) for x in (1.0, 2.0, 4.0)]
    points += [("upright", 0.1, y) for y in (1.0, 2.0, 4.0)]
    groups = frame(spark, "name string, x double, y double", points).groupBy("name")
    fits = {
        name: fit for name, *fit in groups.agg(*fit_least_squares("y", "x")).collect()
    }
    assert fits["rising"] == pytest.approx([2, 1, 1])
    assert fits["flat"] == pytest.approx([0, 0.1, None])
    assert fits["upright"] == [None, None, None]
