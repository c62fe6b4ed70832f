"""Fuzz tests comparing Spark's handling of corrupted documents with Python's JSON parser.

The base document and all corruptions are synthetic.
"""

import json
import random
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from ledgerlake.analytics.feed_quality import extract_json_keys
from ledgerlake.operators.documents import (
    INVALID_JSON,
    INVALID_STRUCTURE,
    validate_documents,
)
from ledgerlake.operators.facts import flatten_facts
from ledgerlake.operators.filings import flatten_filings
from ledgerlake.operators.prices import flatten_prices
from ledgerlake.sources.feeds import FACTS
from tests.comparing import collect_sorted_rows
from tests.rows import make_fact_body, responses

DOCUMENT = (
    '{"cik": 7, "facts": {"dei": {"A": [1, {}]}, "us-gaap": {'
    '"Assets": {"label": "\\u017b", "units": {"USD": [{"val": 1.25, "fy": 2025}, {"val": -3e2}],'
    ' "EUR": [{"end": "2025-12-31", "val": 12345678901234567890.1234567895}]}},'
    ' "Revenues": {"units": {"USD": [{"fy": 2024, "val": 40}]}}}}, "entityName": "Alder Co"}'
)
JSON_FRAGMENTS = [
    *"{}[]:,\"\\ \n\t\x00\ufeff0123456789.eE+-/'",
    "",
    "NaN",
    "null",
    "//",
]
JSON_VALUES = [
    '"7"',
    '""',
    "7.0",
    "1e400",
    "9" * 30,
    "true",
    "null",
    "[]",
    "{}",
    "[[7]]",
    '{"val": 2}',
]
MALFORMED = object()


def damaged(text, rng):
    """Randomly replace one JSON value or corrupt the text at one character position."""
    if rng.random() < 0.6:
        start = rng.choice(list(re.finditer(r": |\[", text))).end()
        try:
            _, end = json.JSONDecoder().raw_decode(text, start)
        except ValueError:
            return text
        return text[:start] + rng.choice(JSON_VALUES) + text[end:]
    position = rng.randrange(len(text) + 1)
    return (
        text[:position]
        + rng.choice(JSON_FRAGMENTS)
        + text[position + rng.randrange(2) :]
    )


def try_parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except ValueError:
        return MALFORMED


def members(value):
    return value if isinstance(value, dict) else {}


def to_integer_or_none(value, bits):
    return value if type(value) is int and value.bit_length() < bits else None


def to_amount(value):
    if type(value) not in (int, Decimal) or not -(10**29) < value < 10**29:
        return None
    with localcontext(prec=60):
        return Decimal(value).quantize(Decimal("1e-9"), ROUND_HALF_UP)


@pytest.fixture(scope="module")
def bodies():
    rng = random.Random(0)
    mutated_once = [damaged(DOCUMENT, rng) for _ in range(2500)]
    return mutated_once + [damaged(text, rng) for text in mutated_once]


def test_validation_accepts_only_valid_json_with_expected_structure(spark, bodies):
    def get_expected_error(document):
        if document is MALFORMED:
            return INVALID_JSON
        return (
            None
            if isinstance(members(document).get("facts"), dict)
            else INVALID_STRUCTURE
        )

    validated_rows = collect_sorted_rows(
        validate_documents(responses(spark, *bodies), FACTS), "body", "reason_error"
    )
    assert len(validated_rows) == len(bodies)
    assert [
        row
        for row in validated_rows
        if row[1] != get_expected_error(try_parse_json(row[0]))
    ] == []


def test_corrupt_field_does_not_affect_other_numeric_values(spark, bodies):
    documents = ((body, members(try_parse_json(body))) for body in bodies)
    expected = Counter(
        (
            body,
            to_integer_or_none(document.get("cik"), 64),
            to_amount(observation.get("val")),
            to_integer_or_none(observation.get("fy"), 32),
        )
        for body, document in documents
        for concept in members(members(document.get("facts")).get("us-gaap")).values()
        for observations in members(members(concept).get("units")).values()
        if isinstance(observations, list)
        for observation in map(members, observations)
    )
    flattened_rows = collect_sorted_rows(
        flatten_facts(responses(spark, *bodies)), "response_id", "cik", "val", "fy"
    )
    actual = Counter(
        (bodies[response_id], *values) for response_id, *values in flattened_rows
    )
    assert (actual - expected, expected - actual) == ({}, {})


def test_duplicate_key_with_mistyped_container_drops_no_rows(spark):
    facts = DOCUMENT.replace('"us-gaap": {', '"x": 1, "x": 1, "us-gaap": {"Odd": 1, ')
    assert flatten_facts(responses(spark, facts)).count() == 4
    bars = '{"2026-01-02": [], "2026-01-05": {"4. close": "2", "4. close": "3"}}'
    prices = f'{{"Meta Data": {{}}, "Time Series (Daily)": {bars}}}'
    assert collect_sorted_rows(
        flatten_prices(responses(spark, prices)), "close_price"
    ) == [(None,), (3.0,)]
    recent = '{"form": ["s1", "{}", {"n": [1.50, "s"]}], "reportDate": 7, "isXBRL": [1, "1"]}'
    filings = f'{{"cik": "7", "cik": "7", "filings": {{"recent": {recent}}}}}'
    assert collect_sorted_rows(
        flatten_filings(responses(spark, filings)), "position", "form", "is_xbrl"
    ) == [
        (0, "s1", 1),
        (1, "{}", None),
        (2, '{"n":[1.50,"s"]}', None),
    ]


def test_flattens_document_over_variant_size_limit_with_mistyped_field(spark):
    prefix, suffix = DOCUMENT.split('"us-gaap": {')
    padding = repeat(lit(f'"{"x" * 1000}",'), col("response_id").cast("int") + 140_000)
    body = concat(
        lit(f'{prefix}"pad": ['), padding, lit(f'0], "us-gaap": {{"A": 1,{suffix}')
    )
    assert flatten_facts(responses(spark, "").withColumn("body", body)).count() == 4


@pytest.mark.parametrize(
    "rest", ['],"x":[1', ',{"facts":{}}', "]}}", ']},"envelope":{"a":[{}']
)
def test_rejects_json_injection_into_parsing_envelope(spark, rest):
    validated_df = validate_documents(responses(spark, '{"facts":{}}' + rest), FACTS)
    assert collect_sorted_rows(validated_df, "reason_error") == [(INVALID_JSON,)]


def test_long_numbers_are_valid_json_and_object_amounts_are_null(spark):
    body = make_fact_body(
        "9" * 1200, "1." + "0" * 1200, '{"_digits": "77"}', "5", cik="8" * 1200
    )
    assert collect_sorted_rows(
        validate_documents(responses(spark, body), FACTS), "reason_error"
    ) == [(None,)]
    flattened_rows = collect_sorted_rows(
        flatten_facts(responses(spark, body)), "cik", "val"
    )
    assert flattened_rows == [(None, None), (None, None), (None, 1), (None, 5)]


def test_excessive_nesting_is_dead_lettered_without_raising(spark):
    responses_df = responses(
        spark,
        *(make_fact_body("[" * depth + "]" * depth, "5") for depth in (900, 100_000)),
    )
    assert collect_sorted_rows(
        validate_documents(responses_df, FACTS), "reason_error"
    ) == [(None,), (INVALID_JSON,)]
    assert collect_sorted_rows(flatten_facts(responses_df), "response_id", "val") == [
        (0, None),
        (0, 5),
    ]


def test_extract_json_keys_deduplicates_keys_and_tolerates_nested_duplicates(spark):
    body = '{"a": 1, "a": 2, "facts": {"dei": {"B": {"x": 1, "x": 2}}, "c": "{}"}}'
    assert collect_sorted_rows(
        extract_json_keys(responses(spark, body), ["facts"]).drop("processing_date")
    ) == [
        ("$", "a", "number"),
        ("$", "facts", "object"),
        ("$.facts", "c", "string"),
        ("$.facts", "dei", "object"),
    ]
