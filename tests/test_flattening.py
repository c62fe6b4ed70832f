"""Tests for flattening JSON into rows, using small synthetic valid and corrupted documents."""

from datetime import date
from decimal import Decimal

from ledgerlake.operators.directory import decode_ticker_directory, filter_watchlist
from ledgerlake.operators.documents import (
    INVALID_JSON,
    INVALID_STRUCTURE,
    validate_documents,
)
from ledgerlake.operators.facts import flatten_facts
from ledgerlake.operators.filings import flatten_filings
from ledgerlake.operators.prices import flatten_prices
from ledgerlake.operators.validation import validate_rows
from ledgerlake.sources.feeds import FACTS, FILINGS, PRICES
from tests.comparing import collect_sorted_rows
from tests.rows import make_fact_body, frame, make_price_document, responses


def test_validation_distinguishes_invalid_json_from_invalid_structure(spark):
    expected_errors = {
        '{"facts": {}}': None,
        '{"facts": {"us-gaap": 7}, "cik": []}': None,
        '{"Facts": {}}': INVALID_STRUCTURE,
        '{"facts": null}': INVALID_STRUCTURE,
        '{"facts": []}': INVALID_STRUCTURE,
        '{"facts": "{}"}': INVALID_STRUCTURE,
        '[{"facts": {}}]': INVALID_STRUCTURE,
        "null": INVALID_STRUCTURE,
        '{"facts": {}': INVALID_JSON,
        "<html>": INVALID_JSON,
        "": INVALID_JSON,
        None: INVALID_JSON,
    }
    validated_df = validate_documents(responses(spark, *expected_errors), FACTS)
    assert (
        dict(collect_sorted_rows(validated_df, "body", "reason_error"))
        == expected_errors
    )


def test_listings_are_decoded_using_per_document_header(spark):
    responses_df = responses(
        spark,
        {
            "fields": ["cik", "name", "ticker", "exchange"],
            "data": [[7, "Alder", "AAA", "North"]],
        },
        {
            "fields": ["ticker", "extra", "cik", "name"],
            "data": [["BBB", 1, "12345678901"]],
        },
    )
    listings_df = decode_ticker_directory(responses_df)
    assert collect_sorted_rows(
        listings_df, "cik", "company_name", "ticker", "exchange_name"
    ) == [
        ("0000000007", "Alder", "AAA", "North"),
        ("12345678901", None, "BBB", None),
    ]


def test_watchlist_filter_matches_exactly_without_duplicating_rows(spark):
    listings_df = frame(
        spark, "cik string", [("0000000007",), ("0000000020",), (None,)]
    )
    watchlist_rows = [
        ("0000000007", "a"),
        ("0000000007", "b"),
        ("20", "c"),
        (None, "d"),
    ]
    filtered_df = filter_watchlist(
        listings_df, frame(spark, "watchlist", watchlist_rows)
    )
    assert collect_sorted_rows(filtered_df) == [("0000000007",)]


def test_flatten_prices_emits_one_row_per_bar_without_mixing_symbol_dates(spark):
    responses_df = responses(
        spark,
        make_price_document(
            "AAA", {"2026-01-02": "2.5", "2026-01-05": "1,204", "soon": "3"}
        ),
        make_price_document(None, {"2026-01-06": "4"}),
    )
    bars_df = validate_rows(flatten_prices(responses_df), PRICES)
    assert collect_sorted_rows(
        bars_df, "symbol", "trade_date", "close_price", "error_reason"
    ) == [
        (None, date(2026, 1, 6), 4.0, "symbol col is NULL"),
        ("AAA", None, 3.0, "date is NULL"),
        ("AAA", date(2026, 1, 2), 2.5, None),
        ("AAA", date(2026, 1, 5), None, "close is NULL"),
    ]


def test_short_or_missing_arrays_do_not_drop_filings(spark):
    recent = {
        "accessionNumber": ["a", "b", "c"],
        "filingDate": ["2026-01-02", "n/a"],
        "form": ["10-K", "", "8-K"],
        "primaryDocument": ["a.htm"] * 3,
        "isXBRL": [1, "1", 0],
        "isInlineXBRL": [0, 0, 0],
    }
    flattened_df = flatten_filings(
        responses(spark, {"filings": {"recent": recent}}, {"filings": {}})
    )
    assert collect_sorted_rows(
        validate_rows(flattened_df, FILINGS), "position", "report_date", "error_reason"
    ) == [
        (0, None, None),
        (1, None, "isXBRL IS NULL"),
        (2, None, "filingDate IS NULL"),
    ]


def test_amounts_keep_precision_and_only_invalid_values_become_null(spark):
    amounts = {
        "12345678901234567890123456789.123456789": "12345678901234567890123456789.123456789",
        "1.2345678901234567890123e22": "12345678901234567890123",
        "0.0000000005": "0.000000001",
        "1." + "1" * 45: "1.111111111",
        "1e30": None,
        '"12"': None,
        '"n/a"': None,
        "[1]": None,
    }
    flattened_df = flatten_facts(responses(spark, make_fact_body(*amounts)))
    assert [row.val for row in flattened_df.collect()] == [
        text and Decimal(text) for text in amounts.values()
    ]


def test_facts_with_quoted_cik_are_rejected(spark):
    flattened_df = flatten_facts(
        responses(spark, make_fact_body("1", cik='"7"'), make_fact_body("2"))
    )
    assert collect_sorted_rows(
        validate_rows(flattened_df, FACTS), "cik", "error_reason"
    ) == [
        (None, "cik IS NULL"),
        (7, None),
    ]


def test_taxonomy_is_configurable(spark):
    responses_df = responses(
        spark, make_fact_body("1"), make_fact_body("2").replace("us-gaap", "ifrs-full")
    )
    assert collect_sorted_rows(flatten_facts(responses_df), "val") == [(1,)]
    assert collect_sorted_rows(
        flatten_facts(responses_df, taxonomy="ifrs-full"), "val"
    ) == [(2,)]
