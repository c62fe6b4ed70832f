"""Schemas of the flat tables. Explicit schemas avoid inference from file footers on each read."""

from ledgerlake.functions.numbers import AMOUNT_TYPE

RESPONSES = (
    "response_id bigint, request_key string, processing_date date, fetched_at timestamp_ntz, "
    "body string"
)
WATCHLIST = "cik string, company_name string"

LISTING_ROWS = "cik string, company_name string, ticker string, exchange_name string, processing_date date"
FILING_ROWS = (
    "cik string, accession_number string, filing_date string, report_date string, form string, "
    "primary_document string, is_xbrl bigint, is_inlinexbrl bigint, processing_date date"
)
FACT_ROWS = (
    "cik bigint, entity_name string, fact_name string, unit_name string, period_start string, "
    f"period_end string, val {AMOUNT_TYPE}, accn string, fy int, fp string, form string, "
    "filed string, frame string, processing_date date"
)
PRICE_ROWS = (
    "symbol string, trade_date date, open_price double, high_price double, low_price double, "
    "close_price double, volume bigint, processing_date date"
)

VALIDITY = "valid_from_date date, valid_to_date date, is_current boolean"
COMPANY_VALUES = "cik bigint, company_name string"
TICKER_VALUES = "cik bigint, ticker string, exchange_name string"
FILING_VALUES = (
    "cik bigint, accession_number string, form_type string, primary_document string, "
    "is_xbrl bigint, is_inlinexbrl bigint, is_amendment bigint"
)
DIM_COMPANY = (
    f"company_id bigint, created_at timestamp_ntz, {COMPANY_VALUES}, {VALIDITY}"
)
DIM_TICKER = f"ticker_id bigint, created_at timestamp_ntz, {TICKER_VALUES}, {VALIDITY}"
DIM_FILING = f"filing_id bigint, {FILING_VALUES}, {VALIDITY}"

TABLES = {
    "ticker_responses": RESPONSES,
    "filing_responses": RESPONSES,
    "fact_responses": RESPONSES,
    "price_responses": RESPONSES,
    "watchlist": WATCHLIST,
    "listing_rows": LISTING_ROWS,
    "filing_rows": FILING_ROWS,
    "fact_rows": FACT_ROWS,
    "price_rows": PRICE_ROWS,
    "dim_company": DIM_COMPANY,
    "dim_ticker": DIM_TICKER,
    "dim_filing": DIM_FILING,
}
