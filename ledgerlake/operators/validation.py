"""Validation rules that flattened rows must pass to enter the silver layer."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnull, when

from ledgerlake.functions.columns import all_not_null
from ledgerlake.sources.feeds import FACTS, FILINGS, PRICES, Feed

# Each feed's required columns, in check order, mapped to the error reason reported for a null.
REQUIRED_COLUMN_ERRORS = {
    PRICES: {
        "symbol": "symbol col is NULL",
        "trade_date": "date is NULL",
        "open_price": "open is NULL",
        "high_price": "high is NULL",
        "low_price": "low is NULL",
        "close_price": "close is NULL",
        "volume": "volume is NULL",
    },
    FILINGS: {
        "accession_number": "accessionNumber IS NULL",
        "filing_date": "filingDate IS NULL",
        "form": "form IS NULL",
        "primary_document": "primaryDocument IS NULL",
        "is_xbrl": "isXBRL IS NULL",
        "is_inlinexbrl": "isInlineXBRL IS NULL",
    },
    FACTS: {
        "cik": "cik IS NULL",
        "entity_name": "entityName IS NULL",
        "period_end": "end IS NULL",
        "val": "val IS NULL",
        "accn": "accn IS NULL",
        "form": "form IS NULL",
        "filed": "filed IS NULL",
    },
}


def first_error_reason(reasons: Mapping[str, str]) -> Column:
    """Return the error reason for the first null column, or null if all are populated."""
    return coalesce(*(when(isnull(name), reason) for name, reason in reasons.items()))


def validate_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Add ``error_reason`` to a feed's flattened rows; it is null for valid rows."""
    return df.withColumn(
        "error_reason", first_error_reason(REQUIRED_COLUMN_ERRORS[feed])
    )


def filter_valid_rows(
    df: DataFrame, feed: Feed, ignoring: tuple[str, ...] = ()
) -> DataFrame:
    """Keep the rows that pass the feed's not-null checks, skipping the columns in ``ignoring``."""
    return df.filter(
        all_not_null(
            *(name for name in REQUIRED_COLUMN_ERRORS[feed] if name not in ignoring)
        )
    )
