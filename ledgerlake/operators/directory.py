"""Parse the ticker directory, whose pages hold a header of field names and positional rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, get, posexplode

from ledgerlake.functions.columns import all_not_null
from ledgerlake.functions.identifiers import cik_to_long, pad_cik
from ledgerlake.operators.documents import parse_valid_documents
from ledgerlake.operators.joins import salted_join, prepare_for_skew_join
from ledgerlake.sources.feeds import TICKERS

PAGE_SCHEMA = "struct<fields: array<string>, data: array<array<string>>>"


def parse_directory_pages(responses: DataFrame) -> DataFrame:
    """Parse each valid directory page into a ``document`` column."""
    return parse_valid_documents(responses, TICKERS, PAGE_SCHEMA)


def explode_listings(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per listing, with its ``position`` on the page and a padded cik.

    Fields are looked up in each page's own header because their order varies.
    """

    def get_field(field: str) -> Column:
        return get("listing", (array_position("fields", field) - 1).cast("int"))

    listings = pages.withColumn("fields", col("document.fields")).select(
        "*", posexplode("document.data").alias("position", "listing")
    )
    listing_cols = {
        "cik": pad_cik(get_field("cik")),
        "company_name": get_field("name"),
        "ticker": get_field("ticker"),
        "exchange_name": get_field("exchange"),
    }
    return listings.withColumns(listing_cols).drop("document", "fields", "listing")


def decode_ticker_directory(responses: DataFrame) -> DataFrame:
    """Parse raw directory responses into one row per listing."""
    return explode_listings(parse_directory_pages(responses))


def filter_watchlist(
    df: DataFrame, watchlist: DataFrame, key_col: str = "cik"
) -> DataFrame:
    """Keep rows whose ``key_col`` exactly matches a watchlist cik.

    Duplicate watchlist entries do not duplicate rows.
    """
    watchlist_keys = watchlist.select(col("cik").alias(key_col)).distinct()
    return df.join(prepare_for_skew_join(watchlist_keys), key_col, "left_semi")


def price_worklist(staged_listings: DataFrame) -> DataFrame:
    """The tickers whose prices each processing date needs."""
    return (
        staged_listings.filter(all_not_null("ticker"))
        .select("processing_date", "ticker")
        .distinct()
    )


def company_symbols(listing_rows: DataFrame) -> DataFrame:
    """Return every distinct ``(cik, symbol)`` ever listed, with the cik as an integer."""
    pairs = listing_rows.select(
        cik_to_long("cik").alias("cik"), col("ticker").alias("symbol")
    )
    return pairs.filter(all_not_null("cik", "symbol")).distinct()


def join_companies(df: DataFrame, listing_rows: DataFrame) -> DataFrame:
    """Join each row to every ``cik`` that its ``symbol`` was ever listed under."""
    return salted_join(company_symbols(listing_rows), df, ["symbol"])
