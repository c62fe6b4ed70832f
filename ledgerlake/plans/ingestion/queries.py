"""Queries that land raw responses, for every processing date in the input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from ledgerlake.analytics.feed_quality import with_request_outcomes
from ledgerlake.jobs import ingest
from ledgerlake.jobs.archive import ResponseArchive
from ledgerlake.operators import directory
from ledgerlake.sources.feeds import (
    ALL_FEEDS,
    ENTITY_FEEDS,
    FACTS,
    FILINGS,
    PRICES,
    TICKERS,
    Feed,
)
from ledgerlake.sources.lake import BRONZE, DEAD_LETTERS, Lake
from ledgerlake.sources.tables import (
    read_feeds,
    read_responses,
    read_table,
    list_response_dates,
)


def ingest_ticker_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the ticker directory and return the staged listings for watchlist companies."""
    lake = Lake.fresh(spark)
    responses = read_responses(spark, data_dir, TICKERS, by_date=True)
    watchlist = read_table(spark, data_dir, "watchlist")
    ingest.ingest_tickers(
        lake, responses, watchlist, list_response_dates(spark, data_dir, TICKERS)
    )
    return lake.staging.read().select(
        "processing_date", "cik", "company_name", "ticker", "exchange_name"
    )


def ingest_filing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest filing responses for watchlist companies and return each response's route."""
    return _ingest_company_feed(spark, data_dir, FILINGS)


def ingest_fact_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest fact responses for watchlist companies and return each response's route."""
    return _ingest_company_feed(spark, data_dir, FACTS)


def ingest_price_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest price responses for each date's staged tickers and return each response's route."""
    lake = Lake.fresh(spark)
    responses = read_feeds(spark, data_dir, [TICKERS, PRICES], by_date=True)
    watchlist = read_table(spark, data_dir, "watchlist")
    dates = list_response_dates(spark, data_dir, *responses)
    worklist = ingest.ingest_tickers(lake, responses[TICKERS], watchlist, dates)
    ingest.ingest_prices(lake, responses[PRICES], worklist, dates)
    return _read_routes(lake, PRICES)


def ingest_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all four feeds and return the dead-letter records with their raw payloads."""
    lake = Lake.fresh(spark)
    responses = read_feeds(spark, data_dir, ALL_FEEDS, by_date=True)
    watchlist = read_table(spark, data_dir, "watchlist")
    ingest.run_ingestion(
        lake, responses, watchlist, list_response_dates(spark, data_dir, *ALL_FEEDS)
    )
    return lake.ingestion_dead_letters().select(
        "source",
        "response_id",
        "processing_date",
        "request_key",
        "reason_error",
        "raw_data",
    )


def price_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tickers that need prices on each date and whether each has a valid response."""
    listings = directory.decode_ticker_directory(
        read_responses(spark, data_dir, TICKERS)
    )
    staged_df = directory.filter_watchlist(
        listings, read_table(spark, data_dir, "watchlist")
    )
    requests = directory.price_worklist(staged_df).withColumns(
        {"source": lit(PRICES.source), "request_key": col("ticker")}
    )
    outcomes = with_request_outcomes(requests, read_feeds(spark, data_dir, [PRICES]))
    return outcomes.select("processing_date", "ticker", "n_attempts", "is_answered")


def archive_responses_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive response bodies by feed, date and request key and list them with local timestamps."""
    return (
        _build_archive(spark, data_dir, *ENTITY_FEEDS)
        .table.read()
        .select(
            "source",
            "response_id",
            "processing_date",
            "request_key",
            "ingest_stamp",
            length("body").cast("bigint").alias("body_chars"),
        )
    )


def fetch_company_responses(
    spark: SparkSession, data_dir: str, cik: str = "0027400913"
) -> DataFrame:
    """Archive all responses and fetch those for one company and its tickers as of each date."""
    responses = _build_archive(spark, data_dir, *ALL_FEEDS).fetch_company(cik)
    return responses.select(
        "source", "response_id", "processing_date", "request_key", "body"
    )


def _build_archive(spark: SparkSession, data_dir: str, *feeds: Feed) -> ResponseArchive:
    archive = ResponseArchive(Lake.fresh(spark))
    responses = {
        feed: read_table(spark, data_dir, feed.responses_table) for feed in feeds
    }
    archive.store(responses, list_response_dates(spark, data_dir, *feeds))
    return archive


def _ingest_company_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = Lake.fresh(spark)
    responses = read_responses(spark, data_dir, feed, by_date=True)
    watchlist = read_table(spark, data_dir, "watchlist")
    dates = list_response_dates(spark, data_dir, feed)
    ingest.ingest_company_documents(lake, feed, responses, watchlist, dates)
    return _read_routes(lake, feed)


def _read_routes(lake: Lake, feed: Feed) -> DataFrame:
    return lake.landing.read(route=[BRONZE, DEAD_LETTERS], source=[feed.source]).select(
        "response_id",
        "source",
        "processing_date",
        "request_key",
        "route",
        "reason_error",
        length("body").cast("bigint").alias("body_chars"),
    )
