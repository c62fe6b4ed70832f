"""Ingest raw responses into bronze, staging and the ingestion dead letters.

Each job takes the processing dates to ingest: one for a daily run, or many for a backfill in the
same number of passes. Their partitions are overwritten even if the new output is empty; other
dates are left unchanged.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from ledgerlake.functions.dates import validate_processing_dates
from ledgerlake.operators.directory import (
    decode_ticker_directory,
    filter_watchlist,
    price_worklist,
)
from ledgerlake.operators.documents import validate_documents, rekey_from_body
from ledgerlake.operators.frames import filter_by_dates
from ledgerlake.operators.joins import prepare_for_skew_join
from ledgerlake.runtime import run_in_parallel
from ledgerlake.sources.feeds import FACTS, FILINGS, PRICES, TICKERS, Feed
from ledgerlake.sources.json_files import scan_json_arrays, scan_responses
from ledgerlake.sources.lake import BRONZE, DEAD_LETTERS, Lake
from ledgerlake.sources.progress import STAGES_WITH_ROWS, LANDED, LANDING, REFINED


def route_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Validate responses and add the ``source``, ``reason_error`` and ``route`` columns."""
    route = when(isnull("reason_error"), BRONZE).otherwise(DEAD_LETTERS)
    return validate_documents(responses, feed).withColumn("route", route)


def ingest_documents(
    lake: Lake, feed: Feed, responses: DataFrame, dates: Sequence[date]
) -> None:
    """Write responses unmodified: well-formed ones to bronze and the rest to dead letters."""
    lake.progress(feed).fall_back(LANDING, dates)
    lake.landing.replace(
        route_responses(filter_by_dates(responses, dates), feed),
        route=[BRONZE, DEAD_LETTERS],
        source=[feed.source],
        processing_date=dates,
    )
    lake.progress(feed).record(LANDED, dates)


def ingest_tickers(
    lake: Lake, responses: DataFrame, watchlist: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Ingest the ticker directory, stage watchlist listings and return daily price worklists."""
    ingest_documents(lake, TICKERS, responses, dates)
    listings = decode_ticker_directory(lake.bronze(TICKERS, dates))
    lake.staging.replace(filter_watchlist(listings, watchlist), processing_date=dates)
    lake.progress(TICKERS).record(REFINED, dates)
    return price_worklist(lake.staging.read(processing_date=dates))


def ingest_company_documents(
    lake: Lake,
    feed: Feed,
    responses: DataFrame,
    watchlist: DataFrame,
    dates: Sequence[date],
) -> None:
    """Ingest filing or fact responses, filtering to watchlist companies before parsing."""
    ingest_documents(
        lake, feed, filter_watchlist(responses, watchlist, "request_key"), dates
    )


def ingest_prices(
    lake: Lake, responses: DataFrame, worklist: DataFrame, dates: Sequence[date]
) -> None:
    """Ingest price responses whose ticker is on the worklist for the same processing date."""
    expected_keys = prepare_for_skew_join(
        worklist.withColumnRenamed("ticker", "request_key")
    )
    matched = responses.join(
        expected_keys, ["processing_date", "request_key"], "left_semi"
    )
    ingest_documents(lake, PRICES, matched, dates)


def ingest_files(
    lake: Lake,
    feed: Feed,
    folder: str,
    processing_date: date,
    hold_arrays: bool = False,
    watchlist: DataFrame | None = None,
) -> None:
    """Ingest a folder of JSON files as a feed's responses for one processing date.

    By default, each file is one response, named after its request key. With ``hold_arrays``, each
    file is an array of documents keyed by the company or ticker in their body; documents without
    a key become dead letters. If ``watchlist`` is given, companies not on it are skipped, as are
    tickers not staged for that date. The ticker directory feed requires a watchlist.
    """
    if feed == TICKERS and watchlist is None:
        raise ValueError("The ticker directory cannot be staged without a watchlist.")
    dates = [processing_date]
    scan = scan_json_arrays if hold_arrays else scan_responses
    responses = scan(lake.spark, folder, processing_date)
    if feed == TICKERS:
        ingest_tickers(lake, responses, watchlist, dates)
        return
    if hold_arrays:
        responses = rekey_from_body(responses, feed)
    if watchlist is not None:
        expected_keys = _get_expected_request_keys(
            lake, feed, watchlist, dates
        ).withColumn("is_wanted", lit(True))
        flagged = responses.join(
            prepare_for_skew_join(expected_keys), "request_key", "left"
        )
        responses = flagged.filter(col("is_wanted") | isnull("request_key"))
    ingest_documents(lake, feed, responses, dates)


def _get_expected_request_keys(
    lake: Lake, feed: Feed, watchlist: DataFrame, dates: Sequence[date]
) -> DataFrame:
    if feed != PRICES:
        return watchlist.select(col("cik").alias("request_key")).distinct()
    lake.progress(TICKERS).require(STAGES_WITH_ROWS, dates)
    staged = lake.staging.read(processing_date=dates)
    return staged.select(col("ticker").alias("request_key")).distinct()


def run_ingestion(
    lake: Lake,
    responses: Mapping[Feed, DataFrame],
    watchlist: DataFrame,
    processing_dates: str | date | Sequence[str | date],
) -> None:
    """Ingest all four feeds: tickers then prices, in parallel with filings and facts."""
    dates = validate_processing_dates(processing_dates)

    def ingest_tickers_then_prices() -> None:
        worklist = ingest_tickers(lake, responses[TICKERS], watchlist, dates)
        ingest_prices(lake, responses[PRICES], worklist, dates)

    company_tasks = [
        partial(ingest_company_documents, lake, feed, responses[feed], watchlist, dates)
        for feed in (FILINGS, FACTS)
    ]
    run_in_parallel(lake.spark, [ingest_tickers_then_prices, *company_tasks])
