"""End-to-end batch pipeline: raw responses to bronze, silver and the three dimensions."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from ledgerlake.functions.dates import validate_processing_dates
from ledgerlake.jobs.dimensions import DimensionStore
from ledgerlake.jobs.ingest import (
    ingest_company_documents,
    ingest_tickers,
    run_ingestion,
)
from ledgerlake.jobs.refine import refine_feed, run_refinement
from ledgerlake.operators.snapshots import (
    COMPANY,
    DIMENSIONS,
    FILING,
    TICKER,
    Dimension,
)
from ledgerlake.runtime import run_in_parallel
from ledgerlake.sources.feeds import FACTS, FILINGS, TICKERS, Feed
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.progress import STAGES_WITH_ROWS

# Source feed for each dimension.
DIMENSION_FEEDS = {COMPANY: FACTS, TICKER: TICKERS, FILING: FILINGS}


def load_dimension(
    lake: Lake,
    dimension: Dimension,
    processing_dates: str | date | Sequence[str | date],
    close_missing: bool = True,
) -> None:
    """Load a dimension from its source feed for the given dates.

    A date processed with no rows is treated as an empty snapshot. An unprocessed date is an error.
    """
    dates = validate_processing_dates(processing_dates)
    feed = DIMENSION_FEEDS[dimension]
    lake.progress(feed).require(STAGES_WITH_ROWS, dates)
    store = DimensionStore(lake, dimension)
    store.create()
    store.catch_up(lake.rows(feed, dates), dates, close_missing)


def run_dimension_loads(
    lake: Lake,
    processing_dates: str | date | Sequence[str | date],
    close_missing: bool = True,
    dimensions: Collection[Dimension] = DIMENSIONS,
) -> None:
    """Load dimensions in parallel, failing before any load if a source feed is missing a date."""
    dates = validate_processing_dates(processing_dates)
    for dimension in dimensions:
        lake.progress(DIMENSION_FEEDS[dimension]).require(STAGES_WITH_ROWS, dates)
    load_tasks = [
        partial(load_dimension, lake, dim, dates, close_missing) for dim in dimensions
    ]
    run_in_parallel(lake.spark, load_tasks)


def load_dimension_incrementally(
    lake: Lake,
    dimension: Dimension,
    responses_df: DataFrame,
    watchlist_df: DataFrame,
    dates: Sequence[date],
) -> None:
    """Ingest, refine and load a single dimension's feed for the dates after its last load."""
    feed = DIMENSION_FEEDS[dimension]
    last_load_date = max(DimensionStore(lake, dimension).load_dates(), default=date.min)
    if not (pending_dates := [day for day in dates if day > last_load_date]):
        return
    if feed == TICKERS:
        ingest_tickers(lake, responses_df, watchlist_df, pending_dates)
    else:
        ingest_company_documents(lake, feed, responses_df, watchlist_df, pending_dates)
        refine_feed(lake, feed, pending_dates)
    load_dimension(lake, dimension, pending_dates)


def run_batch(
    lake: Lake,
    responses: Mapping[Feed, DataFrame],
    watchlist_df: DataFrame,
    processing_dates: str | date | Sequence[str | date],
    close_missing: bool = True,
) -> None:
    """Ingest, refine and load one processing date, or catch up on several.

    Dates are independent until they reach the dimensions, so only the loads go one by one. After
    a stop, run the same call again: replaced partitions and whole loads make that safe.
    """
    dates = validate_processing_dates(processing_dates)
    run_ingestion(lake, responses, watchlist_df, dates)
    run_refinement(lake, dates)
    run_dimension_loads(lake, dates, close_missing)
