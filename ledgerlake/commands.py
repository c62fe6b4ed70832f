"""CLI command handlers. Each handler's docstring is used as its help text."""

from argparse import Namespace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs.adoption import import_batches, import_dimensions
from ledgerlake.jobs.archive import ResponseArchive
from ledgerlake.jobs.backfill import Backfill
from ledgerlake.jobs.daily import run_batch, run_dimension_loads
from ledgerlake.jobs.dead_letters import DeadLetterReview
from ledgerlake.jobs.dimensions import DimensionStore
from ledgerlake.jobs.ingest import ingest_files, run_ingestion
from ledgerlake.jobs.price_history import PriceHistory
from ledgerlake.jobs.refine import reconcile_row_counts, run_refinement
from ledgerlake.operators.frames import union_all
from ledgerlake.operators.snapshots import (
    COMPANY,
    DIMENSIONS,
    normalize_company_entries,
)
from ledgerlake.plans.catalog import discover_queries
from ledgerlake.runtime import run_in_parallel
from ledgerlake.sources.feeds import ALL_FEEDS, ENTITY_FEEDS, PRICES, Feed
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.tables import read_feeds, read_table
from ledgerlake.streaming.catalog import STREAM_JOBS

FEEDS = {feed.source: feed for feed in ALL_FEEDS}
REFINED_FEEDS = [feed.source for feed in ENTITY_FEEDS]


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest raw responses for the given dates into the bronze, staging and dead-letter tables."""
    run_ingestion(
        Lake(spark, options.lake),
        *_read_inputs(spark, options),
        options.processing_date,
    )


def land(spark: SparkSession, options: Namespace) -> None:
    """Ingest a directory of JSON files as the responses for one feed and processing date."""
    lake = Lake(spark, options.lake)
    feed = FEEDS[options.feed]
    watchlist_df = spark.read.parquet(options.watchlist) if options.watchlist else None
    ingest_files(
        lake, feed, options.files, options.processing_date, options.arrays, watchlist_df
    )


def refine(spark: SparkSession, options: Namespace) -> None:
    """Refine bronze into silver rows and dead letters for the given dates, and show row counts."""
    lake = Lake(spark, options.lake)
    run_refinement(lake, options.processing_date)
    counts_df = reconcile_row_counts(lake, options.processing_date)
    n_rows = len(options.processing_date) * len(REFINED_FEEDS)
    counts_df.orderBy("processing_date", "source").show(n_rows)


def load(spark: SparkSession, options: Namespace) -> None:
    """Merge silver and staging rows for the given dates into the dimensions."""
    dimensions = [dim for dim in DIMENSIONS if options.dimension in (None, dim.name)]
    lake = Lake(spark, options.lake)
    run_dimension_loads(
        lake, options.processing_date, options.close_missing, dimensions
    )


def append(spark: SparkSession, options: Namespace) -> None:
    """Add user-supplied companies to the company dimension, skipping any with a current version."""
    companies_df = normalize_company_entries(spark.read.parquet(options.companies))
    DimensionStore(Lake(spark, options.lake), COMPANY).append(
        companies_df, options.processing_date
    )


def daily(spark: SparkSession, options: Namespace) -> None:
    """Run ingestion, refinement and dimension loads for the given dates."""
    lake = Lake(spark, options.lake)
    run_batch(
        lake,
        *_read_inputs(spark, options),
        options.processing_date,
        options.close_missing,
    )


def rewind(spark: SparkSession, options: Namespace) -> None:
    """Roll back dimension loads on or after a date so they can be rerun."""
    for dimension in DIMENSIONS:
        DimensionStore(Lake(spark, options.lake), dimension).rewind(options.since)


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Refine one feed over a date range, processing only ingested dates pending refinement."""
    n_days = (options.last - options.first).days + 1
    dates = [options.first + timedelta(offset) for offset in range(n_days)]
    refined_dates = Backfill(Lake(spark, options.lake), FEEDS[options.feed]).run(dates)
    print(f"Refined {len(refined_dates)} of {len(dates)} dates.")


def review(spark: SparkSession, options: Namespace) -> None:
    """Find rejected rows superseded by valid rows for the given dates, and count by status."""
    jobs = [DeadLetterReview(Lake(spark, options.lake), feed) for feed in ENTITY_FEEDS]
    run_in_parallel(spark, [partial(job.run, options.processing_date) for job in jobs])
    _write_or_show(union_all(job.counts() for job in jobs), options)


def archive(spark: SparkSession, options: Namespace) -> None:
    """Archive raw responses for the given dates, optimized for lookups by company or ticker."""
    responses = {
        feed: read_table(spark, options.input, feed.responses_table)
        for feed in ALL_FEEDS
    }
    ResponseArchive(Lake(spark, options.lake)).store(responses, options.processing_date)


def fetch(spark: SparkSession, options: Namespace) -> None:
    """Fetch all archived responses for a company, including price responses for its tickers."""
    _write_or_show(
        ResponseArchive(Lake(spark, options.lake)).fetch_company(options.cik), options
    )


def merge_prices(spark: SparkSession, options: Namespace) -> None:
    """Upsert silver price bars for the given dates into the price history."""
    lake = Lake(spark, options.lake)
    dates = options.processing_date
    PriceHistory(lake).merge(lake.silver(PRICES, dates), dates)


def adopt(spark: SparkSession, options: Namespace) -> None:
    """Bootstrap a lake from external flat batches and dimension tables."""
    lake = Lake(spark, options.lake)
    read_input = partial(read_table, spark, options.input)
    import_batches(lake, {feed: read_input(feed.rows_table) for feed in ALL_FEEDS})
    import_dimensions(
        lake, {dimension: read_input(dimension.table) for dimension in DIMENSIONS}
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job using its input tables as file sources."""
    job = STREAM_JOBS[options.job](Lake(spark, options.lake))
    job.start(job.source(options.input), options.every).awaitTermination()


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query, and write the result or show the first rows."""
    _write_or_show(
        discover_queries()[options.name](spark, options.input, **options.parameters),
        options,
    )


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run Spark SQL against a lake's tables, and write the result or show the first rows."""
    Lake(spark, options.lake).register_views()
    _write_or_show(spark.sql(options.statement), options)


def status(spark: SparkSession, options: Namespace) -> None:
    """Show each dimension's load count, latest load date and unused directories."""
    for dimension in DIMENSIONS:
        store = DimensionStore(Lake(spark, options.lake), dimension)
        dates = store.load_dates()
        print(
            f"{dimension.name}: {len(dates)} loads, newest {max(dates, default='none')}"
        )
        for folder in store.table.unused_folders():
            print(f"  unused: {folder}")


def _write_or_show(result_df: DataFrame, options: Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _read_inputs(
    spark: SparkSession, options: Namespace
) -> tuple[dict[Feed, DataFrame], DataFrame]:
    responses = read_feeds(spark, options.input, ALL_FEEDS, by_date=True)
    return responses, read_table(spark, options.input, "watchlist")
