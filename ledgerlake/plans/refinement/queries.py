"""Queries that refine documents into silver and dead-letter rows, with no watchlist filter."""

from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from ledgerlake.jobs import refine
from ledgerlake.jobs.adoption import import_batches
from ledgerlake.jobs.backfill import Backfill
from ledgerlake.jobs.dead_letters import DeadLetterReview
from ledgerlake.jobs.drills import InjectedFailure, FaultInjectingBackfill
from ledgerlake.jobs.ingest import ingest_documents
from ledgerlake.operators.frames import column_names, processing_dates, union_all
from ledgerlake.runtime import run_in_parallel
from ledgerlake.sources.feeds import ENTITY_FEEDS, FACTS, FILINGS, PRICES, Feed
from ledgerlake.sources.lake import SILVER, Lake
from ledgerlake.sources.schemas import TABLES
from ledgerlake.sources.tables import read_feeds, read_table, list_response_dates


def refine_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine price responses and return all daily bars, with error reasons for dead letters."""
    return _refine_and_read_rows(spark, data_dir, PRICES)


def refine_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine filing responses and return all filings, with error reasons for dead letters."""
    return _refine_and_read_rows(spark, data_dir, FILINGS)


def refine_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine fact responses and return all reported values, with error reasons for dead letters."""
    return _refine_and_read_rows(spark, data_dir, FACTS)


def run_silver_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job for all dates and count the documents and rows stored per feed."""
    lake, dates = _land_bronze(spark, data_dir, *ENTITY_FEEDS)
    refine.run_refinement(lake, dates)
    return refine.reconcile_row_counts(lake, dates)


def resume_price_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery in the price backfill and count stored rows per date and symbol.

    The backfill fails partway through the last date, resumes, and then reprocesses the first
    date. The counts must match those of an uninterrupted run.
    """
    lake, dates = _land_bronze(spark, data_dir, PRICES)
    if dates:
        with suppress(InjectedFailure):
            FaultInjectingBackfill(lake, PRICES, stop_on=dates[-1]).run(dates)
        backfill = Backfill(lake, PRICES)
        backfill.run(dates)
        backfill.redo(dates[0])
    is_silver = col("route") == SILVER
    return (
        lake.refined(PRICES)
        .read()
        .groupBy("processing_date", "symbol")
        .agg(
            count_if(is_silver).alias("silver_rows"),
            count_if(~is_silver).alias("dead_letter_rows"),
            F.max(when(is_silver, col("trade_date"))).alias("last_trade_date"),
        )
    )


def validate_stored_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the silver rules to the unvalidated flat batches and count rows by error reason."""
    lake = Lake.fresh(spark)
    batches = {
        feed: read_table(spark, data_dir, feed.rows_table) for feed in ENTITY_FEEDS
    }
    import_batches(lake, batches)
    error_reasons = union_all(
        lake.refined(feed)
        .read()
        .select(lit(feed.source).alias("source"), "processing_date", "error_reason")
        for feed in batches
    )
    return error_reasons.groupBy(*error_reasons.columns).agg(count("*").alias("n_rows"))


def resolve_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flat batches' dead-letter rows by whether a valid record has resolved them."""
    lake = Lake.fresh(spark)
    batches = {
        feed: read_table(spark, data_dir, feed.rows_table) for feed in ENTITY_FEEDS
    }
    import_batches(lake, batches)
    dates = processing_dates(*batches.values())
    reviews = [DeadLetterReview(lake, feed) for feed in batches]
    run_in_parallel(spark, [partial(review.run, dates) for review in reviews])
    return union_all(review.counts() for review in reviews)


def _land_bronze(
    spark: SparkSession, data_dir: str, *feeds: Feed
) -> tuple[Lake, list[date]]:
    lake = Lake.fresh(spark)
    dates = list_response_dates(spark, data_dir, *feeds)
    responses = read_feeds(spark, data_dir, feeds, by_date=True)
    tasks = [
        partial(ingest_documents, lake, feed, responses[feed], dates) for feed in feeds
    ]
    run_in_parallel(spark, tasks)
    return lake, dates


def _refine_and_read_rows(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake, dates = _land_bronze(spark, data_dir, feed)
    refine.refine_feed(lake, feed, dates)
    value_cols = [
        name
        for name in column_names(TABLES[feed.rows_table])
        if name != "processing_date"
    ]
    return (
        lake.refined(feed).read().select("processing_date", *value_cols, "error_reason")
    )
