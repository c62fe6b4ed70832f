"""Data quality queries for raw responses and flat batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerlake.analytics import batch_quality, feed_quality, price_quality
from ledgerlake.operators.frames import processing_dates, union_all
from ledgerlake.sources.feeds import ALL_FEEDS, ENTITY_FEEDS, FACTS, FILINGS
from ledgerlake.sources.tables import (
    read_feeds,
    read_table,
    read_tables,
    list_response_dates,
    sized_for_facts,
)

STRING_DATE_COLUMNS = {
    "filing_rows": ("filing_date", "report_date"),
    "fact_rows": ("period_start", "period_end", "filed"),
}


def json_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON keys and their types per feed and date to detect schema drift."""
    return feed_quality.json_key_inventory(read_feeds(spark, data_dir, ENTITY_FEEDS))


def request_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses whose company or ticker is missing or does not match the request key."""
    return feed_quality.request_key_mismatches(
        read_feeds(spark, data_dir, ENTITY_FEEDS)
    )


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List watchlist entries to retry because a date has no valid filing or fact response."""
    responses = read_feeds(spark, data_dir, [FILINGS, FACTS])
    watchlist = read_table(spark, data_dir, "watchlist")
    dates = list_response_dates(spark, data_dir, *responses)
    return feed_quality.unanswered_requests(responses, watchlist, dates)


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per feed and date that succeeded on the first attempt, on retry or never."""
    return feed_quality.retry_outcomes(read_feeds(spark, data_dir, ENTITY_FEEDS))


def empty_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses that pass structural validation but yield no silver or dead-letter rows."""
    return feed_quality.empty_documents(read_feeds(spark, data_dir, ENTITY_FEEDS))


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of every column in every flat batch."""
    return union_all(
        batch_quality.column_completeness(
            read_table(spark, data_dir, feed.rows_table)
        ).select(lit(feed.rows_table).alias("table_name"), "*")
        for feed in ALL_FEEDS
    )


def check_date_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and count date strings that are malformed or are not valid calendar dates."""
    return union_all(
        batch_quality.find_invalid_date_strings(
            read_table(spark, data_dir, table), date_columns
        )
        for table, date_columns in STRING_DATE_COLUMNS.items()
    )


@sized_for_facts
def fact_batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the observations added, removed and retained by each fact batch, per company."""
    facts = read_table(spark, data_dir, "fact_rows")
    return batch_quality.fact_batch_changes(facts, processing_dates(facts))


def reconcile_facts_with_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings that are expected in both the fact and filing feeds but appear in only one."""
    facts, filings = read_tables(spark, data_dir, "fact_rows", "filing_rows")
    return batch_quality.reconcile_facts_with_filings(facts, filings)


def implausible_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price bars that have no missing values but fail sanity checks."""
    return price_quality.implausible_bars(read_table(spark, data_dir, "price_rows"))


def missing_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days of each batch on which a symbol has no bar although others have one."""
    return price_quality.missing_bars(read_table(spark, data_dir, "price_rows"))


def symbol_date_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full symbol-by-date grid for each batch, forward-filling closing prices."""
    return price_quality.symbol_date_grid(read_table(spark, data_dir, "price_rows"))


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closing prices and volumes that were revised by a later batch."""
    return price_quality.price_revisions(read_table(spark, data_dir, "price_rows"))
