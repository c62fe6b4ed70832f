"""Streaming queries that read input tables as file streams until all files are processed."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.scd2 import format_validity_dates
from ledgerlake.sources.lake import Lake
from ledgerlake.streaming.filing_register import FilingRegister
from ledgerlake.streaming.ingest import FeedIngestion
from ledgerlake.streaming.latest_bars import LatestBars
from ledgerlake.streaming.new_facts import NewFacts
from ledgerlake.streaming.response_pairs import ResponsePairs
from ledgerlake.streaming.ticker_history import TickerHistory


def stream_ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming responses and return hourly success and failure counts per feed."""
    return FeedIngestion(Lake.fresh(spark)).catch_up(data_dir)


def stream_new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the first occurrence of each valid observation and return all observations."""
    return NewFacts(Lake.fresh(spark)).catch_up(data_dir)


def stream_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return the latest valid price bar per symbol and day."""
    return LatestBars(Lake.fresh(spark)).catch_up(data_dir)


def stream_filing_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return a register of when each filing was first and last seen."""
    return FilingRegister(Lake.fresh(spark)).catch_up(data_dir)


def stream_ticker_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the SCD2 ticker dimension from incoming snapshots and return its history."""
    return format_validity_dates(TickerHistory(Lake.fresh(spark)).catch_up(data_dir))


def stream_pair_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of filing and fact responses fetched within an hour of each other."""
    return ResponsePairs(Lake.fresh(spark)).catch_up(data_dir)
