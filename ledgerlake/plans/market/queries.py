"""Queries for price history and market analytics."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.analytics import bars, market
from ledgerlake.jobs.price_history import PriceHistory
from ledgerlake.operators.filings import extract_company_industries
from ledgerlake.operators.frames import processing_dates
from ledgerlake.sources.feeds import FILINGS
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.tables import read_responses, read_table, read_tables


def merge_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the price batches sequentially into the price history table and return it."""
    prices = read_table(spark, data_dir, "price_rows")
    history = PriceHistory(Lake.fresh(spark))
    history.merge(prices, processing_dates(prices))
    return history.table.read()


def returns_and_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns with a 20-day moving average and annualized volatility."""
    return bars.returns_and_volatility(read_table(spark, data_dir, "price_rows"))


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into one bar per symbol and month."""
    return bars.monthly_bars(read_table(spark, data_dir, "price_rows"))


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely stock splits and adjust all closing prices to the latest share basis."""
    return bars.split_adjusted_closes(read_table(spark, data_dir, "price_rows"))


def max_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum and latest drawdown from split-adjusted prices."""
    return bars.max_drawdowns(read_table(spark, data_dir, "price_rows"))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted index of all symbols, with daily advancers and decliners."""
    return market.market_index(read_table(spark, data_dir, "price_rows"))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta, alpha and correlation against the equal-weighted index."""
    return market.market_beta(read_table(spark, data_dir, "price_rows"))


def industry_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly industry returns, a closer benchmark for a company than the whole market."""
    prices, listings = read_tables(spark, data_dir, "price_rows", "listing_rows")
    industries = extract_company_industries(read_responses(spark, data_dir, FILINGS))
    return market.industry_returns(prices, listings, industries)
