"""Queries that measure how a company's stock reacts to its filings and earnings."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.analytics import backtests, reactions
from ledgerlake.sources.tables import read_tables


def filing_market_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-day return after each filing, both raw and in excess of the market."""
    inputs = read_tables(spark, data_dir, "filing_rows", "listing_rows", "price_rows")
    return reactions.filing_market_reaction(*inputs)


def post_filing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean excess return per form, from a week before filing to a month after."""
    inputs = read_tables(spark, data_dir, "filing_rows", "listing_rows", "price_rows")
    return reactions.post_filing_drift(*inputs)


def filing_volume_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trading volume just after a filing with the preceding month, per form."""
    inputs = read_tables(spark, data_dir, "filing_rows", "listing_rows", "price_rows")
    return reactions.filing_volume_reaction(*inputs)


def earnings_surprise_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean return around quarterly reports for each quintile of earnings change."""
    inputs = read_tables(spark, data_dir, "fact_rows", "listing_rows", "price_rows")
    return reactions.compute_earnings_surprise_quintiles(
        reactions.build_earnings_events(*inputs)
    )


def fit_earnings_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the price response to earnings changes for each calendar quarter."""
    inputs = read_tables(spark, data_dir, "fact_rows", "listing_rows", "price_rows")
    return reactions.fit_earnings_response(reactions.build_earnings_events(*inputs))


def backtest_earnings_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly returns of quintile portfolios ranked by point-in-time earnings yield."""
    inputs = read_tables(spark, data_dir, "fact_rows", "listing_rows", "price_rows")
    return backtests.backtest_earnings_yield(*inputs)
