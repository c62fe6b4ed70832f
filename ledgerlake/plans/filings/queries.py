"""Queries on filing activity and on groups of related filers and tickers."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.analytics import filing_activity, listings
from ledgerlake.sources.tables import read_table, read_tables


def filing_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filings, filers, amendments and inline XBRL filings by year and form, with totals."""
    return filing_activity.filing_activity_rollup(
        read_table(spark, data_dir, "filing_rows")
    )


def filing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute filing delays and late filing counts for annual and quarterly reports."""
    return filing_activity.filing_delays(read_table(spark, data_dir, "filing_rows"))


def overdue_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies whose next annual or quarterly report is overdue, and when it was due."""
    return filing_activity.overdue_reports(read_table(spark, data_dir, "filing_rows"))


def amendment_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each amendment to its original filing."""
    return filing_activity.amendment_links(read_table(spark, data_dir, "filing_rows"))


def joint_filer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of companies linked by joint filings."""
    return filing_activity.joint_filer_groups(
        read_table(spark, data_dir, "filing_rows")
    )


def ticker_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers that are linked by renames, share classes or symbol reuse."""
    return listings.ticker_lineage(
        *read_tables(spark, data_dir, "listing_rows", "dim_ticker")
    )
