"""Queries that link facts and prices to dimensions using point-in-time joins."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.analytics import warehouse
from ledgerlake.operators.scd2 import format_validity_dates
from ledgerlake.runtime import new_shared_path
from ledgerlake.sources.layout import write_table
from ledgerlake.sources.tables import read_tables, with_fact_shuffle_partitions


def build_financial_fact_table(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Create or overwrite the fact table of reported values with company and filing IDs."""
    session = with_fact_shuffle_partitions(spark, data_dir)
    path = path or new_shared_path(spark, "facts")
    inputs = read_tables(session, data_dir, "fact_rows", "dim_company", "dim_filing")
    written_df = write_table(warehouse.financial_fact_table(*inputs), path)
    return spark.read.schema(written_df.schema).parquet(path)


def build_price_fact_table(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Create or overwrite the fact table of daily closing prices with listing and company IDs."""
    inputs = read_tables(spark, data_dir, "price_rows", "dim_ticker", "dim_company")
    return write_table(
        warehouse.price_fact_table(*inputs), path or new_shared_path(spark, "closes")
    )


def company_ticker_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each company name, ticker and exchange combination."""
    inputs = read_tables(spark, data_dir, "dim_company", "dim_ticker")
    return format_validity_dates(warehouse.company_ticker_timeline(*inputs))


def daily_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's daily market value and P/E ratio, without look-ahead bias."""
    inputs = read_tables(spark, data_dir, "price_rows", "listing_rows", "fact_rows")
    return warehouse.daily_valuation(*inputs)
