"""Queries on reported financial facts and derived metrics."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.analytics import figures, periods, statements
from ledgerlake.operators.filings import extract_company_industries
from ledgerlake.operators.frames import deduplicate_batches
from ledgerlake.sources.feeds import FILINGS
from ledgerlake.sources.tables import read_responses, read_table, sized_for_facts


@sized_for_facts
def condense_fact_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate fact rows across batches, keeping each row's latest processing date.

    When the output is stored as ``fact_rows``, the other queries in this module return the same
    results at roughly the cost of processing a single batch.
    """
    return deduplicate_batches(read_table(spark, data_dir, "fact_rows"))


@sized_for_facts
def latest_reported_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per company, concept, unit and period across filings and batches."""
    return figures.latest_reported_facts(read_table(spark, data_dir, "fact_rows"))


@sized_for_facts
def fact_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a point-in-time history of published values for backtests without look-ahead bias."""
    return figures.fact_value_history(read_table(spark, data_dir, "fact_rows"))


@sized_for_facts
def restated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts whose latest value differs from the originally reported value."""
    return figures.restated_facts(read_table(spark, data_dir, "fact_rows"))


@sized_for_facts
def frame_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by value for each concept, unit and calendar frame."""
    return figures.frame_leaders(read_table(spark, data_dir, "fact_rows"))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year revenue growth for every reported quarter and year."""
    return periods.revenue_growth(read_table(spark, data_dir, "fact_rows"))


def derive_single_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build complete quarterly series, deriving unreported quarters from cumulative totals."""
    return periods.derive_single_quarters(read_table(spark, data_dir, "fact_rows"))


def trailing_year_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing twelve-month (TTM) revenue and net income at each period end."""
    return periods.compute_ttm_figures(read_table(spark, data_dir, "fact_rows"))


def annual_financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margins, return on assets and leverage for each company and fiscal year."""
    return statements.annual_financial_ratios(read_table(spark, data_dir, "fact_rows"))


def balance_sheet_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings whose assets do not equal liabilities plus equity."""
    return statements.balance_sheet_breaks(read_table(spark, data_dir, "fact_rows"))


def industry_margin_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies within each industry by their latest annual net margin."""
    industries = extract_company_industries(read_responses(spark, data_dir, FILINGS))
    return statements.rank_margins_by_industry(
        read_table(spark, data_dir, "fact_rows"), industries
    )
