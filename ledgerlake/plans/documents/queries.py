"""Read-only queries that run directly on raw responses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.analytics import concepts, listings, price_quality
from ledgerlake.functions.dates import validate_processing_date
from ledgerlake.operators import facts, filings, prices
from ledgerlake.sources.feeds import FACTS, FILINGS, PRICES, TICKERS
from ledgerlake.sources.tables import read_responses

REPURCHASE_ADJUSTMENT = "AcceleratedShareRepurchaseProgramAdjustment"
# Default mapping from concept to output column for the concept value matrix.
MATRIX_COLUMNS = {
    "Revenues": "revenues",
    "CostOfRevenue": "cost_of_revenue",
    "NetIncomeLoss": "net_income",
    "NetCashProvidedByUsedInOperatingActivities": "operating_cash",
    REPURCHASE_ADJUSTMENT: "repurchase_adjustment",
}


def flatten_filings_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each response to one unvalidated row per filing, with all eleven attributes."""
    flat_df = filings.flatten_filings(
        read_responses(spark, data_dir, FILINGS), filings.ALL_ARRAYS
    )
    return flat_df.select(
        "response_id", "position", "cik", *filings.ALL_ARRAYS.values()
    )


def company_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the industry, name, fiscal year end and first listing from each filing response."""
    return filings.company_profile(read_responses(spark, data_dir, FILINGS))


def concept_series(
    spark: SparkSession, data_dir: str, concept: str = REPURCHASE_ADJUSTMENT
) -> DataFrame:
    """Extract a concept's USD values from all fact responses, with label and period start."""
    return facts.concept_series(read_responses(spark, data_dir, FACTS), concept)


def concept_value_matrix(
    spark: SparkSession, data_dir: str, columns: Mapping[str, str] = MATRIX_COLUMNS
) -> DataFrame:
    """Return one row per fact response, with an array of USD values per selected concept."""
    return facts.concept_value_matrix(read_responses(spark, data_dir, FACTS), columns)


def concept_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reported concepts with their usage counts and whether they have USD or duration facts."""
    return concepts.concept_catalog(read_responses(spark, data_dir, FACTS))


def usd_duration_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the concepts with USD duration facts for each processing date."""
    return concepts.usd_duration_concepts(read_responses(spark, data_dir, FACTS))


def bar_on_date(
    spark: SparkSession, data_dir: str, day: str = "2026-03-24"
) -> DataFrame:
    """Extract the raw price bar for ``day`` from each price response."""
    responses = read_responses(spark, data_dir, PRICES)
    return prices.bar_on_date(responses, validate_processing_date(day))


def trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trading calendar from the distinct dates in all price responses."""
    return price_quality.trading_days(read_responses(spark, data_dir, PRICES))


def tickers_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the company names in each date's ticker directory by ticker count."""
    return listings.rank_companies_by_tickers(read_responses(spark, data_dir, TICKERS))


def first_listings(
    spark: SparkSession, data_dir: str, n_listings: int = 50
) -> DataFrame:
    """Return the first ``n_listings`` listings in each date's directory as watchlist candidates."""
    return listings.first_listings(read_responses(spark, data_dir, TICKERS), n_listings)
