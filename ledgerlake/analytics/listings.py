"""Ticker directory analytics: counts, rankings and lineage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, max_by, row_number, struct

from ledgerlake.functions.columns import all_not_null
from ledgerlake.functions.identifiers import cik_to_long
from ledgerlake.operators.components import components_from_memberships
from ledgerlake.operators.directory import (
    decode_ticker_directory,
    parse_directory_pages,
    explode_listings,
)
from ledgerlake.operators.joins import prepare_for_skew_join
from ledgerlake.operators.numbering import number_within_groups
from ledgerlake.runtime import checkpoint


def count_tickers_per_company(responses: DataFrame) -> DataFrame:
    """Count distinct tickers per processing date and company name."""
    return (
        decode_ticker_directory(responses)
        .filter(all_not_null("company_name"))
        .groupBy("processing_date", "company_name")
        .agg(count_distinct("ticker").alias("n_tickers"))
    )


def rank_companies_by_tickers(responses: DataFrame) -> DataFrame:
    """Rank company names by descending ticker count per processing date, adding ``place``."""
    order_by = [desc("n_tickers"), "company_name"]
    ranked = number_within_groups(
        count_tickers_per_company(responses), "processing_date", order_by, "place"
    )
    return ranked.drop("group_size")


def first_listings(responses: DataFrame, n_listings: int) -> DataFrame:
    """Return the first ``n_listings`` of each date's directory, using each page's latest response.

    Spark pushes the ``place`` limit down to each task before the shuffle.
    """
    latest_document = max_by("document", struct("fetched_at", "response_id"))
    pages = (
        parse_directory_pages(responses)
        .groupBy("processing_date", "request_key")
        .agg(latest_document.alias("document"))
    )
    directory_window = Window.partitionBy("processing_date").orderBy(
        "request_key", "position"
    )
    return (
        explode_listings(pages)
        .withColumn("place", row_number().over(directory_window))
        .filter(col("place") <= n_listings)
        .select("processing_date", col("place").cast("bigint"), "cik", "ticker")
    )


def ticker_lineage(listing_rows: DataFrame, ticker_versions: DataFrame) -> DataFrame:
    """Group tickers into connected components linked by shared companies."""
    company_tickers = (
        listing_rows.select(cik_to_long("cik").alias("cik"), "ticker")
        .unionByName(ticker_versions.select("cik", "ticker"))
        .filter(all_not_null("cik", "ticker"))
        .distinct()
    )
    # Using companies as nodes gives the same components from a much smaller graph of integer IDs.
    company_components = components_from_memberships(
        company_tickers, node="cik", link="ticker"
    )
    with_component = checkpoint(
        company_tickers.join(prepare_for_skew_join(company_components), "cik")
    )
    lineages = with_component.groupBy("component").agg(
        F.min("ticker").alias("lineage"),
        count_distinct("ticker").alias("n_tickers"),
        count_distinct("cik").alias("n_companies"),
    )
    tickers = with_component.select("ticker", "component").distinct()
    return tickers.join(prepare_for_skew_join(lineages), "component").drop("component")
