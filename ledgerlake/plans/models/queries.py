"""Queries based on approximate statistics or machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.analytics import concepts
from ledgerlake.models import (
    amendment_risk,
    industries,
    peer_clusters,
    revenue_forecast,
    similarity,
    unusual_filings,
)
from ledgerlake.operators.filings import extract_company_industries
from ledgerlake.sources.feeds import FILINGS
from ledgerlake.sources.tables import read_responses, read_table, sized_for_facts


def approx_concept_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct company and filing counts for each concept, per batch and overall."""
    return concepts.approx_concept_coverage(read_table(spark, data_dir, "fact_rows"))


@sized_for_facts
def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate value quantiles for each concept, unit and fiscal year."""
    return concepts.approx_value_quantiles(read_table(spark, data_dir, "fact_rows"))


def comoving_symbol_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of symbols with highly correlated daily returns."""
    return similarity.comoving_symbol_pairs(read_table(spark, data_dir, "price_rows"))


def cluster_symbols_by_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols with similar returns into at most twelve peer groups."""
    return peer_clusters.cluster_symbols_by_returns(
        read_table(spark, data_dir, "price_rows")
    )


def predict_amendments(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 6, 1)
) -> DataFrame:
    """Predict amendment risk for each report since ``cutoff``, training on earlier reports."""
    return amendment_risk.predict_amendments(
        read_table(spark, data_dir, "filing_rows"), cutoff
    )


def infer_missing_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each company's industry from its reported concepts, training on labelled companies."""
    industry_df = extract_company_industries(read_responses(spark, data_dir, FILINGS))
    return industries.infer_missing_industries(
        read_table(spark, data_dir, "fact_rows"), industry_df
    )


@sized_for_facts
def score_unusual_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each filing's values for anomalies against the company's history and its peers."""
    industry_df = extract_company_industries(read_responses(spark, data_dir, FILINGS))
    return unusual_filings.score_unusual_filings(
        read_table(spark, data_dir, "fact_rows"), industry_df
    )


def forecast_quarterly_revenue(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 10, 1)
) -> DataFrame:
    """Forecast each company's revenue for subsequent quarters from filings before ``cutoff``."""
    facts = read_table(spark, data_dir, "fact_rows")
    return revenue_forecast.forecast_quarterly_revenue(facts, cutoff)
