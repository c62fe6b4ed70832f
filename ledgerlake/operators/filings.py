"""Parse filing documents, which hold a company profile and recent filings as parallel arrays."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrays_zip, coalesce, col, get, posexplode

from ledgerlake.functions.columns import all_not_null
from ledgerlake.functions.identifiers import cik_to_long
from ledgerlake.functions.json_values import ANY_OBJECT, json_integer
from ledgerlake.operators.documents import parse_valid_documents, parse_documents
from ledgerlake.operators.frames import keep_top_row_per_key
from ledgerlake.sources.feeds import FILINGS

# Maps each array under filings.recent to its output column.
SILVER_ARRAYS = {
    "accessionNumber": "accession_number",
    "filingDate": "filing_date",
    "reportDate": "report_date",
    "form": "form",
    "primaryDocument": "primary_document",
    "isXBRL": "is_xbrl",
    "isInlineXBRL": "is_inlinexbrl",
}
ALL_ARRAYS = {
    "accessionNumber": "accession_number",
    "filingDate": "filing_date",
    "reportDate": "report_date",
    "acceptanceDateTime": "acceptance_time",
    "form": "form",
    "fileNumber": "file_number",
    "items": "item_codes",
    "size": "size_bytes",
    "isXBRL": "is_xbrl",
    "isInlineXBRL": "is_inlinexbrl",
    "primaryDocument": "primary_document",
}
INTEGER_ARRAYS = {"size", "isXBRL", "isInlineXBRL"}

PROFILE_SCHEMA = (
    "struct<cik: string, name: string, sic: string, sicDescription: string, fiscalYearEnd: string,"
    f" tickers: array<string>, exchanges: array<string>, filings: {ANY_OBJECT}>"
)


def parse_filing_documents(
    responses: DataFrame, arrays: Collection[str] = SILVER_ARRAYS
) -> DataFrame:
    """Parse valid responses, extracting ``cik`` and zipping ``arrays`` into ``filings``.

    Short, null or missing arrays are padded with nulls so that no filings are dropped.
    """
    fields_ddl = ", ".join(
        f"`{name}`: array<{'variant' if name in INTEGER_ARRAYS else 'string'}>"
        for name in arrays
    )
    schema = f"struct<cik: string, filings: struct<recent: struct<{fields_ddl}>>>"
    recent = col("document.filings.recent")
    array_cols = [coalesce(recent[name], array()).alias(name) for name in arrays]
    columns = {"cik": col("document.cik"), "filings": arrays_zip(*array_cols)}
    return (
        parse_valid_documents(responses, FILINGS, schema)
        .withColumns(columns)
        .drop("document")
    )


def flatten_filings(
    responses: DataFrame, arrays: Mapping[str, str] = SILVER_ARRAYS
) -> DataFrame:
    """Explode each response into one row per ``position`` in the longest of ``arrays``."""
    columns = {
        target: (json_integer if name in INTEGER_ARRAYS else col)(f"filing.{name}")
        for name, target in arrays.items()
    }
    return (
        parse_filing_documents(responses, arrays)
        .select("*", posexplode("filings").alias("position", "filing"))
        .withColumns(columns)
        .drop("filings", "filing")
    )


def company_profile(responses: DataFrame) -> DataFrame:
    """Extract the industry, name, fiscal year end and first listing from each valid response."""
    return parse_valid_documents(responses, FILINGS, PROFILE_SCHEMA).select(
        "response_id",
        "processing_date",
        "document.sic",
        "document.cik",
        col("document.name").alias("company_name"),
        col("document.sicDescription").alias("sic_description"),
        col("document.fiscalYearEnd").alias("fiscal_year_end"),
        get("document.tickers", 0).alias("ticker"),
        get("document.exchanges", 0).alias("exchange_name"),
    )


def extract_company_industries(responses: DataFrame) -> DataFrame:
    """Return ``(cik, sic)`` with the latest non-empty industry code for each company."""
    industries = (
        parse_documents(responses, "struct<cik: string, sic: string>")
        .withColumns({"cik": cik_to_long("document.cik"), "sic": col("document.sic")})
        .filter(all_not_null("cik") & (col("sic") != ""))
    )
    return keep_top_row_per_key(
        industries, ["cik"], ["fetched_at", "response_id", "sic"]
    ).select("cik", "sic")
