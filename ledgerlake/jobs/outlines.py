"""Summarize JSON files written by external tools, one row per document."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, json_array_length, lit, when

from ledgerlake.functions.columns import all_not_null, size_or_zero
from ledgerlake.functions.json_values import ANY_OBJECT
from ledgerlake.operators.facts import TAXONOMY, document_columns
from ledgerlake.operators.frames import filter_by_dates
from ledgerlake.sources.json_files import (
    nested_field,
    scan_json_inferred,
    scan_json_lines,
    scan_json_typed,
)
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.partitioned import PartitionedTable

READABLE = "readable"
QUARANTINE = "quarantine"

# Maps each filing summary column to its JSON field path.
FILING_SUMMARY_PATHS = {
    "cik": ("cik",),
    "company_name": ("name",),
    "entity_type": ("entityType",),
    "review_desk": ("reviewDesk",),
    "accessions": ("filings", "recent", "accessionNumber"),
}
FACT_SUMMARY_SCHEMA = (
    "struct<cik: variant, entityName: string, "
    f"facts: struct<`{TAXONOMY}`: map<string, {ANY_OBJECT}>>>"
)


def summarize_filing_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Return the filer and filing count for each document in date-partitioned JSON array files.

    The schema is inferred across all dates, so fields present on only some dates are preserved.
    """
    documents = scan_json_inferred(spark, root, FILING_SUMMARY_PATHS.values())
    fields = [
        nested_field(documents, path).alias(name)
        for name, path in FILING_SUMMARY_PATHS.items()
    ]
    summaries = documents.select(col("processing_date").cast("date"), *fields)
    n_filings = coalesce(json_array_length("accessions"), lit(0)).cast("bigint")
    return summaries.withColumn("n_filings", n_filings).drop("accessions")


def summarize_fact_documents(documents: DataFrame) -> DataFrame:
    """Return the filer and concept count for each document read with ``FACT_SUMMARY_SCHEMA``."""
    n_concepts = when(all_not_null("document"), size_or_zero("concepts")).alias(
        "n_concepts"
    )
    extracted = documents.withColumns(document_columns())
    return extracted.select(
        "processing_date", "cik", "entity_name", n_concepts, "corrupt_text"
    )


def summarize_fact_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Summarize each fact document in date-partitioned JSON array files."""
    return summarize_fact_documents(scan_json_typed(spark, root, FACT_SUMMARY_SCHEMA))


def get_fact_line_summary_table(lake: Lake) -> PartitionedTable:
    """Return the table of fact document summaries and quarantined corrupt lines."""
    schema = (
        "processing_date date, route string, cik bigint, entity_name string, n_concepts bigint, "
        "corrupt_text string"
    )
    return lake.partitioned("outlines/fact_lines", schema, "route", "processing_date")


def summarize_fact_lines(lake: Lake, root: str, dates: Sequence[date]) -> None:
    """Write summaries of the JSON lines for ``dates`` and quarantine corrupt lines in one pass."""
    lines = filter_by_dates(
        scan_json_lines(lake.spark, root, FACT_SUMMARY_SCHEMA), dates
    )
    route = when(all_not_null("corrupt_text"), QUARANTINE).otherwise(READABLE)
    summaries = summarize_fact_documents(lines).withColumn("route", route)
    get_fact_line_summary_table(lake).replace(
        summaries, route=[READABLE, QUARANTINE], processing_date=dates
    )
