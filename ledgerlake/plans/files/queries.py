"""Queries that write data in a specific layout or format and read it back.

Queries that accept a ``path`` overwrite earlier output there, and default to a new directory.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from ledgerlake.jobs import exports, outlines
from ledgerlake.operators.documents import filter_valid_responses
from ledgerlake.operators.frames import processing_dates, union_all
from ledgerlake.runtime import checkpoint, new_shared_path
from ledgerlake.sources import json_files, layout
from ledgerlake.sources.feeds import FACTS, FILINGS
from ledgerlake.sources.filesystem import estimate_stored_bytes
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.schemas import FILING_ROWS
from ledgerlake.sources.tables import (
    read_responses,
    read_table,
    list_response_dates,
    with_fact_shuffle_partitions,
)

SNAPSHOT_COUNTS_SQL = """
    SELECT processing_date,
           count(*) AS n_rows,
           count(DISTINCT cik) AS n_ciks,
           count(DISTINCT accession_number) AS n_accessions
    FROM IDENTIFIER(:name)
    GROUP BY processing_date
"""


def read_bronze_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write filing documents as JSON array files and summarize them using an inferred schema."""
    root = new_shared_path(spark, "arrays")
    responses = read_responses(spark, data_dir, FILINGS)
    documents = checkpoint(filter_valid_responses(responses, FILINGS))
    json_files.write_json_arrays(
        documents, root, list_response_dates(spark, data_dir, FILINGS)
    )
    return outlines.summarize_filing_arrays(spark, root)


def read_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fact responses as JSON Lines, summarize them and quarantine corrupt records."""
    lake = Lake.fresh(spark)
    responses = read_table(spark, data_dir, FACTS.responses_table)
    dates = processing_dates(responses)
    json_files.write_json_lines(responses, lake.path("lines"), dates)
    outlines.summarize_fact_lines(lake, lake.path("lines"), dates)
    is_corrupt = (col("route") == outlines.QUARANTINE).alias("is_corrupt")
    summaries = outlines.get_fact_line_summary_table(lake).read()
    return summaries.select(
        "processing_date", is_corrupt, "cik", "entity_name", "n_concepts"
    )


def bind_snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write filings partitioned by date and count each partition by re-registering a temp view."""
    filings = read_table(spark, data_dir, "filing_rows")
    dates = processing_dates(filings)
    snapshots = Lake.fresh(spark).partitioned("filings", FILING_ROWS, "processing_date")
    snapshots.replace(filings, processing_date=dates)

    view_name = f"filing_snapshot_{uuid.uuid4().hex}"
    counts = []
    for processing_date in dates or [date.min]:
        exports.register_external_table(snapshots, view_name, processing_date)
        counts.append(spark.sql(SNAPSHOT_COUNTS_SQL, {"name": view_name}))
    spark.catalog.dropTempView(view_name)
    return union_all(counts)


def compact_filing_rows(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    target_bytes: int = layout.TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the filing rows into files of about ``target_bytes`` each and read them back."""
    filings = read_table(spark, data_dir, "filing_rows")
    path = path or new_shared_path(spark, "compacted")
    return layout.write_parquet_rebalanced(
        filings, path, estimate_stored_bytes(filings), target_bytes
    )


def cluster_facts_by_company(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the facts clustered by company and return per-company statistics from that table."""
    facts = read_table(spark, data_dir, "fact_rows")
    # The row index within the input file is deterministic and breaks ties even between duplicates.
    row_index = col("_metadata.row_index")
    clustered_df = layout.write_clustered(
        facts, path or new_shared_path(spark, "clustered"), "cik", row_index
    )
    return clustered_df.groupBy("cik").agg(
        count("*").alias("n_rows"),
        count_distinct("fact_name").alias("n_concepts"),
        count_distinct("accn").alias("n_filings"),
        F.max("processing_date").alias("last_processing_date"),
    )


def export_labelled_usd_facts(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export the USD values of duration concepts with their labels."""
    responses = read_responses(spark, data_dir, FACTS)
    dates = list_response_dates(spark, data_dir, FACTS)
    return exports.export_labelled_facts(
        responses, path or new_shared_path(spark, "labelled"), dates
    )


def export_filing_fact_documents(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export each filing's facts as a JSON document and return it with its parse results."""
    path = path or new_shared_path(spark, "documents")
    facts = read_table(
        with_fact_shuffle_partitions(spark, data_dir), data_dir, "fact_rows"
    )
    exports.export_filing_documents(facts, path)
    return exports.read_filing_documents(spark, path)
