"""Export data as Parquet and JSON, and register stored snapshots as SQL views."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, map_values

from ledgerlake.analytics.concepts import extract_labelled_usd_facts
from ledgerlake.functions.columns import size_or_zero
from ledgerlake.functions.numbers import AMOUNT_TYPE
from ledgerlake.operators.facts import (
    count_document_observations,
    parse_fact_documents,
    nest_filing_facts,
)
from ledgerlake.operators.frames import filter_by_dates
from ledgerlake.sources.layout import safe_overwrite_writer
from ledgerlake.sources.partitioned import PartitionedTable

LABELLED_FACTS_SCHEMA = (
    "processing_date date, cik bigint, entity_name string, units string, label string, "
    f"period_start string, period_end string, val {AMOUNT_TYPE}, accn string, fy int, fp string, "
    "form string, filed string"
)


def export_labelled_facts(
    responses: DataFrame, root: str, dates: Sequence[date]
) -> DataFrame:
    """Overwrite the date partitions under ``root`` with labelled USD facts and read them back."""
    table = PartitionedTable(
        responses.sparkSession, root, LABELLED_FACTS_SCHEMA, ("processing_date",)
    )
    table.replace(
        extract_labelled_usd_facts(filter_by_dates(responses, dates)),
        processing_date=dates,
    )
    return table.read(processing_date=dates)


def export_filing_documents(fact_rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one JSON line of facts per filing, in the source feed's format."""
    safe_overwrite_writer(nest_filing_facts(fact_rows).select("body"), path).text(path)


def read_filing_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read exported documents with their filing keys and their concept and observation counts."""
    lines = spark.read.text(path).select(col("value").alias("body"), "value")
    first_concept = get(map_values("concepts"), 0)
    first_observation = get(get(map_values(first_concept["units"]), 0), 0)
    return parse_fact_documents(lines, ["accn"]).select(
        "cik",
        first_observation["accn"].alias("accn"),
        col("value").alias("document"),
        size_or_zero("concepts").alias("n_concepts"),
        count_document_observations().alias("n_observations"),
    )


def register_external_table(
    table: PartitionedTable, name: str, processing_date: date
) -> None:
    """Create or replace the temporary view ``name`` over one date partition of ``table``."""
    table.read(processing_date=[processing_date]).createOrReplaceTempView(name)
