"""Audits of flattened batches: completeness, invalid dates, churn, and feed reconciliation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    shiftright,
    struct,
    when,
)

from ledgerlake.analytics.figures import FIGURE_KEY
from ledgerlake.analytics.filing_activity import (
    DEADLINE_DAYS,
    FILING_KEY,
    filter_keyed_filings,
)
from ledgerlake.functions.columns import all_not_null
from ledgerlake.functions.date_sets import MAX_DATES, DateBitmask
from ledgerlake.functions.dates import has_date_format, parse_strict_date
from ledgerlake.operators.frames import filter_by_dates, union_all


def column_completeness(df: DataFrame) -> DataFrame:
    """Compute the row count, non-null count and fill rate per batch and column."""
    columns = [name for name in df.columns if name != "processing_date"]
    return (
        df.groupBy("processing_date")
        .agg(count("*").alias("n_rows"), *(count(name).alias(name) for name in columns))
        .unpivot(["processing_date", "n_rows"], columns, "column_name", "n_filled")
        .select("processing_date", "column_name", "n_rows", "n_filled")
        .withColumn("filled_share", col("n_filled") / col("n_rows"))
    )


def find_invalid_date_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return distinct strings in ``columns`` that are not valid YYYY-MM-DD dates, with counts."""
    problem = when(has_date_format("date_text"), "impossible").otherwise("format")
    return (
        df.unpivot([], list(columns), "column_name", "date_text")
        .filter(all_not_null("date_text") & parse_strict_date("date_text").isNull())
        .groupBy("column_name", "date_text", problem.alias("problem"))
        .agg(count("*").alias("n_rows"))
    )


def fact_batch_changes(fact_rows: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Count observations added, removed and retained between consecutive batches, per company.

    ``dates`` must list all batch dates of the table in ascending order. Each observation is reduced
    to a bitmask with one bit per batch, so all consecutive batches are compared in a single shuffle.
    If there are more batches than fit in a bigint, they are processed in chunks that overlap by one.
    """
    chunk_starts = range(0, max(len(dates) - 1, 1), MAX_DATES - 1)
    date_chunks = (dates[start : start + MAX_DATES] for start in chunk_starts)
    return union_all(_compute_batch_changes(fact_rows, chunk) for chunk in date_chunks)


def _compute_batch_changes(fact_rows: DataFrame, dates: Sequence[date]) -> DataFrame:
    bitmask = DateBitmask(dates)
    previous_bit = shiftright("later", 1)
    is_in_current = bitmask.share("seen", "later")
    is_in_previous = bitmask.share("seen", previous_bit)

    def count_observations_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        filter_by_dates(fact_rows, dates)
        .filter(all_not_null("cik"))
        .groupBy(*FIGURE_KEY, "accn", "val")
        .agg(bit_or(bitmask.only("processing_date")).alias("seen"))
        .groupBy("cik", "seen")
        .count()
        .select("*", bitmask.each().alias("processing_date", "later"))
        .filter((previous_bit > 0) & (is_in_previous | is_in_current))
        .groupBy("processing_date", "cik")
        .agg(
            count_observations_where(~is_in_previous).alias("n_added"),
            count_observations_where(~is_in_current).alias("n_removed"),
            count_observations_where(is_in_previous & is_in_current).alias("n_kept"),
        )
    )


def _summarize_filings(df: DataFrame, needs_facts: Column) -> DataFrame:
    """Build one ``summary`` struct per filing.

    Rows are first deduplicated with a hash aggregate, because ``min`` on strings requires a sort.
    """
    summary = struct(
        F.min("form").alias("form"),
        F.max("last_processing_date").alias("last_processing_date"),
        bool_or("needs_facts").alias("needs_facts"),
    )
    return (
        df.groupBy(*FILING_KEY, "form", needs_facts.alias("needs_facts"))
        .agg(F.max("processing_date").alias("last_processing_date"))
        .groupBy(*FILING_KEY)
        .agg(summary.alias("summary"))
    )


def reconcile_facts_with_filings(
    fact_rows: DataFrame, filing_rows: DataFrame
) -> DataFrame:
    """Find filings with facts but no entry in the filings feed, and XBRL reports with no facts."""
    facts = fact_rows.withColumnRenamed("accn", "accession_number").filter(
        all_not_null(*FILING_KEY)
    )
    is_xbrl_report = col("form").isin(*DEADLINE_DAYS) & (col("is_xbrl") == 1)
    reported = _summarize_filings(facts, lit(False)).withColumnRenamed(
        "summary", "reported"
    )
    listed = _summarize_filings(filter_keyed_filings(filing_rows), is_xbrl_report)
    problem = when(isnull("listed"), "unlisted").when(
        isnull("reported") & col("listed.needs_facts"), "no_facts"
    )
    return (
        reported.join(
            listed.withColumnRenamed("summary", "listed"), list(FILING_KEY), "full"
        )
        .withColumns({"problem": problem, "found": coalesce("reported", "listed")})
        .filter(all_not_null("problem"))
        .select(*FILING_KEY, "problem", "found.form", "found.last_processing_date")
    )
