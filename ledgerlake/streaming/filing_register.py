"""Maintain a register of filings and the batches in which each was seen."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    collect_set,
    concat,
    datediff,
    flatten,
    lit,
    regexp_extract,
    size,
)

from ledgerlake.analytics.filing_activity import FILING_KEY, filter_keyed_filings
from ledgerlake.operators.frames import parse_required_dates
from ledgerlake.sources.versioned import VersionedTable
from ledgerlake.streaming.job import StreamJob


class FilingRegister(StreamJob):
    """Upserts flat filing rows into one row per filing.

    Each row stores the set of its processing dates rather than a count, so partial, late and
    duplicate batches are safe. The set has at most one entry per day.
    """

    name = "filing_register"

    @property
    def register(self) -> VersionedTable:
        """The filing register table."""
        schema = (
            "cik bigint, accession_number string, filing_date date, seen_on array<date>"
        )
        return self.home.versioned("register", schema)

    def source(self, data_dir: str) -> DataFrame:
        return self._stream(data_dir, "filing_rows")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        filings_df = parse_required_dates(filter_keyed_filings(batch_df), "filing_date")
        entries = filings_df.withColumn("seen_on", array("processing_date"))
        self.register.upsert(entries, _accession_year(), _merge_filing_entries)

    def result(self) -> DataFrame:
        first_seen = array_min("seen_on")
        return self.register.read().select(
            *FILING_KEY,
            "filing_date",
            first_seen.alias("first_seen"),
            array_max("seen_on").alias("last_seen"),
            size("seen_on").cast("bigint").alias("n_batches"),
            datediff(first_seen, "filing_date").alias("lag_days"),
        )


def _accession_year() -> Column:
    """Return a filing's partition key: the two-digit year in its accession number, if present.

    Batches contain only recent filings, so partitions for earlier years are not rewritten.
    """
    return concat(lit("year"), regexp_extract("accession_number", "-([0-9]{2})-", 1))


def _merge_filing_entries(entries: DataFrame) -> DataFrame:
    seen_on = array_distinct(flatten(collect_set("seen_on"))).alias("seen_on")
    return entries.groupBy(*FILING_KEY).agg(
        F.min("filing_date").alias("filing_date"), seen_on
    )
