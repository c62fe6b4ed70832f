"""Reconcile silver dead letters to find which rejected rows have since arrived as valid rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, when

from ledgerlake.functions.columns import all_not_null
from ledgerlake.functions.identifiers import cik_to_long
from ledgerlake.operators.joins import prepare_for_skew_join
from ledgerlake.sources.feeds import FACTS, FILINGS, PRICES, Feed
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.partitioned import PartitionedTable
from ledgerlake.sources.schemas import TABLES

UNTRACEABLE = "untraceable"
REPLACED = "replaced"
KNOWN_EARLIER = "known_earlier"
LOST = "lost"
OPEN_STATUSES = (UNTRACEABLE, KNOWN_EARLIER, LOST)

# Natural key of a row within its company or ticker. Only period_start is nullable.
IDENTITY_COLUMNS = {
    PRICES: ("trade_date",),
    FILINGS: ("accession_number",),
    FACTS: ("accn", "fact_name", "unit_name", "period_start", "period_end"),
}


@dataclass(frozen=True)
class DeadLetterReview:
    """Annotates a feed's full dead-letter rows with ``entity`` and ``status``."""

    lake: Lake
    feed: Feed

    @property
    def table(self) -> PartitionedTable:
        """The reviewed dead letters, partitioned by status so reads can prune replaced rows."""
        extra_fields = "error_reason string, entity string, status string"
        name = f"reviews/{self.feed.source}"
        schema = f"{TABLES[self.feed.rows_table]}, {extra_fields}"
        return self.lake.partitioned(name, schema, "status", "processing_date")

    def run(self, dates: Sequence[date]) -> None:
        """Reconcile dead letters for ``dates`` against all of silver, overwriting prior results."""
        reviewed = with_status(
            self.lake.dead_letters(self.feed, dates),
            self.lake.silver(self.feed),
            self.feed,
        )
        self.table.replace(
            reviewed, status=[REPLACED, *OPEN_STATUSES], processing_date=dates
        )

    def still_open(self) -> DataFrame:
        """Return dead letters not replaced by a valid row on the same or a later date."""
        return self.table.read(status=OPEN_STATUSES)

    def counts(self) -> DataFrame:
        """Count dead letters by date, entity, error reason and status."""
        source = lit(self.feed.source).alias("source")
        group_columns = source, "processing_date", "entity", "error_reason", "status"
        return self.table.read().groupBy(*group_columns).agg(count("*").alias("n_rows"))


def with_status(
    dead_letters: DataFrame, valid_rows: DataFrame, feed: Feed
) -> DataFrame:
    """Add ``entity`` and a ``status`` based on the date of the latest matching valid row, if any.

    Valid rows are shuffled once, and only keys present in the dead letters reach the join.
    """
    entity = {PRICES: col("symbol"), FILINGS: cik_to_long("cik"), FACTS: col("cik")}[
        feed
    ]
    key_columns = ("entity", *IDENTITY_COLUMNS[feed])
    join_key = struct(*key_columns).alias("identity")

    rejected, valid = (
        df.withColumn("entity", entity) for df in (dead_letters, valid_rows)
    )
    combined = valid.select(
        *key_columns, col("processing_date").alias("valid_on")
    ).unionByName(
        rejected.select(*key_columns, lit(True).alias("was_rejected")),
        allowMissingColumns=True,
    )
    latest_valid = (
        combined.groupBy(*key_columns)
        .agg(
            F.max("valid_on").alias("valid_on"),
            bool_or("was_rejected").alias("was_rejected"),
        )
        .filter(col("was_rejected") & all_not_null("valid_on"))
        .select(join_key, "valid_on")
    )
    status = (
        when(
            ~all_not_null(*(name for name in key_columns if name != "period_start")),
            UNTRACEABLE,
        )
        .when(col("valid_on") >= col("processing_date"), REPLACED)
        .when(all_not_null("valid_on"), KNOWN_EARLIER)
        .otherwise(LOST)
    )
    return (
        rejected.select("*", join_key)
        .join(prepare_for_skew_join(latest_valid), "identity", "left")
        .withColumns({"entity": col("entity").cast("string"), "status": status})
        .drop("identity", "valid_on")
    )
