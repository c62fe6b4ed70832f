"""Merge overlapping batches of daily bars into a deduplicated price history."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from ledgerlake.analytics.bars import BAR_KEY, BAR_PRECEDENCE, is_usable_bar
from ledgerlake.functions.columns import max_struct
from ledgerlake.functions.dates import quarter_name
from ledgerlake.operators.frames import filter_by_dates
from ledgerlake.operators.validation import REQUIRED_COLUMN_ERRORS, first_error_reason
from ledgerlake.sources.feeds import PRICES
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.partitioned import PartitionedTable
from ledgerlake.sources.schemas import PRICE_ROWS
from ledgerlake.sources.versioned import VersionedTable

INVALID_PRICE_REASON = "a price is not positive and finite"


@dataclass(frozen=True)
class PriceHistory:
    """The highest-precedence bar per symbol and day. Merges rewrite only the affected quarters."""

    lake: Lake

    @property
    def table(self) -> VersionedTable:
        """The price history table."""
        schema = f"{PRICE_ROWS}, first_processing_date date"
        return self.lake.versioned("price_history/bars", schema)

    @property
    def quarantine(self) -> PartitionedTable:
        """The table of invalid rows from each batch, with their error reasons."""
        schema = f"{PRICE_ROWS}, error_reason string"
        return self.lake.partitioned(
            "price_history/quarantine", schema, "processing_date"
        )

    def merge(self, price_rows: DataFrame, dates: Sequence[date]) -> None:
        """Upsert the batches for ``dates`` one at a time.

        Existing and incoming bars are ranked by the same precedence, so merges are idempotent
        and order-independent. An interrupted merge can safely be rerun.
        """
        reason = coalesce(
            first_error_reason(REQUIRED_COLUMN_ERRORS[PRICES]),
            lit(INVALID_PRICE_REASON),
        )
        invalid_rows = filter_by_dates(price_rows, dates).filter(~is_usable_bar())
        self.quarantine.replace(
            invalid_rows.withColumn("error_reason", reason), processing_date=dates
        )
        valid_rows = filter_by_dates(price_rows, dates).filter(is_usable_bar())
        bars = valid_rows.withColumn("first_processing_date", col("processing_date"))
        quarter = quarter_name("trade_date")
        batch_quarters = bars.select("processing_date", quarter).distinct().collect()
        for day in sorted(dates):
            affected_quarters = [
                name for batch_date, name in batch_quarters if batch_date == day
            ]
            self.table.upsert(
                filter_by_dates(bars, [day]),
                quarter,
                _deduplicate_bars,
                affected_quarters,
            )


def _deduplicate_bars(bars: DataFrame) -> DataFrame:
    first_seen = F.min("first_processing_date").alias("first_processing_date")
    deduplicated = bars.groupBy(*BAR_KEY).agg(
        max_struct(BAR_PRECEDENCE).alias("bar"), first_seen
    )
    return deduplicated.select(*BAR_KEY, "bar.*", "first_processing_date")
