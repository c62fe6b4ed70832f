"""Keep the latest valid bar per symbol and day from overlapping, late and duplicate responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from ledgerlake.analytics.bars import BAR_KEY
from ledgerlake.functions.columns import all_not_null
from ledgerlake.functions.dates import quarter_name
from ledgerlake.operators.documents import repartition_for_parsing
from ledgerlake.operators.frames import keep_top_row_per_key
from ledgerlake.operators.prices import BAR_FIELDS, flatten_prices
from ledgerlake.operators.validation import validate_rows
from ledgerlake.runtime import cached
from ledgerlake.sources.feeds import PRICES
from ledgerlake.sources.schemas import PRICE_ROWS
from ledgerlake.sources.versioned import VersionedTable
from ledgerlake.streaming.job import BatchLog, StreamJob

RANKED_BAR_SCHEMA = f"{PRICE_ROWS}, fetched_at timestamp_ntz, response_id bigint"
RESPONSE_ORDER = ("processing_date", "fetched_at", "response_id")


class LatestBars(StreamJob):
    """Upserts bars parsed from price responses.

    Each bar is stored with its response's ordering columns, so neither a late response nor a
    replay can overwrite a newer bar.
    """

    name = "latest_bars"

    @property
    def bars(self) -> VersionedTable:
        """The latest bars, partitioned by quarter."""
        return self.home.versioned("bars", RANKED_BAR_SCHEMA)

    @property
    def dead_letters(self) -> BatchLog:
        """The invalid bars, with their response id and error reason."""
        return self._log("dead_letters", f"{RANKED_BAR_SCHEMA}, error_reason string")

    def source(self, data_dir: str) -> DataFrame:
        return self._stream(data_dir, PRICES.responses_table)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            validate_rows(flatten_prices(repartition_for_parsing(batch_df)), PRICES)
        ) as df:
            self.dead_letters.append(df.filter(all_not_null("error_reason")), batch_id)
            valid_df = df.filter(isnull("error_reason"))
            self.bars.upsert(valid_df, quarter_name("trade_date"), _get_latest_bars)

    def result(self) -> DataFrame:
        return self.bars.read().select(*BAR_KEY, *BAR_FIELDS, "response_id")


def _get_latest_bars(bars: DataFrame) -> DataFrame:
    return keep_top_row_per_key(bars, BAR_KEY, [*RESPONSE_ORDER, *BAR_FIELDS])
