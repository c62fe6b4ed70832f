"""Raw response archive optimized for lookups by company or ticker."""

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, crc32, lit

from ledgerlake.functions.columns import all_not_null
from ledgerlake.functions.dates import ingest_stamp
from ledgerlake.operators.directory import decode_ticker_directory, price_worklist
from ledgerlake.operators.frames import filter_by_dates, union_all
from ledgerlake.runtime import materialize
from ledgerlake.sources.feeds import FACTS, FILINGS, PRICES, TICKERS, Feed
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.partitioned import PartitionedTable
from ledgerlake.sources.schemas import RESPONSES

PARTITION_COLUMNS = ("source", "key_bucket", "processing_date")
BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#request_key": "true",
    "parquet.bloom.filter.expected.ndv#request_key": "20000",
}


@dataclass(frozen=True)
class ResponseArchive:
    """Responses partitioned by feed, request key hash bucket and date, and sorted by request key.

    Partitioning by key would create millions of small files. Instead, a lookup reads one bucket
    and uses the sort order and Bloom filters to skip unrelated row groups. ``n_buckets`` must not
    change once the archive has been written.
    """

    lake: Lake
    zone: str = "Europe/Warsaw"
    n_buckets: int = 8

    @property
    def table(self) -> PartitionedTable:
        """The partitioned table backing the archive."""
        schema = f"{RESPONSES}, source string, key_bucket int, ingest_stamp string"
        table = self.lake.partitioned("archive", schema, *PARTITION_COLUMNS)
        return replace(table, options={**table.options, **BLOOM_FILTER_OPTIONS})

    def store(self, responses: Mapping[Feed, DataFrame], dates: Sequence[date]) -> None:
        """Overwrite the partitions for the given feeds and dates.

        Every response with a non-null body is archived, even if it is malformed.
        """
        responses_df = union_all(
            df.withColumn("source", lit(feed.source)) for feed, df in responses.items()
        )
        derived_columns = {
            "key_bucket": self._bucket(),
            "ingest_stamp": ingest_stamp("fetched_at", self.zone),
        }
        sorted_df = (
            filter_by_dates(responses_df, dates)
            .filter(all_not_null("body"))
            .withColumns(derived_columns)
            .hint("rebalance", *PARTITION_COLUMNS)
            .sortWithinPartitions(*PARTITION_COLUMNS, "request_key")
        )
        self.table.replace(
            sorted_df,
            source=[feed.source for feed in responses],
            key_bucket=range(self.n_buckets),
            processing_date=dates,
        )

    def fetch(
        self, feed: Feed, request_key: str, dates: Sequence[date] | None = None
    ) -> DataFrame:
        """Return a feed's responses for one request key, optionally filtered by date."""
        bucket = zlib.crc32(request_key.encode()) % self.n_buckets
        df = self.table.read(
            source=[feed.source], key_bucket=[bucket], processing_date=dates
        )
        return df.filter(col("request_key") == request_key)

    def fetch_company(self, cik: str) -> DataFrame:
        """Return a company's filing and fact responses, plus prices for its tickers on each date.

        The price scan is pruned to the bucket and date partitions for those tickers.
        """
        listings_df = decode_ticker_directory(self.table.read(source=[TICKERS.source]))
        tickers_df = price_worklist(listings_df.filter(col("cik") == cik))
        tickers_df = materialize(tickers_df.withColumnRenamed("ticker", "request_key"))
        partition_aggs = collect_set(self._bucket()), collect_set("processing_date")
        buckets, dates = tickers_df.agg(*partition_aggs).first()
        pruned_df = self.table.read(
            source=[PRICES.source], key_bucket=buckets, processing_date=dates
        )
        prices_df = pruned_df.join(tickers_df, tickers_df.columns, "left_semi")
        return union_all([self.fetch(FILINGS, cik), self.fetch(FACTS, cik), prices_df])

    def _bucket(self) -> Column:
        return crc32(col("request_key").cast("binary")) % self.n_buckets
