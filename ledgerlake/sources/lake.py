"""Directory layout of the data lake.

Valid records and their dead letters are the two ``route`` partitions of one table. Each can be read
as a separate table, but both are written in one pass, so no document is parsed twice or cached.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.frames import column_names, union_all
from ledgerlake.runtime import new_shared_path
from ledgerlake.sources import schemas
from ledgerlake.sources.feeds import ALL_FEEDS, ENTITY_FEEDS, Feed
from ledgerlake.sources.filesystem import Location
from ledgerlake.sources.partitioned import PartitionedTable, PartitionValues
from ledgerlake.sources.progress import ProgressTracker
from ledgerlake.sources.splits import SPLIT_BYTES, read_with_small_splits
from ledgerlake.sources.versioned import VersionedTable

BRONZE = "bronze"
SILVER = "silver"
DEAD_LETTERS = "dlq"
# Tables managed by the jobs. The watchlist is maintained manually.
LAKE_TABLES = tuple(name for name in schemas.TABLES if name != "watchlist")

# Bodies can be several megabytes and compress well. Default-sized row groups would overflow a
# reader's column buffer once decompressed. Dictionary encoding and min/max statistics are of no
# use for this column.
RAW_BODY_OPTIONS = {
    "parquet.block.size": str(16 * 1024**2),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
    "parquet.enable.dictionary#body": "false",
    "parquet.column.statistics.enabled#body": "false",
}


@dataclass(frozen=True)
class Lake:
    """All tables stored under one root path. ``file_format`` applies to partitioned tables."""

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    @classmethod
    def fresh(cls, spark: SparkSession) -> Self:
        """Return a new, empty lake in the cluster's shared directory."""
        return cls(spark, new_shared_path(spark, "lake"))

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the lake root."""
        return f"{self.root.rstrip('/')}/{name}"

    def exists(self) -> bool:
        """Return whether anything has been landed, refined or loaded in this lake."""
        names = ("batches", "landing", "refined", "dimensions")
        return any(Location(self.spark, self.path(name)).exists() for name in names)

    def partitioned(
        self, name: str, schema: str, *partition_by: str
    ) -> PartitionedTable:
        """Return a lake table that is written by overwriting whole partitions."""
        options = RAW_BODY_OPTIONS if "body" in column_names(schema) else {}
        return PartitionedTable(
            self.spark, self.path(name), schema, partition_by, self.file_format, options
        )

    def versioned(self, name: str, schema: str) -> VersionedTable:
        """Return a lake table whose new versions are derived from its current contents."""
        return VersionedTable(self.spark, self.path(name), schema)

    @property
    def landing(self) -> PartitionedTable:
        """Raw responses (bronze and ingestion dead letters), partitioned by feed and date."""
        schema = (
            f"{schemas.RESPONSES}, source string, route string, reason_error string"
        )
        return self.partitioned("landing", schema, "route", "source", "processing_date")

    @property
    def streamed_landing(self) -> PartitionedTable:
        """The streaming counterpart of ``landing``, also partitioned by micro-batch."""
        schema = f"{self.landing.schema}, batch_id bigint"
        partition_cols = self.landing.partition_by
        return self.partitioned(
            "streams/ingestion/landing", schema, *partition_cols, "batch_id"
        )

    def progress(self, feed: Feed) -> ProgressTracker:
        """Return the tracker that records a feed's landed, refined and adopted dates."""
        return ProgressTracker(self.spark, self.path("batches"), feed.source)

    @property
    def staging(self) -> PartitionedTable:
        """Staged listings of watchlist companies, partitioned by date."""
        return self.partitioned(
            "staging/listings", schemas.LISTING_ROWS, "processing_date"
        )

    def refined(self, feed: Feed) -> PartitionedTable:
        """Return a feed's table of flattened rows (silver and validation dead letters) by date."""
        audit_columns = "processed_at timestamp_ntz, route string, error_reason string"
        schema = f"{schemas.TABLES[feed.rows_table]}, {audit_columns}"
        table = self.partitioned(
            f"refined/{feed.source}", schema, "route", "processing_date"
        )
        # Match the row group size to the split size, since readers cannot split a row group.
        return replace(table, options={"parquet.block.size": str(SPLIT_BYTES)})

    def dimension(self, name: str) -> VersionedTable:
        """Return the versioned table for the company, ticker or filing dimension."""
        return self.versioned(f"dimensions/{name}", schemas.TABLES[f"dim_{name}"])

    def responses(self, **scope: PartitionValues | None) -> DataFrame:
        """Read the given ``landing`` partitions, plus any streamed responses missing from them."""
        landed_df = self.landing.read(**scope)
        if not self.streamed_landing.exists():
            return landed_df
        join_keys = ["source", "processing_date", "response_id"]
        streamed_df = self.streamed_landing.read(**scope).drop("batch_id")
        return landed_df.unionByName(
            streamed_df.join(landed_df.select(join_keys), join_keys, "left_anti")
        )

    def bronze(self, feed: Feed, dates: Sequence[date] | None = None) -> DataFrame:
        """Read a feed's accepted responses, optionally filtered by date."""
        accepted_df = self.responses(
            route=[BRONZE], source=[feed.source], processing_date=dates
        )
        return accepted_df.drop("route", "reason_error")

    def ingestion_dead_letters(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read the rejected responses of all feeds, with their error reasons and raw payloads."""
        rejected_df = self.responses(route=[DEAD_LETTERS], processing_date=dates)
        return rejected_df.drop("route").withColumnRenamed("body", "raw_data")

    def silver(self, feed: Feed, dates: Sequence[date] | None = None) -> DataFrame:
        """Read a feed's valid rows, optionally filtered by date."""

        def scan(session: SparkSession) -> DataFrame:
            table = replace(self.refined(feed), spark=session)
            return table.read(route=[SILVER], processing_date=dates)

        return read_with_small_splits(self.spark, scan).drop("route", "error_reason")

    def rows(self, feed: Feed, dates: Sequence[date] | None = None) -> DataFrame:
        """Read a feed's valid flattened rows from silver, or from staging for the ticker feed."""
        if feed in ENTITY_FEEDS:
            return self.silver(feed, dates)
        return self.staging.read(processing_date=dates)

    def dead_letters(
        self, feed: Feed, dates: Sequence[date] | None = None
    ) -> DataFrame:
        """Read a feed's invalid rows with their error reasons."""
        return (
            self.refined(feed)
            .read(route=[DEAD_LETTERS], processing_date=dates)
            .drop("route")
        )

    def table(self, name: str) -> DataFrame:
        """Read one of ``LAKE_TABLES``: landed responses, valid flattened rows or a dimension."""
        return self._stored_as(name).select(*column_names(schemas.TABLES[name]))

    def stream(self, name: str, batch_bytes: int) -> DataFrame:
        """Stream a feed's responses or flattened rows. Overwritten dates are emitted again."""
        streams = []
        for feed in ALL_FEEDS:
            if name == feed.responses_table:
                tables = self.landing, self.streamed_landing
                streams = [
                    table.stream(batch_bytes, source=feed.source) for table in tables
                ]
            elif name == feed.rows_table:
                table = self.refined(feed) if feed in ENTITY_FEEDS else self.staging
                streams = [table.stream(batch_bytes, route=SILVER)]
        if not streams:
            raise ValueError(f"A lake cannot stream {name}.")
        return union_all(
            df.select(*column_names(schemas.TABLES[name])) for df in streams
        )

    def register_views(self) -> None:
        """Register temp views over the current contents of ``LAKE_TABLES`` and all dead letters."""
        views = {name: self.table(name) for name in LAKE_TABLES}
        views["rejected_responses"] = self.ingestion_dead_letters()
        views |= {
            f"rejected_{feed.rows_table}": self.dead_letters(feed)
            for feed in ENTITY_FEEDS
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def _stored_as(self, name: str) -> DataFrame:
        for feed in ALL_FEEDS:
            if name == feed.responses_table:
                return self.responses(
                    route=[BRONZE, DEAD_LETTERS], source=[feed.source]
                )
            if name == feed.rows_table:
                return self.rows(feed)
        return self.dimension(name.removeprefix("dim_")).read()
