"""Route incoming responses and maintain hourly success and failure counts per feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if

from ledgerlake.functions.dates import hour_start, quarter_name
from ledgerlake.jobs.ingest import route_responses
from ledgerlake.operators.documents import INVALID_JSON, INVALID_STRUCTURE
from ledgerlake.operators.frames import union_all
from ledgerlake.runtime import cached
from ledgerlake.sources.feeds import ENTITY_FEEDS
from ledgerlake.sources.filesystem import Location
from ledgerlake.sources.progress import LANDED
from ledgerlake.sources.versioned import VersionedTable
from ledgerlake.streaming.job import BatchLog, StreamJob

# Maps each counter column to the error reason it counts.
COUNTERS = {
    "n_accepted": None,
    "n_invalid_json": INVALID_JSON,
    "n_invalid_structure": INVALID_STRUCTURE,
}


class FeedIngestion(StreamJob):
    """Appends responses to the bronze or dead-letter table and counts them by fetch hour."""

    name = "ingestion"

    @property
    def landing(self) -> BatchLog:
        """Streamed bronze and dead-letter rows, which the lake reads alongside the batch job's."""
        return BatchLog(self.lake.streamed_landing)

    @property
    def counts(self) -> VersionedTable:
        """The hourly counts, partitioned by quarter."""
        counters = ", ".join(f"{name} bigint" for name in COUNTERS)
        return self.home.versioned(
            "counts", f"source string, hour_start timestamp_ntz, {counters}"
        )

    def source(self, data_dir: str) -> DataFrame:
        spark = self.lake.spark
        if Location(spark, data_dir).uri() == Location(spark, self.lake.root).uri():
            raise ValueError("A lake cannot ingest its own responses.")
        return union_all(
            route_responses(self._stream(data_dir, feed.responses_table), feed)
            for feed in ENTITY_FEEDS
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Summing is not idempotent, so the batch id is committed with the counts to detect replays.
        if self.counts.latest().notes.get("batch_id") == batch_id:
            return
        counters = [
            count_if(col("reason_error").eqNullSafe(reason)).alias(name)
            for name, reason in COUNTERS.items()
        ]
        with cached(batch_df) as routed_df:
            self.landing.append(routed_df, batch_id)
            dates_by_source = dict(
                routed_df.groupBy("source")
                .agg(collect_set("processing_date"))
                .collect()
            )
            for feed in ENTITY_FEEDS:
                self.lake.progress(feed).record(
                    LANDED, dates_by_source.get(feed.source, [])
                )
            by_hour = routed_df.groupBy(
                "source", hour_start("fetched_at").alias("hour_start")
            )
            self.counts.upsert(
                by_hour.agg(*counters),
                quarter_name("hour_start"),
                _sum_hourly_counts,
                batch_id=batch_id,
            )

    def result(self) -> DataFrame:
        return self.counts.read()


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in COUNTERS]
    return counts.groupBy("source", "hour_start").agg(*totals)
