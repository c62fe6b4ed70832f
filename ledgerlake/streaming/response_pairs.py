"""Match the filing and fact responses that together complete a company's refresh."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, greatest, least

from ledgerlake.functions.dates import hours_since_epoch
from ledgerlake.operators.documents import filter_valid_responses
from ledgerlake.operators.frames import column_names, processing_dates, union_all
from ledgerlake.operators.joins import salted_join
from ledgerlake.runtime import cached
from ledgerlake.sources.feeds import FACTS, FILINGS
from ledgerlake.streaming.job import BatchLog, StreamJob

ARRIVAL_SCHEMA = (
    "source string, response_id bigint, request_key string, processing_date date, "
    "fetched_at timestamp_ntz"
)
PAIR_SCHEMA = (
    "filing_response_id bigint, fact_response_id bigint, request_key string, "
    "processing_date date, ready_at timestamp_ntz"
)


def pair_responses(filings_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Join responses with the same request key and date that were fetched at most an hour apart.

    The hour bucket is part of the join key, so a response is compared only with those in the same
    or an adjacent bucket.
    """
    request_cols = ["request_key", "processing_date"]
    hour = hours_since_epoch("fetched_at")

    def bucket_by_hour(
        responses_df: DataFrame, prefix: str, hours: list[Column]
    ) -> DataFrame:
        return responses_df.select(
            *request_cols,
            explode(array(*hours)).alias("hour"),
            col("response_id").alias(f"{prefix}_response_id"),
            col("fetched_at").alias(f"{prefix}_at"),
        )

    earlier = least("filing_at", "fact_at")
    later = greatest("filing_at", "fact_at")
    fact_buckets_df = bucket_by_hour(facts_df, "fact", [hour - 1, hour, hour + 1])
    return (
        salted_join(
            bucket_by_hour(filings_df, "filing", [hour]),
            fact_buckets_df,
            [*request_cols, "hour"],
        )
        .filter(later <= earlier + expr("INTERVAL 1 HOUR"))
        .withColumn("ready_at", later)
        .select(*column_names(PAIR_SCHEMA))
    )


class ResponsePairs(StreamJob):
    """Appends each pair in the micro-batch in which its second response arrives, however late."""

    name = "response_pairs"

    @property
    def arrivals(self) -> BatchLog:
        """The responses received so far. A micro-batch reads only its own date partitions."""
        return self._log("arrivals", ARRIVAL_SCHEMA, "processing_date")

    @property
    def pairs(self) -> BatchLog:
        """The response pairs matched so far."""
        return self._log("pairs", PAIR_SCHEMA, "processing_date")

    def source(self, data_dir: str) -> DataFrame:
        valid_df = union_all(
            filter_valid_responses(self._stream(data_dir, feed.responses_table), feed)
            for feed in (FILINGS, FACTS)
        )
        return valid_df.select(*column_names(ARRIVAL_SCHEMA))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as new_df:
            self.arrivals.append(new_df, batch_id)
            arrivals_df = self.arrivals.read(processing_date=processing_dates(new_df))
        filings_df, facts_df = (
            arrivals_df.filter(col("source") == feed.source)
            for feed in (FILINGS, FACTS)
        )
        is_new = col("batch_id") == batch_id
        new_filing_pairs_df = pair_responses(filings_df.filter(is_new), facts_df)
        new_fact_pairs_df = pair_responses(
            filings_df.filter(~is_new), facts_df.filter(is_new)
        )
        self.pairs.append(new_filing_pairs_df.unionByName(new_fact_pairs_df), batch_id)

    def result(self) -> DataFrame:
        return self.pairs.read().drop("batch_id")
