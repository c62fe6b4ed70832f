"""Read tables by name from a data directory.

The directory either holds each table as a Parquet file or directory named ``<name>.parquet``, or
is a lake populated by the jobs. Every query can therefore run on plain Parquet inputs or a lake.
"""

import math
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.frames import processing_dates
from ledgerlake.runtime import materialize_and_clean_up
from ledgerlake.sources.feeds import ALL_FEEDS, Feed
from ledgerlake.sources.filesystem import Location, estimate_stored_bytes
from ledgerlake.sources.lake import LAKE_TABLES, Lake
from ledgerlake.sources.schemas import TABLES
from ledgerlake.sources.splits import read_with_small_splits, session_for_shuffle

FLAT_TABLES = frozenset(feed.rows_table for feed in ALL_FEEDS)
MICRO_BATCH_BYTES = 256 * 1024**3
# On-disk size of responses that justifies a separate parse task: a few megabytes of JSON.
PARSE_TASK_BYTES = 192 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in a directory of plain Parquet inputs."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table. Flat tables use splits small enough to sort or group in memory."""

    def scan(session: SparkSession) -> DataFrame:
        return session.read.schema(TABLES[name]).parquet(table_path(data_dir, name))

    if _is_in_lake(spark, data_dir, name):
        return Lake(spark, data_dir).table(name)
    return read_with_small_splits(spark, scan) if name in FLAT_TABLES else scan(spark)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several full tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def with_fact_shuffle_partitions(spark: SparkSession, data_dir: str) -> SparkSession:
    """Return ``spark``, or a clone, with enough shuffle partitions for all of ``fact_rows``."""
    return session_for_shuffle(read_table(spark, data_dir, "fact_rows"))


def sized_for_facts(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a query that shuffles all of ``fact_rows`` so its task count scales with the table.

    If the caller's session has too few shuffle partitions, the query runs eagerly in a clone that
    has enough, and its result is returned as a materialized table.
    """

    @wraps(query)
    def wrapper(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
        session = with_fact_shuffle_partitions(spark, data_dir)
        run_query = partial(query, session, data_dir, *args, **kwargs)
        return (
            run_query()
            if session is spark
            else materialize_and_clean_up(spark, run_query)
        )

    return wrapper


def read_responses(
    spark: SparkSession, data_dir: str, feed: Feed, *, by_date: bool = False
) -> DataFrame:
    """Read a feed's raw responses into enough partitions to parse them on every core.

    ``by_date`` range-partitions by processing date, so each write task opens only a few files.
    """
    responses_df = read_table(spark, data_dir, feed.responses_table)
    n_partitions = _get_parse_partition_count(responses_df)
    if not n_partitions:
        return responses_df
    if by_date:
        return responses_df.repartitionByRange(
            n_partitions, "processing_date", "response_id"
        )
    return responses_df.repartition(n_partitions, "response_id")


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed], *, by_date: bool = False
) -> dict[Feed, DataFrame]:
    """Read the raw responses of several feeds, keyed by feed."""
    return {
        feed: read_responses(spark, data_dir, feed, by_date=by_date) for feed in feeds
    }


def list_response_dates(spark: SparkSession, data_dir: str, *feeds: Feed) -> list[date]:
    """The processing dates on which any of the feeds has a response."""
    return processing_dates(
        *(read_table(spark, data_dir, feed.responses_table) for feed in feeds)
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Read a table as a file stream, with about ``batch_bytes`` per micro-batch."""
    if _is_in_lake(spark, data_dir, name):
        return Lake(spark, data_dir).stream(name, batch_bytes)
    # A streaming source must be a directory or a glob; a glob also matches a single-file table.
    glob_pattern = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(glob_pattern)


def _is_in_lake(spark: SparkSession, data_dir: str, name: str) -> bool:
    is_plain_input = Location(spark, table_path(data_dir, name)).exists()
    return name in LAKE_TABLES and not is_plain_input and Lake(spark, data_dir).exists()


def _get_parse_partition_count(responses_df: DataFrame) -> int | None:
    """Return the partition count for parsing, or ``None`` if the scan already has enough.

    JSON compresses about 20x, so a table too small to give each core a split can still be
    expensive to parse. Larger tables are never shuffled.
    """
    n_cores = responses_df.sparkSession.sparkContext.defaultParallelism
    n_splits = responses_df.rdd.getNumPartitions()
    if n_splits >= n_cores:
        return None
    n_partitions = min(
        n_cores, math.ceil(estimate_stored_bytes(responses_df) / PARSE_TASK_BYTES)
    )
    return n_partitions if n_partitions >= 2 * n_splits > 0 else None
