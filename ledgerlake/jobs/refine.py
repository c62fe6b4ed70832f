"""Refine bronze documents into silver rows and dead letters in one shuffle-free pass per feed."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, isnull, lit, when

from ledgerlake.functions.dates import (
    date_array_literal,
    utc_timestamp_literal,
    validate_processing_dates,
)
from ledgerlake.operators.facts import flatten_facts
from ledgerlake.operators.filings import flatten_filings
from ledgerlake.operators.frames import filter_by_dates, union_all
from ledgerlake.operators.prices import flatten_prices
from ledgerlake.operators.validation import validate_rows
from ledgerlake.runtime import run_in_parallel
from ledgerlake.sources.feeds import ENTITY_FEEDS, FACTS, FILINGS, PRICES, Feed
from ledgerlake.sources.lake import BRONZE, DEAD_LETTERS, SILVER, Lake
from ledgerlake.sources.progress import (
    STAGES_WITH_RESPONSES,
    LANDED,
    REFINED,
    MissingBatchError,
)

FLATTENERS = {PRICES: flatten_prices, FILINGS: flatten_filings, FACTS: flatten_facts}


def route_rows(
    rows: DataFrame, feed: Feed, processed_at: datetime | None = None
) -> DataFrame:
    """Validate flattened rows and add ``error_reason``, ``route`` and ``processed_at``."""
    route = when(isnull("error_reason"), SILVER).otherwise(DEAD_LETTERS)
    audit_columns = {
        "route": route,
        "processed_at": utc_timestamp_literal(processed_at),
    }
    return validate_rows(rows, feed).withColumns(audit_columns)


def write_silver(
    lake: Lake,
    feed: Feed,
    rows: DataFrame,
    dates: Sequence[date],
    processed_at: datetime | None = None,
) -> None:
    """Validate flattened rows and overwrite the silver and dead-letter partitions for ``dates``."""
    routed = route_rows(filter_by_dates(rows, dates), feed, processed_at)
    lake.refined(feed).replace(
        routed, route=[SILVER, DEAD_LETTERS], processing_date=dates
    )


def flatten_bronze(lake: Lake, feed: Feed, dates: Sequence[date]) -> DataFrame:
    """Flatten a feed's bronze documents, reading only the partitions for ``dates``."""
    return FLATTENERS[feed](lake.bronze(feed, dates))


def refine_feed(
    lake: Lake, feed: Feed, dates: Sequence[date], processed_at: datetime | None = None
) -> None:
    """Flatten and validate a feed's bronze documents. All ``dates`` must already be ingested."""
    progress = lake.progress(feed)
    progress.require(STAGES_WITH_RESPONSES, dates)
    progress.fall_back(LANDED, dates)
    write_silver(lake, feed, flatten_bronze(lake, feed, dates), dates, processed_at)
    progress.record(REFINED, dates)


def run_refinement(
    lake: Lake,
    processing_dates: str | date | Sequence[str | date],
    processed_at: datetime | None = None,
) -> None:
    """Refine prices, filings and facts for the requested dates that each feed has ingested.

    Raises before writing anything if a date is invalid or has not been ingested for any feed.
    """
    dates = validate_processing_dates(processing_dates)
    landed = {
        feed: lake.progress(feed).dates_in(STAGES_WITH_RESPONSES, dates)
        for feed in ENTITY_FEEDS
    }
    if missing_dates := set(dates).difference(*landed.values()):
        raise MissingBatchError(
            f"No feed has landed {', '.join(map(str, sorted(missing_dates)))}."
        )
    refine = partial(refine_feed, lake, processed_at=processed_at)
    run_in_parallel(
        lake.spark,
        [partial(refine, feed, days) for feed, days in landed.items() if days],
    )


def reconcile_row_counts(lake: Lake, dates: Sequence[date]) -> DataFrame:
    """Count bronze documents, silver rows and dead letters per date and feed, including zeros."""
    group_columns = ["processing_date", "source"]
    sources = [feed.source for feed in ENTITY_FEEDS]
    date_spine = lake.spark.range(1).select(
        explode(date_array_literal(dates)).alias("processing_date"),
        lit("").alias("route"),
    )
    dfs = [
        date_spine.withColumn("source", explode(lit(sources))),
        lake.responses(route=[BRONZE], source=sources, processing_date=dates),
        *(
            lake.refined(feed)
            .read(route=[SILVER, DEAD_LETTERS], processing_date=dates)
            .withColumn("source", lit(feed.source))
            for feed in ENTITY_FEEDS
        ),
    ]
    count_columns = {
        BRONZE: "n_documents",
        SILVER: "silver_rows",
        DEAD_LETTERS: "dead_letter_rows",
    }
    return (
        union_all(df.select(*group_columns, "route") for df in dfs)
        .groupBy(*group_columns)
        .agg(
            *(
                count_if(col("route") == route).alias(name)
                for route, name in count_columns.items()
            )
        )
    )
